"""Query entry points that run each report over an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.layers import Layers
from smeltery.reports import backlog, customers, products, sales, sketches
from smeltery.schemas import PRODUCTS, SALES
from smeltery.storage.warehouse import Warehouse


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with a running total and year-over-year ratio."""
    return sales.monthly_sales_trend(Layers.of_extracts(spark, data_dir).unsorted_star)


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped lines, orders and sales amount."""
    return backlog.daily_order_backlog(
        Layers.of_extracts(spark, data_dir).silver(SALES)
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category and subcategory, with subtotals and shares."""
    return sales.category_sales_rollup(
        Layers.of_extracts(spark, data_dir).unsorted_star
    )


def demographic_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and buyers by every combination of country, gender and birth decade."""
    return sales.demographic_sales_cube(
        Layers.of_extracts(spark, data_dir).unsorted_star
    )


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping lead time statistics per order month."""
    return sales.shipping_lead_times(Layers.of_extracts(spark, data_dir).silver(SALES))


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend, recency and spend rank for each customer."""
    layers = Layers.of_extracts(spark, data_dir)
    return customers.customer_report(layers.star, layers.as_of.date())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of first-time buyers."""
    return customers.cohort_retention(Layers.of_extracts(spark, data_dir).silver(SALES))


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and buyer counts, revenue and margin for each current product."""
    return products.product_report(Layers.of_extracts(spark, data_dir).star)


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue for each country and year."""
    return products.top_products_by_country(Layers.of_extracts(spark, data_dir).star)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C."""
    return products.product_abc_classes(
        Layers.of_extracts(spark, data_dir).silver(SALES)
    )


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's margin using the product cost as of its order date."""
    layers = Layers.of_extracts(spark, data_dir)
    return products.sales_at_product_version(
        layers.silver(SALES), layers.silver(PRODUCTS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.products_bought_together(
        Layers.of_extracts(spark, data_dir).bronze(SALES)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from stored monthly sketches."""
    sales_df = Layers.of_extracts(spark, data_dir).silver(SALES)
    return sketches.estimate_distinct_buyers(
        sketches.store_buyer_sketches(Warehouse.scratch(spark), sales_df)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles for each year."""
    return sketches.estimate_order_value_quantiles(
        Layers.of_extracts(spark, data_dir).silver(SALES)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that appear on at least 1% of all order lines."""
    return sketches.find_heavy_hitters(
        Layers.of_extracts(spark, data_dir).bronze(SALES)
    )
