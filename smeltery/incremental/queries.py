"""Queries that load the full extract into a scratch warehouse, then merge its feed once."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.incremental import customers, feeds, keys, products, sales
from smeltery.loads.bronze import load_typed_extracts
from smeltery.loads.gold import publish_gold, read_published_star
from smeltery.loads.silver import load_silver, load_silver_table
from smeltery.plans.gold import FACT_COLUMNS
from smeltery.plans.layers import Layers
from smeltery.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LOADED_AT,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from smeltery.sources.extracts import EXTRACT_LOAD_TIME, FEED_LOAD_TIME, read_extract
from smeltery.storage.warehouse import Warehouse


def append_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every line of the sales feed and return the silver order lines."""
    feed = read_extract(spark, data_dir, SALES_FEED)
    return sales.append_sales(_loaded(spark, data_dir, SALES), feed, FEED_LOAD_TIME)


def replace_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each order with its latest delivery and return the silver order lines."""
    warehouse = _loaded(spark, data_dir, SALES)
    feed = read_extract(spark, data_dir, SALES_FEED)
    return sales.replace_orders(warehouse, feed, FEED_LOAD_TIME).drop(LOADED_AT)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the silver customers, marked inserted, updated or unchanged."""
    warehouse = _loaded(spark, data_dir, CUSTOMERS)
    feed = read_extract(spark, data_dir, CUSTOMER_FEED)
    return customers.upsert_customers(warehouse, feed, FEED_LOAD_TIME).drop(LOADED_AT)


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and return the silver product history with recomputed validity periods."""
    warehouse = _loaded(spark, data_dir, PRODUCTS)
    warehouse.bronze(PRODUCTS).full_refresh(read_extract(spark, data_dir, PRODUCTS))
    feed = read_extract(spark, data_dir, PRODUCT_FEED)
    return products.merge_product_versions(warehouse, feed, FEED_LOAD_TIME).drop(
        LOADED_AT
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three feeds, month by month, and return the published gold sales."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    load_typed_extracts(warehouse, data_dir)
    load_silver(warehouse, EXTRACT_LOAD_TIME, report=False)
    publish_gold(warehouse)
    feeds.refresh_warehouse(warehouse, data_dir, FEED_LOAD_TIME)
    customer_cols = ["customer_id", "last_name", "marital_status", "country"]
    product_cols = ["product_number", "category", "cost"]
    return read_published_star(warehouse).sales.select(
        *FACT_COLUMNS, *customer_cols, *product_cols
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored customer version with its validity period."""
    initial = Layers.of_extracts(spark, data_dir).silver(CUSTOMERS)
    feed = read_extract(spark, data_dir, CUSTOMER_FEED)
    return customers.store_customer_history(Warehouse.scratch(spark), initial, feed)


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed and compare the stored surrogate keys with those from a full renumbering."""
    warehouse = Warehouse.scratch(spark)
    keys.assign_customer_keys(warehouse, read_extract(spark, data_dir, CUSTOMERS))
    key_map = keys.assign_customer_keys(
        warehouse, read_extract(spark, data_dir, CUSTOMER_FEED)
    )
    return keys.compute_key_drift(key_map)


def late_arriving_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholders for customers missing from the full extract, backfilled from the feed."""
    warehouse = Warehouse.scratch(spark)
    layers = Layers.of_extracts(spark, data_dir)
    customers.store_placeholders(
        warehouse, layers.silver(SALES), layers.bronze(CUSTOMERS)
    )
    return customers.resolve_placeholders(
        warehouse, read_extract(spark, data_dir, CUSTOMER_FEED)
    )


def _loaded(spark: SparkSession, data_dir: str, table: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_silver_table(
        warehouse, table, read_extract(spark, data_dir, table), EXTRACT_LOAD_TIME
    )
    return warehouse
