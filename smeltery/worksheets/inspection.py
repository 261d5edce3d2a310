"""Examples of data quality checks and profiles on tables that the standard suite does not cover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.functions import rules
from smeltery.operators import checks, profiles
from smeltery.operators.joins import Lookup
from smeltery.plans import silver
from smeltery.plans.gold import DIM_CUSTOMERS
from smeltery.plans.layers import Layers
from smeltery.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
    SALES_MEASURES,
)
from smeltery.sources.extracts import read_extract

# Order dates before this one are placeholders.
EARLIEST_ORDER_DATE = date(2000, 1, 1)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null customer numbers in the silver demographics table."""
    demographics_df = Layers.of_extracts(spark, data_dir).silver(DEMOGRAPHICS)
    return checks.check_primary_key(demographics_df, ["cid"])


def check_whitespace_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer feed records with leading or trailing spaces in the number or names."""
    feed_df = read_extract(spark, data_dir, CUSTOMER_FEED)
    return checks.check_whitespace_any(
        feed_df, ["cst_key", "cst_firstname", "cst_lastname"], "both"
    )


def check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order lines with a missing price and show the price that silver will derive."""
    derived_price = rules.repair_unit_price(*SALES_MEASURES)
    return checks.check_missing(
        read_extract(spark, data_dir, SALES), "sls_price", derived_price
    )


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with a valid but out-of-range date, such as the placeholder 1900-01-01."""
    layers = Layers.of_extracts(spark, data_dir)
    lines_df = layers.silver(SALES).select("sls_ord_num", "sls_prd_key", "sls_order_dt")
    return checks.check_date_range(
        lines_df, "sls_order_dt", EARLIEST_ORDER_DATE, layers.as_of.date()
    )


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers with multiple dimension rows, from ERP duplicates or shared numbers."""
    layers = Layers.of_extracts(spark, data_dir)
    customers_df = DIM_CUSTOMERS.joined(*map(layers.silver, DIM_CUSTOMERS.inputs))
    return checks.check_join_fanout(customers_df, "cst_key")


def profile_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct product line codes in the product feed."""
    return profiles.profile_domain(
        read_extract(spark, data_dir, PRODUCT_FEED), "prd_line"
    )


def profile_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw product line to its standardized label."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return profiles.profile_mapping(
        products_df, "prd_line", rules.standardize_product_line
    )


def preview_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw and cleansed values of every line in the order feed."""
    feed_df = read_extract(spark, data_dir, SALES_FEED)
    cleansing_rules = {
        f"clean_{column}": rule for column, rule in silver.sales_rules().items()
    }
    return profiles.preview_rules(feed_df, cleansing_rules, keep=feed_df.columns)


def profile_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the marital statuses in the customer feed with those in silver."""
    return profiles.profile_source_conflicts(
        *_marital_status_sources(spark, data_dir), "sent", "stored"
    )


def profile_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the surviving marital status if n/a in the feed did not overwrite a known value."""
    rule = rules.prefer_source("sent", "stored")
    feed_df, silver_lookup = _marital_status_sources(spark, data_dir)
    return profiles.profile_survivorship(
        feed_df, silver_lookup, "sent", "stored", rule, entity="cst_id"
    )


def _marital_status_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookup]:
    status = col("cst_marital_status")
    feed_df = silver.cleanse_customers(read_extract(spark, data_dir, CUSTOMER_FEED))
    customers_df = Layers.of_extracts(spark, data_dir).silver(CUSTOMERS)
    silver_lookup = Lookup(
        customers_df.select("cst_id", status.alias("stored")), "cst_id", "cst_id"
    )
    return feed_df.select("cst_id", status.alias("sent")), silver_lookup
