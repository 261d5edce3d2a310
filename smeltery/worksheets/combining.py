"""Examples of joining tables, writing the results and publishing views."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.numbers import total
from smeltery.loads import bronze, setup, silver
from smeltery.operators import cleansing, joins
from smeltery.operators.joins import Lookup
from smeltery.plans.layers import Layers
from smeltery.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMER_FEED,
    DEMOGRAPHICS,
    LOADED_AT,
    LOCATIONS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from smeltery.sources.extracts import FEED_LOAD_TIME, read_extract
from smeltery.storage import catalog
from smeltery.storage.warehouse import Warehouse


def inner_join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the customer feed to both ERP tables to add their attributes."""
    layers = Layers.of_extracts(spark, data_dir)
    feed_df = read_extract(spark, data_dir, CUSTOMER_FEED)
    erp_lookups = [
        Lookup(layers.silver(table), "cst_key", "cid")
        for table in (DEMOGRAPHICS, LOCATIONS)
    ]
    return joins.inner_join_sources(feed_df, erp_lookups).drop(LOADED_AT)


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all product versions, including historical ones, to their categories."""
    layers = Layers.of_extracts(spark, data_dir)
    category_lookup = Lookup(layers.silver(CATEGORIES), "cat_id", "id")
    return joins.left_enrich(layers.silver(PRODUCTS), [category_lookup]).drop(LOADED_AT)


def lookup_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace product numbers and customer ids in the raw order feed with surrogate keys."""
    customers_df, products_df = Layers.of_extracts(spark, data_dir).dimensions
    dimensions = {
        "product_key": Lookup(products_df, "sls_prd_key", "product_number"),
        "customer_key": Lookup(customers_df, "sls_cust_id", "customer_id"),
    }
    return joins.lookup_surrogate_keys(
        read_extract(spark, data_dir, SALES_FEED), dimensions
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to both dimensions and sum sales by gender and product line."""
    star = Layers.of_extracts(spark, data_dir).star
    dimensions = {"customer_key": star.customers, "product_key": star.products}
    joined_df = joins.star_join(star.fact, dimensions)
    return joined_df.groupBy("gender", "product_line").agg(
        total("sales_amount").alias("total_amount")
    )


def create_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the six populated bronze tables, append the extracts and describe the tables."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    bronze.load_typed_extracts(warehouse, data_dir)
    setup.create_bronze_tables(warehouse)
    for table in BRONZE:
        warehouse.bronze(table).append_rows(read_extract(spark, data_dir, table))
    return setup.describe_tables(warehouse)


def create_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the six populated silver tables, append cleansed data and describe the tables."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    layers = Layers.of_extracts(spark, data_dir)
    silver.load_silver(warehouse, layers.as_of, layers.bronze)
    setup.create_silver_tables(warehouse)
    for table in BRONZE:
        warehouse.silver(table).append_rows(layers.silver(table))
    return setup.describe_tables(warehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed into bronze, overwrite it with the typed extract and read the result."""
    table = Warehouse.scratch(spark).bronze(SALES)
    table.append_rows(read_extract(spark, data_dir, SALES_FEED).drop("extracted_at"))
    table.full_refresh(read_extract(spark, data_dir, SALES))
    return table.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the product extract and the product feed to bronze and read the result."""
    table = Warehouse.scratch(spark).bronze(PRODUCTS)
    for source in (PRODUCTS, PRODUCT_FEED):
        table.append_rows(
            read_extract(spark, data_dir, source).drop("extracted_at"), source
        )
    return table.read()


def with_load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a load timestamp column to the order feed."""
    return cleansing.with_load_timestamp(
        read_extract(spark, data_dir, SALES_FEED), FEED_LOAD_TIME
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver locations table and read it back by its catalog name."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    layers = Layers.of_extracts(spark, data_dir)
    silver.load_silver_table(
        warehouse, LOCATIONS, layers.bronze(LOCATIONS), layers.as_of
    )
    return warehouse.scan_table("silver", LOCATIONS)


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the superseded product versions as a temporary view over the view of all versions."""
    catalog.publish_view(
        Layers.of_extracts(spark, data_dir).silver(PRODUCTS), "product_versions"
    )
    superseded_df = spark.sql(
        "SELECT * FROM product_versions WHERE prd_end_dt IS NOT NULL"
    )
    return catalog.publish_view(superseded_df, "superseded_product_versions")
