"""Full-load entry points. Each runs once from an extract directory into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.loads import bronze, export, gold, rebuild, setup, silver
from smeltery.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_COLUMNS
from smeltery.plans.layers import Layers
from smeltery.sources.extracts import EXTRACT_LOAD_TIME, read_extract, verify_extracts
from smeltery.storage.catalog import publish_view
from smeltery.storage.scratch import scratch_folder
from smeltery.storage.warehouse import Warehouse


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the extracts, reset a warehouse and list the columns of its twelve empty tables."""
    verify_extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    setup.init_warehouse(warehouse, reset=True)
    return setup.describe_tables(warehouse)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines into all six bronze tables and return a per-file load report."""
    csv_lines = read_extract(spark, data_dir, schemas.CSV_LINES)
    return bronze.load_bronze(Warehouse.scratch(spark), csv_lines, allow_empty=True)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer CSV files and return their bronze table."""
    return _load_and_read_bronze(spark, data_dir, schemas.CUSTOMERS)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product CSV files and return their bronze table."""
    return _load_and_read_bronze(spark, data_dir, schemas.PRODUCTS)


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order-line CSV files and return their bronze table."""
    return _load_and_read_bronze(spark, data_dir, schemas.SALES)


def bronze_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the demographics CSV files and return their bronze table."""
    return _load_and_read_bronze(spark, data_dir, schemas.DEMOGRAPHICS)


def bronze_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location CSV files and return their bronze table."""
    return _load_and_read_bronze(spark, data_dir, schemas.LOCATIONS)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV lines without loading them, then store and return the quarantined rows."""
    delivery = bronze.Delivery(read_extract(spark, data_dir, schemas.CSV_LINES))
    return bronze.store_quarantine(Warehouse.scratch(spark), delivery)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse all six extracts into silver and report the row counts before and after."""
    layers = Layers.of_extracts(spark, data_dir)
    return silver.load_silver(Warehouse.scratch(spark), layers.as_of, layers.bronze)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver customers, cleansed and deduplicated by id."""
    return _load_and_read_silver(spark, data_dir, schemas.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver product versions with their validity ranges."""
    return _load_and_read_silver(spark, data_dir, schemas.PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver order lines, with parsed dates and corrected measures."""
    return _load_and_read_silver(spark, data_dir, schemas.SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver birthdates and genders."""
    return _load_and_read_silver(spark, data_dir, schemas.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver customer countries."""
    return _load_and_read_silver(spark, data_dir, schemas.LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver product categories."""
    return _load_and_read_silver(spark, data_dir, schemas.CATEGORIES)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension and publish it as the session view gold_dim_customers."""
    customers = Layers.of_extracts(spark, data_dir).dimension(DIM_CUSTOMERS)
    return publish_view(customers, "gold_dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension and publish it as the session view gold_dim_products."""
    products = Layers.of_extracts(spark, data_dir).dimension(DIM_PRODUCTS)
    return publish_view(products, "gold_dim_products")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table and publish it as the session view gold_fact_sales."""
    return publish_view(
        Layers.of_extracts(spark, data_dir).star.fact, "gold_fact_sales"
    )


def star_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table denormalized with all customer and product attributes."""
    return Layers.of_extracts(spark, data_dir).wide_star.sales


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, publish the three catalog views over it and report their sizes."""
    layers = Layers.of_extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    silver.load_silver(warehouse, layers.as_of, layers.bronze)
    gold.publish_gold(warehouse)
    return gold.describe_views(warehouse)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the CSV lines and return the sales from its published star schema."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    csv_lines = read_extract(spark, data_dir, schemas.CSV_LINES)
    rebuild.rebuild_warehouse(warehouse, csv_lines, EXTRACT_LOAD_TIME, allow_empty=True)
    attributes = [
        "customer_number",
        "country",
        "gender",
        "birthdate",
        "product_number",
        "category",
    ]
    return gold.read_published_star(warehouse).sales.select(*FACT_COLUMNS, *attributes)


def export_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema, partitioning the fact by order month, and return control totals."""
    path = scratch_folder(spark, "export").path
    export.export_star(Layers.of_extracts(spark, data_dir).star, path)
    return export.compute_control_totals(export.read_export(spark, path))


def _load_and_read_bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    csv_lines = read_extract(spark, data_dir, schemas.CSV_LINES)
    bronze.load_bronze(warehouse, csv_lines, [table], allow_empty=True)
    return warehouse.bronze(table).read()


def _load_and_read_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    raw_df = read_extract(spark, data_dir, table)
    return silver.load_silver_table(
        Warehouse.scratch(spark), table, raw_df, EXTRACT_LOAD_TIME
    )
