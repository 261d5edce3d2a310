"""Export the star schema as plain Parquet files, for reporting tools that cannot query views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from smeltery.functions.dates import month_start
from smeltery.functions.numbers import total
from smeltery.plans.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIMENSIONS,
    FACT_SALES,
    Star,
)
from smeltery.schemas import DATE, FACT, extend_schema
from smeltery.session import run_in_parallel
from smeltery.storage.folders import Folder, VersionedFolder


def export_star(star: Star, path: str) -> str:
    """Write both dimensions and the fact table, partitioned by order month, and return the path.

    Surrogate keys change between loads, so the three tables must replace an earlier export
    atomically: they go into a new version folder under `path`, which is committed only once all
    three are complete.
    """
    spark = star.fact.sparkSession
    # Rebalancing writes a small month as one file, and still splits a large month across tasks.
    fact_with_month = star.fact.withColumn("order_month", month_start("order_date"))
    writers = {
        FACT_SALES.name: fact_with_month.hint(
            "rebalance", "order_month"
        ).write.partitionBy("order_month"),
        DIM_CUSTOMERS.name: star.customers.write,
        DIM_PRODUCTS.name: star.products.write,
    }
    with VersionedFolder(Folder(spark, path)).writing() as version:
        run_in_parallel(
            spark, lambda name: writers[name].parquet((version / name).path), writers
        )
    return version.path


def read_export(spark: SparkSession, path: str) -> Star:
    """Read the latest complete export. Filtering the fact on order_month prunes partitions."""
    version = VersionedFolder(Folder(spark, path)).current()
    if version is None:
        raise FileNotFoundError(f"there is no complete export under {path}")
    fact_reader = spark.read.schema(extend_schema(FACT, order_month=DATE))
    dimensions = (
        spark.read.parquet((version / model.name).path) for model in DIMENSIONS
    )
    return Star.from_fact(
        fact_reader.parquet((version / FACT_SALES.name).path), *dimensions
    )


def compute_control_totals(exported: Star) -> DataFrame:
    """Compute row counts, sums and date ranges per month partition for downstream reconciliation."""
    return exported.fact.groupBy("order_month").agg(
        count("*").alias("row_count"),
        total("sales_amount").alias("total_amount"),
        total("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
