"""Run each stream over all available feed data in a scratch warehouse and return its output."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.layers import Layers
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming import bronze, customers, monitor, sales
from smeltery.streaming.feeds import start_feed_stream


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV lines into bronze and return the loaded and bad line counts per file."""
    return bronze.streamed_files(_run_available_now(spark, data_dir, "bronze_lines"))


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into a fact table, looking up keys in the full extract's dimensions."""
    return sales.fact_table(_run_available_now(spark, data_dir, "fact_sales")).read()


def stream_dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into a table of deduplicated order lines."""
    return sales.distinct_lines_table(
        _run_available_now(spark, data_dir, "distinct_lines")
    ).read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into daily totals, with resent orders replacing earlier versions."""
    return sales.daily_sales_table(
        _run_available_now(spark, data_dir, "daily_sales")
    ).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into fault counts and alerts per sliding 24-hour window."""
    return monitor.fault_windows_table(
        _run_available_now(spark, data_dir, "fault_windows")
    ).read()


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer feed into a table of each customer's latest record."""
    return customers.latest_customers(
        _run_available_now(spark, data_dir, "customer_records")
    )


def stream_sales_awaiting_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and report, per order line, if a new customer's record arrived in time."""
    return customers.line_statuses(_run_available_now(spark, data_dir, "waiting_lines"))


def _run_available_now(
    spark: SparkSession, data_dir: str, stream_name: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    start_feed_stream(
        stream_name, warehouse, Layers.of_extracts(spark, data_dir), data_dir
    ).awaitTermination()
    return warehouse
