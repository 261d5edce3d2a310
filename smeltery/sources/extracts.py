"""Readers for typed extracts, stored as one `<table>.parquet` file or directory per table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas

# Default load timestamps for ad hoc runs: the day after the year-end extract, and the day after
# the first quarter's feeds. Fixed timestamps keep the results reproducible.
EXTRACT_LOAD_TIME = datetime(2026, 1, 1)
FEED_LOAD_TIME = datetime(2026, 4, 1)


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract or feed with its declared schema."""
    return spark.read.schema(schemas.EXTRACTS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_extract(
    spark: SparkSession, data_dir: str, table: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a feed as a stream of newly arrived files, splitting any backlog into micro-batches."""
    reader = spark.readStream.schema(schemas.EXTRACTS[table])
    # The file source rejects a direct path to a single file, but accepts a glob that matches it.
    path_glob = f"{data_dir}/{{{table}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path_glob)


def verify_extracts(spark: SparkSession, data_dir: str) -> None:
    """Raise if any of the six extracts lacks a declared column, which would read as all nulls."""
    for table, expected_schema in schemas.BRONZE.items():
        actual_columns = spark.read.parquet(f"{data_dir}/{table}.parquet").columns
        missing = set(expected_schema.names) - {
            column.lower() for column in actual_columns
        }
        if missing:
            raise ValueError(f"extract {table} lacks the columns {sorted(missing)}")
