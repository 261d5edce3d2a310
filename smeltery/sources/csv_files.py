"""Read CSV files as numbered lines with columns file_path, line_no (1-based) and line_text.

Spark's CSV reader drops empty lines, parses numbers leniently and does not report line numbers for
malformed records. Files are therefore read as text, and `csv_lines` applies the declared schemas.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.types import StructType

from smeltery.functions.logic import case_when
from smeltery.operators.relational import with_columns_no_pushdown, union_all
from smeltery.sources import csv_lines
from smeltery.storage.folders import Folder
from smeltery.storage.scratch import materialize


def read_csv_folder(
    spark: SparkSession, folder: str, table_paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Recursively read the lines of all `*.csv` files in `folder`, with paths relative to it.

    `table_paths` maps table names to relative paths. A file path that matches one, ignoring case,
    is prefixed with `<table>/`.
    """
    root = Folder(spark, folder).path
    relative_path_start = length(_strip_uri_scheme(lit(root.rstrip("/")))) + 2
    lines_df = _read_text(spark, root, pathGlobFilter="*.[cC][sS][vV]{,.gz,.bz2}")
    lines_df = with_columns_no_pushdown(
        lines_df, {"path": substr(_decoded_path(), relative_path_start)}
    )
    path = file_path = col("path")
    if table_paths:
        table_conditions = [
            (lower(path) == table_path.lower(), table)
            for table, table_path in table_paths.items()
        ]
        file_path = concat_ws("/", case_when(table_conditions), path)
    return _add_line_numbers(lines_df, file_path)


def read_csv_paths(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read lines from one file, folder or glob per table, with paths as `<table>/<full path>`."""
    lines_df = union_all(
        _read_text(spark, path).withColumn("table", lit(table))
        for table, path in paths.items()
    )
    return _add_line_numbers(lines_df, concat("table", _decoded_path()))


def read_csv_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_errors: int = csv_lines.MAX_BAD_LINES,
    on_reject: Literal["raise", "skip"] = "raise",
) -> DataFrame:
    """Read typed rows from a CSV file, folder or glob, skipping headers and malformed lines.

    A file with more than `max_errors` malformed lines raises ValueError, or is skipped entirely if
    `on_reject` is "skip".
    """
    lines_df = _add_line_numbers(_read_text(spark, path), _decoded_path())
    rejected_files_df = csv_lines.find_rejected_files(
        csv_lines.bad_lines(lines_df, schema), max_errors
    )
    rejected_files_df = materialize(rejected_files_df, "refused")
    if on_reject != "skip" and (first_rejected := rejected_files_df.first()):
        raise ValueError(
            f"{first_rejected.file_path} has more than {max_errors} bad lines"
        )
    return (
        csv_lines.good_rows(lines_df, schema)
        .join(rejected_files_df, "file_path", "anti")
        .drop("file_path")
    )


def _read_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read text lines with their file split and an ID that is consecutive within the split."""
    return spark.read.text(
        str(path), lineSep="\n", recursiveFileLookup=True, **options
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_id"),
        col("value").alias("line_text"),
    )


def _add_line_numbers(lines_df: DataFrame, file_path: Column) -> DataFrame:
    """Number each file's lines without moving the whole file into a single partition.

    Each split's line numbers are offset by the line count of the preceding splits. The lines are
    materialized first because a second scan could produce different split boundaries.
    """
    split_keys = ["file_path", "split_start"]
    with_path_df = lines_df.withColumn("file_path", file_path).select(
        *split_keys, "read_id", "line_text"
    )
    materialized_df = materialize(with_path_df, "csv-lines")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    split_offsets_df = (
        materialized_df.groupBy(*split_keys)
        .agg(F.min("read_id").alias("first_id"), count("*").alias("lines"))
        .withColumn("first_no", cumulative_lines - col("lines") + 1)
    )
    line_no = col("first_no") + col("read_id") - col("first_id")
    joined_df = materialized_df.join(
        materialize(split_offsets_df, "csv-splits"), split_keys
    )
    return joined_df.select("file_path", line_no.alias("line_no"), "line_text")


def _decoded_path() -> Column:
    # Escape plus signs first: url_decode follows form encoding and would turn them into spaces.
    return _strip_uri_scheme(url_decode(replace("uri", lit("+"), lit("%2B"))))


def _strip_uri_scheme(uri: Column) -> Column:
    return regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
