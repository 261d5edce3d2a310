"""Streaming ingestion of CSV lines into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.loads.bronze import (
    ALL_TABLES,
    count_lines_per_file,
    find_rejected_lines,
    parse_valid_rows,
)
from smeltery.schemas import BIGINT, TEXT, schema_of
from smeltery.session import run_in_parallel
from smeltery.sources.csv_lines import MAX_BAD_LINES
from smeltery.storage.tables import StoredTable
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.sinks import start_stream

_QUARANTINE_SCHEMA = schema_of(
    file_path=TEXT, line_no=BIGINT, reason=TEXT, column_name=TEXT, line_text=TEXT
)
_FILE_COUNTS_SCHEMA = schema_of(
    file_path=TEXT, target_table=TEXT, data_lines=BIGINT, bad_lines=BIGINT
)


def stream_bronze(
    warehouse: Warehouse, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to their bronze tables and invalid lines to `ops.stream_quarantine`.

    Unlike the batch load, this never rejects a whole file, since more of its lines may arrive.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        def load_table(table: str) -> None:
            warehouse.bronze(table).append_rows(
                parse_valid_rows(batch_df, table).drop("file_path"), label
            )

        run_in_parallel(warehouse.spark, load_table, ALL_TABLES)
        quarantine_table = quarantine(warehouse)
        quarantine_table.append_rows(find_rejected_lines(batch_df), label)
        _file_counts_table(warehouse).append_rows(
            count_lines_per_file(batch_df, quarantine_table.read([label])), label
        )

    return start_stream(warehouse, "bronze_lines", lines_df, write_batch, interval)


def quarantine(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table of lines rejected by the stream."""
    return warehouse.table("ops", "stream_quarantine", _QUARANTINE_SCHEMA)


def streamed_files(warehouse: Warehouse, max_errors: int = MAX_BAD_LINES) -> DataFrame:
    """Return cumulative line counts per file. over_limit flags files a batch load would reject."""
    bad_line_count = F.sum("bad_lines")
    grouped_by_file = (
        _file_counts_table(warehouse).read().groupBy("file_path", "target_table")
    )
    return grouped_by_file.agg(
        (F.sum("data_lines") - bad_line_count).alias("loaded_rows"),
        bad_line_count.alias("bad_lines"),
        (bad_line_count > max_errors).alias("over_limit"),
    )


def _file_counts_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("ops", "stream_file_tallies", _FILE_COUNTS_SCHEMA)
