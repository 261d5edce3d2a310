"""Load CSV deliveries into the bronze tables.

If a file has only a few bad lines, they are quarantined and the rest is loaded. A file with many is
probably corrupt throughout, so the whole file is rejected.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from operator import call
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from smeltery import schemas
from smeltery.operators.relational import count_rows, union_all
from smeltery.schemas import BIGINT, TEXT, schema_of
from smeltery.session import run_in_parallel, create_literal_df
from smeltery.sources import csv_lines
from smeltery.sources.csv_files import read_csv_folder, read_csv_paths
from smeltery.sources.extracts import read_extract, verify_extracts
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ALL_TABLES = tuple(schemas.BRONZE)

# Path of each table's source system export, relative to the delivery folder.
SOURCE_FILES = {
    schemas.CUSTOMERS: "source_crm/cust_info.csv",
    schemas.PRODUCTS: "source_crm/prd_info.csv",
    schemas.SALES: "source_crm/sales_details.csv",
    schemas.DEMOGRAPHICS: "source_erp/cust_aZ12.csv",
    schemas.LOCATIONS: "source_erp/LOC_A101.csv",
    schemas.CATEGORIES: "source_erp/px_cat_g1v2.csv",
}

# A folder containing `SOURCE_FILES` or one subfolder of CSV files per table, a mapping of table to
# path, or a DataFrame of numbered lines.
Source = str | PathLike | Mapping[str, str] | DataFrame

_TABLE_REPORT_SCHEMA = schema_of(
    table_name=TEXT,
    file_path=TEXT,
    status=TEXT,
    rows_before=BIGINT,
    rows_after=BIGINT,
    null_values=BIGINT,
)


class NothingToLoad(ValueError):
    """Raised when a delivery has no accepted file for any table, which suggests a wrong folder."""


def parse_valid_rows(lines: DataFrame, table: str) -> DataFrame:
    """Parse a table's valid lines into typed rows, keeping their file_path."""
    return csv_lines.good_rows(
        csv_lines.filter_lines_for_table(lines, table), schemas.BRONZE[table]
    )


def find_rejected_lines(
    lines: DataFrame, tables: Sequence[str] = ALL_TABLES
) -> DataFrame:
    """Return the lines that do not match the schema of their target table."""
    return union_all(
        csv_lines.bad_lines(
            csv_lines.filter_lines_for_table(lines, table), schemas.BRONZE[table]
        )
        for table in tables
    )


def count_lines_per_file(
    lines: DataFrame, rejected_lines: DataFrame, tables: Sequence[str] = ALL_TABLES
) -> DataFrame:
    """Count the data_lines and bad_lines of each file whose target_table is in `tables`."""
    is_data = (col("line_no") != 1).alias("is_data")
    line_flags = lines.select("file_path", is_data).unionByName(
        rejected_lines.select("file_path", lit(True).alias("is_bad")),
        allowMissingColumns=True,
    )
    return (
        line_flags.groupBy("file_path")
        .agg(
            count_if("is_data").alias("data_lines"),
            count_if("is_bad").alias("bad_lines"),
        )
        .withColumn("target_table", csv_lines.target_table())
        .where(col("target_table").isin(*tables))
        .select("file_path", "target_table", "data_lines", "bad_lines")
    )


class Delivery:
    """CSV lines that have been validated against the schemas of their target tables."""

    def __init__(
        self,
        lines: DataFrame,
        tables: Sequence[str] = ALL_TABLES,
        max_errors: int = csv_lines.MAX_BAD_LINES,
    ):
        self._lines = lines
        self._tables = tables
        self._max_errors = max_errors
        self._rejects = materialize(find_rejected_lines(lines, tables), "rejects")
        self._refused = materialize(
            csv_lines.find_rejected_files(self._rejects, max_errors), "refused"
        )

    def accepted_rows(self, table: str) -> DataFrame:
        """Return the valid rows for one bronze table, excluding those from rejected files."""
        valid_rows = parse_valid_rows(self._lines, table)
        return valid_rows.join(self._refused, "file_path", "left_anti").drop(
            "file_path"
        )

    def quarantine(self) -> DataFrame:
        """Return each bad line with its location, the reason and whether its file was rejected."""
        rejected_files = self._refused.withColumn("file_refused", lit(True))
        return self._rejects.join(rejected_files, "file_path", "left").fillna(
            False, "file_refused"
        )

    def report(self) -> DataFrame:
        """Return the number of data lines, bad lines and loaded rows for each file."""
        bad_lines = col("bad_lines")
        loaded_rows = when(bad_lines > self._max_errors, 0).otherwise(
            col("data_lines") - bad_lines
        )
        line_counts = count_lines_per_file(self._lines, self._rejects, self._tables)
        return line_counts.withColumn("loaded_rows", loaded_rows)

    def statuses(self) -> dict[str, str]:
        """Return the load status of each table.

        The status is "loaded" if any of its files is accepted, "refused" if all are rejected, and
        "missing" if it has no files.
        """
        min_bad_lines = dict(
            self.report().groupBy("target_table").min("bad_lines").collect()
        )
        status_by_table = {
            name: "refused" if count > self._max_errors else "loaded"
            for name, count in min_bad_lines.items()
        }
        return {table: status_by_table.get(table, "missing") for table in self._tables}

    def refused_count(self) -> int:
        """Return the number of rejected files."""
        return self._refused.count()


def load_bronze(
    warehouse: Warehouse,
    source: Source,
    tables: Sequence[str] = ALL_TABLES,
    max_errors: int = csv_lines.MAX_BAD_LINES,
    allow_empty: bool = False,
) -> DataFrame:
    """Overwrite bronze tables with a delivery, and return a per-file load report.

    A table without an accepted file is left unchanged. If no table has one, `NothingToLoad`
    is raised before anything is written. With `allow_empty`, such tables are truncated instead. Bad
    lines overwrite `ops.quarantine`, and files without a target table are ignored.
    """
    delivery = Delivery(
        _read_numbered_lines(warehouse.spark, source), tables, max_errors
    )
    if not allow_empty and not (tables := _get_accepted_tables(delivery.statuses())):
        raise NothingToLoad(
            f"no file can be loaded; {delivery.refused_count()} files were refused"
        )
    _store_delivery(warehouse, delivery, tables)
    return delivery.report()


def load_source_delivery(
    warehouse: Warehouse, folder: str, max_errors: int = csv_lines.MAX_BAD_LINES
) -> DataFrame:
    """Load the `SOURCE_FILES` in a folder, and return a per-table rather than per-file report.

    A table whose file is missing or rejected is left unchanged. The report has each table's status,
    its row counts before and after the load, and its current number of null values.
    """
    spark = warehouse.spark
    rows_before = count_rows(
        {table: warehouse.bronze(table).read() for table in ALL_TABLES}
    )
    delivery = Delivery(_read_numbered_lines(spark, folder), max_errors=max_errors)
    statuses = delivery.statuses()
    _store_delivery(warehouse, delivery, _get_accepted_tables(statuses))

    def build_report_row(table: str) -> tuple:
        df = warehouse.bronze(table).read()
        row_count, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        null_count = sum(row_count - count for count in non_null_counts)
        return (
            table,
            SOURCE_FILES[table],
            statuses[table],
            rows_before[table],
            row_count,
            null_count,
        )

    return create_literal_df(
        spark,
        run_in_parallel(spark, build_report_row, ALL_TABLES),
        _TABLE_REPORT_SCHEMA,
    )


def load_typed_extracts(warehouse: Warehouse, data_dir: str) -> None:
    """Overwrite the bronze tables with Parquet extracts, which need no parsing."""
    verify_extracts(warehouse.spark, data_dir)

    def load_table(table: str) -> None:
        warehouse.bronze(table).full_refresh(
            read_extract(warehouse.spark, data_dir, table)
        )
        log.info("loaded bronze %s", table)

    run_in_parallel(warehouse.spark, load_table, ALL_TABLES)


def store_quarantine(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Overwrite `ops.quarantine` with the delivery's bad lines, and return the stored rows."""
    return warehouse.store("ops", "quarantine", delivery.quarantine())


def _get_accepted_tables(statuses: Mapping[str, str]) -> list[str]:
    for table, status in statuses.items():
        if status != "loaded":
            log.warning("bronze %s keeps its rows, as its file is %s", table, status)
    return [table for table, status in statuses.items() if status == "loaded"]


def _store_delivery(
    warehouse: Warehouse, delivery: Delivery, tables: Sequence[str]
) -> None:
    def load_table(table: str) -> None:
        warehouse.bronze(table).full_refresh(delivery.accepted_rows(table))
        log.info("loaded bronze %s", table)

    write_tasks = [partial(load_table, table) for table in tables]
    run_in_parallel(
        warehouse.spark,
        call,
        [*write_tasks, partial(store_quarantine, warehouse, delivery)],
    )


def _read_numbered_lines(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, Mapping):
        return read_csv_paths(spark, source)
    return read_csv_folder(spark, str(source), SOURCE_FILES)
