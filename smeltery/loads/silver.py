"""Full refresh of the silver tables."""

import logging
from collections import ChainMap
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.operators.relational import count_rows
from smeltery.plans.silver import TRANSFORMS
from smeltery.schemas import BIGINT, SALES, TEXT, TIMESTAMP, schema_of
from smeltery.session import run_in_parallel, create_literal_df
from smeltery.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = schema_of(
    table_name=TEXT, bronze_rows=BIGINT, silver_rows=BIGINT, load_time=TIMESTAMP
)
_EXTRACTED_AT_FIELD = {"extracted_at": TIMESTAMP}


def load_silver_table(
    warehouse: Warehouse,
    table: str,
    bronze_df: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite one silver table with the cleansed `bronze_df` and return the stored rows."""
    silver_table = warehouse.silver(table)
    target = (
        silver_table.with_bookkeeping(**_EXTRACTED_AT_FIELD)
        if "extracted_at" in bronze_df.columns
        else silver_table
    )
    target.full_refresh(TRANSFORMS[table](bronze_df, as_of))
    return silver_table.read()


def load_silver(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    read_bronze: Callable[[str], DataFrame] | None = None,
    report: bool = True,
) -> DataFrame | None:
    """Overwrite all six silver tables using one load timestamp. Return row counts if `report` is set.

    `read_bronze` returns the raw rows for a table name and defaults to the warehouse's bronze layer.
    Each table is swapped in only once it is fully written, so a failed load is safe to rerun.
    """
    as_of = as_of or datetime.now()

    def load_table(table: str) -> dict[tuple[str, str], DataFrame]:
        log.info("loading silver %s", table)
        bronze_df = (
            read_bronze(table) if read_bronze else _read_bronze_table(warehouse, table)
        )
        silver_df = load_silver_table(warehouse, table, bronze_df, as_of)
        log.info("loaded silver %s", table)
        return {("bronze", table): bronze_df, ("silver", table): silver_df}

    tables = ChainMap(*run_in_parallel(warehouse.spark, load_table, TRANSFORMS))
    if not report:
        return None
    row_counts = count_rows(tables)
    report_rows = [
        (name, row_counts["bronze", name], row_counts["silver", name], as_of)
        for name in TRANSFORMS
    ]
    return create_literal_df(warehouse.spark, report_rows, _REPORT_SCHEMA)


def _read_bronze_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a bronze table, including `extracted_at` for merged order lines.

    Preserving the timestamp prevents an older delivery from overwriting those lines later.
    """
    bronze_table = warehouse.bronze(table)
    has_extracted_at = table == SALES and not bronze_table.is_undated()
    return (
        bronze_table.with_bookkeeping(**_EXTRACTED_AT_FIELD)
        if has_extracted_at
        else bronze_table
    ).read()
