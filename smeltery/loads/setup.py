"""Create, register and describe the warehouse tables."""

from pyspark.sql import DataFrame

from smeltery import schemas
from smeltery.operators.relational import count_rows
from smeltery.schemas import BIGINT, INT, TEXT, schema_of
from smeltery.session import run_in_parallel, create_literal_df
from smeltery.storage import catalog
from smeltery.storage.tables import StoredTable
from smeltery.storage.warehouse import Warehouse

_COLUMN_REPORT_SCHEMA = schema_of(
    layer=TEXT,
    table_name=TEXT,
    column_no=INT,
    column_name=TEXT,
    data_type=TEXT,
    row_count=BIGINT,
)


def init_warehouse(warehouse: Warehouse, reset: bool = False) -> None:
    """Ensure that the layers and their twelve tables exist.

    If `reset` is set, all warehouse contents are dropped first. Otherwise, existing tables keep
    their rows and are registered in this session's catalog.
    """
    if reset:
        warehouse.reset()
    tables = [
        *map(warehouse.bronze, schemas.BRONZE),
        *map(warehouse.silver, schemas.SILVER),
    ]
    run_in_parallel(warehouse.spark, StoredTable.attach, tables)


def create_bronze_tables(warehouse: Warehouse) -> None:
    """Recreate the six bronze tables as empty tables, leaving the other layers unchanged."""
    for table in schemas.BRONZE:
        warehouse.bronze(table).truncate()


def create_silver_tables(warehouse: Warehouse) -> None:
    """Recreate the six silver tables as empty tables, leaving the other layers unchanged."""
    for table in schemas.SILVER:
        warehouse.silver(table).truncate()


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """List each column of the catalog's bronze and silver tables, with its table's row count."""
    spark = warehouse.spark
    tables = {
        (layer, name): warehouse.scan_table(layer, name)
        for layer in ("bronze", "silver")
        for name in catalog.list_tables(spark, warehouse.namespace(layer))
    }
    row_counts = count_rows(tables)
    report_rows = [
        (*table_id, position, column, data_type, row_counts[table_id])
        for table_id, df in tables.items()
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return create_literal_df(spark, report_rows, _COLUMN_REPORT_SCHEMA)
