"""Incremental loads of the order feed into the silver order lines."""

from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.plans.silver import silver_sales
from smeltery.schemas import SALES, TIMESTAMP
from smeltery.storage.warehouse import Warehouse


def append_sales(
    warehouse: Warehouse,
    feed: DataFrame,
    as_of: datetime | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Cleanse the feed's order lines, append them to silver and return the full table.

    Rows are not deduplicated, so a resent order counts twice. Pass a `batch_id` for each delivery
    to make the append idempotent.
    """
    table = warehouse.silver(SALES)
    table.append_rows(silver_sales(feed.drop("extracted_at"), as_of), batch_id)
    return table.read()


def replace_orders(
    warehouse: Warehouse, feed: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Replace each order's lines with those of its latest delivery and return the silver table.

    Each line includes `extracted_at`, which is null for lines from a full load. The cost depends
    only on the size of the feed, not on the size of the target tables.
    """
    silver = warehouse.silver(SALES).with_bookkeeping(extracted_at=TIMESTAMP)
    warehouse.bronze(SALES).deliver(feed)
    silver.deliver(silver_sales(feed, as_of))
    return silver.read()


def compact_orders(warehouse: Warehouse) -> None:
    """Compact the bronze and silver order lines, removing superseded rows to speed up reads."""
    warehouse.bronze(SALES).compact()
    warehouse.silver(SALES).compact()
