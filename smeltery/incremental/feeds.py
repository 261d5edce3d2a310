"""Apply the customer, product and order feeds in a single job."""

import logging
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import add_months, col, lit

from smeltery.functions.dates import month_start
from smeltery.incremental.customers import upsert_customers
from smeltery.incremental.products import merge_product_versions
from smeltery.incremental.sales import replace_orders
from smeltery.operators.relational import union_all
from smeltery.schemas import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED, TIMESTAMP
from smeltery.sources.extracts import read_extract
from smeltery.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Merge orders last so the gold views never expose an order line before its customer or product.
_MERGE_FUNCTIONS = {
    CUSTOMER_FEED: upsert_customers,
    PRODUCT_FEED: merge_product_versions,
    SALES_FEED: replace_orders,
}


def apply_feeds(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime | None = None,
    month: date | None = None,
) -> None:
    """Merge the customer, product and order feeds in `data_dir` with a single load timestamp.

    If `month` (the first day of a month) is given, only rows extracted in that month are merged.
    """
    as_of = as_of or datetime.now()
    for feed_name, merge_fn in _MERGE_FUNCTIONS.items():
        feed_df = read_extract(warehouse.spark, data_dir, feed_name)
        if month:
            start, end = (
                add_months(lit(month), offset).cast(TIMESTAMP) for offset in (0, 1)
            )
            feed_df = feed_df.where(
                (col("extracted_at") >= start) & (col("extracted_at") < end)
            )
        merge_fn(warehouse, feed_df, as_of)
        log.info("merged %s", feed_name)


def list_feed_months(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the first day of each month that has rows in any feed, in ascending order."""
    timestamps_df = union_all(
        read_extract(spark, data_dir, feed_name).select("extracted_at")
        for feed_name in _MERGE_FUNCTIONS
    )
    months_df = (
        timestamps_df.select(month_start(col("extracted_at").cast("date")))
        .dropna()
        .distinct()
    )
    return sorted(month for (month,) in months_df.collect())


def refresh_warehouse(
    warehouse: Warehouse, data_dir: str, as_of: datetime | None = None
) -> None:
    """Merge the feeds in monthly batches. Each month is visible in the gold views once merged."""
    for month in list_feed_months(warehouse.spark, data_dir):
        apply_feeds(warehouse, data_dir, as_of, month)
