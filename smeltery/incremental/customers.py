"""Apply the customer feed: upserts, SCD Type 2 history and late-arriving customer placeholders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, struct, when

from smeltery.functions.logic import is_distinct_from
from smeltery.functions.numbers import total
from smeltery.functions.text import match_key
from smeltery.operators.cleansing import with_load_timestamp
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.operators.sequences import OffsetColumn, sequence_rows
from smeltery.operators.skew import find_hot_keys
from smeltery.operators.summaries import summarize
from smeltery.plans.silver import cleanse_customers, latest_customer_records
from smeltery.schemas import BIGINT, CUSTOMERS, DATE, TEXT, TIMESTAMP, schema_of
from smeltery.session import run_in_parallel
from smeltery.storage.scratch import materialize
from smeltery.storage.tables import StoredTable
from smeltery.storage.warehouse import Warehouse

# A change in any of these columns creates a new customer version.
TRACKED_COLUMNS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)

_PLACEHOLDER_SCHEMA = schema_of(
    customer_id=BIGINT,
    line_count=BIGINT,
    first_order_date=DATE,
    resolved_at=TIMESTAMP,
    customer_number=TEXT,
)


def upsert_customers(
    warehouse: Warehouse, feed: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Upsert each customer's latest feed record, unless a newer one has already been merged.

    Returns the silver table with an `outcome` column: inserted, updated or unchanged. Unchanged
    rows keep their load timestamp.
    """
    bronze = warehouse.bronze(CUSTOMERS).with_bookkeeping(extracted_at=TIMESTAMP)
    silver = warehouse.silver(CUSTOMERS)
    bronze_df = bronze.read()
    silver_df = silver.read()
    # Deduplicate against previously merged bronze records, because tie-breaking uses raw values.
    candidates_df = feed.unionByName(bronze_df.where(col("extracted_at").isNotNull()))
    latest_df = materialize(latest_customer_records(candidates_df), "customer-records")
    merged_bronze_df = bronze_df.join(latest_df, "cst_id", "left_anti").unionByName(
        latest_df
    )

    # Both sides have one row per id, so a single join both detects and applies the changes.
    cleansed_df = with_load_timestamp(cleanse_customers(latest_df), as_of).alias("new")
    old_id = col("old.cst_id")
    new_id = col("new.cst_id")
    joined_df = silver_df.alias("old").join(cleansed_df, old_id == new_id, "full")
    compare_cols = [*TRACKED_COLUMNS, "cst_id", "cst_create_date"]
    old, new = (
        struct(*(f"{side}.{name}" for name in compare_cols)) for side in ("old", "new")
    )
    is_changed = new_id.isNotNull() & is_distinct_from(new, old)
    merged_silver_df = joined_df.select(
        *(
            when(is_changed, col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
            for name in silver_df.columns
        )
    )

    writes = [(bronze, merged_bronze_df), (silver, merged_silver_df)]
    run_in_parallel(
        warehouse.spark, lambda pair: StoredTable.full_refresh(*pair), writes
    )
    outcome = when(old_id.isNull(), "inserted").otherwise("updated")
    changes_df = joined_df.where(is_changed).select(new_id, outcome.alias("outcome"))
    return (
        silver.read().join(changes_df, "cst_id", "left").fillna("unchanged", "outcome")
    )


def customer_history(customers_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 history for silver customers, with version numbers and validity intervals.

    The silver record is the initial version and has a null (unbounded) `valid_from`. Records that
    differ only in case or trailing spaces do not create a new version.
    """
    deduped_df = dedupe_by_key(feed, ["cst_id", "extracted_at"], ["cst_create_date"])
    states_df = customers_df.unionByName(
        cleanse_customers(deduped_df), allowMissingColumns=True
    ).select(
        "cst_id",
        *TRACKED_COLUMNS,
        col("extracted_at").alias("valid_from"),
        array(*map(match_key, TRACKED_COLUMNS)).alias("state"),
    )
    window_kwargs = {
        "keys": ["cst_id"],
        "order_by": ["valid_from"],
        "hot_keys": find_hot_keys(feed.dropna(subset="cst_id"), ["cst_id"]),
    }
    lagged_df = sequence_rows(
        states_df, neighbours={"before": OffsetColumn("state", -1)}, **window_kwargs
    )
    versions_df = sequence_rows(
        lagged_df.where(is_distinct_from("state", "before")).drop("state", "before"),
        neighbours={"valid_to": OffsetColumn("valid_from", 1)},
        position="version_no",
        **window_kwargs,
    )
    return versions_df.select(
        "cst_id",
        col("version_no").cast("int"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
    )


def store_customer_history(
    warehouse: Warehouse, customers_df: DataFrame, feed: DataFrame
) -> DataFrame:
    """Rebuild `silver.customer_history` from a full extract and all subsequent feeds."""
    return warehouse.store(
        "silver", "customer_history", customer_history(customers_df, feed)
    )


def store_placeholders(
    warehouse: Warehouse, sales_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Store an unresolved placeholder for each customer in silver sales with no customer record."""
    # Union and aggregate instead of joining, so no task has to hold all known customers.
    order_lines_df = sales_df.select(
        col("sls_cust_id").alias("customer_id"), "sls_order_dt"
    )
    known_ids_df = customers_df.select(
        col("cst_id").alias("customer_id"), lit(True).alias("known")
    )
    combined_df = order_lines_df.unionByName(known_ids_df, allowMissingColumns=True)
    measures = {
        "line_count": (total, lit(1)),
        "first_order_date": (F.min, "sls_order_dt"),
        "known": (F.max, "known"),
    }
    summary_df = summarize(
        combined_df.where(col("customer_id").isNotNull()), "customer_id", measures
    )
    unresolved_cols = {
        "resolved_at": lit(None).cast(TIMESTAMP),
        "customer_number": lit(None).cast(TEXT),
    }
    table = _placeholder_table(warehouse)
    table.full_refresh(
        summary_df.where(isnull("known")).drop("known").withColumns(unresolved_cols)
    )
    return table.read()


def resolve_placeholders(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Resolve placeholders from each customer's earliest feed record and return the full table."""
    table = _placeholder_table(warehouse)
    placeholders_df = table.read()
    resolution_cols = ["customer_id", "resolved_at", "customer_number"]
    records_df = feed.select("cst_id", "extracted_at", "cst_key").toDF(*resolution_cols)
    # Include existing resolutions so the result does not depend on the order feeds are applied in.
    candidates_df = records_df.unionByName(
        placeholders_df.select(*resolution_cols).dropna(subset="resolved_at")
    )
    earliest_df = dedupe_by_key(
        candidates_df, ["customer_id"], ["resolved_at", isnull("customer_number")]
    )
    table.full_refresh(
        placeholders_df.drop(*resolution_cols[1:]).join(
            earliest_df, "customer_id", "left"
        )
    )
    return table.read()


def _placeholder_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("silver", "placeholder_customers", _PLACEHOLDER_SCHEMA)
