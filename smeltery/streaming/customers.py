"""Customer feed streams: upsert latest records and track orders of late-arriving customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.logic import case_when, is_distinct_from
from smeltery.operators.dedupe import get_latest_rows
from smeltery.operators.joins import Lookup
from smeltery.operators.skew import join_summary
from smeltery.plans.silver import cleanse_customers, latest_customer_records
from smeltery.schemas import (
    BIGINT,
    CUSTOMER_FEED,
    EXTRACTS,
    TEXT,
    TIMESTAMP,
    extend_schema,
    schema_of,
)
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.sinks import reused, start_stream
from smeltery.streaming.upserts import UpsertTable

MAX_WAIT_HOURS = 168

_LINE_SCHEMA = schema_of(
    sls_ord_num=TEXT, sls_prd_key=TEXT, sls_cust_id=BIGINT, extracted_at=TIMESTAMP
)
_STATUS_SCHEMA = extend_schema(
    _LINE_SCHEMA,
    customer_seen_at=TIMESTAMP,
    status=TEXT,
    arrived_in=TEXT,
    rated_in=TEXT,
)
_FIRST_SEEN_SCHEMA = schema_of(sls_cust_id=BIGINT, first_seen_at=TIMESTAMP)


def stream_customer_records(
    warehouse: Warehouse, feed_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest record. A late, older record never overwrites a newer one."""
    records_table = _customer_records_table(warehouse)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        records_table.upsert(latest_customer_records(batch_df), label)

    return start_stream(warehouse, "customer_records", feed_df, write_batch, interval)


def latest_customers(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each streamed customer, cleansed on read.

    Records are stored raw because the raw values are used as tiebreakers.
    """
    return cleanse_customers(_customer_records_table(warehouse).read())


def stream_waiting_lines(
    warehouse: Warehouse,
    sales_feed_df: DataFrame,
    customer_feed_df: DataFrame,
    known_customers_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Track order lines of unknown customers until their record arrives in the customer feed.

    Each line is written immediately with a provisional status, which is recomputed when a record
    for its customer arrives. A watermarked stream-stream join could not retract emitted results.
    """
    first_seen_table = _first_seen_table(warehouse)
    status_table = _line_statuses_table(warehouse)
    known_ids_df = known_customers_df.select(
        col("cst_id").alias("sls_cust_id")
    ).distinct()
    known_ids_df = materialize(known_ids_df, "known-customers")
    lines_df = sales_feed_df.select(*_LINE_SCHEMA.names, lit(True).alias("is_line"))
    customers_df = customer_feed_df.select(
        col("cst_id").alias("sls_cust_id"), "extracted_at", lit(False).alias("is_line")
    )
    events_df = lines_df.unionByName(customers_df, allowMissingColumns=True).dropna(
        subset="sls_cust_id"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        known_df = (
            Lookup(known_ids_df, "sls_cust_id", "sls_cust_id").narrowed(batch_df).rows
        )
        with reused(
            join_summary(batch_df, known_df, ["sls_cust_id"], "left_anti")
        ) as unmatched_df:
            batch_seen_df = unmatched_df.where("NOT is_line").withColumnRenamed(
                "extracted_at", "first_seen_at"
            )
            batch_seen_df = _get_first_seen(batch_seen_df)
            first_seen_table.upsert(batch_seen_df, label)
            new_lines_df = unmatched_df.where("is_line").select(
                *_LINE_SCHEMA.names, lit(label).alias("arrived_in")
            )
            pending_lines_df = _get_latest_statuses(
                status_table.rows_before(label, batch_seen_df)
            )
            first_seen_df = _get_first_seen(
                batch_seen_df.unionByName(
                    first_seen_table.rows_before(label, unmatched_df)
                )
            )
            status_table.upsert(
                _compute_line_statuses(
                    new_lines_df, pending_lines_df, first_seen_df, label
                ),
                label,
            )

    return start_stream(warehouse, "waiting_lines", events_df, write_batch, interval)


def line_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each order line of an unknown customer with its status.

    The status is `ready` if the customer record arrived no later than the line, `waited` if it
    followed within MAX_WAIT_HOURS, and `orphan` if it arrived later or is still missing.
    """
    return _line_statuses_table(warehouse).read().drop("arrived_in", "rated_in")


def _compute_line_statuses(
    new_lines_df: DataFrame,
    pending_lines_df: DataFrame,
    sightings: DataFrame,
    label: str,
) -> DataFrame:
    """Return statuses for new lines and for pending lines whose customer_seen_at has changed."""
    extracted_at = col("extracted_at")
    first_seen_at = col("first_seen_at")
    deadline = extracted_at + make_dt_interval(hours=lit(MAX_WAIT_HOURS))
    seen_at = when(first_seen_at <= deadline, first_seen_at)
    status = case_when(
        [(seen_at <= extracted_at, "ready"), (seen_at > extracted_at, "waited")],
        default="orphan",
    )
    lines_df = new_lines_df.unionByName(pending_lines_df, allowMissingColumns=True)
    return (
        join_summary(lines_df, sightings, ["sls_cust_id"], "left")
        .where(col("status").isNull() | is_distinct_from(seen_at, "customer_seen_at"))
        .withColumns(
            {"customer_seen_at": seen_at, "status": status, "rated_in": lit(label)}
        )
        .drop("first_seen_at")
    )


def _get_first_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("sls_cust_id").agg(
        F.min("first_seen_at").alias("first_seen_at")
    )


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    """Return the latest status for each line.

    Lines have no unique ID, but lines that share the three key columns are always updated together.
    """
    return get_latest_rows(
        statuses, ["sls_cust_id", "extracted_at", "arrived_in"], "rated_in"
    )


def _customer_records_table(warehouse: Warehouse) -> UpsertTable:
    table = warehouse.table("ops", "customer_records", EXTRACTS[CUSTOMER_FEED])
    return UpsertTable(table, "cst_id", latest_customer_records)


def _first_seen_table(warehouse: Warehouse) -> UpsertTable:
    table = warehouse.table("ops", "customer_sightings", _FIRST_SEEN_SCHEMA)
    return UpsertTable(table, "sls_cust_id", _get_first_seen)


def _line_statuses_table(warehouse: Warehouse) -> UpsertTable:
    table = warehouse.table("ops", "line_statuses", _STATUS_SCHEMA)
    return UpsertTable(table, "sls_cust_id", _get_latest_statuses)
