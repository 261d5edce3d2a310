"""Streaming queries over the order feed: the sales fact, deduplicated lines and daily sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.numbers import total
from smeltery.functions.text import match_key
from smeltery.operators.dedupe import get_latest_rows
from smeltery.operators.joins import Lookup, left_enrich
from smeltery.operators.relational import project_rename, union_all
from smeltery.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from smeltery.plans.silver import cleanse_sales
from smeltery.schemas import (
    BIGINT,
    BRONZE,
    DATE,
    FACT,
    SALES,
    TEXT,
    TIMESTAMP,
    extend_schema,
    schema_of,
)
from smeltery.session import run_in_parallel
from smeltery.storage.scratch import materialize
from smeltery.storage.tables import StoredTable
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.sinks import start_stream, state_on_disk
from smeltery.streaming.upserts import UpsertTable

_MEASURES = ("line_count", "total_quantity", "total_amount")
_DAILY_SALES_SCHEMA = schema_of(order_date=DATE, **dict.fromkeys(_MEASURES, BIGINT))


def fact_table(warehouse: Warehouse) -> StoredTable:
    """Return the feed's fact table, which includes each order line's extracted_at."""
    return warehouse.table(
        "gold", "fact_sales_feed", extend_schema(FACT, extracted_at=TIMESTAMP)
    )


def stream_fact(
    warehouse: Warehouse,
    feed_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Cleanse incoming order lines, look up their surrogate keys and append them to the fact table.

    Each dimension is projected to its natural and surrogate keys and its size is measured once.
    Each micro-batch joins only the dimension rows that its order lines reference.
    """
    table = fact_table(warehouse)

    def build_key_lookup(dimension: tuple[Lookup, str]) -> Lookup:
        lookup, surrogate_key = dimension
        keys_df = materialize(lookup.rows.select(lookup.key, surrogate_key), "key-map")
        return lookup._replace(rows=keys_df).measured()

    dimensions = zip(
        FACT_SALES.lookups(products_df, customers_df),
        (DIM_PRODUCTS.key, DIM_CUSTOMERS.key),
    )
    key_lookups = run_in_parallel(warehouse.spark, build_key_lookup, dimensions)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df = left_enrich(
            batch_df, [lookup.narrowed(batch_df) for lookup in key_lookups]
        )
        table.append_rows(
            project_rename(enriched_df, FACT_SALES.columns, keep=["extracted_at"]),
            label,
        )

    return start_stream(
        warehouse, "fact_sales", cleanse_sales(feed_df), write_batch, interval
    )


def distinct_lines_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of all distinct raw order lines received from the feed."""
    return warehouse.table("bronze", "distinct_sales_feed", BRONZE[SALES])


def stream_distinct_lines(
    warehouse: Warehouse, feed_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate order lines with no time limit, appending only the first occurrence of each.

    The state stores the first and last batch timestamp of each line, which are equal only in the
    batch where it first appears. Unlike dropDuplicates, an aggregation combines duplicates before
    the shuffle, so a heavily duplicated line does not overload a single task.
    """
    flagged_df = (
        feed_df.withColumn("batch_time", current_timestamp())
        .groupBy(*BRONZE[SALES].names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table = distinct_lines_table(warehouse)
        if table.holds(label):
            # A replayed batch adds no rows, but Spark only commits state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append_rows(batch_df.where("is_new").drop("is_new"), label)

    with state_on_disk(warehouse.spark):
        return start_stream(
            warehouse, "distinct_lines", flagged_df, write_batch, interval, "update"
        )


def daily_sales_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of totals per order date, counting only each order's latest delivery."""
    return warehouse.table("gold", "daily_sales", _DAILY_SALES_SCHEMA)


def stream_daily_sales(
    warehouse: Warehouse, feed_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily sales summary, handling late and corrected orders.

    A ledger table tracks each order's contribution to each date. For every order in a batch, the
    previous contribution is subtracted from the summary and the new one is added.
    """
    summary_table = daily_sales_table(warehouse)
    ledger_schema = extend_schema(
        _DAILY_SALES_SCHEMA, order_number=TEXT, extracted_at=TIMESTAMP
    )
    ledger_table = warehouse.table("ops", "daily_sales_ledger", ledger_schema)
    ledger = UpsertTable(ledger_table, "order_number", _get_latest_deliveries)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        ledger.upsert(_aggregate_deliveries(batch_df), label)
        if not summary_table.holds(label):
            incoming_df = ledger.table.read([label])
            existing_df = ledger.rows_before(label, incoming_df)
            summary_table.full_refresh(
                _update_daily_totals(summary_table.read(), existing_df, incoming_df),
                label,
            )

    return start_stream(
        warehouse, "daily_sales", cleanse_sales(feed_df), write_batch, interval
    )


def _aggregate_deliveries(lines_df: DataFrame) -> DataFrame:
    grouped = lines_df.groupBy(
        match_key("sls_ord_num").alias("order_number"),
        "extracted_at",
        col("sls_order_dt").alias("order_date"),
    )
    return grouped.agg(
        count("*").alias("line_count"),
        total("sls_quantity").alias("total_quantity"),
        total("sls_sales").alias("total_amount"),
    )


def _get_latest_deliveries(contributions: DataFrame) -> DataFrame:
    return get_latest_rows(contributions, ["order_number"], "extracted_at")


def _update_daily_totals(
    summary_df: DataFrame, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    keyed_df = incoming_df.where(col("order_number").isNotNull())
    dfs = [
        summary_df,
        incoming_df.where(col("order_number").isNull()),
        _get_latest_deliveries(existing_df.unionByName(keyed_df)),
        _get_latest_deliveries(existing_df).withColumns(
            {measure: -col(measure) for measure in _MEASURES}
        ),
    ]
    return (
        union_all(df.select(*_DAILY_SALES_SCHEMA.names) for df in dfs)
        .groupBy("order_date")
        .agg(*(total(measure).alias(measure) for measure in _MEASURES))
        .where(col("line_count") > 0)
    )
