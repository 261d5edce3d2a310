"""Streaming results must match batch results regardless of input order, batching or restarts."""

from pathlib import Path
from random import Random

import pytest

from smeltery import plain_sql
from smeltery.operators.dedupe import get_latest_rows
from smeltery.plans.layers import Layers
from smeltery.schemas import CSV_LINES, CUSTOMER_FEED, INT, SALES_FEED, schema_of
from smeltery.storage.tables import StoredTable
from smeltery.streaming import bronze, customers, monitor, sales
from smeltery.streaming.feeds import start_feed_stream
from smeltery.streaming.upserts import UpsertTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    create_df,
    run_sql,
    scanned_rows,
)

# Maps each stream to its output reader and the name of the equivalent batch SQL statement.
STREAMING_OUTPUTS = {
    "bronze_lines": (bronze.streamed_files, "stream_bronze_files"),
    "fact_sales": (lambda wh: sales.fact_table(wh).read(), "stream_fact_sales"),
    "distinct_lines": (
        lambda wh: sales.distinct_lines_table(wh).read(),
        "stream_dedupe_sales",
    ),
    "daily_sales": (
        lambda wh: sales.daily_sales_table(wh).read(),
        "stream_daily_sales",
    ),
    "fault_windows": (
        lambda wh: monitor.fault_windows_table(wh).read(),
        "stream_quality_monitor",
    ),
    "customer_records": (customers.latest_customers, "stream_latest_customers"),
    "waiting_lines": (customers.line_statuses, "stream_sales_awaiting_customers"),
}


@pytest.fixture(scope="module")
def shuffled_feeds(extracts) -> dict[str, list[tuple]]:
    feeds = {}
    for feed in (CSV_LINES, CUSTOMER_FEED, SALES_FEED):
        feeds[feed] = list(to_multiset(run_sql(f"FROM {feed}", extracts)).elements())
        Random(3).shuffle(feeds[feed])
    return feeds


def fail_after_next_write(monkeypatch: pytest.MonkeyPatch) -> None:
    """Inject a failure after the data is written but before Spark commits the micro-batch."""

    def raise_connection_error(*_) -> None:
        raise ConnectionError("cluster lost")

    monkeypatch.setattr(StoredTable, "_register", raise_connection_error)


def test_bronze_stream_writes_to_catalog_tables_and_quarantine(
    spark, warehouse, extracts
):
    layers = Layers.of_extracts(spark, extracts)
    warehouse.bronze("erp_loc_a101").attach()
    assert warehouse.scan_table("bronze", "erp_loc_a101").count() == 0
    query = start_feed_stream(
        "bronze_lines", warehouse, layers, extracts, interval="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    files_df = bronze.streamed_files(warehouse)
    for table, loaded_count in (
        files_df.groupBy("target_table").sum("loaded_rows").collect()
    ):
        assert warehouse.scan_table("bronze", table).count() == loaded_count
    rejects_sql = f"SELECT * EXCLUDE (file_refused) FROM ({plain_sql.statement('bronze_rejects')})"
    assert_matches_sql(bronze.quarantine(warehouse).read(), rejects_sql, extracts)


def test_compaction_preserves_rows_and_replay_idempotency(spark, warehouse):
    table = warehouse.table("ops", "versions", schema_of(key=INT, version=INT))
    upsert_table = UpsertTable(
        table, "key", lambda df: get_latest_rows(df, ["key"], "version"), max_parts=2
    )
    for version in range(5):
        for _ in range(2):
            upsert_table.upsert(
                create_df(spark, table.schema, [(version % 3, version)]),
                f"batch-{version}",
            )
    assert_rows_equal(upsert_table.read(), [(0, 3), (1, 4), (2, 2)])
    assert len(table.parts()) == 2


def test_small_batches_do_not_rescan_or_rewrite_history(spark, warehouse):
    table = warehouse.table("ops", "versions", schema_of(key=INT, version=INT))
    upsert_table = UpsertTable(
        table, "key", lambda df: get_latest_rows(df, ["key"], "version"), max_parts=3
    )
    boundary_keys = [(0,), (599_999,)]
    upsert_table.upsert(
        spark.range(600_000).selectExpr("int(id) AS key", "0 AS version"), "batch-0"
    )
    for version in range(1, 8):
        upsert_table.upsert(
            create_df(
                spark, table.schema, [(key, version) for (key,) in boundary_keys]
            ),
            f"batch-{version}",
        )
        if version == 3:
            history_files = set(table.read(table.parts()[:1]).inputFiles())
    assert history_files < set(upsert_table.read().inputFiles())
    assert upsert_table.read().count() == 600_000

    previous_df = upsert_table.rows_before(
        "batch-7", create_df(spark, "key int", boundary_keys)
    )
    assert_rows_equal(
        previous_df,
        [(key, version) for (key,) in boundary_keys for version in (2, 5, 6)],
    )
    assert scanned_rows(previous_df) < 100_000
