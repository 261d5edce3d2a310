"""Tests that refreshing a warehouse and reading its star schema avoid redundant table scans."""

from datetime import date, datetime

from pyspark.sql.functions import upper

from smeltery.incremental.customers import upsert_customers
from smeltery.incremental.sales import replace_orders
from smeltery.loads.bronze import load_typed_extracts
from smeltery.loads.gold import publish_gold, read_published_star
from smeltery.loads.silver import load_silver, load_silver_table
from smeltery.operators.skew import find_hot_keys, find_hot_keys_of_each
from smeltery.plans.layers import Layers
from smeltery.schemas import CUSTOMER_FEED, CUSTOMERS, LOADED_AT, SALES, SALES_FEED
from smeltery.sources.extracts import EXTRACT_LOAD_TIME, FEED_LOAD_TIME, read_extract
from smeltery.storage.tables import StoredTable
from tests.support import assert_rows_equal, collected, extract, scanned_rows, settings

JANUARY = datetime(2026, 1, 5)
FEBRUARY = datetime(2026, 2, 5)


def line(order_number: str | None, product_key: str) -> tuple:
    return (order_number, product_key, *[1] * 7)


def test_full_load_is_not_rescanned_for_incremental_rows(spark, warehouse):
    unchanged_rows = [line(None, "old"), line("b", "old"), line("b", "old")] * 100
    resent_rows = [line("A", "new"), line("A", "new"), line(None, "new")]
    table = warehouse.bronze(SALES)
    table.full_refresh(extract(spark, SALES, [line("a ", "old"), *unchanged_rows]))
    table.deliver(extract(spark, SALES_FEED, [(*row, FEBRUARY) for row in resent_rows]))
    for sales_df in (table.read(), warehouse.scan_table("bronze", SALES)):
        assert_rows_equal(sales_df, [*unchanged_rows, *resent_rows])
        assert scanned_rows(sales_df) < 2.5 * len(unchanged_rows)
    table.compact()
    table.deliver(extract(spark, SALES_FEED, [(*line("a", "late"), JANUARY)]))
    for sales_df in (table.read(), warehouse.scan_table("bronze", SALES)):
        assert_rows_equal(sales_df, [*unchanged_rows, *resent_rows])


def test_publishing_and_reading_star_schema_each_count_sales_once(
    spark, warehouse, extracts
):
    layers = Layers.of_extracts(spark, extracts)
    feed_df = read_extract(spark, extracts, SALES_FEED)
    load_typed_extracts(warehouse, extracts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with collected(spark) as publish_queries:
            load_silver(warehouse, layers.as_of, report=False)
            publish_gold(warehouse)
        replace_orders(warehouse, feed_df)
        with collected(spark) as read_queries:
            read_published_star(warehouse)
    row_count = layers.bronze(SALES).count()
    for queries in (publish_queries, read_queries):
        assert sum(map(scanned_rows, queries)) < 1.5 * row_count
    assert scanned_rows(warehouse.scan_table("silver", SALES)) < 3 * row_count


def test_batched_hot_key_detection_matches_per_key_detection(
    spark, small_groups_are_hot
):
    skewed_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS a", "string(nullif(id % 2, 0)) AS b"
    )
    keys = ["a", upper("b")]
    with settings(spark, {"spark.smeltery.taskRows": "10"}):
        for df in (skewed_df, skewed_df.limit(0)):
            assert find_hot_keys_of_each(df, keys) == [
                find_hot_keys(df, [key]) for key in keys
            ]


def test_upsert_scans_silver_customers_once(spark, warehouse, monkeypatch):
    # The customer records are synthetic.
    def make_customer(customer_id: int | None, last_name: str | None) -> tuple:
        return (
            customer_id,
            None,
            None,
            last_name,
            None,
            None,
            last_name and date(2025, 1, 1),
        )

    existing_rows = [
        make_customer(1, "A"),
        make_customer(1, "A"),
        make_customer(2, None),
        make_customer(3, "C"),
        make_customer(4, "D"),
    ]
    incoming_rows = [
        make_customer(1, " A "),
        make_customer(2, None),
        make_customer(3, None),
        make_customer(5, None),
        make_customer(None, "X"),
    ]
    load_silver_table(
        warehouse,
        CUSTOMERS,
        extract(spark, CUSTOMERS, existing_rows),
        EXTRACT_LOAD_TIME,
    )
    scanned_by_table = {}
    original_refresh = StoredTable.full_refresh

    def record_scan_and_refresh(table: StoredTable, df) -> None:
        scanned_by_table[table.catalog_name] = scanned_rows(df)
        original_refresh(table, df)

    monkeypatch.setattr(StoredTable, "full_refresh", record_scan_and_refresh)
    feed_df = extract(
        spark, CUSTOMER_FEED, [(*row, JANUARY) for row in incoming_rows * 2]
    )
    merged_df = upsert_customers(warehouse, feed_df, FEED_LOAD_TIME)
    assert_rows_equal(
        merged_df.select("cst_id", "cst_lastname", LOADED_AT, "outcome"),
        [
            (1, "A", EXTRACT_LOAD_TIME, "unchanged"),
            (2, None, EXTRACT_LOAD_TIME, "unchanged"),
            (3, None, FEED_LOAD_TIME, "updated"),
            (4, "D", EXTRACT_LOAD_TIME, "unchanged"),
            (5, None, FEED_LOAD_TIME, "inserted"),
        ],
    )
    assert scanned_by_table[warehouse.catalog_name("silver", CUSTOMERS)] == 4 + 4
