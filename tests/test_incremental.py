"""Tests for incremental loads with replayed, split, out-of-order and retried feeds."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from smeltery import plain_sql
from smeltery.incremental import customers, feeds, keys, products, sales
from smeltery.loads.bronze import load_typed_extracts
from smeltery.loads.gold import publish_gold
from smeltery.loads.silver import load_silver, load_silver_table
from smeltery.plans.layers import Layers
from smeltery.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LOADED_AT,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from smeltery.sources.extracts import EXTRACT_LOAD_TIME, FEED_LOAD_TIME, read_extract
from smeltery.storage.tables import StoredTable
from tests.support import (
    assert_matches_named_sql,
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    get_final_plan,
)


def load(warehouse, extracts: str, table: str) -> None:
    raw_df = read_extract(warehouse.spark, extracts, table)
    warehouse.bronze(table).full_refresh(raw_df)
    load_silver_table(warehouse, table, raw_df, EXTRACT_LOAD_TIME)


def split_feed(spark, extracts: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split a feed into early and late batches by extraction time."""
    df = read_extract(spark, extracts, feed)
    is_early = expr("extracted_at < '2026-02-05'")
    return df.where(is_early), df.where(~is_early)


def test_labelled_append_is_idempotent_and_keeps_existing_files(
    spark, warehouse, extracts
):
    load(warehouse, extracts, SALES)
    initial_files = set(warehouse.silver(SALES).read().inputFiles())
    for _ in range(2):
        feed_df = read_extract(spark, extracts, SALES_FEED)
        sales_df = sales.append_sales(
            warehouse, feed_df, FEED_LOAD_TIME, "first-quarter"
        )
    assert initial_files < set(sales_df.inputFiles())
    assert_matches_named_sql(sales_df, "append_silver_sales", extracts)


def test_replace_orders_handles_out_of_order_and_replayed_feeds(
    spark, warehouse, extracts
):
    load(warehouse, extracts, SALES)
    early_df, late_df = split_feed(spark, extracts, SALES_FEED)
    for feed_df in (late_df, early_df, early_df.union(late_df)):
        sales_df = sales.replace_orders(warehouse, feed_df)
    assert_matches_named_sql(
        sales_df.drop(LOADED_AT), "replace_resent_orders", extracts
    )
    assert_rows_equal(
        warehouse.scan_table("silver", SALES),
        to_multiset(sales_df.drop("extracted_at")),
    )


def test_replace_orders_rewrites_no_files_until_compaction(spark, warehouse, extracts):
    load(warehouse, extracts, SALES)
    initial_files = set(warehouse.silver(SALES).read().inputFiles())
    early_df, late_df = split_feed(spark, extracts, SALES_FEED)
    assert initial_files < set(sales.replace_orders(warehouse, late_df).inputFiles())
    rows_before_compaction = to_multiset(warehouse.scan_table("silver", SALES))
    sales.compact_orders(warehouse)
    assert "Join" not in get_final_plan(warehouse.scan_table("silver", SALES))
    assert_rows_equal(warehouse.scan_table("silver", SALES), rows_before_compaction)
    sales_df = sales.replace_orders(
        warehouse, early_df.union(late_df.where("sls_ord_num IS NULL"))
    )
    assert_matches_named_sql(
        sales_df.drop(LOADED_AT), "replace_resent_orders", extracts
    )


def test_applied_feeds_persist_after_reload_and_older_deliveries(
    spark, warehouse, extracts
):
    load_typed_extracts(warehouse, extracts)
    load_silver(warehouse, EXTRACT_LOAD_TIME)
    publish_gold(warehouse)
    latest_month, *earlier_months = reversed(feeds.list_feed_months(spark, extracts))
    feeds.apply_feeds(warehouse, extracts, FEED_LOAD_TIME, latest_month)
    load_silver(warehouse, EXTRACT_LOAD_TIME)
    for month in earlier_months:
        feeds.apply_feeds(warehouse, extracts, FEED_LOAD_TIME, month)

    def assert_table_matches(layer: str, table: str, statement_name: str) -> None:
        actual_df = warehouse.scan_table(layer, table).drop(LOADED_AT)
        expected_sql = f"SELECT {', '.join(actual_df.columns)} FROM ({plain_sql.statement(statement_name)})"
        assert_matches_sql(actual_df, expected_sql, extracts)

    assert_table_matches("silver", CUSTOMERS, "upsert_customers")
    assert_table_matches("silver", PRODUCTS, "merge_product_versions")
    assert_table_matches("gold", "fact_sales", "refresh_warehouse")


def test_customer_upsert_is_idempotent(spark, warehouse, extracts):
    load(warehouse, extracts, CUSTOMERS)
    feed_df = read_extract(spark, extracts, CUSTOMER_FEED)
    first_df = customers.upsert_customers(warehouse, feed_df, FEED_LOAD_TIME)
    load_times_df = first_df.select(col("outcome") == "unchanged", LOADED_AT).distinct()
    assert_rows_equal(
        load_times_df, [(True, EXTRACT_LOAD_TIME), (False, FEED_LOAD_TIME)]
    )
    second_df = customers.upsert_customers(warehouse, feed_df, datetime(2026, 5, 1))
    assert_rows_equal(
        second_df, to_multiset(first_df.withColumn("outcome", lit("unchanged")))
    )


def test_product_merge_recovers_from_failure_between_writes(
    spark, warehouse, extracts, monkeypatch
):
    load(warehouse, extracts, PRODUCTS)
    early_df, late_df = split_feed(spark, extracts, PRODUCT_FEED)
    products.merge_product_versions(warehouse, early_df, FEED_LOAD_TIME)
    original_refresh = StoredTable.full_refresh

    def fail_on_bronze_refresh(table: StoredTable, df: DataFrame) -> None:
        if "_bronze." in table.catalog_name:
            raise ConnectionError("cluster lost")
        original_refresh(table, df)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(StoredTable, "full_refresh", fail_on_bronze_refresh)
        products.merge_product_versions(warehouse, late_df, FEED_LOAD_TIME)
    for _ in range(2):
        history_df = products.merge_product_versions(warehouse, late_df, FEED_LOAD_TIME)
        assert_matches_named_sql(
            history_df.drop(LOADED_AT), "merge_product_versions", extracts
        )
    assert_rows_equal(
        history_df.select(LOADED_AT).distinct(),
        [(EXTRACT_LOAD_TIME,), (FEED_LOAD_TIME,)],
    )


def test_surrogate_keys_are_stable_and_unique(spark, warehouse, extracts):
    early_df, late_df = split_feed(spark, extracts, CUSTOMER_FEED)
    initial_keys = to_multiset(
        keys.assign_customer_keys(warehouse, read_extract(spark, extracts, CUSTOMERS))
    )
    for feed_df in (early_df, late_df, late_df):
        key_map_df = keys.assign_customer_keys(warehouse, feed_df)
    assert initial_keys < to_multiset(key_map_df)
    assert_matches_named_sql(
        keys.compute_key_drift(key_map_df), "stable_customer_keys", extracts
    )


def test_placeholders_resolve_to_earliest_record_across_feeds(
    spark, warehouse, extracts
):
    layers = Layers.of_extracts(spark, extracts)
    unresolved_df = customers.store_placeholders(
        warehouse, *map(layers.silver, (SALES, CUSTOMERS))
    )
    assert_rows_equal(
        unresolved_df.select("resolved_at", "customer_number").distinct(),
        [(None, None)],
    )
    early_df, late_df = split_feed(spark, extracts, CUSTOMER_FEED)
    for feed_df in (late_df, early_df, late_df):
        resolved_df = customers.resolve_placeholders(warehouse, feed_df)
    assert_matches_named_sql(resolved_df, "late_arriving_customers", extracts)
