"""Tests that a wide join shuffles rows with frequent join keys once rather than twice."""

import pytest

from smeltery.loads.queries import star_sales
from smeltery.operators import joins
from smeltery.operators.joins import Lookup, left_enrich
from tests.support import (
    assert_matches_named_sql,
    assert_rows_equal,
    to_multiset,
    get_plan_metrics,
    settings,
    count_shuffled_rows,
)

LINES, POPULAR_ROWS = 6_000, 50


@pytest.fixture(autouse=True)
def no_lookup_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "_POPULAR_ROWS", POPULAR_ROWS, raising=False)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.smeltery.taskRows": "1000",
    }
    with settings(spark, conf):
        yield


def test_frequent_keys_skip_a_shuffle_without_changing_results(spark):
    # P0 is a frequent key with two lookup rows, P1 has too many to broadcast, and P2 has none.
    product_expr = "elt(int(id % 8) + 1, 'P0', 'p0 ', 'P3', 'P3', 'P1', 'P2', NULL, 'Q' || id % 400)"
    sales_df = spark.range(LINES).selectExpr(
        f"{product_expr} AS product", "nullif(id % 70, 1) AS buyer"
    )
    number_expr = """CASE WHEN id < 2 THEN 'p0' WHEN id < 62 THEN 'P1' WHEN id = 62 THEN 'P3 '
        WHEN id > 63 THEN 'Q' || id END"""
    products_df = spark.range(200).selectExpr(
        f"{number_expr} AS number", "nullif(id, 0) AS cost"
    )
    customers_df = spark.range(65).selectExpr(
        "nullif(id % 60, 2) AS customer", "id AS age"
    )
    lookups = [
        Lookup(products_df, "product", "number"),
        Lookup(customers_df, "buyer", "customer"),
    ]
    baseline_df, wide_df = (
        left_enrich(sales_df, lookups, True, is_wide) for is_wide in (False, True)
    )
    assert wide_df.columns == baseline_df.columns
    assert_rows_equal(wide_df, to_multiset(baseline_df))
    assert count_shuffled_rows(wide_df) < count_shuffled_rows(baseline_df) - LINES / 3
    assert (
        max(get_plan_metrics(wide_df, "BroadcastExchange", "numOutputRows"))
        <= POPULAR_ROWS
    )


def test_star_sales_is_complete_when_only_frequent_keys_are_broadcast(spark, extracts):
    sales_df = star_sales(spark, extracts)
    assert_matches_named_sql(sales_df, "star_sales", extracts)
    assert (
        0
        < max(get_plan_metrics(sales_df, "BroadcastExchange", "numOutputRows"))
        <= POPULAR_ROWS
    )
