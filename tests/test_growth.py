"""Tests that task count, not task size, scales with the input, without unnecessary shuffles."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from smeltery.functions.numbers import total
from smeltery.incremental.customers import store_placeholders
from smeltery.operators.joins import Lookup, left_enrich
from smeltery.plans.gold import Star
from smeltery.registry import all_queries
from smeltery.reports.customers import customer_report
from smeltery.reports.products import product_report
from smeltery.schemas import SALES, SALES_FEED
from smeltery.storage import orders
from smeltery.storage.tables import StoredTable
from tests.support import (
    assert_matches_named_sql,
    assert_rows_equal,
    to_multiset,
    extract,
    get_final_plan,
    settings,
    count_shuffled_rows,
)

TASK_ROWS, LINES = 1_000, 12_000


@pytest.fixture(autouse=True)
def few_partitions(spark):
    conf = {
        "spark.smeltery.taskRows": str(TASK_ROWS),
        "spark.smeltery.minHotRows": "100",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_shuffles_only_potentially_redelivered_lines(
    spark, warehouse, monkeypatch, words
):
    monkeypatch.setattr(orders, "_BITMAP_WORDS", words, raising=False)
    initial_rows = [
        (order_number, "old", *[1] * 7)
        for order_number in [None, *(f"a{n} " for n in range(5_000))]
    ]
    feed_rows = [
        (order_number, "new", *[1] * 7) for order_number in [None, "A0", "A1", "B"]
    ]
    table = warehouse.bronze(SALES)
    table.full_refresh(extract(spark, SALES, initial_rows))
    table.deliver(
        extract(spark, SALES_FEED, [(*row, datetime(2026, 1, 5)) for row in feed_rows])
    )
    for sales_df in (table.read(), warehouse.scan_table("bronze", SALES)):
        assert_rows_equal(sales_df, [initial_rows[0], *initial_rows[3:], *feed_rows])
        assert count_shuffled_rows(sales_df) < len(initial_rows) / 10


def test_join_partitions_scale_with_row_count(spark):
    fact_df = spark.range(LINES, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    dimension_df = spark.range(LINES).selectExpr("id AS code", "-id AS surrogate")
    joined_df = left_enrich(fact_df, [Lookup(dimension_df, "key", "code")])
    assert_rows_equal(
        joined_df, to_multiset(fact_df.withColumn("surrogate", -col("key")))
    )
    assert (
        max(to_multiset(joined_df.select(spark_partition_id())).values())
        < 2 * TASK_ROWS
    )


def test_star_sales_final_join_avoids_sort_and_over_partitioning(spark, extracts):
    with settings(spark, {"spark.sql.shuffle.partitions": "97"}):
        sales_df = all_queries()["star_sales"](spark, extracts)
        assert_matches_named_sql(sales_df, "star_sales", extracts)
        assert re.findall(r"\w+Join", get_final_plan(sales_df)) == [
            "ShuffledHashJoin",
            "SortMergeJoin",
        ]
        assert sales_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.fixture
def star(spark) -> Star:
    """Build a skewed star schema: one product and one customer each have a third of the rows."""
    fact_df = spark.range(LINES, numPartitions=4).selectExpr(
        "nullif(string(id div 2), '5') AS order_number",
        "if(id % 3 = 0, 0, nullif(id % 500, 1)) AS product_key",
        "if(id % 3 = 1, 0, nullif(id % 700, 1)) AS customer_key",
        "date_add(date'2025-01-01', int(id % 90)) AS order_date",
        "nullif(id % 7, 0) AS sales_amount",
        "1 AS quantity",
    )
    customers_df = spark.range(700).selectExpr(
        "id AS customer_key", "id AS customer_id"
    )
    products_df = spark.range(500).selectExpr(
        "id AS product_key",
        "string(id) AS product_number",
        "'Tents' AS category",
        "1 AS cost",
    )
    return Star(customers_df, products_df, fact_df, fact_df)


def count_pre_aggregation_partitions(df: DataFrame) -> int:
    """Return the partition count of the repartition before the first aggregation, or 0 if none."""
    input_plan = get_final_plan(df).rpartition("Aggregate")[2]
    return int(next(iter(re.findall(r"(\d+)\), REPARTITION_BY_NUM", input_plan)), 0))


def test_product_report_partitions_scale_with_row_count(star):
    report_df = product_report(star)
    agg_exprs = [
        *map(count_distinct, ["order_number", "customer_key"]),
        total("sales_amount"),
    ]
    expected_df = (
        star.fact.dropna(subset="product_key").groupBy("product_key").agg(*agg_exprs)
    )
    actual_df = report_df.select(
        "product_key", "order_count", "customer_count", "total_amount"
    )
    assert_rows_equal(actual_df, [*to_multiset(expected_df), (1, 0, 0, 0)])
    assert count_pre_aggregation_partitions(report_df) >= LINES / TASK_ROWS


def test_customer_report_partitions_scale_with_row_count(star, monkeypatch):
    report_df = customer_report(star, date(2026, 1, 1))
    agg_exprs = [
        *map(count_distinct, ["order_number", "product_key"]),
        total("sales_amount"),
    ]
    expected_df = (
        star.fact.dropna(subset="customer_key").groupBy("customer_key").agg(*agg_exprs)
    )
    actual_df = report_df.select(
        "customer_key", "order_count", "product_count", "total_amount"
    )
    assert_rows_equal(actual_df, [*to_multiset(expected_df), (1, 0, 0, 0)])
    monkeypatch.setattr("smeltery.reports.customers.rank_descending", lambda df, *_: df)
    assert (
        count_pre_aggregation_partitions(customer_report(star, date(2026, 1, 1)))
        >= LINES / TASK_ROWS
    )


def test_placeholder_customer_partitions_scale_with_row_count(
    spark, star, warehouse, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        StoredTable, "full_refresh", lambda _, df: written_dfs.append(df)
    )
    sales_df = star.fact.selectExpr(
        "customer_key AS sls_cust_id", "order_date AS sls_order_dt"
    )
    customers_df = spark.range(2_000).selectExpr("nullif(10 + id div 2, 900) AS cst_id")
    store_placeholders(warehouse, sales_df, customers_df)
    unmatched_by_customer = sales_df.where("sls_cust_id < 10").groupBy("sls_cust_id")
    expected = to_multiset(unmatched_by_customer.agg(count("*"), F.min("sls_order_dt")))
    assert_rows_equal(written_dfs[0], [(*row, None, None) for row in expected])
    assert count_pre_aggregation_partitions(written_dfs[0]) >= LINES / TASK_ROWS
    assert "Join" not in get_final_plan(written_dfs[0])
