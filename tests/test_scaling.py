"""Tests for cluster scalability, using small datasets and lowered thresholds."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    input_file_name,
    lit,
    sha2,
    spark_partition_id,
    substring,
)

from smeltery import schemas
from smeltery.loads.gold import publish_gold
from smeltery.loads.silver import load_silver
from smeltery.operators import fuzzy
from smeltery.operators.joins import Lookup, count_matches, left_enrich
from smeltery.operators.numbering import assign_surrogate_key, surrogate_key_sql
from smeltery.operators.skew import MIN_HOT_ROWS_SETTING, find_hot_keys, join_summary
from smeltery.plans.layers import Layers
from smeltery.registry import all_queries
from smeltery.sources.extracts import EXTRACT_LOAD_TIME
from smeltery.storage.scratch import materialize
from tests.support import (
    assert_matches_named_sql,
    assert_rows_equal,
    to_multiset,
    get_final_plan,
    append_parquet,
    get_plan_metrics,
    run_sql,
    settings,
)

QUERIES = all_queries()

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}

# Use Spark's default skew threshold, which is far larger than any test partition.
NO_SKEW_HANDLING_CONF = {
    "spark.sql.shuffle.partitions": "30",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
}

SKEWED_COLUMNS = {
    schemas.CUSTOMERS: ["cst_id", "cst_lastname"],
    schemas.CUSTOMER_FEED: ["cst_id"],
    schemas.PRODUCTS: ["prd_key"],
    schemas.PRODUCT_FEED: ["prd_key"],
    schemas.SALES: ["sls_ord_num", "sls_prd_key", "sls_cust_id"],
    schemas.DEMOGRAPHICS: ["cid", "bdate"],
}


def get_max_partition_rows(df) -> int:
    return max(to_multiset(df.select(spark_partition_id())).values())


@pytest.fixture(autouse=True)
def like_a_cluster(spark, small_groups_are_hot):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


@pytest.fixture(scope="module")
def skewed(extracts, tmp_path_factory) -> str:
    """Write multi-file extracts where a third of the rows share one value per skewed column."""
    output_dir = tmp_path_factory.mktemp("skewed")
    rng = Random(11)
    for table in schemas.EXTRACTS:
        rows = run_sql(f"FROM {table}", extracts).to_pylist()
        for column in SKEWED_COLUMNS.get(table, []):
            hot_value = rows[len(rows) // 2][column]
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        for part in range(4):
            append_parquet(
                output_dir, table, [tuple(row.values()) for row in rows[part::4]]
            )
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["fact_sales", "check_foreign_keys", "rebuild_warehouse"]
)
def test_fact_plan_has_two_joins_and_salts_hot_keys(spark, skewed, name):
    with settings(spark, {MIN_HOT_ROWS_SETTING: "300"}):
        plan = get_final_plan(QUERIES[name](spark, skewed))
    joins = re.findall(r"Join.*", plan)
    assert len(joins) == 2
    assert name == "rebuild_warehouse" or all("_piece" in join for join in joins)
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop|Broadcast", plan)


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_left_enrich_balances_partitions_with_skewed_join_key(spark, hot):
    fact_df = spark.range(60_000, numPartitions=60).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key"
    )
    dim_df = spark.range(60_000).selectExpr("int(id) AS code", "-id AS surrogate")
    with settings(spark, NO_SKEW_HANDLING_CONF):
        joined_df = left_enrich(fact_df, [Lookup(dim_df, "key", "code")])
        assert_rows_equal(
            joined_df, to_multiset(fact_df.withColumn("surrogate", -col("key")))
        )
        assert get_max_partition_rows(joined_df) < 2.5 * 60_000 / 30


def test_fact_view_salts_hot_keys_detected_at_publish_time(spark, skewed, warehouse):
    load_silver(warehouse, EXTRACT_LOAD_TIME, Layers.of_extracts(spark, skewed).bronze)
    with settings(spark, NO_SKEW_HANDLING_CONF):
        publish_gold(warehouse)
        fact_df = warehouse.scan_table("gold", "fact_sales").withColumn(
            "task", spark_partition_id()
        )
        fact_df = materialize(fact_df, "fact")
    assert_matches_named_sql(fact_df.drop("task"), "fact_sales", skewed)
    assert max(to_multiset(fact_df.select("task")).values()) < fact_df.count() / 6


def test_surrogate_key_sql_samples_about_one_row_per_bucket(spark):
    query = "SELECT id, id AS place, 1 AS copies FROM range(60000)"
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        mismatched_df = spark.sql(surrogate_key_sql(query, "key", ["id"], 400)).where(
            "key != id + 1"
        )
        sample_sizes = get_plan_metrics(
            mismatched_df, r"Filter .*xxhash64", "numOutputRows"
        )
        assert sample_sizes and all(300 < size < 500 for size in sample_sizes)
        assert mismatched_df.isEmpty()


def test_fuzzy_match_does_not_compare_long_unrelated_names_in_same_block(spark):
    names_df = spark.range(3_000).select(
        substring(sha2(col("id").cast("string"), 512), 1, 70).alias("name")
    )
    probe_keys_df = names_df.select(explode(fuzzy._probe_keys(col("name"), 2)))
    assert max(to_multiset(probe_keys_df).values()) == 1
    single_block_df = names_df.selectExpr("name AS id", "1 AS block", "name")
    assert_rows_equal(
        fuzzy.find_fuzzy_matches(single_block_df, "id", ["block"], "name", 2), []
    )


def test_detects_hot_key_in_highly_compressible_data(spark):
    duplicates_df = materialize(
        spark.range(100_000).select(lit(1).alias("key")), "copies"
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: "20000"}):
        assert find_hot_keys(duplicates_df, ["key"])


def test_join_summary_uses_skew_join_for_hot_key(spark, rows):
    assert "skew=true" in get_final_plan(
        join_summary(rows, rows.groupBy("key").count(), ["key"])
    )


def test_left_enrich_uses_skew_join_for_hot_key_in_lookup(spark, rows):
    enriched_df = left_enrich(
        spark.range(100).toDF("wanted"), [Lookup(rows, "wanted", "key")]
    )
    assert "skew=true" in get_final_plan(enriched_df)


def test_consecutive_joins_on_same_skewed_column_are_all_salted(spark, rows):
    lookups = {name: Lookup(spark.range(1000).toDF(name), "key", name) for name in "ab"}
    with settings(spark, NO_SKEW_HANDLING_CONF):
        for joined_df in (
            left_enrich(rows, lookups.values()),
            count_matches(rows, lookups),
        ):
            assert len(re.findall(r"Join.*_piece", get_final_plan(joined_df))) == 2
            assert get_max_partition_rows(joined_df) < 5_000


def test_assign_surrogate_key_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(16_000, numPartitions=16).select(
        lit("same").alias("value")
    )
    keyed_df = assign_surrogate_key(duplicates_df, ["value"], "key")
    assert_rows_equal(keyed_df, [(key, "same") for key in range(1, 16_001)])
    rows_per_file = Counter(
        row[0] for row in keyed_df.select(input_file_name()).collect()
    )
    assert max(rows_per_file.values()) <= 4_000


def test_top_n_limit_is_applied_before_shuffle(spark, skewed):
    plan = get_final_plan(QUERIES["top_products_by_country"](spark, skewed))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_quality_checks_use_predicate_pushdown_and_column_pruning(spark, skewed):
    plan = get_final_plan(QUERIES["check_missing_cost"](spark, skewed))
    assert "PushedFilters: [IsNull(prd_cost)]" in plan
    assert "prd_nm" not in plan and "Exchange" not in plan
