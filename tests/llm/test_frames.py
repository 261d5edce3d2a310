"""Test joining a summary to a DataFrame with skewed join keys."""

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, unhex

from smeltery.llm.frames import with_summary
from tests.support import (
    assert_rows_equal,
    to_multiset,
    get_final_plan,
    create_df,
    settings,
)

ROWS, TASKS = 60_000, 30
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": str(TASKS),
}


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_hot_key_does_not_cause_partition_skew(spark, small_groups_are_hot, hot):
    df = spark.range(ROWS, numPartitions=2 * TASKS).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS code", "'extra' AS _piece", "'extra' AS key"
    )
    join_key = unhex(md5(col("code").cast("string")))
    codes_df = spark.range(ROWS).toDF("code")
    summary_df = codes_df.select(join_key.alias("key"), (-col("code")).alias("negated"))
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = with_summary(df, join_key, summary_df)
        assert_rows_equal(
            joined_df, to_multiset(df.withColumn("negated", -col("code")))
        )
        assert (
            max(to_multiset(joined_df.select(spark_partition_id())).values())
            < 2.5 * ROWS / TASKS
        )


def test_small_summary_is_broadcast_and_overwrites_existing_columns(spark):
    df = create_df(
        spark,
        "code int, score string",
        [(1, "old"), (1, "old"), (2, "old"), (None, "")],
    )
    joined_df = with_summary(
        df, col("code"), create_df(spark, "key int, score double", [(1, 0.5)])
    )
    assert_rows_equal(joined_df, [(1, 0.5), (1, 0.5), (2, None), (None, None)])
    assert "BroadcastHashJoin" in get_final_plan(joined_df)
