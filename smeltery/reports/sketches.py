"""Approximate aggregates that use fixed-size sketches to avoid large shuffles."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
    year,
)

from smeltery.functions.dates import month_start
from smeltery.functions.numbers import total
from smeltery.functions.text import match_key
from smeltery.storage.warehouse import Warehouse

PERCENTILES = (25, 50, 75, 90, 99)

# 2 ** 14 HyperLogLog buckets give a standard error of 0.8 percent.
_HLL_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2_000
# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_PARTITIONS = 256


def store_buyer_sketches(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    """Overwrite `gold.monthly_buyers` with each order month's line count and buyer HLL sketch."""
    sketches_df = (
        sales_df.dropna(subset=["sls_order_dt", "sls_cust_id"])
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("sls_cust_id", _HLL_BITS).alias("buyers"),
        )
    )
    return warehouse.store("gold", "monthly_buyers", sketches_df)


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall using only the monthly sketches."""
    period_starts = {"year": trunc("month", "year"), "all": lit(None).cast("date")}
    periods_df = sketches_df.withColumns(period_starts).unpivot(
        ["line_count", "buyers"], ["month", *period_starts], "grain", "period_start"
    )
    return periods_df.groupBy("grain", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    )


def estimate_order_value_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate order value percentiles for each year, excluding orders with no order date."""
    orders_df = (
        sales_df.where(col("sls_ord_num").isNotNull())
        .groupBy(match_key("sls_ord_num"))
        .agg(
            total("sls_sales").alias("value"),
            year(F.min("sls_order_dt")).alias("order_year"),
        )
        .where(col("order_year").isNotNull())
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    yearly_df = orders_df.groupBy("order_year").agg(
        count("*").alias("order_count"),
        percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias("values"),
    )
    percentile_entries = explode(map_from_arrays(lit(list(PERCENTILES)), "values"))
    estimates_df = yearly_df.select(
        "*", percentile_entries.alias("percent_point", "value_estimate")
    )
    return estimates_df.select(
        "order_year", "percent_point", "order_count", "value_estimate"
    )


def find_heavy_hitters(sales_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers and products that appear on at least `min_share` of all lines, in one scan.

    There are no false negatives, and keys below half of `min_share` are never reported.
    """
    keys = {
        "sls_cust_id": col("sls_cust_id").cast("string"),
        "sls_prd_key": match_key("sls_prd_key"),
    }
    # A frequent-items sketch with m counters has an error below 3.5 n / m over n rows, which here
    # is a fifth of `min_share`.
    top_k = lit(ceil(2 / min_share))
    max_items_tracked = lit(ceil(17.5 / min_share))
    sketches = [
        call_function("approx_top_k_accumulate", key, max_items_tracked).alias(column)
        for column, key in keys.items()
    ]
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        sales_df.withColumn("merger", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(count("*").alias("lines"), *sketches)
        .unpivot("lines", list(keys), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("lines").alias("total_lines"),
        )
        .select(
            "column_name",
            inline("top").alias("key_value", "line_estimate"),
            "total_lines",
        )
        .where(col("key_value").isNotNull())
        .where(col("line_estimate") >= 0.75 * min_share * col("total_lines"))
    )
