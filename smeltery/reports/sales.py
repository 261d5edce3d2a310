"""Sales reports by time period and dimension hierarchy.

Windows in this module run over aggregates by month, day or category, so their size is bounded by
the date range and the number of categories, regardless of the number of order lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    grouping_id,
    try_divide,
    when,
    year,
)

from smeltery.functions.dates import month_number, month_start
from smeltery.functions.numbers import total
from smeltery.functions.text import match_key
from smeltery.operators.joins import star_join
from smeltery.plans.gold import Star
from smeltery.storage.scratch import materialize


def monthly_sales_trend(star: Star) -> DataFrame:
    """Return monthly orders, buyers and sales with a running total and year-over-year ratio."""
    # Spark copies every row for each distinct count, so pre-aggregate the lines by order.
    orders_df = star.fact.groupBy("order_date", "order_number", "customer_key").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount")
    )
    monthly_df = (
        orders_df.where(col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            count_distinct(match_key("order_number")).alias("order_count"),
            count_distinct("customer_key").alias("customer_count"),
            total("quantity").alias("total_quantity"),
            total("sales_amount").alias("total_amount"),
        )
    )
    month_window = Window.orderBy(month_number("order_month"))
    trend_df = monthly_df.withColumns(
        {
            "running_amount": F.sum("total_amount").over(month_window),
            "prior_year_amount": F.sum("total_amount").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    )
    return trend_df.withColumn(
        "yearly_ratio", try_divide("total_amount", "prior_year_amount")
    )


def category_sales_rollup(star: Star) -> DataFrame:
    """Roll up sales overall (depth 0), by category (1) and subcategory (2), with share of parent."""
    levels = ["category", "subcategory"]
    measures = ["row_count", "total_quantity", "total_amount"]
    pre_aggregated_df = star.sales.groupBy(*levels).agg(
        count("*").alias("row_count"),
        total("quantity").alias("total_quantity"),
        total("sales_amount").alias("total_amount"),
    )
    # A rollup over empty input has no grand total row, so add a placeholder with a zero count.
    placeholder_df = star.sales.sparkSession.range(1).select(
        col("id").alias("row_count")
    )
    rollup_df = (
        pre_aggregated_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumns({level: match_key(level) for level in levels})
        .rollup(*levels)
        .agg(
            (2 - bit_count(grouping_id())).alias("depth"),
            *(total(measure).alias(measure) for measure in measures),
        )
        .where("row_count > 0 OR depth = 0")
    )
    depth = col("depth")
    parent_window = Window.partitionBy(depth, when(depth == 2, col("category")))
    share = when(
        depth > 0, try_divide("total_amount", F.sum("total_amount").over(parent_window))
    )
    return rollup_df.select(depth, *levels, *measures, share.alias("parent_share"))


def demographic_sales_cube(star: Star) -> DataFrame:
    """Aggregate sales and distinct buyers by every combination of country, gender and birth decade.

    `rolled_up` is a bitmask of the rolled-up attributes: 4 for country, 2 for gender, 1 for decade.
    """
    # The cube expands each input row eight times, so use customer totals instead of order lines.
    customer_totals_df = materialize(star.customer_totals(), "buyers")
    attributes = {
        "country": match_key("country"),
        "gender": match_key("gender"),
        "birth_decade": (floor(year("birthdate") / 10) * 10).cast("int"),
    }
    profiles_df = (
        star_join(customer_totals_df, {"customer_key": star.customers})
        .withColumns(attributes)
        .groupBy("customer_id", *attributes)
        .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
        .withColumn("is_sole", count("*").over(Window.partitionBy("customer_id")) == 1)
    )
    # Only customers with multiple profiles can appear twice in a cube cell, so only their IDs are
    # shuffled for the distinct count.
    has_single_profile = col("is_sole")
    customer_id = col("customer_id")
    buyer_count = count(when(has_single_profile, customer_id)) + count_distinct(
        when(~has_single_profile, customer_id)
    )
    return (
        profiles_df.cube(*attributes)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("lines").alias("row_count"),
            buyer_count.alias("customer_count"),
            F.sum("amount").alias("total_amount"),
        )
        .select("rolled_up", *attributes, "row_count", "customer_count", "total_amount")
    )


def shipping_lead_times(sales_df: DataFrame) -> DataFrame:
    """Return order-to-ship lead times in days and the count of late lines per order month.

    Percentiles are exact. They are computed from a lead time histogram to avoid sorting the lines.
    """
    histogram_df = (
        sales_df.groupBy(
            month_start("sls_order_dt").alias("order_month"),
            datediff("sls_ship_dt", "sls_order_dt").alias("days"),
        )
        .agg(
            count("*").alias("lines"),
            count_if(col("sls_ship_dt") > col("sls_due_dt")).alias("late"),
        )
        .where(col("days") >= 0)
    )
    month_window = Window.partitionBy("order_month")
    cumulative_df = histogram_df.withColumns(
        {
            "shipped": F.sum("lines").over(month_window.orderBy("days")),
            "all": F.sum("lines").over(month_window),
        }
    )

    def percentile_days(percent: int) -> Column:
        return F.min(when(col("shipped") * 100 >= col("all") * percent, col("days")))

    return cumulative_df.groupBy("order_month").agg(
        F.sum("lines").alias("line_count"),
        (F.sum(col("days") * col("lines")) / F.sum("lines")).alias("mean_days"),
        percentile_days(50).alias("median_days"),
        percentile_days(95).alias("p95_days"),
        F.max("days").alias("max_days"),
        F.sum("late").alias("shipped_after_due"),
    )
