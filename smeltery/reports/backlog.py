"""Daily backlog of orders that have been placed but not yet shipped.

Instead of exploding each line into one row per open day, a line emits a positive delta on its order
date and a negative delta on its ship date. The backlog is the running total of those deltas. Windows
run over daily aggregates, so their size is bounded by the date range even for very large orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, expr, inline, least, lit, struct

from smeltery.functions.numbers import total
from smeltery.functions.text import match_key
from smeltery.operators.relational import with_columns_no_pushdown

_FLOW_MEASURES = ("ordered_lines", "shipped_lines")
_BALANCE_MEASURES = ("open_lines", "open_orders", "open_amount", "aged_lines")


def daily_order_backlog(sales_df: DataFrame, aged_after_days: int = 14) -> DataFrame:
    """Return end-of-day open lines, orders and amount for each day with orders or shipments.

    A silver line is open from its order date through the day before it ships, and aged once it was
    ordered more than `aged_after_days` days ago. Lines with a null order or ship date, or that
    shipped before they were ordered, are excluded.
    """
    dated_df = with_columns_no_pushdown(
        sales_df, {"ordered": "sls_order_dt", "shipped": "sls_ship_dt"}
    )
    intervals_df = dated_df.where("shipped >= ordered")
    deltas_df = _line_deltas(intervals_df, aged_after_days).unionByName(
        _order_deltas(intervals_df), allowMissingColumns=True
    )
    daily_df = deltas_df.groupBy("day").agg(
        *(total(name).alias(name) for name in (*_FLOW_MEASURES, *_BALANCE_MEASURES))
    )
    balances = (
        F.sum(name).over(Window.orderBy("day")).alias(name)
        for name in _BALANCE_MEASURES
    )
    backlog_df = daily_df.select(
        col("day").alias("backlog_date"), *_FLOW_MEASURES, *balances
    )
    return backlog_df.where("ordered_lines > 0 OR shipped_lines > 0")


def _line_deltas(intervals_df: DataFrame, aged_after_days: int) -> DataFrame:
    grouped = intervals_df.groupBy("ordered", "shipped")
    totals_df = grouped.agg(
        F.count("*").alias("lines"), total("sls_sales").alias("amount")
    )
    lines = col("lines")
    amount = col("amount")
    shipped = col("shipped")

    def build_delta(day: Column, **overrides: Column) -> Column:
        measures = (
            dict.fromkeys((*_FLOW_MEASURES, *_BALANCE_MEASURES), lit(0).cast("bigint"))
            | overrides
        )
        return struct(
            day.alias("day"), *(value.alias(name) for name, value in measures.items())
        )

    # If a line ships before it ages, both aged_lines deltas fall on the ship date and cancel out.
    deltas = array(
        build_delta(
            col("ordered"), ordered_lines=lines, open_lines=lines, open_amount=amount
        ),
        build_delta(
            least(date_add("ordered", aged_after_days + 1), shipped), aged_lines=lines
        ),
        build_delta(
            shipped,
            shipped_lines=lines,
            open_lines=-lines,
            open_amount=-amount,
            aged_lines=-lines,
        ),
    )
    return totals_df.select(inline(deltas))


def _order_deltas(intervals_df: DataFrame) -> DataFrame:
    """Emit +1 when an order's open line count rises above 0 and -1 when it returns to 0."""
    events = expr("stack(2, ordered, 1, shipped, -1)").alias("day", "lines")
    events_df = intervals_df.dropna(subset="sls_ord_num").select(
        match_key("sls_ord_num").alias("order"), events
    )
    deltas_df = events_df.groupBy("order", "day").agg(F.sum("lines").alias("lines"))
    open_lines = F.sum("lines").over(Window.partitionBy("order").orderBy("day"))
    is_open, was_open = (
        (count > 0).cast("bigint") for count in (open_lines, open_lines - col("lines"))
    )
    return deltas_df.select("day", (is_open - was_open).alias("open_orders"))
