"""Customer purchase activity and cohort retention reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, try_divide

from smeltery.functions.dates import month_number, month_start
from smeltery.functions.numbers import total
from smeltery.functions.text import match_key
from smeltery.operators.numbering import rank_descending
from smeltery.operators.summaries import summarize
from smeltery.plans.gold import Star
from smeltery.storage.scratch import materialize


def customer_report(star: Star, as_of_date: date) -> DataFrame:
    """Return order and product counts, spend, recency and spend rank per customer.

    Customers with no orders are included.
    """
    sales_df = star.fact.where(col("customer_key").isNotNull()).select(
        "customer_key", "order_number", "product_key", "sales_amount", "order_date"
    )
    distinct_counts = {
        "order_count": match_key("order_number"),
        "product_count": "product_key",
    }
    measures = {
        "total_amount": (total, "sales_amount"),
        "first_order_date": (F.min, "order_date"),
        "last_order_date": (F.max, "order_date"),
    }
    activity_df = summarize(
        materialize(sales_df, "bought"), "customer_key", measures, distinct_counts
    )
    report_df = (
        star.customers.select("customer_key", "customer_id")
        .join(activity_df, "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "total_amount"])
        .withColumn("recency_days", datediff(lit(as_of_date), "last_order_date"))
        .withColumn("amount_per_order", try_divide("total_amount", "order_count"))
    )
    return rank_descending(report_df, "total_amount", "amount_rank")


def cohort_retention(sales_df: DataFrame) -> DataFrame:
    """Group buyers into cohorts by first order month and compute each cohort's monthly retention."""
    active_months_df = (
        sales_df.select("sls_cust_id", month_start("sls_order_dt").alias("month"))
        .distinct()
        .dropna()
    )
    # Both windows have at most one row per calendar month in each partition.
    cohort_month = F.min("month").over(Window.partitionBy("sls_cust_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = month_number("month") - month_number("cohort_month")
    return (
        active_months_df.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
