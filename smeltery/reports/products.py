"""Product reports: sales, rankings, point-in-time margins and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, try_divide, year

from smeltery.functions.logic import case_when
from smeltery.functions.numbers import total, widened
from smeltery.functions.text import match_key
from smeltery.operators.asof import asof_join
from smeltery.operators.baskets import Baskets
from smeltery.operators.joins import Lookup
from smeltery.operators.numbering import running_total
from smeltery.operators.summaries import summarize
from smeltery.plans.gold import Star
from smeltery.storage.scratch import materialize

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold
# exceeds the combined revenue share of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def product_report(star: Star) -> DataFrame:
    """Return order and buyer counts, revenue, margin and average price per current product.

    Products with no sales are included.
    """
    distinct_counts = {
        "order_count": match_key("order_number"),
        "customer_count": "customer_key",
    }
    sums = {
        "total_quantity": (total, "quantity"),
        "total_amount": (total, "sales_amount"),
    }
    metric_cols = [*distinct_counts, *sums]
    sales_df = star.fact.where(col("product_key").isNotNull()).select(
        "product_key",
        "order_number",
        "customer_key",
        "quantity",
        "sales_amount",
        "order_date",
    )
    measures = {**sums, "last_order_date": (F.max, "order_date")}
    summary_df = summarize(
        materialize(sales_df, "sold"), "product_key", measures, distinct_counts
    )
    products_df = star.products.join(summary_df, "product_key", "left").fillna(
        0, metric_cols
    )
    return products_df.select(
        "product_key",
        "product_number",
        "category",
        *metric_cols,
        (col("total_amount") - col("total_quantity") * col("cost")).alias("margin"),
        try_divide("total_amount", "total_quantity").alias("average_price"),
        "last_order_date",
    )


def top_products_by_country(star: Star, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue for each country and year."""
    totals_df = (
        star.sales.dropna(subset=["order_date", "product_key"])
        .groupBy(
            match_key("country").alias("country"),
            year("order_date").alias("order_year"),
            "product_key",
            "product_number",
        )
        .agg(total("sales_amount").alias("total_amount"))
    )
    # Spark applies the limit in each task before the shuffle, so no task gets all of a country's rows.
    country_year_window = Window.partitionBy("country", "order_year")
    rank_window = country_year_window.orderBy(desc("total_amount"), "product_key")
    return (
        totals_df.withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .select(
            "country",
            "order_year",
            "rank_no",
            "product_key",
            "product_number",
            "total_amount",
        )
    )


def product_abc_classes(sales_df: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative share."""
    amount = col("total_amount")
    totals_df = (
        sales_df.where(col("sls_prd_key").isNotNull())
        .groupBy(match_key("sls_prd_key").alias("product_number"))
        .agg(total("sls_sales").alias("total_amount"))
        .where(amount > 0)
    )
    sort_order = [amount.desc(), "product_number"]
    ranked_df = running_total(
        totals_df, sort_order, {"rank_no": lit(1), "reached": amount}
    )
    total_revenue = ranked_df.agg(total(amount)).first()[0]
    # Use integer thresholds, rounded up, so a product starting exactly on one gets the lower class.
    class_conditions = [
        (col("reached") - amount < (total_revenue * percent + 99) // 100, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return ranked_df.select(
        "product_number",
        amount,
        "rank_no",
        try_divide("reached", lit(total_revenue)).alias("cumulative_share"),
        case_when(class_conditions, default="C").alias("abc_class"),
    )


def sales_at_product_version(sales_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Join each order line to the product version as of its order date and compute the margin.

    The fact table links every line to the current version, which misstates historical margins.
    """
    order_lines_df = sales_df.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    costs_df = versions_df.select("prd_key", "prd_id", "prd_start_dt", "prd_cost")
    joined_df = asof_join(
        order_lines_df,
        Lookup(costs_df, "sls_prd_key", "prd_key"),
        day="sls_order_dt",
        start="prd_start_dt",
        tie_breakers=["prd_id", "prd_cost"],
    )
    line_cost = widened("sls_quantity") * col("prd_cost")
    return joined_df.withColumn("margin", col("sls_sales") - line_cost)


def products_bought_together(sales_df: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in orders. Lift above 1 means more often than by chance."""
    order_items_df = sales_df.select(
        match_key("sls_ord_num").alias("order"),
        match_key("sls_prd_key").alias("product"),
    )
    baskets = Baskets.of(order_items_df, "order", "product")
    item_counts_df = materialize(baskets.item_counts(), "popularity")
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    lift = col("pair_orders").cast("double") * baskets.count() / lift_denominator
    return (
        baskets.pair_counts(min_orders)
        .toDF("product_a", "product_b", "pair_orders")
        .join(item_counts_df.toDF("product_a", "orders_a"), "product_a")
        .join(item_counts_df.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )
