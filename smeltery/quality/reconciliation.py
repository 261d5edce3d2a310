"""Reconciliation of values and totals across the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from smeltery.functions.dates import int_to_date, month_start
from smeltery.functions.numbers import total
from smeltery.functions.rules import repair_sales_amount
from smeltery.operators.profiles import compare_layers, profile_rule_impact
from smeltery.operators.relational import union_with_label
from smeltery.plans import silver
from smeltery.plans.layers import Layers
from smeltery.schemas import DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES, SALES_MEASURES


def compare_multi_unit_lines(layers: Layers) -> DataFrame:
    """Compare bronze and silver lines with quantity > 1, where amount differs from unit price."""
    return compare_layers(
        {"bronze": layers.bronze(SALES), "silver": layers.silver(SALES)},
        ["sls_ord_num", "sls_price", "sls_quantity", "sls_sales"],
        col("sls_quantity") > 1,
    )


def cleansing_impact(layers: Layers) -> DataFrame:
    """Count the raw values per column that silver rules keep, change, set to null or fill in."""
    rules = {
        SALES: silver.sales_rules(),
        PRODUCTS: silver.product_rules(),
        DEMOGRAPHICS: silver.demographic_rules(layers.as_of),
        LOCATIONS: silver.location_rules(),
    }
    impacts = {
        table: profile_rule_impact(layers.bronze(table), rules[table])
        for table in rules
    }
    return union_with_label("table_name", impacts)


def reconcile_monthly_totals(layers: Layers) -> DataFrame:
    """Return sales per order month for each layer, grouping undated lines under a null month.

    Bronze and silver differ because of repairs; silver and gold differ because of join fan-out.
    `orphan_amount` is the gold amount with no matching customer or product, which reports by
    those dimensions cannot attribute.
    """
    is_orphan = col("product_key").isNull() | col("customer_key").isNull()
    bronze_silver_df = layers.bronze(SALES).select(
        int_to_date("sls_order_dt").alias("order_date"),
        lit(1).alias("line_count"),
        col("sls_sales").alias("bronze_amount"),
        repair_sales_amount(*SALES_MEASURES).alias("silver_amount"),
    )
    gold_df = layers.unsorted_star.fact.select(
        "order_date",
        lit(1).alias("gold_rows"),
        col("sales_amount").alias("gold_amount"),
        when(is_orphan, col("sales_amount")).alias("orphan_amount"),
    )
    combined_df = bronze_silver_df.unionByName(gold_df, allowMissingColumns=True)
    return combined_df.groupBy(month_start("order_date").alias("order_month")).agg(
        *(total(measure).alias(measure) for measure in combined_df.columns[1:])
    )
