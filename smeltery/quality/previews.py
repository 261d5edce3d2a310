"""Dry runs of the silver cleansing rules, showing raw and cleansed values side by side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from smeltery.functions import rules
from smeltery.functions.dates import int_date_status, int_to_date, subtract_days
from smeltery.functions.logic import case_when, is_distinct_from, is_true
from smeltery.functions.text import match_key
from smeltery.operators.profiles import preview_rules
from smeltery.operators.relational import union_with_label
from smeltery.operators.sampling import sample_per_stratum
from smeltery.operators.sequences import next_value
from smeltery.plans.layers import Layers
from smeltery.plans.silver import VERSION_TIE_BREAKERS
from smeltery.schemas import DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES_DATES


def key_repairs(layers: Layers) -> DataFrame:
    """Preview how silver normalizes each distinct raw join key between the CRM and ERP tables."""
    null_category = lit(None).cast("string")
    repairs = {
        PRODUCTS: (
            "prd_key",
            rules.product_number("raw_key"),
            rules.category_code("raw_key"),
        ),
        DEMOGRAPHICS: ("cid", rules.strip_key_prefix("raw_key"), null_category),
        LOCATIONS: ("cid", rules.strip_key_separators("raw_key"), null_category),
    }
    previews = {}
    for table, (key, clean_key, cat_id) in repairs.items():
        non_null_df = layers.bronze(table).where(col(key).isNotNull())
        key_counts = non_null_df.groupBy(col(key).alias("raw_key")).count()
        results = {"clean_key": clean_key, "cat_id": cat_id, "row_count": col("count")}
        previews[table] = preview_rules(key_counts, results, keep=["raw_key"])
    return union_with_label("table_name", previews)


def sales_dates(raw_sales: DataFrame) -> DataFrame:
    """Preview the parsed date and parse status of each distinct integer in the date columns."""
    values = raw_sales.unpivot([], list(SALES_DATES), "column_name", "raw_value")
    results = {
        "verdict": int_date_status("raw_value"),
        "clean_date": int_to_date("raw_value"),
        "row_count": col("count"),
    }
    return preview_rules(
        values.groupBy(*values.columns).count(), results, keep=values.columns
    )


def product_end_dates(raw_products: DataFrame) -> DataFrame:
    """Compare each version's derived and source end dates, flagging invalid source dates."""
    order_by = ["prd_start_dt", *VERSION_TIE_BREAKERS, "prd_end_dt"]
    versions = next_value(
        raw_products, "prd_start_dt", [match_key("prd_key")], order_by, "next_start"
    )
    source_end = col("prd_end_dt")
    results = {
        "derived_end": subtract_days("next_start", 1),
        "overlaps_next": is_true(source_end >= col("next_start")),
        "ends_before_start": is_true(source_end < col("prd_start_dt")),
    }
    return preview_rules(
        versions, results, ["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"]
    )


def audit_measure_repair(raw_sales: DataFrame) -> DataFrame:
    """Return each order line's amount and price before and after repair."""
    new_sales = rules.repair_sales_amount("sls_sales", "sls_quantity", "sls_price")
    new_price = rules.repair_unit_price("sls_sales", "sls_quantity", "sls_price")
    results = {
        "old_sales": col("sls_sales"),
        "new_sales": new_sales,
        "old_price": col("sls_price"),
        "new_price": new_price,
        "sales_changed": is_distinct_from("sls_sales", new_sales),
        "price_changed": is_distinct_from("sls_price", new_price),
    }
    return preview_rules(
        raw_sales, results, keep=["sls_ord_num", "sls_prd_key", "sls_quantity"]
    )


def sample_repairs(
    raw_sales: DataFrame, rows_per_kind: int = 100, seed: int = 0
) -> DataFrame:
    """Return a random sample of lines stratified by repair kind, so rare kinds are represented."""
    amount = col("sales_changed")
    price = col("price_changed")
    kind = case_when(
        [(amount & price, "both"), (amount, "amount"), (price, "price")], "none"
    )
    lines = (
        audit_measure_repair(raw_sales)
        .withColumn("repair_kind", kind)
        .drop(amount, price)
    )
    sample = sample_per_stratum(lines, "repair_kind", rows_per_kind, seed)
    return sample.withColumnRenamed("stratum_rows", "kind_lines")
