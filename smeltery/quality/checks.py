"""Warehouse data quality checks. Each returns its violations and passes when there are none."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit

from smeltery.functions import rules
from smeltery.functions.logic import any_of, case_when, is_true
from smeltery.functions.text import match_key
from smeltery.operators import checks
from smeltery.operators.joins import Lookup, count_matches
from smeltery.operators.relational import (
    with_columns_no_pushdown,
    count_distinct_by_key,
    union_with_label,
)
from smeltery.plans.gold import DIM_PRODUCTS, DIMENSIONS, Star
from smeltery.plans.layers import Layers
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOADED_AT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
)

# The primary key of each raw CRM table, the text columns checked for whitespace padding, and the
# earliest birthdate that is not flagged for review.
RECORD_IDS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}
UNPADDED_COLUMNS = {CUSTOMERS: ["cst_lastname", "cst_key"], PRODUCTS: ["prd_nm"]}
EARLIEST_BIRTHDATE = date(1991, 1, 1)


def primary_keys(layers: Layers) -> DataFrame:
    """Find duplicate or null IDs in the raw customer and product tables."""
    violations = {
        table: checks.check_primary_key(layers.bronze(table), [key]).toDF(
            "key_value", "row_count"
        )
        for table, key in RECORD_IDS.items()
    }
    return union_with_label("table_name", violations)


def whitespace(layers: Layers) -> DataFrame:
    """Find raw last names, customer numbers and product names with leading spaces."""
    violations = {}
    for table, columns in UNPADDED_COLUMNS.items():
        records = layers.bronze(table).withColumnRenamed(RECORD_IDS[table], "record_id")
        padded = checks.check_whitespace(records, columns, keep=["record_id"])
        violations[table] = padded.select("column_name", "record_id", "raw_value")
    return union_with_label("table_name", violations)


def category_whitespace(layers: Layers) -> DataFrame:
    """Find category rows with a leading space in any description. Silver does not trim these."""
    return checks.check_whitespace_any(
        layers.bronze(CATEGORIES), ["cat", "subcat", "maintenance"]
    )


def missing_cost(layers: Layers) -> DataFrame:
    """Find raw product versions with no cost, along with the replacement that silver will use."""
    versions = layers.bronze(PRODUCTS).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_cost"
    )
    missing = checks.check_missing(
        versions, "prd_cost", rules.fill_missing_cost("prd_cost")
    )
    return missing.withColumnRenamed("replacement", "replacement_cost")


def birthdate_range(layers: Layers, earliest: date = EARLIEST_BIRTHDATE) -> DataFrame:
    """Find raw birthdates before `earliest` or after the run date."""
    birthdates = layers.bronze(DEMOGRAPHICS).select("cid", "bdate")
    return checks.check_date_range(birthdates, "bdate", earliest, layers.as_of.date())


def customer_fanout(layers: Layers) -> DataFrame:
    """Find customers that fan out to multiple dimension rows because of duplicate ERP keys."""
    lookups = {
        "demographic_rows": Lookup(layers.silver(DEMOGRAPHICS), "cst_key", "cid"),
        "location_rows": Lookup(layers.silver(LOCATIONS), "cst_key", "cid"),
    }
    demographic_rows, location_rows = map(col, lookups)
    one = lit(1)
    return (
        count_matches(layers.silver(CUSTOMERS), lookups)
        .select(
            "cst_id",
            *lookups,
            (demographic_rows * location_rows).alias("matched_rows"),
            (greatest(demographic_rows, one) * greatest(location_rows, one)).alias(
                "dimension_rows"
            ),
        )
        .where(col("dimension_rows") > 1)
    )


def product_fanout(layers: Layers) -> DataFrame:
    """Find product numbers with multiple dimension rows, which duplicate their sales in joins."""
    current_products = DIM_PRODUCTS.joined(*map(layers.silver, DIM_PRODUCTS.inputs))
    return checks.check_join_fanout(current_products, "prd_key").toDF(
        "product_number", "row_count"
    )


def foreign_keys(layers: Layers) -> DataFrame:
    """Find fact rows whose customer or product is missing from its dimension."""
    return checks.check_null_keys(
        layers.star.fact, {model.name: model.key for model in DIMENSIONS}
    )


def stored_foreign_keys(star: Star) -> DataFrame:
    """Find orphaned rows in a stored fact, such as an export, where foreign keys can dangle."""
    dimensions = {
        model.name: Lookup(dim_df, model.key, model.key)
        for model, dim_df in zip(
            DIMENSIONS, (star.customers, star.products), strict=True
        )
    }
    return checks.check_foreign_keys(star.fact, dimensions)


def version_validity(layers: Layers) -> DataFrame:
    """Find product versions that end before they start because the next one starts the same day."""
    versions = layers.silver(PRODUCTS).drop("prd_line", LOADED_AT)
    return versions.where(col("prd_end_dt") < col("prd_start_dt"))


def date_faults() -> dict[str, Column]:
    """Return flags for a silver order line's ship date or due date preceding its order date."""
    order_date, ship_date, due_date = map(col, SALES_DATES)
    return {
        "shipped_early": is_true(ship_date < order_date),
        "due_early": is_true(due_date < order_date),
    }


def date_order(layers: Layers) -> DataFrame:
    """Find order lines that were shipped or due before they were ordered."""
    lines = with_columns_no_pushdown(
        layers.silver(SALES), {column: column for column in SALES_DATES}
    )
    flagged = lines.select("sls_ord_num", "sls_prd_key", *SALES_DATES).withColumns(
        date_faults()
    )
    return flagged.where(any_of(map(col, date_faults())))


def measure_violation_reason() -> Column:
    """Return why a silver order line's amount, quantity and price are invalid, or null if valid."""
    measures = amount, quantity, price = [*map(col, SALES_MEASURES)]
    return case_when(
        [
            (any_of(measure.isNull() for measure in measures), "missing"),
            (any_of(measure <= 0 for measure in measures), "not_positive"),
            (amount != quantity * price, "mismatch"),
        ]
    )


def measure_consistency(layers: Layers) -> DataFrame:
    """Find order lines whose amount, quantity and price are still inconsistent after repair."""
    lines = layers.silver(SALES).select("sls_ord_num", "sls_prd_key", *SALES_MEASURES)
    return lines.withColumn("problem", measure_violation_reason()).where(
        col("problem").isNotNull()
    )


def order_integrity(layers: Layers) -> DataFrame:
    """Find orders with multiple customers, multiple order dates or duplicate products."""
    distinct_columns = {
        "customer_count": col("sls_cust_id"),
        "date_count": col("sls_order_dt"),
        "product_count": match_key("sls_prd_key"),
    }
    orders = count_distinct_by_key(
        layers.silver(SALES).withColumn("order_number", match_key("sls_ord_num")),
        "order_number",
        distinct_columns,
        also=[
            count("*").alias("line_count"),
            count("sls_prd_key").alias("product_lines"),
        ],
    )
    duplicates = col("product_lines") - col("product_count")
    return orders.select(
        "order_number",
        "line_count",
        "customer_count",
        "date_count",
        duplicates.alias("surplus_lines"),
    ).where("customer_count > 1 OR date_count > 1 OR surplus_lines > 0")
