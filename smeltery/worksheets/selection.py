"""Examples of filtering, classifying, grouping and sorting rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from smeltery.functions import logic, rules, text
from smeltery.functions.numbers import widened
from smeltery.operators import dedupe, numbering, relational, sequences
from smeltery.plans.gold import PRODUCT_COLUMNS
from smeltery.plans.layers import Layers
from smeltery.plans.silver import VERSION_TIE_BREAKERS
from smeltery.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURES,
)
from smeltery.sources.extracts import read_extract


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all product versions, including historical ones, using the dimension's column names."""
    versions_df = Layers.of_extracts(spark, data_dir).silver(PRODUCTS)
    column_mapping = {
        target: source
        for target, source in PRODUCT_COLUMNS.items()
        if source in versions_df.columns
    }
    return relational.project_rename(
        versions_df, column_mapping | {"end_date": "prd_end_dt"}
    )


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records that silver drops because their id is null."""
    return read_extract(spark, data_dir, CUSTOMERS).where(col("cst_id").isNull())


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines with an invalid amount, excluding rows where the predicate is null."""
    amount, quantity, price = map(widened, SALES_MEASURES)
    sales_df = read_extract(spark, data_dir, SALES)
    return sales_df.where((amount <= 0) | (amount != quantity * F.abs(price)))


def in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw locations whose untrimmed country matches a known code."""
    return read_extract(spark, data_dir, LOCATIONS).where(
        text.in_list("cntry", rules.COUNTRIES)
    )


def has_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw demographics records whose id starts with the ERP prefix."""
    demographics_df = read_extract(spark, data_dir, DEMOGRAPHICS)
    return demographics_df.where(text.has_prefix("cid", rules.ERP_KEY_PREFIX))


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw order lines by the type of data quality issue in their amount."""
    amount, quantity, price = map(widened, SALES_MEASURES)
    branches = [
        (amount.isNull(), "missing"),
        (amount <= 0, "not_positive"),
        (amount != quantity * F.abs(price), "mismatch"),
    ]
    issue_type = logic.case_when(branches, default="none").alias("trouble")
    sales_df = read_extract(spark, data_dir, SALES)
    return sales_df.groupBy(issue_type).agg(count("*").alias("row_count"))


def map_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw product versions with a non-null, unmapped product line code."""
    label = text.map_codes("prd_line", rules.PRODUCT_LINES, default=rules.UNKNOWN)
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return products_df.where(col("prd_line").isNotNull() & (label == rules.UNKNOWN))


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of raw record counts per customer id."""
    counts_df = relational.group_count(
        read_extract(spark, data_dir, CUSTOMERS), ["cst_id"]
    )
    return relational.group_count(counts_df.toDF("cst_id", "records"), ["records"])


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per product."""
    return relational.group_count(read_extract(spark, data_dir, SALES), ["sls_prd_key"])


def group_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product keys that have more than one version."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return relational.group_having(products_df, ["prd_key"], col("row_count") > 1)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of category and product line."""
    versions_df = Layers.of_extracts(spark, data_dir).silver(PRODUCTS)
    return relational.distinct_rows(versions_df, ["cat_id", "prd_line"])


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the silver customers by last name, first name and id."""
    customers_df = Layers.of_extracts(spark, data_dir).silver(CUSTOMERS)
    names_df = customers_df.select("cst_id", "cst_firstname", "cst_lastname")
    return relational.sort_rows(names_df, [3, 2, 1])


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw customers by id, keeping the latest record (silver keeps the earliest)."""
    customers_df = read_extract(spark, data_dir, CUSTOMERS)
    return dedupe.dedupe_by_key(
        customers_df, ["cst_id"], ["cst_create_date"], keep="last"
    )


def next_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next version's cost to each raw product version."""
    order_by = ["prd_start_dt", *VERSION_TIE_BREAKERS]
    versions_df = read_extract(spark, data_dir, PRODUCTS).drop("prd_end_dt")
    partition_by = [text.match_key("prd_key")]
    return sequences.next_value(
        versions_df, "prd_cost", partition_by, order_by, "next_cost"
    )


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an order dimension with gapless surrogate keys, ordered by earliest date and number."""
    lines_df = (
        Layers.of_extracts(spark, data_dir).silver(SALES).dropna(subset="sls_ord_num")
    )
    orders_df = lines_df.groupBy(
        text.match_key("sls_ord_num").alias("order_number")
    ).agg(F.min("sls_order_dt").alias("order_date"))
    return numbering.assign_surrogate_key(
        orders_df, ["order_date", "order_number"], "order_key"
    )
