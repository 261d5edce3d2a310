"""Examples of the scalar functions used by the rules, showing each distinct input and its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    lit,
    nullif,
    replace,
    substring,
    trim,
    upper,
)

from smeltery.functions import dates, numbers, text
from smeltery.operators.profiles import profile_rule_outcomes
from smeltery.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES, SALES_FEED
from smeltery.sources.extracts import FEED_LOAD_TIME, read_extract


def str_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces from first names. Tabs and non-breaking spaces are preserved."""
    customers_df = read_extract(spark, data_dir, CUSTOMERS)
    return profile_rule_outcomes(customers_df, ["cst_firstname"], trim("cst_firstname"))


def str_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert countries to uppercase, including accented characters."""
    return profile_rule_outcomes(
        read_extract(spark, data_dir, LOCATIONS), ["cntry"], upper("cntry")
    )


def str_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace hyphens in CRM product keys with underscores to match the ERP format."""
    normalized_key = replace("prd_key", lit("-"), lit("_"))
    return profile_rule_outcomes(
        read_extract(spark, data_dir, PRODUCTS), ["prd_key"], normalized_key
    )


def str_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sixth character of product keys, which should be the hyphen dropped on split."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return profile_rule_outcomes(products_df, ["prd_key"], substring("prd_key", 6, 1))


def str_len(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of product numbers on order lines, excluding trailing spaces."""
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(sales_df, ["sls_prd_key"], text.str_len("sls_prd_key"))


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer numbers into join keys."""
    customers_df = read_extract(spark, data_dir, CUSTOMERS)
    return profile_rule_outcomes(customers_df, ["cst_key"], text.match_key("cst_key"))


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null amounts with 0, matching how totals treat them."""
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(
        sales_df, ["sls_sales"], numbers.zero_if_null("sls_sales")
    )


def null_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero quantities with null to avoid division by zero."""
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(
        sales_df, ["sls_quantity"], nullif("sls_quantity", lit(0))
    )


def int_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute value of prices."""
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(
        sales_df, ["sls_price"], F.abs(numbers.widened("sls_price"))
    )


def int_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply quantity by price as 64-bit integers, since some results overflow 32 bits."""
    amount = numbers.widened("sls_quantity") * col("sls_price")
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(sales_df, ["sls_quantity", "sls_price"], amount)


def int_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide amount by quantity, truncating toward zero."""
    operands = ["sls_sales", "sls_quantity"]
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(sales_df, operands, numbers.int_divide(*operands))


def datetime_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast product version start timestamps to dates."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return profile_rule_outcomes(
        products_df, ["prd_start_dt"], col("prd_start_dt").cast("date")
    )


def int_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert integer order dates to dates."""
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(
        sales_df, ["sls_order_dt"], dates.int_to_date("sls_order_dt")
    )


def minus_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract one day from each product version's start timestamp."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return profile_rule_outcomes(
        products_df, ["prd_start_dt"], dates.subtract_days("prd_start_dt", 1)
    )


def load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each order delivery's extraction to the feed's load timestamp."""
    age_days = datediff(dates.load_timestamp(FEED_LOAD_TIME), "extracted_at")
    return profile_rule_outcomes(
        read_extract(spark, data_dir, SALES_FEED), ["extracted_at"], age_days
    )
