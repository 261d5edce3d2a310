"""Examples that apply each silver cleansing rule in isolation to its raw source column."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions import dates, rules
from smeltery.functions.text import match_key
from smeltery.operators import cleansing
from smeltery.operators.profiles import profile_rule_outcomes
from smeltery.plans.gold import DIM_CUSTOMERS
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
from smeltery.sources.extracts import EXTRACT_LOAD_TIME, read_extract


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the first and last names of all raw customer records."""
    customers_df = read_extract(spark, data_dir, CUSTOMERS)
    return cleansing.trim_columns(customers_df, ["cst_firstname", "cst_lastname"])


def standardize_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw marital status to its standardized label."""
    label = rules.standardize_marital_status("cst_marital_status")
    return profile_rule_outcomes(
        read_extract(spark, data_dir, CUSTOMERS), ["cst_marital_status"], label
    )


def standardize_crm_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw CRM gender value to its standardized label."""
    customers_df = read_extract(spark, data_dir, CUSTOMERS)
    return profile_rule_outcomes(
        customers_df, ["cst_gndr"], rules.standardize_crm_gender("cst_gndr")
    )


def standardize_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw ERP gender value to its standardized label."""
    demographics_df = read_extract(spark, data_dir, DEMOGRAPHICS)
    return profile_rule_outcomes(
        demographics_df, ["gen"], rules.standardize_erp_gender("gen")
    )


def standardize_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw product line to its standardized label."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return profile_rule_outcomes(
        products_df, ["prd_line"], rules.standardize_product_line("prd_line")
    )


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw country value to its standardized name."""
    locations_df = read_extract(spark, data_dir, LOCATIONS)
    return profile_rule_outcomes(
        locations_df, ["cntry"], rules.standardize_country("cntry")
    )


def split_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the category code out of the key of each raw product version."""
    return cleansing.split_product_key(
        read_extract(spark, data_dir, PRODUCTS), "prd_key"
    )


def default_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw cost to its silver value, filling in missing costs."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return profile_rule_outcomes(
        products_df, ["prd_cost"], rules.fill_missing_cost("prd_cost")
    )


def derive_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive validity dates for all raw product versions, leaving other columns unchanged."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return cleansing.derive_validity(
        products_df,
        [match_key("prd_key")],
        "prd_start_dt",
        "prd_end_dt",
        VERSION_TIE_BREAKERS,
    )


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver product versions with a null end date."""
    versions_df = Layers.of_extracts(spark, data_dir).silver(PRODUCTS)
    return cleansing.filter_current_versions(versions_df, "prd_end_dt")


def parse_int_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each integer due date, returning null for invalid dates."""
    due_date = dates.parse_int_date("sls_due_dt", on_invalid="null")
    return profile_rule_outcomes(
        read_extract(spark, data_dir, SALES), ["sls_due_dt"], due_date
    )


def repair_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each combination of amount, quantity and price to the repaired amount."""
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(
        sales_df, SALES_MEASURES, rules.repair_sales_amount(*SALES_MEASURES)
    )


def repair_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each combination of amount, quantity and price to the repaired price."""
    sales_df = read_extract(spark, data_dir, SALES)
    return profile_rule_outcomes(
        sales_df, SALES_MEASURES, rules.repair_unit_price(*SALES_MEASURES)
    )


def strip_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer number from each demographics id by stripping its prefix."""
    demographics_df = read_extract(spark, data_dir, DEMOGRAPHICS)
    return profile_rule_outcomes(
        demographics_df, ["cid"], rules.strip_key_prefix("cid")
    )


def strip_key_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer number from each location id by stripping its separators."""
    locations_df = read_extract(spark, data_dir, LOCATIONS)
    return profile_rule_outcomes(
        locations_df, ["cid"], rules.strip_key_separators("cid")
    )


def null_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each birthdate to its cleansed value, nullifying dates after the load time."""
    demographics_df = read_extract(spark, data_dir, DEMOGRAPHICS)
    return profile_rule_outcomes(
        demographics_df,
        ["bdate"],
        rules.nullify_future_dates("bdate", EXTRACT_LOAD_TIME),
    )


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CRM and ERP gender pair to its gold value, including customers with no ERP match."""
    layers = Layers.of_extracts(spark, data_dir)
    customers_df = DIM_CUSTOMERS.joined(*map(layers.silver, DIM_CUSTOMERS.inputs))
    return profile_rule_outcomes(
        customers_df, ["cst_gndr", "gen"], rules.prefer_source("cst_gndr", "gen")
    )
