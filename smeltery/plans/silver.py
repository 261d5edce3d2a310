"""The silver layer: each raw table is cleansed independently and given a load timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from smeltery import schemas
from smeltery.functions import rules
from smeltery.functions.dates import int_to_date, descending_timestamp_key
from smeltery.functions.text import match_key
from smeltery.operators.cleansing import (
    derive_validity,
    split_product_key,
    trim_columns,
    with_load_timestamp,
)
from smeltery.operators.dedupe import dedupe_by_key

# Sort columns that break ties between product versions with the same start time.
VERSION_TIE_BREAKERS = ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line")


def cleanse_customers(records: DataFrame) -> DataFrame:
    """Trim names and standardize marital status and gender codes in CRM customer records."""
    return trim_columns(records, ["cst_firstname", "cst_lastname"]).withColumns(
        {
            "cst_marital_status": rules.standardize_marital_status(
                "cst_marital_status"
            ),
            "cst_gndr": rules.standardize_crm_gender("cst_gndr"),
        }
    )


def latest_customer_records(feed: DataFrame) -> DataFrame:
    """Return the most recently extracted feed record for each customer, without cleansing it."""
    return dedupe_by_key(
        feed, ["cst_id"], [descending_timestamp_key("extracted_at"), "cst_create_date"]
    )


def sales_rules() -> dict[str, Column]:
    """Return the cleansing expressions for order lines, keyed by column name."""
    return {
        **{column: int_to_date(column) for column in schemas.SALES_DATES},
        "sls_sales": rules.repair_sales_amount(*schemas.SALES_MEASURES),
        "sls_price": rules.repair_unit_price(*schemas.SALES_MEASURES),
    }


def product_rules() -> dict[str, Column]:
    """Return the cleansing expressions for products, keyed by column name."""
    return {
        "prd_cost": rules.fill_missing_cost("prd_cost"),
        "prd_line": rules.standardize_product_line("prd_line"),
    }


def demographic_rules(as_of: datetime | None) -> dict[str, Column]:
    """Return the cleansing expressions for demographics, keyed by column name."""
    return {
        "cid": rules.strip_key_prefix("cid"),
        "bdate": rules.nullify_future_dates("bdate", as_of),
        "gen": rules.standardize_erp_gender("gen"),
    }


def location_rules() -> dict[str, Column]:
    """Return the cleansing expressions for locations, keyed by column name."""
    return {
        "cid": rules.strip_key_separators("cid"),
        "cntry": rules.standardize_country("cntry"),
    }


def cleanse_sales(lines: DataFrame) -> DataFrame:
    """Parse the integer dates of order lines, and repair their amounts and prices."""
    # Use a single projection so that each repair reads the raw values, not the other's output.
    return lines.withColumns(sales_rules())


def silver_customers(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Deduplicate to the earliest record per customer ID and cleanse it. Null IDs are dropped."""
    deduped = dedupe_by_key(bronze, ["cst_id"], ["cst_create_date"])
    return with_load_timestamp(cleanse_customers(deduped), as_of)


def silver_products(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Cleanse all product versions, ending each one the day before the next version starts.

    Source end dates are ignored because they overlap or precede their start dates. History is
    tracked by the full raw key, so a product that changes category starts a new history.
    """
    versions = derive_validity(
        bronze,
        [match_key("prd_key")],
        "prd_start_dt",
        "prd_end_dt",
        VERSION_TIE_BREAKERS,
    )
    cleansed = split_product_key(versions, "prd_key").withColumns(product_rules())
    return with_load_timestamp(cleansed, as_of).select(
        *schemas.SILVER[schemas.PRODUCTS].names
    )


def silver_sales(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Cleanse all order lines. Invalid values never drop a row or fail the load."""
    return with_load_timestamp(cleanse_sales(bronze), as_of)


def silver_demographics(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Cleanse ERP demographics, conforming keys to the CRM and nulling birthdates after `as_of`."""
    return with_load_timestamp(bronze.withColumns(demographic_rules(as_of)), as_of)


def silver_locations(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Cleanse ERP locations, conforming keys to the CRM and mapping country codes to names."""
    return with_load_timestamp(bronze.withColumns(location_rules()), as_of)


def silver_categories(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add the load timestamp to ERP product categories, leaving their values unchanged."""
    return with_load_timestamp(bronze, as_of)


TRANSFORMS = {
    schemas.CUSTOMERS: silver_customers,
    schemas.PRODUCTS: silver_products,
    schemas.SALES: silver_sales,
    schemas.DEMOGRAPHICS: silver_demographics,
    schemas.LOCATIONS: silver_locations,
    schemas.CATEGORIES: silver_categories,
}
