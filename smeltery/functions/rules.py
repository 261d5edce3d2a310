"""Column-level cleansing rules shared by loads, feeds, streams and previews."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, replace, substr, substring, when

from smeltery.functions.dates import load_timestamp
from smeltery.functions.logic import ColumnOrName, as_column
from smeltery.functions.numbers import int_divide, widened
from smeltery.functions.text import has_prefix, map_codes, match_key_sql

# Mappings from source codes to report labels. Reports depend on the exact spelling.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "GERMANY": "Germany",
    "US": "United States",
    "USA": "United States",
}
UNKNOWN = "N/A"
UNKNOWN_LABEL = "n/a"

# The prefix on ERP customer numbers, and the default for a missing product cost.
ERP_KEY_PREFIX = "NAS"
DEFAULT_COST = 0


def standardize_marital_status(code: ColumnOrName) -> Column:
    """Map a marital status code to Single, Married or n/a."""
    return map_codes(code, MARITAL_STATUSES, UNKNOWN_LABEL)


def standardize_crm_gender(code: ColumnOrName) -> Column:
    """Map a CRM gender code to Female, Male or N/A.

    The CRM only uses single-letter codes, so full words map to N/A.
    """
    return map_codes(code, CRM_GENDERS, UNKNOWN)


def standardize_erp_gender(code: ColumnOrName) -> Column:
    """Map an ERP gender code (a single letter or a full word) to Female, Male or N/A."""
    return map_codes(code, ERP_GENDERS, UNKNOWN)


def standardize_product_line(code: ColumnOrName) -> Column:
    """Map a product line code to its name, or N/A if it is unrecognized."""
    return map_codes(code, PRODUCT_LINES, UNKNOWN)


def standardize_country(country: ColumnOrName) -> Column:
    """Map known country codes to names, leaving other values unchanged."""
    return map_codes(country, COUNTRIES, as_column(country))


def category_code(product_key: ColumnOrName) -> Column:
    """Extract the first five characters of a CRM product key, formatted as an ERP category id."""
    return replace(substring(product_key, 1, 5), lit("-"), lit("_"))


def product_number(product_key: ColumnOrName) -> Column:
    """Extract the product number that follows the category code in a CRM product key.

    Order lines reference products by this number.
    """
    return substr(product_key, lit(7))


def strip_key_prefix(key: ColumnOrName, prefix: str = ERP_KEY_PREFIX) -> Column:
    """Remove one leading `prefix` from the key, ignoring case."""
    stripped_key = substr(key, lit(len(prefix) + 1))
    return when(has_prefix(key, prefix), stripped_key).otherwise(as_column(key))


def strip_key_separators(key: ColumnOrName, separator: str = "-") -> Column:
    """Remove every occurrence of `separator` from the key."""
    return replace(key, lit(separator))


def fill_missing_cost(cost: ColumnOrName) -> Column:
    """Replace a null cost with the default. Negative costs are left unchanged."""
    return coalesce(cost, lit(DEFAULT_COST))


def nullify_future_dates(
    date_col: ColumnOrName, as_of: datetime | None = None
) -> Column:
    """Replace dates after `as_of` with null. Implausibly old dates are left unchanged."""
    date_col = as_column(date_col)
    return when(date_col <= load_timestamp(as_of).cast("date"), date_col)


def repair_sales_amount(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return quantity * abs(price). If either is null, fall back to the raw amount if positive."""
    raw_amount = widened(amount)
    return coalesce(
        widened(quantity) * F.abs(widened(price)), when(raw_amount > 0, raw_amount)
    )


def repair_unit_price(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return the raw price if positive, otherwise amount / quantity truncated toward zero.

    Pass the raw amount, not the repaired one. The two repairs are independent, so their results
    can still be inconsistent.
    """
    raw_price = widened(price)
    return when(raw_price > 0, raw_price).otherwise(int_divide(amount, quantity))


def prefer_source_sql(primary: str, fallback: str, unknown: str = UNKNOWN_LABEL) -> str:
    """Return the SQL equivalent of `prefer_source`, for use in view definitions."""
    is_known_sql = f"{match_key_sql(primary)} <> {unknown.upper()!r}"
    return f"coalesce(if({is_known_sql}, {primary}, NULL), {fallback}, {unknown!r})"


def prefer_source(primary: str, fallback: str, unknown: str = UNKNOWN_LABEL) -> Column:
    """Return the primary source's value, or the fallback's if it is null or `unknown`."""
    return expr(prefer_source_sql(primary, fallback, unknown))
