"""DataFrame-level cleansing transformations."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, trim

from smeltery.functions import rules
from smeltery.functions.dates import load_timestamp
from smeltery.functions.logic import ColumnOrName
from smeltery.operators.sequences import next_value
from smeltery.schemas import LOADED_AT


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given string columns."""
    return df.withColumns({column: trim(column) for column in columns})


def split_product_key(
    df: DataFrame, column: str, category_col: str = "cat_id"
) -> DataFrame:
    """Split a product key into its category code (`category_col`) and product number (`column`)."""
    return df.withColumns(
        {
            category_col: rules.category_code(column),
            column: rules.product_number(column),
        }
    )


def derive_validity(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    start_col: str,
    end_col: str,
    tie_breakers: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Derive SCD Type 2 validity ranges per key, ending each version the day before the next starts.

    The latest version is open-ended, with a null end date. Existing `end_col` values are overwritten.
    """
    with_next_start = next_value(
        df, start_col, keys, [start_col, *tie_breakers], "_next_start"
    )
    end_date = date_sub(col("_next_start").cast("date"), 1)
    ranges = with_next_start.withColumns(
        {start_col: col(start_col).cast("date"), end_col: end_date}
    )
    return ranges.drop("_next_start")


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, i.e. those with a null end date."""
    return df.where(col(end_col).isNull())


def with_load_timestamp(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add the load timestamp audit column to every row."""
    return df.withColumn(LOADED_AT, load_timestamp(as_of))
