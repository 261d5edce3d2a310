"""Date and TIMESTAMP_NTZ helpers. Only the current time depends on the session time zone."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    last_day,
    lit,
    localtimestamp,
    make_date,
    make_dt_interval,
    raise_error,
    trunc,
    when,
)

from smeltery.functions.logic import ColumnOrName, as_column, case_when
from smeltery.functions.text import str_len


def int_to_date(date_int: ColumnOrName) -> Column:
    """Convert an eight-digit yyyyMMdd integer to a date, or null if it is invalid.

    This runs three times per order line, so it uses arithmetic: string parsing is several times
    slower and throws an exception internally for each invalid value.
    """
    date_int = as_column(date_int)
    year = (date_int / 10000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    is_in_range = (
        date_int.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
    )
    is_valid_day = (day <= 28) | (
        day <= F.day(last_day(make_date(year, month, lit(1))))
    )
    return when(is_in_range, when(is_valid_day, make_date(year, month, day)))


def int_date_status(date_int: ColumnOrName) -> Column:
    """Classify a yyyyMMdd integer as `missing`, `wrong_length`, `impossible` or `valid`."""
    date_int = as_column(date_int)
    return case_when(
        [
            (date_int.isNull() | (date_int == 0), "missing"),
            (str_len(date_int) != 8, "wrong_length"),
            (int_to_date(date_int).isNull(), "impossible"),
        ],
        default="valid",
    )


def parse_int_date(
    date_int: ColumnOrName, on_invalid: Literal["null", "error"] = "error"
) -> Column:
    """Parse a yyyyMMdd integer, handling invalid dates such as 20230230 according to `on_invalid`.

    Zero and values that are not eight characters long are treated as missing and always yield null.
    """
    if on_invalid == "null":
        return int_to_date(date_int)
    if on_invalid != "error":
        raise ValueError(f"on_invalid must be 'null' or 'error', not {on_invalid!r}")
    error_expr = raise_error(format_string("%s is not a yyyyMMdd day", date_int))
    return when(int_date_status(date_int) == "impossible", error_expr).otherwise(
        int_to_date(date_int)
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return the number of calendar months since year 0, for computing month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def subtract_days(timestamp: ColumnOrName, days: int) -> Column:
    """Subtract whole days from a timestamp, preserving the time of day."""
    return as_column(timestamp) - make_dt_interval(lit(days))


def descending_timestamp_key(timestamp: ColumnOrName) -> Column:
    """Return an ascending sort key that orders TIMESTAMP_NTZ values from latest to earliest."""
    return load_timestamp(datetime(1970, 1, 1)) - as_column(timestamp)


def load_timestamp(as_of: datetime | None = None) -> Column:
    """Return `as_of` as a TIMESTAMP_NTZ, defaulting to the session's current local time."""
    if as_of is None:
        return localtimestamp()
    return lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
