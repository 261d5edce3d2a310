"""Integer arithmetic for amounts and counts, with identical results with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from smeltery.functions.logic import ColumnOrName, as_column


def widened(number: ColumnOrName) -> Column:
    """Cast to bigint so that multiplying two 32-bit values cannot overflow."""
    return as_column(number).cast("bigint")


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def total(number: ColumnOrName) -> Column:
    """Sum the values in a group, treating nulls as 0."""
    return zero_if_null(F.sum(number))


def int_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and truncate toward zero. Return null if the divisor is 0."""
    quotient = call_function("div", widened(dividend), widened(divisor))
    return when(as_column(divisor) != 0, quotient)
