"""Boolean and conditional column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, equal_null, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: two nulls are equal, and the result is never null."""
    return ~equal_null(left, right)


def case_when(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Null conditions fall through."""
    first, *rest = branches
    case_expr = reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))
    return case_expr.otherwise(default)
