"""Data-quality checks. Each returns the failing rows, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, when

from smeltery.functions.logic import any_of
from smeltery.functions.text import Side, has_stray_spaces
from smeltery.operators.joins import Lookup, count_matches
from smeltery.operators.relational import comparison_key, group_having


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their row_count."""
    has_null = any_of(col(key).isNull() for key in keys)
    return group_having(df, keys, (col("row_count") > 1) | has_null)


def check_whitespace(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    side: Side = "leading",
) -> DataFrame:
    """Return one row per untrimmed value, with the `keep` columns, column_name and raw_value."""
    unpivoted_df = check_whitespace_any(df, columns, side).unpivot(
        list(keep), list(columns), "column_name", "raw_value"
    )
    return unpivoted_df.where(has_stray_spaces("raw_value", side))


def check_whitespace_any(
    df: DataFrame, columns: Sequence[str], side: Side = "leading"
) -> DataFrame:
    """Return the full rows in which any of `columns` has untrimmed spaces."""
    return df.where(any_of(has_stray_spaces(column, side) for column in columns))


def check_missing(df: DataFrame, column: str, default: Column) -> DataFrame:
    """Return the rows where `column` is null, swapping it for a replacement column of `default`."""
    return (
        df.where(col(column).isNull()).withColumn("replacement", default).drop(column)
    )


def check_date_range(
    df: DataFrame, column: str, min_date: date, max_date: date
) -> DataFrame:
    """Return the rows outside [`min_date`, `max_date`], with problem set to too_early or future."""
    date_col = col(column)
    problem = when(date_col < min_date, "too_early").otherwise("future")
    return df.where((date_col < min_date) | (date_col > max_date)).withColumn(
        "problem", problem
    )


def check_join_fanout(joined_df: DataFrame, key: str) -> DataFrame:
    """Return the keys duplicated after a join, with their row_count. String keys are normalized."""
    grouped = joined_df.groupBy(comparison_key(joined_df, key).alias(key))
    return grouped.agg(count("*").alias("row_count")).where(col("row_count") > 1)


def check_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, Lookup], label_col: str = "missing_from"
) -> DataFrame:
    """Return each orphan fact row once per dimension it has no match in. Null keys never match.

    The fact is scanned once for all dimensions, whereas anti joins would scan it once per dimension.
    """
    match_counts_df = count_matches(
        fact, {f"_in_{name}": lookup for name, lookup in dimensions.items()}
    )
    orphan_conditions = {name: col(f"_in_{name}") == 0 for name in dimensions}
    return _find_orphan_rows(match_counts_df, orphan_conditions, label_col).select(
        label_col, *fact.columns
    )


def check_null_keys(
    fact: DataFrame, keys: Mapping[str, str], label_col: str = "missing_from"
) -> DataFrame:
    """Return each fact row once per dimension whose foreign key is null.

    For keys that were just looked up, this is equivalent to `check_foreign_keys` but needs no join.
    """
    return _find_orphan_rows(
        fact, {name: col(key).isNull() for name, key in keys.items()}, label_col
    )


def _find_orphan_rows(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    dimension_name = explode(
        array(*(when(is_orphan, name) for name, is_orphan in conditions.items()))
    )
    return (
        df.where(any_of(conditions.values()))
        .select(dimension_name.alias(label_col), "*")
        .dropna(subset=label_col)
    )
