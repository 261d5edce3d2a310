"""Projection, grouping and sorting that compare normalized strings, as the source systems do."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    size,
    struct,
)
from pyspark.sql.types import StringType

from smeltery.functions.logic import ColumnOrName, as_column
from smeltery.functions.text import match_key
from smeltery.operators.skew import split_large_groups

_MAX_SET_ROWS = 10_000


def is_text(df: DataFrame, column: str) -> bool:
    """Return whether the column has a string type."""
    return isinstance(df.schema[column].dataType, StringType)


def comparison_key(df: DataFrame, column: str) -> Column:
    """Return the column to compare on: normalized if it is a string, otherwise unchanged."""
    return match_key(column) if is_text(df, column) else col(column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, with each row's source name in a leading `label_col` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(dfs: Mapping[Hashable, DataFrame]) -> dict[Hashable, int]:
    """Count the rows of each DataFrame in a single job."""
    tagged_df = union_all(
        df.select(lit(i).alias("n")) for i, df in enumerate(dfs.values())
    )
    counts = dict(tagged_df.groupBy("n").count().collect())
    return {name: counts.get(i, 0) for i, name in enumerate(dfs)}


def project_rename(
    df: DataFrame, columns: Mapping[str, str], keep: Iterable[str] = ()
) -> DataFrame:
    """Select `columns`, which maps each new name to a column or SQL expression, and then `keep`."""
    return df.selectExpr(
        *(f"{source} AS {name}" for name, source in columns.items()), *keep
    )


def with_columns_no_pushdown(
    df: DataFrame, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown so that later filters reuse the values.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. This repeats expensive work and can exceed the JVM's code size limits. Filters on a
    generator's output cannot be pushed below it, so the values are passed through one.
    """
    values_struct = struct(
        *(as_column(value).alias(name) for name, value in columns.items())
    )
    exploded_df = df.withColumn("_values", explode(array(values_struct)))
    return exploded_df.withColumns(
        {name: col("_values")[name] for name in columns}
    ).drop("_values")


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row_count per key. Nulls form a group; string keys show the minimum raw value."""
    # Pre-aggregating by raw value keeps the pass over all rows in a hash aggregate.
    raw_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    if not any(is_text(df, key) for key in keys):
        return raw_counts
    return (
        raw_counts.groupBy(*(comparison_key(df, key).alias(f"_{key}") for key in keys))
        .agg(
            F.min(struct(*keys)).alias("_spelling"),
            F.sum("row_count").alias("row_count"),
        )
        .select("_spelling.*", "row_count")
    )


def group_having(df: DataFrame, keys: Sequence[str], predicate: Column) -> DataFrame:
    """Filter the result of `group_count` by a predicate on the keys and row_count."""
    return group_count(df, keys).where(predicate)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and deduplicate `columns`, keeping the minimum raw value of equivalent strings."""
    return group_count(df, columns).drop("row_count")


def count_distinct_by_key(
    df: DataFrame,
    key: str,
    count_exprs: Mapping[str, Column],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the aggregates in `also` and the named distinct counts for each non-null key.

    With multiple distinct counts, Spark shuffles each row once per count. `collect_set` is far
    cheaper for many small groups, so only groups too large for a set use `count_distinct`.
    """
    small_groups_df, large_groups_df = split_large_groups(
        df.dropna(subset=key), key, _MAX_SET_ROWS
    )
    set_sizes = [
        size(collect_set(value)).cast("bigint").alias(name)
        for name, value in count_exprs.items()
    ]
    small_group_counts = small_groups_df.groupBy(key).agg(*also, *set_sizes)
    if large_groups_df is None:
        return small_group_counts
    distinct_counts = [
        count_distinct(value).alias(name) for name, value in count_exprs.items()
    ]
    return small_group_counts.union(
        large_groups_df.groupBy(key).agg(*also, *distinct_counts)
    )


def sort_rows(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Sort ascending, nulls first, by the columns at the given 1-based positions."""
    return df.orderBy(
        *(comparison_key(df, df.columns[position - 1]) for position in positions)
    )
