"""Skew-aware lead, lag and row numbers within ordered groups.

A window function processes each group in a single task, which is fine for normal-sized groups. Rows
with hot keys are numbered across the cluster instead, and their lead and lag values come from a
self-join on the offset row number.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, row_number

from smeltery.functions.logic import ColumnOrName, as_column
from smeltery.operators.numbering import assign_surrogate_key
from smeltery.operators.skew import HotKeys, find_hot_keys, join_summary


class OffsetColumn(NamedTuple):
    """The value of `column` at a row offset of `distance`: lead if positive, lag if negative."""

    column: str
    distance: int


def sequence_rows(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    neighbours: Mapping[str, OffsetColumn],
    position: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the lead/lag columns in `neighbours` and an optional per-group row number, `position`.

    Null keys form a group. Pass `hot_keys` to reuse hot keys already detected for the same `keys`.
    """
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return _sequence_by_window(df, keys, order_by, neighbours, position)
    non_hot_df, hot_df = hot_keys.split(df, keys)
    return _sequence_by_window(
        non_hot_df, keys, order_by, neighbours, position
    ).unionByName(_sequence_by_row_number(hot_df, keys, order_by, neighbours, position))


def next_value(
    df: DataFrame,
    column: str,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Add the value of `column` from the next row in the group, or null for the last row."""
    return sequence_rows(df, keys, order_by, {name: OffsetColumn(column, 1)})


def _sequence_by_window(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    neighbours: Mapping[str, OffsetColumn],
    position: str | None,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    new_columns = {
        name: lead(*offset_column).over(window)
        for name, offset_column in neighbours.items()
    }
    if position:
        new_columns[position] = row_number().over(window).cast("bigint")
    return df.withColumns(new_columns)


def _sequence_by_row_number(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    neighbours: Mapping[str, OffsetColumn],
    position: str | None,
) -> DataFrame:
    group_keys = {f"_key_{i}": as_column(key) for i, key in enumerate(keys)}
    numbered_df = assign_surrogate_key(
        df.withColumns(group_keys), [*group_keys, *order_by], "_number"
    )
    result_df = numbered_df
    for name, (column, offset) in neighbours.items():
        shifted_df = numbered_df.select(
            *group_keys,
            (col("_number") - offset).alias("_number"),
            col(column).alias(name),
        )
        result_df = join_summary(
            result_df, shifted_df, ["_number", *group_keys], "left"
        )
    if position:
        group_starts = numbered_df.groupBy(*group_keys).agg(
            F.min("_number").alias("_first")
        )
        result_df = join_summary(result_df, group_starts, list(group_keys))
        result_df = result_df.withColumn(position, col("_number") - col("_first") + 1)
    return result_df.drop("_number", "_first", *group_keys)
