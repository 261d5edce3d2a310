"""Deduplicate rows by key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from smeltery.functions.logic import ColumnOrName, as_column
from smeltery.operators.skew import join_summary

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keep: Literal["first", "last"] = "first",
    drop_null_keys: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the first or last by `order_by`, sorted ascending with nulls first.

    The remaining columns break ties from left to right, so the result is deterministic. If given,
    `count_as` names an extra column holding the key's row count before deduplication.

    Uses an aggregate rather than a window function, so each task shuffles only one candidate row
    per key, however many duplicates there are.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    sort_cols = [
        col if isinstance(col, str) else as_column(col).alias(f"_order_{position}")
        for position, col in enumerate(order_by)
    ]
    key_and_sort_names = {*keys, *(col for col in order_by if isinstance(col, str))}
    row_struct = struct(
        *sort_cols, *(name for name in df.columns if name not in key_and_sort_names)
    )
    count_aggs = [count("*").alias(count_as)] if count_as else []
    filtered_df = df.dropna(subset=list(keys)) if drop_null_keys else df
    deduped_df = filtered_df.groupBy(*keys).agg(
        _KEEP_AGGREGATES[keep](row_struct).alias("_row"), *count_aggs
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduped_df.select(*output_cols, *([count_as] if count_as else []))


def get_latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return all rows with the maximum `version_col` for their key, including duplicates."""
    max_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return join_summary(df, max_versions, [*keys, version_col], "left_semi")
