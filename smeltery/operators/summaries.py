"""Exact aggregates and distinct counts per key, with task size independent of table size."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from smeltery.functions.logic import ColumnOrName, as_column
from smeltery.functions.numbers import total
from smeltery.operators.skew import repartition_for_rows, find_hot_keys

# An aggregate function that can merge its own partial results, such as sum, and its input column.
Measure = tuple[Callable[[str], Column], ColumnOrName]


def summarize(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Measure],
    distinct: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Return one row per `key` with a distinct count for each of `distinct`, then the `measures`.

    Rows are repartitioned by key before aggregation. Hot keys are salted by value, so the partial
    distinct counts are additive. `df` is read more than once: materialize it if it is expensive.
    """
    distinct = distinct or {}
    hot_keys = find_hot_keys(df, [key])
    values = {**distinct, **{name: value for name, (_, value) in measures.items()}}
    rows = df.select(
        key, *(as_column(value).alias(name) for name, value in values.items())
    )
    if len(distinct) > 1:
        # Expand to one row per distinct-count column. Only the first row carries the measures.
        first, *others = distinct
        projections = [
            struct(
                *(when(lit(name in included), col(name)).alias(name) for name in values)
            )
            for included in ([first, *measures], *([name] for name in others))
        ]
        rows = rows.select(key, inline(array(*projections)))
    salt_source = F.hash(*distinct) if distinct else spark_partition_id()
    salt = (
        {"_piece": pmod(salt_source, expr(hot_keys.pieces_sql(key)))}
        if hot_keys
        else {}
    )
    rows = repartition_for_rows(
        rows.withColumns(salt), hot_keys.rows * max(len(distinct), 1), key, *salt
    )

    agg_exprs = [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]
    if distinct:
        rows = rows.groupBy(key, *salt, *distinct).agg(*agg_exprs)
    partial_df = rows.groupBy(key, *salt).agg(
        *(count(n).alias(n) for n in distinct), *agg_exprs
    )
    if not hot_keys:
        return partial_df
    grouped = repartition_for_rows(partial_df, hot_keys.rows, key).groupBy(key)
    return grouped.agg(*(total(name).alias(name) for name in distinct), *agg_exprs)
