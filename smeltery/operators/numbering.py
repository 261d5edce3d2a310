"""Global gap-free row numbers, ranks and running totals, without a single-partition window.

Rows are range-partitioned by the sort order. Each partition is numbered independently and then
offset by the total size of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from smeltery.functions.logic import ColumnOrName
from smeltery.functions.numbers import zero_if_null, total
from smeltery.operators.skew import join_summary
from smeltery.storage.scratch import materialize

# monotonically_increasing_id stores the row position within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

# In a view, duplicate rows are numbered in batches of this size, which can run in different tasks.
_COPIES_PER_RUN = 65_536


def assign_surrogate_key(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Add a leading bigint column that numbers the rows from `start`, without gaps.

    Ties on `order_by` are broken arbitrarily. The result is backed by a scratch table, so the
    numbers are stable across evaluations.
    """
    partitioned_df = _range_partition_with_positions(df, order_by)
    surrogate_key = _partition_offset(partitioned_df, lit(1)) + col("_position") + start
    return partitioned_df.select(surrogate_key.alias(name), *df.columns)


def running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: dict[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each integer expression in `totals`."""
    partitioned_df = _range_partition_with_positions(df, order_by)
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = [
        (
            _partition_offset(partitioned_df, value)
            + zero_if_null(F.sum(value).over(cumulative_window))
        ).alias(name)
        for name, value in totals.items()
    ]
    return partitioned_df.select(*df.columns, *cumulative_sums)


def rank_descending(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value. Ties share a rank."""
    materialized_df = materialize(df, "ranked")
    value_counts = materialized_df.groupBy(column).agg(count("*").alias("_ties"))
    cumulative_counts = running_total(
        value_counts, [desc(column)], {"_reached": col("_ties")}
    )
    ranks = cumulative_counts.select(
        column, (col("_reached") - col("_ties") + 1).alias(name)
    )
    return join_summary(materialized_df, ranks, [column])


def surrogate_key_sql(
    query: str, name: str, columns: Sequence[str], num_partitions: int
) -> str:
    """Build SQL that assigns surrogate keys, for use in view definitions.

    `query` must return `columns`, a sort key `place` and each row's multiplicity `copies`.

    A view cannot materialize anything, so its range partitioning must be deterministic. The range
    bounds are the rows whose hash, modulo the row count, is below `num_partitions`. This is a
    repeatable sample of about `num_partitions` rows in total, regardless of input partitioning.
    Each row finds its range by binary search. Duplicates stay collapsed into one row with a count
    until the final step. Every branch of the plan uses that count, so they all reuse one shuffle
    and `query` runs only once.

    Only the key column depends on the numbering, so Spark prunes it when the key is not selected.
    """
    search_steps = ", ".join(
        str(1 << bit) for bit in reversed(range((2 * num_partitions - 1).bit_length()))
    )
    column_list = ", ".join(columns)
    return f"""
        WITH counted AS (
            SELECT {column_list}, place, sum(copies) AS copies FROM ({query}) GROUP BY ALL
        ), cut_points AS (
            SELECT place FROM counted
            WHERE pmod(xxhash64(place, copies), (SELECT count_if(copies > 0) + 1 FROM counted))
                < {num_partitions}
        ), searchable AS (
            SELECT *, (SELECT sort_array(collect_set(place)) FROM cut_points) AS cuts
            FROM counted
        ), sliced AS (
            SELECT {column_list}, place, copies, aggregate(
                array({search_steps}), 0,
                (passed, step) -> if(get(cuts, passed + step - 1) <= place, passed + step, passed)
            ) AS slice
            FROM searchable
        ), offsets AS (
            SELECT slice, sum(sum(copies)) OVER (ORDER BY slice) - sum(copies) AS earlier
            FROM sliced GROUP BY slice
        ), spans AS (
            SELECT /*+ BROADCAST(offsets) */ {column_list}, place, copies, earlier + sum(copies) OVER (
                PARTITION BY slice ORDER BY place, {column_list} ROWS UNBOUNDED PRECEDING
            ) AS last_key
            FROM sliced LEFT JOIN offsets USING (slice)
        ), runs AS (
            SELECT /*+ REBALANCE(spread) */ {column_list}, copies, last_key, run,
                hash(place, run) AS spread
            FROM spans LATERAL VIEW explode(sequence(0, copies - 1, {_COPIES_PER_RUN})) AS run
        )
        SELECT last_key - copy AS {name}, {column_list}
        FROM runs
        LATERAL VIEW explode(sequence(run, least(run + {_COPIES_PER_RUN}, copies) - 1)) AS copy
    """


def _range_partition_with_positions(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows, adding the partition ID `_slice` and a 0-based `_position` within it.

    Spark picks the range bounds from a random sample, so the result is materialized before anything
    is counted. The input partition ID is the last range key: it spreads large groups of tied rows
    over several partitions and, unlike a random salt, is stable across task retries.
    """
    partitioned_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().bitwiseAND(_POSITION_MASK).alias("_position"),
        )
    )
    return materialize(partitioned_df, "sorted")


def _partition_offset(partitioned_df: DataFrame, value: Column) -> Column:
    """Return the sum of `value` over all preceding partitions. Collects one sum per partition."""
    if len(partitioned_df.inputFiles()) <= 1:
        return lit(0).cast("bigint")
    sums = dict(partitioned_df.groupBy("_slice").agg(total(value)).collect())
    offsets = accumulate(
        (sums.get(partition_id, 0) for partition_id in range(max(sums, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
