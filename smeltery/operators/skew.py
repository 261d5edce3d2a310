"""Hot key detection, and join and partitioning helpers for skewed data."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, pmod, posexplode, xxhash64

from smeltery.functions.logic import ColumnOrName, all_of
from smeltery.storage.scratch import materialize

# Session config for the row count up to which a group is never treated as hot.
MIN_HOT_ROWS_SETTING = "spark.smeltery.minHotRows"
MIN_HOT_ROWS = 20_000
# Session config for the maximum number of rows a task should sort, aggregate or hold in memory.
TASK_ROWS_SETTING = "spark.smeltery.taskRows"
TASK_ROWS = 500_000

_BUCKETS_PER_TASK = 8
_MIN_BUCKETS = 256
# Salts per task's fair share of a hot key's rows, since several salts may hash to the same task.
_SALTS_PER_FAIR_SHARE = 4


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets that contain a hot key, with the number of salts for each in `pieces`.

    Falsy if there are none. Other keys in the same bucket are also treated as hot, which costs a
    little time but never changes a result. `rows` is the total row count, including non-hot keys.
    """

    pieces: Mapping[int, int] = field(default_factory=dict)
    bucket_count: int = _MIN_BUCKETS
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def split(
        self, df: DataFrame, keys: Sequence[ColumnOrName]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (rows with non-hot keys, rows with hot keys)."""
        is_hot = _bucket(keys, self.bucket_count).isin(*self.pieces)
        return df.where(~is_hot), df.where(is_hot)

    def pieces_sql(self, key_sql: str) -> str:
        """Build SQL for the number of salts of the key expression `key_sql`; 1 if it is not hot."""
        bucket_sql = f"pmod(xxhash64({key_sql}), {self.bucket_count})"
        hot_buckets, salt_counts = (
            ", ".join(map(str, values))
            for values in (self.pieces, self.pieces.values())
        )
        index_sql = f"int(array_position(array({hot_buckets}), {bucket_sql}))"
        return f"if({bucket_sql} IN ({hot_buckets}), try_element_at(array({salt_counts}), greatest({index_sql}, 1)), 1)"


def find_hot_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> HotKeys:
    """Find the keys, including null, with more than a shuffle partition's fair share of the rows.

    Only the key columns are read, and they are counted in a few hash buckets per partition. Neither
    the shuffle nor the collected counts therefore grow with key cardinality.
    """

    def count_by_bucket(bucket_count: int) -> list[dict[int, int]]:
        return [dict(sorted(df.groupBy(_bucket(keys, bucket_count)).count().collect()))]

    return _detect_hot_keys(df.sparkSession, count_by_bucket)[0]


def find_hot_keys_of_each(df: DataFrame, keys: Sequence[ColumnOrName]) -> list[HotKeys]:
    """Find the hot keys of each key column separately, like `find_hot_keys`, in a shared scan."""
    if len(keys) < 2:
        return [find_hot_keys(df, [key]) for key in keys]

    def count_by_bucket(bucket_count: int) -> list[dict[int, int]]:
        bucketed_df = df.select(
            posexplode(array(*(_bucket([key], bucket_count) for key in keys)))
        )
        bucket_sizes = [{} for _ in keys]
        for key_index, bucket, size in sorted(
            bucketed_df.groupBy(*bucketed_df.columns).count().collect()
        ):
            bucket_sizes[key_index][bucket] = size
        return bucket_sizes

    return _detect_hot_keys(df.sparkSession, count_by_bucket)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() >= 0


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def split_large_groups(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows` rows and larger groups (None if there are none).

    This counts every group, so it is more expensive than `find_hot_keys`. In return, the small
    groups have a fixed size bound and can safely be collected into arrays.
    """
    group_sizes = df.groupBy(key).count()
    large_keys = materialize(
        group_sizes.where(col("count") > max_rows).select(key), "large-groups"
    )
    if large_keys.isEmpty():
        return df, None
    return join_summary(df, large_keys, [key], "left_anti"), join_summary(
        df, large_keys, [key], "left_semi"
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with one row per group, using exact, null-safe key equality.

    Use this wherever the same keys are grouped just before or after the join. Spark would plan a
    plain join in the same stage as the aggregate, where a skewed partition cannot be split.
    Null-safe keys give the join its own shuffles.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(summary_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def required_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of partitions that keeps tasks within the per-task row limit."""
    return ceil(row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))


def repartition_for_rows(
    df: DataFrame, row_count: int, *keys: ColumnOrName
) -> DataFrame:
    """Repartition by `keys` into enough partitions for `row_count`, before a join or aggregation.

    Adaptive query execution coalesces small partitions, but never adds any when all are too large.
    """
    num_partitions = required_partitions(df.sparkSession, row_count)
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, get_shuffle_partitions(df.sparkSession)), *keys
    )


def _detect_hot_keys(
    spark: SparkSession, count_by_bucket: Callable[[int], list[dict[int, int]]]
) -> list[HotKeys]:
    """Detect hot keys. `count_by_bucket` maps a bucket count to each key's rows per bucket."""
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    bucket_count = max(_MIN_BUCKETS, _BUCKETS_PER_TASK * get_shuffle_partitions(spark))
    histograms = count_by_bucket(bucket_count)
    total_rows = sum(histograms[0].values())
    if (
        required_buckets := _BUCKETS_PER_TASK * required_partitions(spark, total_rows)
    ) > 2 * bucket_count:
        bucket_count, histograms = required_buckets, count_by_bucket(required_buckets)
    threshold = max(_BUCKETS_PER_TASK * total_rows / bucket_count, min_rows)

    def compute_salt_counts(bucket_sizes: dict[int, int]) -> dict[int, int]:
        hot_buckets = {
            bucket: size for bucket, size in bucket_sizes.items() if size > threshold
        }
        return {
            bucket: ceil(_SALTS_PER_FAIR_SHARE * size / threshold)
            for bucket, size in hot_buckets.items()
        }

    return [
        HotKeys(compute_salt_counts(bucket_sizes), bucket_count, total_rows)
        for bucket_sizes in histograms
    ]


def _bucket(keys: Sequence[ColumnOrName], bucket_count: int) -> Column:
    return pmod(xxhash64(*keys), lit(bucket_count))
