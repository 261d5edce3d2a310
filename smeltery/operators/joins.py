"""Skew-aware equi-joins that follow the source systems' semantics.

String keys are normalized before comparison, null keys never match and duplicate keys fan out.
Full lookup tables never get a broadcast hint: Spark broadcasts a side that it measures to be small,
and shuffles otherwise.

Before a shuffle join, the left side's join keys are counted. Rows with a hot key (including null)
are then salted with their input partition ID, and the few matching lookup rows are replicated for
each salt. Adaptive query execution (AQE) detects skew by compressed size, so it would miss a key
whose rows are duplicates. The count also determines how many partitions the join needs to keep
sorts from spilling to disk.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    xxhash64,
)

from smeltery.functions.logic import all_of
from smeltery.functions.numbers import zero_if_null
from smeltery.operators.relational import comparison_key
from smeltery.operators.skew import (
    HotKeys,
    repartition_for_rows,
    find_hot_keys,
    find_hot_keys_of_each,
    join_summary,
    is_broadcast_enabled,
    required_partitions,
    will_be_broadcast,
)
from smeltery.session import run_in_parallel
from smeltery.storage.scratch import materialize

_SALT_COLUMNS = ("_key", "_piece", "_copy")
# Maximum size of the broadcast bitmap of duplicate keys, in 64-bit words.
_BITMAP_WORDS = 1 << 18
# Maximum rows to broadcast from a large lookup: about 10 MB, Spark's default broadcast threshold.
_POPULAR_ROWS = 50_000


class Lookup(NamedTuple):
    """A lookup table whose `key` column is joined to the `on` column of the left side."""

    rows: DataFrame
    on: str
    key: str
    hot_keys: HotKeys | None = None

    def measured(self) -> Self:
        """Return the lookup with its hot keys computed, so that multiple joins can reuse them."""
        if self.hot_keys is not None:
            return self
        return self._replace(hot_keys=find_hot_keys(_prepare_lookup(self), ["_match"]))

    def narrowed(self, df: DataFrame) -> Self:
        """Filter a large lookup to the keys in `df`, to avoid shuffling it for only a few keys."""
        if will_be_broadcast(self.rows):
            return self
        keys_df = materialize(
            df.select(comparison_key(df, self.on).alias("_wanted")).distinct(), "keys"
        )
        condition = comparison_key(self.rows, self.key) == col("_wanted")
        return self._replace(
            rows=materialize(self.rows.join(keys_df, condition, "semi"), "lookup")
        )


def inner_join_sources(df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Inner join `df` to every lookup, adding the lookups' non-key columns."""
    lookups = list(lookups)
    for lookup, skewed_keys in zip(
        lookups, _find_skewed_join_keys(df, lookups), strict=True
    ):
        df = _skew_aware_join(
            df, lookup.on, _prepare_lookup(lookup), skewed_keys, "inner"
        )
    return df


def left_enrich(
    df: DataFrame,
    lookups: Iterable[Lookup],
    keep_keys: bool = False,
    wide: bool = False,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Left join `df` to every lookup, adding the lookups' non-key columns (null if unmatched).

    Spark cannot split skewed partitions on the right side of a left join. Keys that are hot in a
    lookup, such as a placeholder ID, are therefore handled by a separate inner join, where it can.

    Set `wide` if the result will be written with all added columns rather than aggregated. The last
    join then uses a shuffled hash join, which holds each lookup partition in memory and avoids a
    sort. This needs fewer tasks, so values duplicated by earlier joins stay co-located and compress
    well. Rows with a frequent key also skip the first join's shuffle, and are matched by a small
    broadcast join after the last one. This scans `df` twice.

    If `df` is an expensive subset of stored data, pass that data as `drawn_from`. Keys are then
    counted there instead, and the broadcast optimization for frequent keys is skipped.
    """
    lookups = run_in_parallel(df.sparkSession, Lookup.measured, lookups)
    stats_source_df = df if drawn_from is None else drawn_from
    skew_per_lookup = _find_skewed_join_keys(stats_source_df, lookups)
    broadcast_df = None
    can_defer = len(lookups) > 1 and all(lookup.on in df.columns for lookup in lookups)
    if wide and can_defer and drawn_from is None:
        broadcast_df = _select_broadcast_rows(
            df, skew_per_lookup[0].rows, lookups[0], keep_keys
        )
    for lookup, skewed_keys in zip(lookups, skew_per_lookup, strict=True):
        lookup_df = _prepare_lookup(lookup, keep_keys)
        if lookup.hot_keys:
            non_hot_df, hot_df = lookup.hot_keys.split(lookup_df, ["_match"])
            joined_df = _skew_aware_join(
                _anti_join(df, lookup.on, hot_df),
                lookup.on,
                non_hot_df,
                skewed_keys,
                "left",
            )
            df = joined_df.union(
                _skew_aware_join(df, lookup.on, hot_df, skewed_keys, "inner")
            )
        elif broadcast_df is not None and lookup is lookups[0]:
            df = _join_non_broadcast_keys(
                df, lookup.on, lookup_df, skewed_keys, broadcast_df
            )
        else:
            build_side_rows = (
                lookup.hot_keys.rows if wide and lookup is lookups[-1] else 0
            )
            df = _skew_aware_join(
                df, lookup.on, lookup_df, skewed_keys, "left", build_side_rows
            )
    return df if broadcast_df is None else _join_broadcast_keys(df, broadcast_df)


def count_matches(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Add a named column per lookup with the number of matching lookup rows.

    This predicts a join's fan-out without producing the joined rows.
    """
    count_lookups = [
        unique_lookup(
            _prepare_lookup(lookup).groupBy("_match").count().toDF("_counted", name),
            lookup.on,
            "_counted",
        )
        for name, lookup in lookups.items()
    ]
    return left_enrich(df, count_lookups).fillna(0, list(lookups))


def flag_repeated_keys(df: DataFrame, lookup: Lookup, name: str) -> DataFrame:
    """Add a boolean column that flags rows which may have more than one match in the lookup.

    `df` is not shuffled. Its keys are tested against a bitmap of the duplicate keys' hashes, so
    there can be a few false positives but no false negatives. Both keys must have the same type.
    """
    word_index = expr(f"pmod(shiftright(_hash, 6), {_BITMAP_WORDS})")
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    hash_counts = (
        _prepare_lookup(lookup).groupBy(xxhash64("_match").alias("_hash")).count()
    )
    bitmap = (
        hash_counts.where("count > 1")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    return (
        df.withColumn("_hash", xxhash64(comparison_key(df, lookup.on)))
        .join(broadcast(bitmap), word_index == col("_word"), "left")
        .withColumn(name, zero_if_null("_bits").bitwiseAND(bit_mask) != 0)
        .drop("_hash", "_word", "_bits")
    )


def lookup_surrogate_keys(
    fact: DataFrame, dimensions: Mapping[str, Lookup]
) -> DataFrame:
    """Replace natural keys with the named surrogate keys. Unmatched rows get a null key."""
    key_maps = [
        lookup._replace(rows=lookup.rows.select(lookup.key, surrogate_key))
        for surrogate_key, lookup in dimensions.items()
    ]
    return left_enrich(fact, key_maps).drop(*(lookup.on for lookup in key_maps))


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the fact table to each dimension on the named surrogate key."""
    return left_enrich(
        fact, [unique_lookup(dim_df, key, key) for key, dim_df in dimensions.items()]
    )


def unique_lookup(rows: DataFrame, on: str, key: str) -> Lookup:
    """Create a lookup from rows with unique keys, skipping hot key detection."""
    return Lookup(rows, on, key, HotKeys())


def _find_skewed_join_keys(df: DataFrame, lookups: list[Lookup]) -> list[HotKeys]:
    """For each lookup, find the keys of `df` that would skew its join."""
    shuffle_cols = [
        None if will_be_broadcast(_prepare_lookup(lookup, keep_key=True)) else lookup.on
        for lookup in lookups
    ]
    join_keys = {on: comparison_key(df, on) for on in shuffle_cols if on}
    hot_keys_by_col = dict(
        zip(join_keys, find_hot_keys_of_each(df, list(join_keys.values())), strict=True)
    )
    return [hot_keys_by_col.get(on, HotKeys()) for on in shuffle_cols]


def _skew_aware_join(
    df: DataFrame,
    on: str,
    lookup_df: DataFrame,
    skewed_keys: HotKeys,
    how: str,
    build_side_rows: int = 0,
) -> DataFrame:
    """Join with salting. Pass the lookup's row count as `build_side_rows` to allow a hash join."""
    spark = df.sparkSession
    left_keys, right_keys = [comparison_key(df, on)], [col("_match")]
    if skewed_keys:
        salt = expr(f"pmod(spark_partition_id(), {skewed_keys.pieces_sql('_key')})")
        df = df.withColumn("_key", comparison_key(df, on)).withColumn("_piece", salt)
        # Equal numbers only have the same hash if they have the same type.
        num_salts_sql = skewed_keys.pieces_sql(
            f"try_cast(_match AS {df.schema[on].dataType.simpleString()})"
        )
        lookup_df = lookup_df.withColumn(
            "_copy", expr(f"explode(sequence(0, {num_salts_sql} - 1))")
        )
        left_keys, right_keys = [col("_key"), col("_piece")], [
            *right_keys,
            col("_copy"),
        ]
    if build_side_rows and required_partitions(spark, skewed_keys.rows) > 1:
        num_partitions = max(
            required_partitions(spark, build_side_rows),
            spark.sparkContext.defaultParallelism,
        )
        df = df.repartition(num_partitions, *left_keys)
        # The rename stops Spark from raising two bare shuffles to spark.sql.shuffle.partitions.
        lookup_df = lookup_df.repartition(
            num_partitions, *right_keys
        ).withColumnRenamed("_match", "_held")
        lookup_df, right_keys[0] = lookup_df.hint("shuffle_hash"), col("_held")
    elif how == "left":
        # Inner joins keep Spark's own shuffle, so that AQE can split hot keys in `lookup_df`.
        df = repartition_for_rows(df, skewed_keys.rows, *left_keys)
        lookup_df = repartition_for_rows(lookup_df, skewed_keys.rows, *right_keys)
    condition = all_of(
        left == right for left, right in zip(left_keys, right_keys, strict=True)
    )
    return df.join(lookup_df, condition, how).drop(
        "_match", "_held", *(_SALT_COLUMNS if skewed_keys else ())
    )


def _select_broadcast_rows(
    df: DataFrame, rows: int, lookup: Lookup, keep_key: bool
) -> DataFrame | None:
    """Return the lookup rows for the most frequent keys in `df`, or None if no key qualifies.

    `rows` is the row count of `df`. A key must account for a fixed fraction of `df` per matching
    lookup row, which bounds the size of the broadcast at any scale.
    """
    if (
        rows <= _POPULAR_ROWS
        or lookup.hot_keys
        or not is_broadcast_enabled(df.sparkSession)
    ):
        return None
    threshold = rows / _POPULAR_ROWS
    key_counts = df.groupBy(comparison_key(df, lookup.on).alias("_match")).agg(
        count("*").alias("_uses")
    )
    frequent_df = (
        _prepare_lookup(lookup, keep_key)
        .join(broadcast(key_counts.where(col("_uses") > threshold)), "_match")
        .withColumn("_matches", count("*").over(Window.partitionBy("_match")))
        .where(col("_uses") > threshold * col("_matches"))
    )
    broadcast_df = materialize(frequent_df.drop("_uses", "_matches"), "popular")
    return None if broadcast_df.isEmpty() else broadcast_df


def _join_non_broadcast_keys(
    df: DataFrame,
    on: str,
    lookup_df: DataFrame,
    skewed_keys: HotKeys,
    broadcast_df: DataFrame,
) -> DataFrame:
    """Left join, deferring rows whose key is in `broadcast_df` and saving it in `_postponed`."""
    broadcast_keys = broadcast(broadcast_df.select("_match"))
    condition = comparison_key(df, on) == col("_match")
    joined_df = _skew_aware_join(
        df.join(broadcast_keys, condition, "left_anti"),
        on,
        lookup_df,
        skewed_keys,
        "left",
    )
    deferred_df = df.join(broadcast_keys, condition, "left_semi").withColumn(
        "_postponed", comparison_key(df, on)
    )
    return joined_df.unionByName(deferred_df, allowMissingColumns=True)


def _join_broadcast_keys(df: DataFrame, broadcast_df: DataFrame) -> DataFrame:
    """Fill in the lookup columns for the rows that `_join_non_broadcast_keys` deferred."""
    aliases = {
        name: f"_late_{name}" for name in broadcast_df.columns if name != "_match"
    }
    renamed_df = broadcast(broadcast_df.withColumnsRenamed(aliases))
    return (
        df.join(renamed_df, col("_postponed") == col("_match"), "left")
        .withColumns({name: coalesce(name, alias) for name, alias in aliases.items()})
        .drop("_postponed", "_match", *aliases.values())
    )


def _prepare_lookup(lookup: Lookup, keep_key: bool = False) -> DataFrame:
    non_null_df = lookup.rows.where(col(lookup.key).isNotNull())
    lookup_df = non_null_df.withColumn(
        "_match", comparison_key(non_null_df, lookup.key)
    )
    return lookup_df if keep_key else lookup_df.drop(lookup.key)


def _anti_join(df: DataFrame, on: str, lookup_df: DataFrame) -> DataFrame:
    left_df = df.withColumn("_match", comparison_key(df, on))
    keys_df = lookup_df.select("_match").distinct()
    return join_summary(left_df, keys_df, ["_match"], "left_anti").drop("_match")
