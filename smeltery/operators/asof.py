"""As-of join: match each event to the version in effect on its date."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lead, row_number, unix_date

from smeltery.functions.logic import all_of
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.operators.joins import Lookup
from smeltery.operators.relational import comparison_key
from smeltery.storage.scratch import materialize

_SHORT_HISTORY_THRESHOLD = 100
_END_OF_TIME = 2**31 - 1


def asof_join(
    events: DataFrame,
    versions: Lookup,
    day: str,
    start: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Left join each event to the latest version of its key with `start` on or before `day`.

    Each event appears exactly once. Among versions with the same start date, the greatest by
    `tie_breakers` is used. The version columns are null if no version has started yet.

    Events are range-joined to validity ranges and never grouped by key, so a hot key can be split
    as in any skewed join. For long histories, an event is first matched to a bucket of consecutive
    versions and then to a version in that bucket, taking about 2 * sqrt(n) comparisons for a
    history of n versions.
    """
    ranges = materialize(
        _build_validity_ranges(versions, start, tie_breakers), "versions"
    )
    max_versions = ranges.agg(F.max("_number")).first()[0] or 0
    join_keys = ["_key"]
    keyed_events = events.withColumns(
        {"_key": comparison_key(events, versions.on), "_day": unix_date(day)}
    )
    if max_versions > _SHORT_HISTORY_THRESHOLD:
        ranges = ranges.withColumn("_run", floor(col("_number") / isqrt(max_versions)))
        buckets = ranges.groupBy("_key", "_run").agg(
            F.min("_from").alias("_from"), F.max("_until").alias("_until")
        )
        keyed_events = _join_covering_range(keyed_events, buckets, join_keys)
        join_keys = ["_key", "_run"]
    return _join_covering_range(keyed_events, ranges, join_keys).drop(
        *join_keys, "_day", "_number"
    )


def _build_validity_ranges(
    versions: Lookup, start: str, tie_breakers: Sequence[str]
) -> DataFrame:
    keyed_df = versions.rows.withColumn(
        "_key", comparison_key(versions.rows, versions.key)
    )
    deduped_df = dedupe_by_key(
        keyed_df.drop(versions.key), ["_key", start], tie_breakers, keep="last"
    )
    # With at most one version per day, each window partition is bounded by the number of dates.
    key_window = Window.partitionBy("_key").orderBy("_from")
    return deduped_df.withColumn("_from", unix_date(start)).withColumns(
        {
            "_until": lead("_from", default=_END_OF_TIME).over(key_window),
            "_number": row_number().over(key_window),
        }
    )


def _join_covering_range(
    df: DataFrame, ranges: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    key_aliases = {key: f"_range{key}" for key in join_keys}
    keys_match = all_of(col(key) == col(alias) for key, alias in key_aliases.items())
    in_range = (col("_from") <= col("_day")) & (col("_day") < col("_until"))
    joined_df = df.join(
        ranges.withColumnsRenamed(key_aliases), keys_match & in_range, "left"
    )
    return joined_df.drop(*key_aliases.values(), "_from", "_until")
