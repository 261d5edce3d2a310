"""Fuzzy matching by edit distance, without comparing all pairs of rows in a block.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and near its
original position. Segments are therefore joined to the substrings of other strings at those
positions, and only the resulting candidate pairs are compared. There are no false negatives at any
string length. See Li, Deng, Wang and Feng, "Pass-Join" (2011).
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from smeltery.operators.skew import join_summary
from smeltery.storage.scratch import materialize


def find_fuzzy_matches(
    df: DataFrame, id_col: str, block_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Find row pairs with equal `block_cols` whose `text_col` values are within `max_edits` edits.

    Returns id_a, id_b (the greater ID), the blocking columns and the edit distance.
    """
    candidates_df = materialize(
        df.select(id_col, *block_cols, text_col).dropna(), "candidates"
    )
    multi_row_blocks = candidates_df.groupBy(*block_cols).count().where("count > 1")
    candidates_df = materialize(
        join_summary(candidates_df, multi_row_blocks, block_cols, "left_semi"),
        "candidates",
    )

    def alias_candidates(side: str) -> DataFrame:
        return candidates_df.withColumnsRenamed(
            {id_col: f"_id_{side}", text_col: f"_text_{side}"}
        )

    distinct_texts = candidates_df.select(*block_cols, text_col).distinct()
    id_a, id_b = col("_id_a"), col("_id_b")
    return (
        _find_similar_text_pairs(distinct_texts, block_cols, text_col, max_edits)
        .join(alias_candidates("a"), [*block_cols, "_text_a"])
        .join(alias_candidates("b"), [*block_cols, "_text_b"])
        .where(when(col("distance") == 0, id_a < id_b).otherwise(id_a != id_b))
        .select(
            least(id_a, id_b).alias("id_a"),
            greatest(id_a, id_b).alias("id_b"),
            *block_cols,
            "distance",
        )
    )


def _find_similar_text_pairs(
    distinct_texts: DataFrame, block_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Return each unordered pair of similar strings in a block once, including self-pairs."""

    def explode_keys(side: str, keys: Column) -> DataFrame:
        return distinct_texts.select(
            *block_cols,
            col(text_col).alias(f"_text_{side}"),
            explode(keys).alias("_key"),
        )

    segments_df = explode_keys(
        "a", array(*(_key(col(text_col), max_edits, n) for n in range(max_edits + 1)))
    )
    probes_df = explode_keys("b", _probe_keys(col(text_col), max_edits))
    len_a = F.length("_text_a")
    len_b = F.length("_text_b")
    # Force a sort-merge join: Spark estimates one key per string and might broadcast the keys.
    similar_pairs = (
        segments_df.join(probes_df.hint("merge"), [*block_cols, "_key"])
        .where((len_a < len_b) | (len_a == len_b) & (col("_text_a") < col("_text_b")))
        .withColumn("distance", levenshtein("_text_a", "_text_b", max_edits))
        .where(col("distance") >= 0)
        .select(*block_cols, "_text_a", "_text_b", "distance")
        .distinct()
    )
    return similar_pairs.union(
        distinct_texts.select(*block_cols, text_col, text_col, lit(0))
    )


def _probe_keys(text: Column, max_edits: int) -> Column:
    """Return the join keys of substrings that could match a segment of an equal or shorter string.

    There is always an unedited segment with no more edits before it than segments before it, and
    likewise after it. This bounds how far the segment can have shifted.
    """
    keys = [
        _key(text, max_edits, segment, length_diff, shift)
        for segment, length_diff in product(range(max_edits + 1), repeat=2)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return array_distinct(array(*keys))


def _key(
    text: Column, max_edits: int, segment: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Hash the substring at `segment`'s bounds in a string `length_diff` shorter, plus `shift`."""
    length = F.length(text) - length_diff
    start, end = (
        (length * n / (max_edits + 1)).cast("int") for n in (segment, segment + 1)
    )
    return xxhash64(length, lit(segment), substr(text, start + shift + 1, end - start))
