"""Benchmark contamination detection in training text using spaced seeds (Ma, Tromp and Li, 2002).

A mask such as 111010111 slides over a text and hashes only the words at its 1 positions, so a
substitution at a 0 position does not change the hash. Benchmark and corpus seeds are joined on
their hash, and each hit is then verified by comparing the surrounding words.

Corpus seeds are prefiltered with a Bloom filter of the benchmark's seeds, which has a bounded size
and no false negatives. Only the context around candidate hits is shuffled, never the raw text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
)

from smeltery.llm.bloom import BloomFilter, may_contain
from smeltery.llm.frames import document_key, alias_columns, split_by_keys
from smeltery.llm.tasks import batch_udf, to_struct_array
from smeltery.llm.words import (
    LETTERS_AND_DIGITS,
    TextBatch,
    sizes_to_bounds,
    lists,
    concat_ranges,
)
from smeltery.operators.relational import with_columns_no_pushdown
from smeltery.operators.skew import join_summary
from smeltery.storage.scratch import materialize

# Seeds starting in the same block of this many words share a passage, which bounds the row size.
_PASSAGE_WORDS = 64

_PASSAGES_SCHEMA = """array<struct<
    start: long, length: long, words: array<long>, seeds: array<struct<hash: long, at: long>>
>>"""


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps.

    Two texts overlap where `window` consecutive words match with at most `substitutions`
    mismatches. Words are runs of letters and digits in Unicode lowercase, so punctuation and
    whitespace are ignored. A benchmark item shorter than the window must match exactly and in full.
    An item shorter than the shortest mask is ignored, as it is too common to be meaningful.

    The masks are validated to be lossless: for any placement of the substitutions, at least one
    mask avoids them all.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(
            mask.strip("0") == mask != "" and set(mask) <= {"0", "1"}
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and starts and ends with a one"
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                all(shift + offset not in mismatches for offset in offsets)
                for offsets in self.offsets
                for shift in range(self.window - offsets[-1])
            ):
                raise ValueError(
                    f"no mask finds an overlap in which words {mismatches} are changed"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find overlaps between documents and benchmark items, which have `item_id` and `text`.

    Returns one row per document, item and alignment: `doc_id`, `text_hash`, `item_id`, the 0-based
    index of the first overlapping word in each (`doc_word`, `item_word`), and `n_words`, the length
    of the span from the first overlapping word to the last.

    Null and empty texts never match, and long texts are searched in full. Duplicate rows count
    once, and null is treated as a regular id. If either input is empty, so is the result. Other
    columns are ignored.
    """
    key = document_key(id_column, text_column)
    items = _build_passages(
        benchmark.select("item_id", "text"), seeds, _select_all_seeds
    )
    bloom = BloomFilter.of(_explode_seeds(items), col("hash"), keys_per_word=1)
    bloom_bc = docs.sparkSession.sparkContext.broadcast(bloom.to_array())
    texts = docs.select(*alias_columns(key), col(text_column).alias("text"))
    candidates = _build_passages(
        texts, seeds, lambda hashes: may_contain(bloom_bc.value, hashes)
    )

    # Seeds shared by many documents skew this join, but adaptive query execution can split them.
    hits = join_summary(
        _explode_seeds(candidates),
        _explode_seeds(items).toDF("item", "hash", "to"),
        ["hash"],
    )
    alignments = hits.select("passage", "item", (col("at") - col("to")).alias("shift"))
    item_words = items.select("passage", "item_id", "start", "length", "words").toDF(
        "item", "item_id", "item_start", "item_length", "item_words"
    )
    aligned = join_summary(alignments.distinct(), candidates.drop("seeds"), ["passage"])
    verified = _verify_overlaps(join_summary(aligned, item_words, ["item"]), seeds)
    first_word = F.min("first")
    spans = verified.groupBy(*key, "item_id", "shift").agg(
        first_word.alias("doc_word"),
        (first_word - col("shift")).alias("item_word"),
        (F.max("end") - first_word).alias("n_words"),
    )
    return spans.drop("shift")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, `n_items` and `longest_overlap` for each row.

    Both metrics are 0 for a clean row. Edge cases are handled as in `find_overlaps`.
    """
    key = document_key(id_column, text_column)
    overlaps = find_overlaps(docs, benchmark, seeds, id_column, text_column)
    stats = overlaps.groupBy(*key).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("n_words").alias("longest_overlap"),
    )
    flagged = join_summary(
        docs.select(*alias_columns(key)), stats, list(key), "left"
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        "n_items",
        "longest_overlap",
    )
    return flagged.fillna(0, ["n_items", "longest_overlap"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_overlaps` matches to the benchmark, preserving the schema."""
    key = document_key(id_column, text_column)
    overlaps = find_overlaps(docs, benchmark, seeds, id_column, text_column)
    contaminated = materialize(overlaps.select(*key).distinct(), "contaminated")
    _, clean = split_by_keys(docs, key, contaminated)
    return clean


def _build_passages(
    texts: DataFrame, seeds: SpacedSeeds, wanted: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Group each text's seeds that pass `wanted` into passages with an id and context words."""
    split_udf = batch_udf(
        texts.sparkSession,
        partial(_split_into_passages, seeds, wanted),
        _PASSAGES_SCHEMA,
    )
    passages = texts.select(*texts.drop("text").columns, inline(split_udf(col("text"))))
    return materialize(
        passages.withColumn("passage", monotonically_increasing_id()), "passages"
    )


def _split_into_passages(
    seeds: SpacedSeeds, wanted: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> pa.ListArray:
    words = _fold_case(texts).words(LETTERS_AND_DIGITS)
    seeds_per_mask = []
    for mask_index, offsets in enumerate(seeds.offsets):
        seed_starts, hashes = words.windows(offsets)
        hashes += np.uint64(mask_index)
        selected = np.flatnonzero(wanted(hashes))
        seeds_per_mask.append((seed_starts[selected], hashes[selected].view(np.int64)))
    seed_starts, hashes = map(np.concatenate, zip(*seeds_per_mask))
    order = np.argsort(seed_starts, kind="stable")
    text_indices = words.owners[seed_starts[order]]
    positions = seed_starts[order] - words.bounds[text_indices]

    block_ids = words.bounds[text_indices] + positions // _PASSAGE_WORDS
    bounds = np.append(np.flatnonzero(np.diff(block_ids, prepend=-1)), len(positions))
    text_indices = text_indices[bounds[:-1]]
    starts = np.maximum(positions[bounds[:-1]] - seeds.window, 0)
    sizes = (
        np.minimum(positions[bounds[1:] - 1] + seeds.window, words.counts[text_indices])
        - starts
    )
    context = words.hashes[
        concat_ranges(words.bounds[text_indices] + starts, sizes)
    ].view(np.int64)
    passages = to_struct_array(
        start=starts,
        length=words.counts[text_indices],
        words=lists(sizes_to_bounds(sizes), context),
        seeds=lists(bounds, to_struct_array(hash=hashes[order], at=positions)),
    )
    return lists(np.searchsorted(text_indices, np.arange(len(texts) + 1)), passages)


def _fold_case(texts: pa.Array) -> TextBatch:
    """Case-fold the texts. Uppercasing first unifies variants such as the two lowercase sigmas."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        # Spark strings can contain invalid UTF-8, which Arrow's case functions reject.
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in raw], pa.large_string()
        )
    # Map the sharp s to "ss", since its uppercase form is "SS".
    return TextBatch.of(
        pc.replace_substring(pc.utf8_lower(pc.utf8_upper(texts)), "ß", "ss")
    )


def _explode_seeds(passages: DataFrame) -> DataFrame:
    return passages.select("passage", inline("seeds"))


def _verify_overlaps(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep aligned passages with an overlap, adding its document word range [`first`, `end`)."""
    start = col("start")
    item_start = col("item_start") + col("shift")
    low = greatest(start, item_start)
    high = least(start + size("words"), item_start + size("item_words"))
    window = least("item_length", lit(seeds.window))
    max_mismatches = when(window == seeds.window, seeds.substitutions).otherwise(0)

    def is_mismatch(pos: Column) -> Column:
        return col("words")[pos - start] != col("item_words")[pos - item_start]

    def is_overlap_start(pos: Column) -> Column:
        mismatches = F.filter(
            "changed", lambda word_pos: word_pos.between(pos, pos + window - 1)
        )
        return (pos + window <= high) & (size(mismatches) <= max_mismatches)

    positions = sequence(low, high - 1)
    compared = with_columns_no_pushdown(
        aligned, {"changed": F.filter(positions, is_mismatch)}
    )
    compared = with_columns_no_pushdown(
        compared, {"windows": F.filter(positions, is_overlap_start)}
    )
    return compared.where(size("windows") > 0).withColumns(
        {"first": array_min("windows"), "end": array_max("windows") + window}
    )


def _select_all_seeds(hashes: np.ndarray) -> np.ndarray:
    return np.ones(len(hashes), bool)
