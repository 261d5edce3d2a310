"""Rule-based quality filtering as a short-circuit cascade.

Each rule sees only the texts that passed all earlier rules, and metrics are computed lazily. The
cheapest ordering runs the rule with the most rejections per second first, so rejections and run
time are profiled on a sample. Rule order affects the cost and the reported rejection reason, but
never whether a text is kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from string import ascii_uppercase
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.llm.frames import with_struct_fields
from smeltery.llm.tasks import batch_udf, map_batches, to_struct_array
from smeltery.llm.words import (
    UTF8_CONTINUATION_BYTES,
    TextBatch,
    Words,
    byte_class,
    mix64,
)

REPEAT_WINDOW = 8

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(ascii_uppercase.encode())
_NOT_NEWLINE = byte_class(set(range(256)) - set(b"\n"))


class TextMetrics:
    """Per-text metrics for a batch, computed lazily and cached."""

    NAMES = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_capitals",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )

    def __init__(self, texts: TextBatch):
        self.texts = texts

    def only(self, mask: np.ndarray) -> Self:
        """Return the metrics of the texts selected by `mask`, reusing any cached counts."""
        if mask.all():
            return self
        subset = type(self)(TextBatch.of(self.texts.column().filter(mask)))
        cached_names = vars(self).keys() & self.NAMES
        vars(subset).update({name: getattr(self, name)[mask] for name in cached_names})
        return subset

    @cached_property
    def words(self) -> Words:
        """The words of each text, split on ASCII whitespace."""
        return self.texts.words()

    @cached_property
    def n_words(self) -> np.ndarray:
        """The number of words."""
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points in words."""
        word_bytes = self._per_text(
            self.words.owners, self.words.ends - self.words.starts
        )
        return word_bytes - self.texts.count(UTF8_CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """The number of symbol characters (# * $ % & | < >)."""
        return self.texts.count(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """The number of uppercase ASCII letters."""
        return self.texts.count(_CAPITALS)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """The number of non-blank lines."""
        return self._per_text(self._lines[0])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line."""
        text_indices, hashes = self._lines
        _, duplicates = _find_repeat_pairs(text_indices, hashes)
        return self._per_text(text_indices[duplicates])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by 8-grams that occur more than once in the text."""
        text_indices = self.words.owners
        starts, hashes = self.words.windows(range(REPEAT_WINDOW))
        repeated_starts = starts[
            np.concatenate(_find_repeat_pairs(text_indices[starts], hashes))
        ]
        is_covered = np.zeros(len(text_indices), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[repeated_starts + offset] = True
        return self._per_text(text_indices[is_covered])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        lines = self.texts.words(_NOT_NEWLINE)
        word_starts = self.words.starts
        has_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(
            word_starts, lines.starts
        )
        return lines.owners[has_word], lines.hashes[has_word]

    def _per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(self.texts)).astype(np.int64)


class Rule(NamedTuple):
    """A named predicate that flags which texts in a batch to reject."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


class RuleProfile(NamedTuple):
    """Statistics for a rule run in isolation on a sample: texts seen and rejected, and CPU time."""

    rule: Rule
    seen: int
    rejected: int
    seconds: float

    @property
    def rejections_per_second(self) -> float:
        """The cascade's sort key, smoothed so that rules with no rejections are ordered by cost."""
        return (self.rejected + 0.5) / max(self.seconds, 1e-9)


BASE_RULES = (
    Rule("too_few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 4 * m.n_symbols > m.n_words),
    Rule("capitals", lambda m: 2 * m.n_capitals > m.word_chars),
    Rule(
        "word_length",
        lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
    ),
    Rule(
        "repeated_lines",
        lambda m: (m.n_lines >= 10) & (10 * m.n_dup_lines > 7 * m.n_lines),
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = 2_000,
    text_column: str = "text",
) -> list[RuleProfile]:
    """Profile each rule on about `sample_rows` random texts, returning the most efficient first.

    The rules run on the executors, and only their totals are collected. Empty input leaves the
    rules in their original order.
    """
    texts = docs.select(col(text_column).alias("text"))
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    batch_stats = map_batches(
        sample,
        partial(_profile_batches, rules),
        "rule long, seen long, rejected long, seconds double",
    )
    rule_stats = batch_stats.groupBy("rule").sum("seen", "rejected", "seconds")
    totals = {rule_index: stats for rule_index, *stats in rule_stats.collect()}
    profiles = [
        RuleProfile(rule, *totals.get(i, (0, 0, 0.0))) for i, rule in enumerate(rules)
    ]
    return sorted(profiles, key=lambda profile: -profile.rejections_per_second)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
    text_column: str = "text",
) -> DataFrame:
    """Add `kept` and `rejected_by`, the first rule in the cascade to reject the text, to every row.

    `report` lists metrics to add as columns; these are also computed for rejected texts. Rule order
    depends on timing, so `rejected_by` can vary between runs for a text that fails several rules.

    Null texts are treated as empty and have no words. Long texts are not truncated. Duplicate rows
    get identical results, empty input gives empty output, and input columns with the same name as
    an output column are replaced.
    """
    if unknown := set(report) - set(TextMetrics.NAMES):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; there are {TextMetrics.NAMES}"
        )
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, sample_rows, text_column)
    ]
    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean, rejected_by string"]
    )
    cascade_udf = batch_udf(
        docs.sparkSession, partial(run_cascade, ordered_rules, report), schema
    )
    return with_struct_fields(docs, cascade_udf(col(text_column)))


def drop_rejected_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = 2_000,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `apply_rules` marks as kept, with their columns unchanged."""
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, sample_rows, text_column)
    ]
    filter_udf = batch_udf(
        docs.sparkSession,
        lambda texts: run_cascade(ordered_rules, (), texts).field("kept"),
        "boolean",
    )
    return docs.where(filter_udf(col(text_column)))


def run_cascade(
    rules: Sequence[Rule], report: Sequence[str], texts: pa.Array
) -> pa.StructArray:
    """Apply the rules to one batch in order, skipping texts that an earlier rule rejected."""
    metrics = TextMetrics(TextBatch.of(texts))
    reported_metrics = {name: getattr(metrics, name) for name in report}
    reasons = np.full(len(texts), None, object)
    remaining = np.arange(len(texts))
    for rule in rules:
        if not len(remaining):
            break
        is_rejected = rule.rejects(metrics)
        reasons[remaining[is_rejected]] = rule.name
        remaining, metrics = remaining[~is_rejected], metrics.only(~is_rejected)
    rejected_by = pa.array(reasons, pa.string())
    return to_struct_array(
        **reported_metrics, kept=rejected_by.is_null(), rejected_by=rejected_by
    )


def _profile_batches(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, stats = TextBatch.of(batch["text"]), []
        for rule_index, rule in enumerate(rules):
            start_time = time.thread_time()
            n_rejected = int(rule.rejects(TextMetrics(texts)).sum())
            seconds = time.thread_time() - start_time
            stats.append(
                dict(
                    rule=rule_index,
                    seen=len(texts),
                    rejected=n_rejected,
                    seconds=seconds,
                )
            )
        if stats:
            yield pa.RecordBatch.from_pylist(stats)


def _find_repeat_pairs(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that chain together all occurrences of a hash within the same text."""
    keys = hashes + mix64(text_indices.view(np.uint64))
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]
