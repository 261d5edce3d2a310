"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A sentence is toxic with probability sigmoid(bias + the sum of its cue weights), where a cue is a
word or stem feature. Sentence scores are combined with a noisy-OR: a document is toxic if any of
its sentences is, with a small leak probability for toxicity that no sentence explains. Fitting this
model to document labels yields the sentence scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.llm.frames import with_struct_fields
from smeltery.llm.tasks import batch_udf, map_batches, to_struct_array
from smeltery.llm.training import sample_labelled_documents, minimize, sigmoid
from smeltery.llm.words import (
    UTF8_CONTINUATION_BYTES,
    LETTERS_AND_DIGITS,
    NOT_SPACE,
    TextBatch,
    Words,
    sizes_to_bounds,
    byte_class,
    flatten_list_column,
    lists,
    mix64,
    bounds_to_segment_ids,
)

# Stems are byte prefixes of a word. They let rare inflections share weights with common ones.
_STEM_BYTES = (4, 5, 6, 7, 8)
_SENTENCE_TERMINATORS = byte_class(b".!?")
_PREFILTER_BITS = 20
# Minimum relative drop in the non-toxic rate among texts with a cue. Filters out common words.
_MIN_EFFECT = 0.05
# Priors for the bias and leak. The bias is kept low so that length alone cannot make a text toxic.
_PRIOR_LOGITS = np.array([-10.0, -4.0])
_PRIOR_STRENGTHS = np.array([5.0, 0.1])


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted cue hashes, their weights, the sentence bias and the document leak probability."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    penalty: float = 0.3,
    max_rows: int = 20_000,
    max_bytes: int = 128 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model to the labelled documents, treating labels above 0 as toxic.

    Training uses at most `max_rows` labelled documents and `max_bytes` of text; see
    `sample_labelled_documents` for how null and duplicate labels are handled. Feature selection
    runs in Spark and keeps all cues repeatedly associated with toxic documents. Only their
    occurrences are collected to the driver. Weights are non-negative, so padding a sentence cannot
    hide an insult, and the L1 `penalty` shrinks the weights of spurious cues to zero. Without toxic
    examples, the model has no cues and scores every text as non-toxic.
    """
    sample_df = sample_labelled_documents(
        docs, labels, label_column, max_rows, max_bytes, id_column, text_column
    )
    sample_df = sample_df.withColumn("label", col("label").cast("double") > 0)
    cues = _select_predictive_cues(sample_df)
    occurrences_udf = batch_udf(
        docs.sparkSession,
        partial(_find_cue_occurrences, cues),
        "n_sentences long, sentences array<int>, cues array<int>",
    )
    examples = (
        with_struct_fields(sample_df, occurrences_udf(col("text")))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    return ToxicityModel(cues, *_fit_noisy_or(examples, len(cues), penalty))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and an array of `offending` sentences to each row.

    Offending sentences score at least `sentence_threshold`. Each has the `start` of its first word
    and the `end` of its last, as zero-based code point offsets, and its own `score`. A sentence
    ends at a line break, or at whitespace following ".", "!" or "?".

    A null or empty text has no sentences, so its score is the leak probability. Long texts are not
    truncated. Duplicate rows get identical results, empty input produces empty output, and existing
    columns with the same name as an output column are replaced.
    """
    score_udf = batch_udf(
        docs.sparkSession,
        partial(_score_batch, model, sentence_threshold),
        "score double, offending array<struct<start: long, end: long, score: double>>",
    )
    return with_struct_fields(docs, score_udf(col(text_column)))


class _Sentences:
    """Sentence segmentation of a batch of texts, excluding sentences with no words."""

    def __init__(self, column: pa.Array):
        self.texts = TextBatch.of(column).lower()
        self.words = self.texts.words(LETTERS_AND_DIGITS)
        is_boundary = self.texts.octets == ord("\n")
        is_boundary[1:] |= (
            self.texts.where(_SENTENCE_TERMINATORS)[:-1]
            & ~self.texts.where(NOT_SPACE)[1:]
        )
        is_sentence_start = np.zeros(len(self.words.starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(self.words.starts, np.flatnonzero(is_boundary))
        ] = True
        is_sentence_start[self.words.bounds] = True
        self.word_bounds = np.flatnonzero(is_sentence_start)
        self.bounds = np.searchsorted(self.word_bounds, self.words.bounds)
        self.owners = bounds_to_segment_ids(self.bounds)

    @cached_property
    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Word position and hash of every candidate cue: each word and each of its stems."""
        words = self.words
        positions = [np.arange(len(words.starts))]
        hashes = [words.hashes]
        for size in _STEM_BYTES:
            long_word_ids = np.flatnonzero(words.ends - words.starts > size)
            starts = words.starts[long_word_ids]
            stems = Words(
                self.texts,
                starts,
                starts + size,
                np.searchsorted(long_word_ids, words.bounds),
            )
            positions.append(long_word_ids)
            hashes.append(~stems.hashes)
        return np.concatenate(positions), np.concatenate(hashes)

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into the sorted `cues` of each cue occurrence."""
        positions, hashes = self.candidates
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[cues >> shift] = True
        prefilter_hits = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
        cue_ids = np.minimum(
            np.searchsorted(cues, hashes[prefilter_hits]), len(cues) - 1
        )
        is_match = cues[cue_ids] == hashes[prefilter_hits]
        sentence_ids = (
            np.searchsorted(
                self.word_bounds, positions[prefilter_hits[is_match]], "right"
            )
            - 1
        )
        return sentence_ids, cue_ids[is_match]

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given sentences within their texts."""
        continuation_offsets = np.flatnonzero(self.texts.where(UTF8_CONTINUATION_BYTES))
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.texts.bounds[self.owners[sentence_ids]],
                self.words.starts[self.word_bounds[sentence_ids]],
                self.words.ends[self.word_bounds[sentence_ids + 1] - 1],
            )
        )
        return start - text_start, end - text_start


def _score_batch(
    model: ToxicityModel, threshold: float, texts: pa.Array
) -> pa.StructArray:
    sentences = _Sentences(texts)
    sentence_ids, cue_ids = sentences.find(model.cues)
    logits = model.bias + np.bincount(
        sentence_ids, model.weights[cue_ids], len(sentences.owners)
    )
    hazards = np.bincount(sentences.owners, np.logaddexp(0, logits), len(texts))
    scores = sigmoid(logits)
    offending = np.flatnonzero(scores >= threshold)
    start, end = sentences.spans(offending)
    spans = to_struct_array(start=start, end=end, score=scores[offending])
    return to_struct_array(
        score=-np.expm1(np.log1p(-model.leak) - hazards),
        offending=lists(np.searchsorted(offending, sentences.bounds), spans),
    )


def _select_predictive_cues(sample_df: DataFrame) -> np.ndarray:
    """Return the sorted hashes of cues that predict toxicity. Sample size bounds their number."""
    label_counts = dict(sample_df.groupBy("label").count().collect())
    n_toxic = label_counts.get(True, 0)
    n_total = sum(label_counts.values())
    if not 0 < n_toxic < n_total:
        return np.zeros(0, np.uint64)
    counts_df = map_batches(
        sample_df, _count_cues, "cue long, toxic long, seen long", 2 << 20
    )
    counts_df = counts_df.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    toxic_count = col("toxic")
    doc_count = col("seen")
    max_non_toxic_rate = (1 - _MIN_EFFECT) * (1 - n_toxic / n_total)
    predictive_df = counts_df.where(
        (toxic_count >= 2) & (doc_count - toxic_count < max_non_toxic_rate * doc_count)
    )
    return np.sort(
        predictive_df.select("cue").toArrow()["cue"].to_numpy().view(np.uint64)
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate cue's total and toxic document counts, per batch."""
    for batch in batches:
        sentences = _Sentences(batch["text"])
        positions, hashes = sentences.candidates
        doc_ids = sentences.words.owners[positions]
        dedup_keys = hashes + mix64(doc_ids.view(np.uint64))
        order = np.argsort(dedup_keys)
        unique_indices = order[
            np.diff(dedup_keys[order], prepend=~dedup_keys[order[:1]]) != 0
        ]
        cues, cue_ids, doc_counts = np.unique(
            hashes[unique_indices], return_inverse=True, return_counts=True
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[
            doc_ids[unique_indices]
        ]
        toxic_counts = np.bincount(cue_ids[is_toxic], minlength=len(cues))
        yield pa.record_batch(
            {"cue": cues.view(np.int64), "toxic": toxic_counts, "seen": doc_counts}
        )


def _find_cue_occurrences(cues: np.ndarray, texts: pa.Array) -> pa.StructArray:
    sentences = _Sentences(texts)
    sentence_ids, cue_ids = sentences.find(cues)
    order = np.argsort(sentence_ids, kind="stable")
    sentence_ids = sentence_ids[order]
    cue_ids = cue_ids[order]
    bounds = np.searchsorted(sentence_ids, sentences.bounds)
    local_sentence_ids = sentence_ids - sentences.bounds[sentences.owners[sentence_ids]]
    return to_struct_array(
        n_sentences=np.diff(sentences.bounds),
        sentences=lists(bounds, local_sentence_ids.astype(np.int32)),
        cues=lists(bounds, cue_ids.astype(np.int32)),
    )


def _fit_noisy_or(
    examples: pa.Table, n_cues: int, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Return the weights, bias and leak that maximize the penalized likelihood.

    The optimizer works on the square roots of the weights, which keeps the weights non-negative and
    makes the L1 penalty smooth. Sentences without cues all score the same, so they are only counted.
    """
    is_toxic = examples["label"].to_numpy()
    n_sentences = examples["n_sentences"].to_numpy()
    bounds, local_sentence_ids = flatten_list_column(
        examples["sentences"].combine_chunks()
    )
    _, cue_ids = flatten_list_column(examples["cues"].combine_chunks())
    sentence_bounds = sizes_to_bounds(n_sentences)
    matched_sentences, sentence_ids = np.unique(
        sentence_bounds[bounds_to_segment_ids(bounds)] + local_sentence_ids,
        return_inverse=True,
    )
    doc_ids = np.searchsorted(sentence_bounds, matched_sentences, "right") - 1
    n_unmatched = n_sentences - np.bincount(doc_ids, minlength=len(is_toxic))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, (bias, leak_logit) = params[:-2], params[-2:]
        logits = bias + np.bincount(
            sentence_ids, (sqrt_weights * sqrt_weights)[cue_ids], len(matched_sentences)
        )
        hazards = np.bincount(doc_ids, np.logaddexp(0, logits), len(is_toxic))
        hazards = (
            hazards
            + n_unmatched * np.logaddexp(0, bias)
            + np.logaddexp(0, leak_logit)
            + 1e-12
        )
        probabilities = -np.expm1(-hazards)
        grad_hazards = 1 - is_toxic / probabilities
        grad_logits = grad_hazards[doc_ids] * sigmoid(logits)
        grad_sqrt_weights = (
            2
            * sqrt_weights
            * (np.bincount(cue_ids, grad_logits[sentence_ids], n_cues) + penalty)
        )
        grad_bias = grad_logits.sum() + grad_hazards @ n_unmatched * sigmoid(bias)
        grad_leak = grad_hazards.sum() * sigmoid(leak_logit)
        prior_deviation = params[-2:] - _PRIOR_LOGITS
        loss = hazards[~is_toxic].sum() - np.log(probabilities[is_toxic]).sum()
        loss += (
            penalty * (sqrt_weights @ sqrt_weights)
            + _PRIOR_STRENGTHS @ prior_deviation**2 / 2
        )
        return loss, np.concatenate(
            [
                grad_sqrt_weights,
                [grad_bias, grad_leak] + _PRIOR_STRENGTHS * prior_deviation,
            ]
        )

    initial_sqrt_weights = np.sqrt(
        0.1
        + 3
        * _estimate_excess_risk(
            is_toxic, bounds_to_segment_ids(bounds), cue_ids, n_cues
        )
    )
    best_params = minimize(
        objective, np.concatenate([initial_sqrt_weights, _PRIOR_LOGITS]), 400
    )
    return (
        best_params[:-2] ** 2,
        float(best_params[-2]),
        float(sigmoid(best_params[-1])),
    )


def _estimate_excess_risk(
    is_toxic: np.ndarray, doc_ids: np.ndarray, cues: np.ndarray, n_cues: int
) -> np.ndarray:
    """Conservatively estimate the probability that each cue alone makes a text toxic.

    The estimates initialize the weights. Starting from all-zero weights, the fit can converge to a
    solution where the leak explains everything.
    """
    doc_ids, cues = np.divmod(np.unique(doc_ids * n_cues + cues), max(n_cues, 1))
    doc_counts = np.bincount(cues, minlength=n_cues)
    toxic_counts = np.bincount(cues, is_toxic[doc_ids], n_cues)
    expected = doc_counts * is_toxic.sum() / max(len(is_toxic), 1)
    return np.maximum(toxic_counts - expected - 2 * np.sqrt(expected), 0) / (
        doc_counts - expected + 2
    )
