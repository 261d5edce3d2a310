"""Text quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features scores each text. Ordered thresholds convert the
score into cumulative probabilities: P(grade >= g) = sigmoid(score - threshold of g).
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from smeltery.llm.frames import with_struct_fields
from smeltery.llm.tasks import batch_udf, to_struct_array
from smeltery.llm.training import sample_labelled_documents, minimize, sigmoid
from smeltery.llm.words import TextBatch, Words, flatten_list_column, lists, mix64

# A word shape keeps punctuation and maps other bytes to a class: lowercase, uppercase or digit.
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature bucket, ascending grades, and a threshold per grade above the lowest."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def reaching(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and each grade g."""
        text_indices, buckets, values = _extract_features(texts, len(self.weights))
        scores = np.bincount(text_indices, values * self.weights[buckets], len(texts))
        return sigmoid(scores[:, None] - np.concatenate([[-np.inf], self.thresholds]))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade_column: str = "grade",
    *,
    buckets: int = 1 << 18,
    penalty: float = 0.02,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> OrdinalModel:
    """Fit an ordinal model to numeric document ratings, with an L2 `penalty` on the weights.

    Executors extract features from a sample of at most `max_rows` rated documents and `max_bytes`
    of text, and only the features are collected to the driver. See `sample_labelled_documents` for
    edge cases in the ratings. With a single distinct grade, every text gets that grade. With no
    ratings, the model has no grades.
    """
    sample = sample_labelled_documents(
        docs, ratings, grade_column, max_rows, max_bytes, id_column, text_column
    )
    vectorize_udf = batch_udf(
        docs.sparkSession,
        partial(_vectorize, buckets),
        "buckets array<int>, values array<float>",
    )
    rows = (
        with_struct_fields(sample, vectorize_udf(col("text")))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    grades, levels = np.unique(rows["label"].to_numpy(), return_inverse=True)
    weights = np.zeros(buckets, np.float32)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        offsets, columns = flatten_list_column(rows["buckets"].combine_chunks())
        _, values = flatten_list_column(rows["values"].combine_chunks())
        weights[:], thresholds = _fit_ordinal_regression(
            offsets, columns, values, levels, buckets, penalty
        )
    return OrdinalModel(weights, grades.astype(float), thresholds)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` and `kept` columns to every row.

    The tail probability is P(grade >= `min_grade`), and a row is kept if it is at least
    `min_probability`. A model without grades returns null for both values and keeps every row.

    Null texts are graded as empty, and long texts are not truncated. Duplicate rows get identical
    results, empty input gives empty output, and input columns with the same name as an output
    column are replaced.
    """
    return with_struct_fields(
        docs, _grade_struct(docs, model, min_grade, min_probability, text_column)
    )


def drop_low_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `grade_documents` marks as kept, with their columns unchanged."""
    return docs.where(
        _grade_struct(docs, model, min_grade, min_probability, text_column)["kept"]
    )


def _grade_struct(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float,
    text_column: str,
) -> Column:
    if not len(model.grades):
        null_double = lit(None).cast("double")
        null_fields = null_double.alias("expected_grade"), null_double.alias(
            "tail_probability"
        )
        return struct(*null_fields, lit(True).alias("kept"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(texts: pa.Array) -> pa.StructArray:
        grades = broadcast_model.value.grades
        cumulative_probs = broadcast_model.value.reaching(texts)
        tail_prob = cumulative_probs[:, grades >= min_grade].max(axis=1, initial=0.0)
        expected = (cumulative_probs * np.diff(grades, prepend=0)).sum(axis=1)
        return to_struct_array(
            expected_grade=expected,
            tail_probability=tail_prob,
            kept=tail_prob >= min_probability,
        )

    schema = "expected_grade double, tail_probability double, kept boolean"
    return batch_udf(docs.sparkSession, grade_batch, schema)(col(text_column))


def _extract_features(
    column: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse feature vectors in COO format: (text indices, buckets, values).

    Each word contributes three features: the word itself, its shape, and whether it repeats the
    previous word or an earlier bigram. Values are sqrt(count / number of words), so text length
    does not affect a vector's norm. Length is a separate feature.
    """
    texts = TextBatch.of(column)
    words = texts.words()
    hashes = np.concatenate(
        [
            words.hashes,
            mix64(_word_shape_features(words)),
            mix64(~_repetition_features(words)),
        ]
    )
    flat_indices = np.tile(words.owners, 3) * buckets + (
        hashes % np.uint64(buckets)
    ).view(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_indices, columns = np.divmod(flat_indices, buckets)
    values = np.sqrt(counts / words.counts[text_indices])

    all_text_indices = np.arange(len(texts))
    length_buckets = mix64(
        np.log2(words.counts + 1).astype(np.uint64) + np.uint64(1)
    ) % np.uint64(buckets)
    insert_at = np.searchsorted(text_indices, all_text_indices)
    return (
        np.insert(text_indices, insert_at, all_text_indices),
        np.insert(columns, insert_at, length_buckets.view(np.int64)),
        np.insert(values, insert_at, 1.0),
    )


def _word_shape_features(words: Words) -> np.ndarray:
    """Encode each word's binned length and the classes of its first, middle and last two bytes."""
    byte_classes = np.frombuffer(
        words.texts.data.translate(_SHAPE_TRANSLATION_TABLE), np.uint8
    )
    last = words.ends - 1
    shapes = np.minimum((words.ends - words.starts) // 4, 3)
    for position in (
        words.starts,
        (words.starts + last) // 2,
        np.maximum(last - 1, words.starts),
        last,
    ):
        shapes = shapes << 8 | byte_classes[position]
    return shapes.view(np.uint64)


def _repetition_features(words: Words) -> np.ndarray:
    """Return bit flags per word: 1 if it equals the previous word, 2 if their bigram repeats."""
    starts, bigram_hashes = words.windows(range(2))
    bigram_hashes += mix64(words.owners[starts].view(np.uint64))
    order = np.argsort(bigram_hashes)
    flags = np.zeros(len(words.starts), np.uint64)
    flags[starts + 1] = words.hashes[starts] == words.hashes[starts + 1]
    flags[starts[order[1:][np.diff(bigram_hashes[order]) == 0]] + 1] += np.uint64(2)
    return flags


def _vectorize(buckets: int, texts: pa.Array) -> pa.StructArray:
    text_indices, columns, values = _extract_features(texts, buckets)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return to_struct_array(
        buckets=lists(offsets, columns.astype(np.int32)),
        values=lists(offsets, values.astype(np.float32)),
    )


def _fit_ordinal_regression(
    offsets: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    buckets: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the penalized likelihood.

    Feature vectors must be non-empty. The thresholds are parameterized as a first value followed by
    the logarithms of their gaps, which keeps them ordered.
    """
    n_thresholds = levels.max()
    row_sizes = np.diff(offsets)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(np.clip(params[buckets + 1 :], -20, 20))
        return params[:buckets], np.cumsum([params[buckets], *gaps])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = np.add.reduceat(
            weights.astype(np.float32)[columns] * values, offsets[:-1]
        )
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_margin = scores - edges[levels]
        upper_margin = edges[levels + 1] - scores
        # The probability of a grade is sigmoid(lower_margin) * sigmoid(upper_margin) * gap_factor.
        gap_factor = -np.expm1(-(lower_margin + upper_margin))
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        grad_lower = -sigmoid(-lower_margin) - (1 - gap_factor) / gap_factor
        grad_upper = -sigmoid(-upper_margin) - (1 - gap_factor) / gap_factor
        grad_entries = (
            np.repeat((grad_lower - grad_upper).astype(np.float32), row_sizes) * values
        )
        grad_edges = np.bincount(levels + 1, grad_upper) - np.bincount(
            levels, grad_lower, n_thresholds + 2
        )
        grad_threshold_params = np.cumsum(grad_edges[-2:0:-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        grad_weights = np.bincount(columns, grad_entries, buckets) + penalty * weights
        return loss.sum() + penalty / 2 * (weights @ weights), np.concatenate(
            [grad_weights, grad_threshold_params]
        )

    return unpack(minimize(objective, np.zeros(buckets + n_thresholds), tolerance=1e-4))
