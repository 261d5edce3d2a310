"""Shared classifier training utilities: bounded sampling of labelled texts and an optimizer."""

from collections import deque
from collections.abc import Callable
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from smeltery.operators.skew import join_summary
from smeltery.storage.scratch import materialize

_SAMPLE_HASH_RANGE = 1 << 40


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    max_bytes: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample the `text` and `label` of up to `max_rows` documents, within `max_bytes` of text.

    Sampling is deterministic, based on a hash of the document id that is returned in the `draw`
    column. Texts are not truncated. Rows with a null id or label are ignored. Duplicate ids resolve
    to the highest label and the first text in sort order.
    """
    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    ).dropna()
    labels_df = labels_df.groupBy("id").agg(F.max("label").alias("label"))
    labels_df = join_summary(
        labels_df, texts_df.select("id").distinct(), ["id"], "left_semi"
    )
    labels_df = materialize(
        labels_df.withColumn("draw", pmod(xxhash64("id"), lit(_SAMPLE_HASH_RANGE))),
        "rated",
    )
    # Downsample first to keep the final sort small, regardless of the number of partitions.
    fraction = min(1.0, (1.1 * max_rows + 100) / max(labels_df.count(), 1))
    sampled_labels_df = (
        labels_df.where(col("draw") < fraction * _SAMPLE_HASH_RANGE)
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    sample_df = texts_df.join(broadcast(sampled_labels_df), "id").groupBy(
        "id", "draw", "label"
    )
    sample_df = materialize(
        sample_df.agg(coalesce(F.min("text"), lit("")).alias("text")), "sample"
    )
    sample_df = sample_df.where(octet_length("text") <= max_bytes)
    sizes = sorted(sample_df.select("draw", octet_length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    cutoff = next(
        (
            id_hash
            for (id_hash, _), total in zip(sizes, cumulative_bytes)
            if total > max_bytes
        ),
        _SAMPLE_HASH_RANGE,
    )
    return sample_df.where(col("draw") < cutoff).select("draw", "text", "label")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find a local minimum with L-BFGS. `objective` must return its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        grad_delta = new_gradient - gradient
        improvement = loss - new_loss
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        else:
            history.clear()
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1.0):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
