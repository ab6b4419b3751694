"""Shared classifier training utilities: size-limited sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

_HASH_RANGE = 1 << 40
_LBFGS_HISTORY_SIZE = 10


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled ids, sampled by id hash.

    ``labels`` must have ``doc_id`` and ``label`` columns. Null ids and labels other than 0 and 1
    are ignored, and multiple labels for the same id are averaged.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "label")


def sample_distinct_texts(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct texts by hash, up to about ``max_bytes`` in total, averaging other columns."""
    total_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 1
    is_sampled = pmod(xxhash64("text"), lit(_HASH_RANGE)) < _HASH_RANGE * (
        max_bytes / total_bytes
    )
    avg_exprs = [avg(name).alias(name) for name in rows.columns if name != "text"]
    sample = rows.filter(is_sampled)
    return sample.groupBy("text").agg(*avg_exprs) if avg_exprs else sample.distinct()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns a value and its gradient."""
    point = initial_point
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        point = point + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
