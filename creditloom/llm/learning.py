"""Shared training utilities for the text classifiers: bounded sampling and an optimiser for small models."""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.texts import sanitised_text
from creditloom.operators.lineage import checkpoint
from creditloom.operators.reports import create_report_df

log = logging.getLogger(__name__)

# Assumed fraction of incorrect labels. This bounds the loss from any single mislabelled document.
_LABEL_NOISE = 0.01


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    size_expr: Column,
    size_budget: int,
) -> DataFrame:
    """Sample up to ``max_documents`` labelled documents, returning ``doc_id``, ``label`` and the full ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns. Values other than 0 and 1 are treated as unlabelled, and
    a document with both labels gets 1. Documents are selected in order of their id hash, skipping any whose
    ``size_expr``, an expression over the text, would push the total above ``size_budget``.
    """
    spark = docs.sparkSession
    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.filter(F.col("label").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(F.col("label").cast("int")).alias("label"))
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash, "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", sanitised_text()).join(
        F.broadcast(checkpoint(sampled_labels)), "doc_id"
    )
    sample = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = checkpoint(sample.coalesce(spark.sparkContext.defaultParallelism))

    skipped_ids = []
    for _, doc_id, size in sorted(
        sample.select(id_hash, "doc_id", size_expr).collect()
    ):
        if size <= size_budget:
            size_budget -= size
        else:
            skipped_ids.append((doc_id,))
    over_budget = create_report_df(spark, skipped_ids, sample.select("doc_id").schema)
    return sample.join(F.broadcast(over_budget), "doc_id", "left_anti")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def noisy_log_loss(
    probabilities: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total log loss under label noise and its gradient with respect to ``probabilities``."""
    slope = np.where(labels == 1, 1, -1) * (1 - 2 * _LABEL_NOISE)
    likelihood = 0.5 + slope * (probabilities - 0.5)
    return -np.log(likelihood).sum(), -slope / likelihood


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_steps: int = 500,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Use L-BFGS to find a local minimum of ``objective``, which returns its value and gradient.

    Stops when the relative improvement over five steps is within ``tolerance``. Logs a warning if it does
    not converge in ``max_steps`` steps.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    curvature_pairs = deque(maxlen=20)
    recent_values = deque([np.inf, value], maxlen=6)
    for _ in range(max_steps):
        if (
            recent_values[0] - value <= tolerance * max(abs(value), 1)
            or not gradient.any()
        ):
            return point
        step = _quasi_newton_step(gradient, curvature_pairs)
        while not (trial := objective(point + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if np.abs(step).max() < 1e-10:
                return point
        if step @ (grad_delta := trial[1] - gradient) > 1e-12:
            curvature_pairs.append((step, grad_delta))
        point, (value, gradient) = point + step, trial
        recent_values.append(value)
    log.warning("a classifier's fit was still improving after %d steps", max_steps)
    return point


def _quasi_newton_step(gradient: np.ndarray, curvature_pairs: deque) -> np.ndarray:
    if not curvature_pairs:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(curvature_pairs):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = curvature_pairs[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(curvature_pairs, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
