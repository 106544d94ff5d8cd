"""Small logistic regressions fitted on the driver from a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted on at most; more are sampled evenly by a hash of their id.
SAMPLE_ROWS = 20_000


def labelled_sample(labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` of ``(doc_id, label)`` with a label of 0 or 1, one for each ``doc_id``."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label")))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights, the intercept last, by Newton's method with a ridge on all but the intercept.

    With one class only, or no rows, the features get no weight.
    """
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    positives = labels.sum()
    if positives in (0, len(labels)):
        weights[-1] = np.log((positives + 1) / (len(labels) - positives + 1))
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = probability(x @ weights)
        gradient = x.T @ (labels - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
        weights += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
