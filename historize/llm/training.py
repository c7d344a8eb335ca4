"""Bounded training samples, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from all training: one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def chance(column: str, seed: int) -> Column:
    """A number from 0 to 1 that looks random but is always the same for a value."""
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(1_000_003)) / 1_000_003


def sample(labelled: DataFrame, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows for each value of column ``by``, or all if there are fewer.

    Rows are chosen by a hash of doc_id, so the same table gives the same sample.
    """
    counts = labelled.groupBy(by).agg(F.count("*").alias("_rows"))
    return (
        labelled.join(F.broadcast(counts), by)
        .where(chance("doc_id", 11) < F.lit(rows) / F.col("_rows"))
        .drop("_rows")
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 20) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + ridge * weights
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        weights -= np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights


def predicted(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])
