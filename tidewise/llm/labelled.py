"""Bounded samples of labelled documents, and small tools that the trained models share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``label`` (0 or 1), for at most ``rows`` labelled ids.

    Ids are drawn by their hash, so reruns agree.  Ids with contradicting labels are left out.  As
    the sample is bounded, it is broadcast and the texts stay where they are.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).groupBy(id_col).agg(
        F.min(label).alias(label), F.max(label).alias("most")).where(f"{label} = most").drop("most")
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(rows)
    return docs.join(F.broadcast(chosen), id_col)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.clip(x, -60, 60) / 2))


def class_weights(y: np.ndarray) -> np.ndarray:
    """Weights that give both classes the same say."""
    positive = y.mean() if len(y) else 0.5
    return np.where(y == 1, 0.5 / max(positive, 1e-6), 0.5 / max(1 - positive, 1e-6))


def logistic_line(x: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """(slope, offset) of the logistic curve that turns margins into probabilities, by Newton steps."""
    w = np.array([1.0, 0.0])
    design = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(steps):
        p = sigmoid(design @ w)
        gradient = design.T @ (p - y) + 1e-3 * w
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])
