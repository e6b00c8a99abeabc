"""Helpers of the operators that learn from labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Which of so many folds a document belongs to, by its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def clean_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and label (0 or 1), one row per document; null labels are left out, 1 wins over 0."""
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def fit_logistic(scored: DataFrame, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope that turn `value` into the probability of `label` 1.

    Values are counted in bins of asinh(value), so the driver gets a few
    hundred rows whatever the number of documents. The slope is never negative.
    """
    bins = (
        scored.filter("label IS NOT NULL AND value IS NOT NULL")
        .groupBy(F.round(F.asinh("value") * 16).alias("bin"), "label")
        .count()
        .toPandas()
    )
    ones = int(bins.loc[bins.label == 1, "count"].sum())
    zeros = int(bins.loc[bins.label == 0, "count"].sum())
    if not ones or not zeros:
        return float(np.log((ones + 1) / (zeros + 1))), 1.0
    x = np.stack([np.ones(len(bins)), bins.bin.to_numpy(float) / 16], 1)
    weight, y = bins["count"].to_numpy(float), bins.label.to_numpy(float)
    beta = np.array([np.log(ones / zeros), 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * beta  # a weak pull to zero keeps separable classes finite
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        beta = beta + np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return float(beta[0]), float(max(beta[1], 1e-3))


def probability(value: Column, fitted: tuple[float, float]) -> Column:
    """Probability of label 1 by a fitted intercept and slope."""
    return 1 / (1 + F.exp(-(F.lit(fitted[0]) + F.lit(fitted[1]) * F.asinh(value))))
