"""Quality classifier: regularised quadratic discriminant over statistics of the text.

Each document becomes a vector of transformed shares and means. One aggregate
over the labelled documents gives both classes' means and covariances, which
are shrunk towards their pooled covariance and its diagonal. A document's score
is the difference of the two Gaussian log-densities (squared Mahalanobis
distances by the classes' Cholesky factors), turned into a probability by a
logistic curve.

Texts that are null or empty are scored like any other. Without labelled
documents of both classes every score is the share of label 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.labels import clean_labels, fit_logistic, fold, probability
from matchday.llm.statistics import with_text_counts


def _root_share(part: str, whole: str) -> Column:
    return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))


def _features() -> list[Column]:
    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        F.log1p(F.col("n_words") / F.greatest("n_lines", F.lit(1))),
        _root_share("n_symbols", "word_chars"),
        _root_share("n_dup_lines", "n_lines"),
        _root_share("n_repeat_words", "n_words"),
        _root_share("n_echoes", "n_words"),
        _root_share("n_upper", "word_chars"),
        _root_share("n_digits", "word_chars"),
        _root_share("n_marks", "n_words"),
        _root_share("n_punctuation", "n_words"),
        F.col("n_distinct") / F.greatest("n_words", F.lit(1)),
    ]


class Discriminant:
    """Two Gaussians with shrunken covariances, kept as Cholesky factors."""

    def __init__(self, counts: np.ndarray, totals: np.ndarray, products: np.ndarray, pooled: float, diagonal: float):
        """Sizes, sums and sums of outer products of the vectors of each class (0 and 1)."""
        self.means = totals / counts[:, None]
        spreads = products - counts[:, None, None] * self.means[:, :, None] * self.means[:, None, :]
        common = spreads.sum(0) / counts.sum()
        self.factors, self.constants = [], np.log(counts / counts.sum())
        for k in (0, 1):
            own = (1 - pooled) * spreads[k] / counts[k] + pooled * common
            own = (1 - diagonal) * own + diagonal * np.diag(np.diag(common)) + 1e-6 * np.eye(len(own))
            factor = np.linalg.cholesky(own)
            self.factors.append(np.linalg.inv(factor))
            self.constants[k] -= np.log(np.diag(factor)).sum()

    def difference(self, vectors: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0, with their shares."""
        logs = [
            self.constants[k] - 0.5 * (((vectors - self.means[k]) @ self.factors[k].T) ** 2).sum(1) for k in (0, 1)
        ]
        return logs[1] - logs[0]


def fit_discriminant(labelled: DataFrame, pooled: float, diagonal: float) -> Discriminant | None:
    """Fit on rows of `features` and `label`; None if a class has no rows."""
    size = len(_features())
    x = [F.col("features")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    rows = (
        labelled.groupBy("label")
        .agg(F.count("*"), *(F.sum(v) for v in x), *(F.sum(x[i] * x[j]) for i, j in pairs))
        .orderBy("label")
        .collect()
    )
    if len(rows) < 2:
        return None
    values = np.array([tuple(r)[1:] for r in rows], float)
    products = np.zeros((2, size, size))
    for at, (i, j) in enumerate(pairs):
        products[:, i, j] = products[:, j, i] = values[:, 1 + size + at]
    return Discriminant(values[:, 0], values[:, 1 : 1 + size], products, pooled, diagonal)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    folds: int = 5,
    threshold: float = 0.3,
    pooled: float = 0.1,
    diagonal: float = 0.05,
) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Documents of fold 0 are held out: their labels are not learned from.
    `pooled` and `diagonal` are the shares of the pooled covariance and of its
    diagonal in each class's covariance.
    """
    counted = with_text_counts(docs, ("doc_id",))
    # checkpoint: texts are read once, for learning and scoring alike
    vectors = counted.select("doc_id", F.array(*_features()).alias("features")).checkpoint()
    known = clean_labels(labels, label).filter(fold("doc_id", folds) != 0)
    model = fit_discriminant(vectors.join(known, "doc_id"), pooled, diagonal)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            value = model.difference(rows) if model else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(value)], names=["doc_id", "value"])

    doc_type = dict(vectors.dtypes)["doc_id"]
    scored = vectors.mapInArrow(score, f"doc_id {doc_type}, value double")
    fitted = fit_logistic(scored.join(known, "doc_id"))
    return scored.select(
        "doc_id", (fold("doc_id", folds) == 0).alias("held_out"), probability(F.col("value"), fitted).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
