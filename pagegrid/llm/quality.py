"""A quality score from a regularised quadratic discriminant.

A text is described by a few statistics, transformed to be roughly normal.
Each class of the labels has a mean and a covariance; the covariance is shrunk
towards the one of both classes and towards its own diagonal, so that rare
classes stay usable.  The score compares the two log densities, whose
Mahalanobis distances come from Cholesky factors worked out once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("word_length", "distinct_words", "capitals", "signs", "repeated_words", "line_words", "digits")
SHRINK_TO_BOTH = 0.2
SHRINK_TO_DIAGONAL = 0.1

_CAPITAL = regex.compile(r"\p{Lu}")
_SIGN = regex.compile(r"[^\p{L}\p{N}\s.,;:'’\"()-]")
_DIGIT = regex.compile(r"\p{N}")


def _rate(part: int, whole: int, usual: float, weight: float) -> float:
    """The log odds of a share, drawn to its usual value in short texts."""
    return float(np.log((part + usual * weight) / (whole - part + (1 - usual) * weight)))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text, in the order of ``FEATURES``; a
    null text counts as empty, and both have finite values."""
    text = text or ""
    words = text.split()
    n, chars = len(words), len(text)
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log((chars - n + 50) / (n + 10))),
        float(np.log((len(set(words)) + 20) / (n + 20) ** 0.85)),
        _rate(len(_CAPITAL.findall(text)), chars, 0.02, 50),
        _rate(len(_SIGN.findall(text)), chars, 0.002, 50),
        _rate(repeats, max(n - 1, 0), 0.01, 20),
        float(np.log((n + 20) / (text.count("\n") + 2))),
        _rate(len(_DIGIT.findall(text)), chars, 0.002, 50),
    ]


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log priors of both classes."""

    means: np.ndarray      # 2 x features
    factors: np.ndarray    # 2 x features x features
    offsets: np.ndarray    # log prior - half the log determinant

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        apart = [(rows - m) @ f.T for m, f in zip(self.means, self.factors)]
        low, high = (o - (z * z).sum(axis=1) / 2 for o, z in zip(self.offsets, apart))
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, stats`` for every row of ``docs``."""

    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return docs.select(F.col(doc_id).alias("id"), stats(text).alias("stats"))


def fit(labelled: DataFrame) -> QualityModel:
    """A model from ``stats`` and ``label`` (0 or 1; others are left out).

    Only counts, sums and sums of products are gathered, all over the whole
    input.  A class without rows takes the mean and covariance of the other, and
    without any labels every score is 0.5.
    """
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(F.col("stats")[i]).alias(f"s{i}") for i in range(size)],
        *[F.sum(F.col("stats")[i] * F.col("stats")[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect()
    n, mean, cov = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in sums:
        k = row["label"]
        n[k] = row["n"]
        mean[k] = [row[f"s{i}"] / n[k] for i in range(size)]
        for i, j in pairs:
            cov[k, i, j] = cov[k, j, i] = row[f"p{i}_{j}"] / n[k] - mean[k, i] * mean[k, j]
    for k in (0, 1):
        if not n[k]:
            mean[k], cov[k] = mean[1 - k], cov[1 - k]
    both = np.average(cov, axis=0, weights=n if n.sum() else None)
    factors, offsets = np.zeros_like(cov), np.zeros(2)
    for k in (0, 1):
        shrunk = (1 - SHRINK_TO_BOTH) * cov[k] + SHRINK_TO_BOTH * both
        shrunk = (1 - SHRINK_TO_DIAGONAL) * shrunk + SHRINK_TO_DIAGONAL * np.diag(np.diag(shrunk)) + 1e-3 * np.eye(size)
        lower = np.linalg.cholesky(shrunk)
        factors[k] = np.linalg.inv(lower)
        offsets[k] = np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(lower)).sum()
    return QualityModel(mean, factors, offsets)


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``score``: the probability that a text is of class 1."""

    @F.pandas_udf("double")
    def probability(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats.to_numpy())) if len(stats) else [], dtype=float)

    return measured.withColumn("score", probability("stats"))
