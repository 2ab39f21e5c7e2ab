"""Text quality by regularised quadratic discriminant analysis."""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.llm.labelled import MAX_ROWS, labelled_sample
from quiver.llm.tables import prepared
from quiver.llm.text_bytes import as_bytes

STATISTICS = ("words", "word_length", "capital_share", "symbol_rate", "exclamation_rate", "stop_rate", "digit_share",
              "distinct_share", "repeat_share", "short_share", "repeated_lines", "line_words")
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))


def statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS``, each on a scale where it is spread evenly."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    without = lambda some: size - len(text.translate(None, some))
    letters = without(_LETTERS)
    root = lambda x: math.sqrt(max(0.0, x))
    lines = [x for x in text.split(b"\n") if x.strip()]
    distinct = len(set(words))
    return [
        math.log1p(n), math.log(size / n), root(without(_CAPITALS) / max(1, letters)),
        math.log1p(without(b"#*$%&|<>") / n * 10), math.log1p(text.count(b"!") / n * 10),
        root(without(b".?") / n), root(without(b"0123456789") / size),
        math.log(distinct) / math.log(n) if n > 1 else 1.0,
        root(sum(map(eq, words, words[1:])) / n), root(sum(len(w) <= 3 for w in words) / n),
        root(1 - len(set(lines)) / len(lines)), math.log1p(n / len(lines))]


def _vectors(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in as_bytes(texts)], pa.list_(pa.float64()))
    return vectors(text)


@dataclass(frozen=True)
class QualityModel:
    """For both classes: log prior, mean, inverse Cholesky factor of the
    covariance, and half its log determinant."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    half_log_dets: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the log densities."""
        density = [p - d - 0.5 * np.square((x - m) @ f.T).sum(1) for p, m, f, d in zip(
            self.log_priors, self.means, self.factors, self.half_log_dets)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -500, 500)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, shrinkage: float = 0.1) -> QualityModel | None:
    """Class means and covariances, each drawn by ``shrinkage`` towards the
    pooled one and its diagonal. None unless both classes are there."""
    if len(set(y.tolist())) < 2:
        return None
    classes = [x[y == c] for c in (0, 1)]
    means = np.array([c.mean(0) for c in classes])
    scatter = [(c - m).T @ (c - m) for c, m in zip(classes, means)]
    pooled = sum(scatter) / len(x)
    target = 0.5 * pooled + 0.5 * np.diag(np.diag(pooled)) + 1e-6 * np.eye(x.shape[1])
    factors, dets = [], []
    for c, s in zip(classes, scatter):
        weight = shrinkage + (1 - shrinkage) * x.shape[1] / (x.shape[1] + len(c))
        lower = np.linalg.cholesky((1 - weight) * s / len(c) + weight * target)
        factors.append(np.linalg.inv(lower))
        dets.append(np.log(np.diag(lower)).sum())
    return QualityModel(np.log([len(c) / len(x) for c in classes]), means, np.array(factors), np.array(dets))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                max_rows: int = MAX_ROWS, shrinkage: float = 0.1) -> QualityModel | float:
    """Fit on at most about ``max_rows`` labelled documents outside one fold.

    If labels of one kind only are there, the result is their rate, which then
    is every text's score.
    """
    prepared(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", folds, held_out, max_rows)
    rows = sample.select(_vectors(F.col("text")).alias("x"), "label").toPandas()
    if not len(rows):
        return 0.5
    y = rows.label.to_numpy()
    return fit_discriminant(np.stack(rows.x), y, shrinkage) or float(y.mean())


def score_quality(docs: DataFrame, model: QualityModel | float, column: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each text is of good quality.
    Null and empty texts have a score too."""
    prepared(docs.sparkSession)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        if isinstance(model, float):
            return pa.array([model] * len(texts), pa.float64())
        x = np.array([statistics(t.as_py()) for t in as_bytes(texts)]).reshape(-1, len(STATISTICS))
        return pa.array(model.probability(x))
    return docs.withColumn(column, scores("text"))
