"""Full-batch solvers whose every pass over the data is one Spark aggregate.

The parameters are few (features x classes), so they travel into the plan
as literals; each step is a single ``agg`` of gradient sums, combined
map-side, and only the sums reach the driver. The training rows stay cached
on the executors between steps.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns(df: DataFrame, d: int, features: str = "features") -> DataFrame:
    """Features as double columns x0..x{d-1} (cached for repeated passes)."""
    cols = [F.element_at(features, j + 1).cast("double").alias(f"x{j}") for j in range(d)]
    return df.select(*cols, F.col("label").cast("int").alias("label")).persist(
        StorageLevel.MEMORY_AND_DISK)


def _logits(W: np.ndarray, b: np.ndarray) -> list[Column]:
    d, k = W.shape
    return [sum((F.col(f"x{j}") * float(W[j, c]) for j in range(d)), F.lit(float(b[c])))
            for c in range(k)]


def _sums(W: np.ndarray, b: np.ndarray, name: str) -> tuple[list[Column], list[Column]]:
    """The sums of a softmax model's loss and gradient, and its class probabilities."""
    d, k = W.shape
    z = _logits(W, b)
    m = F.greatest(*z) if k > 1 else z[0]
    e = [F.exp(zc - m) for zc in z]
    tot = sum(e[1:], e[0])
    zlab = F.lit(0.0)
    for c in range(k):
        zlab = F.when(F.col("label") == c, z[c]).otherwise(zlab)
    aggs = [F.sum(m + F.log(tot) - zlab).alias(f"l{name}")]
    for c in range(k):
        r = e[c] / tot - F.when(F.col("label") == c, 1.0).otherwise(0.0)
        aggs.append(F.sum(r).alias(f"b{name}_{c}"))
        aggs += [F.sum(F.col(f"x{j}") * r).alias(f"w{name}_{j}_{c}") for j in range(d)]
    return aggs, [ec / tot for ec in e]


def _gradient(row, shape: tuple[int, int], name: str) -> tuple[np.ndarray, np.ndarray, float]:
    d, k = shape
    return (np.array([[row[f"w{name}_{j}_{c}"] for c in range(k)] for j in range(d)]),
            np.array([row[f"b{name}_{c}"] for c in range(k)]), row[f"l{name}"])


def softmax_gradients(df: DataFrame, params: Sequence[tuple[np.ndarray, np.ndarray]]):
    """Mean softmax cross-entropy and its gradient for several (W, b) at once.

    Returns, per parameter set, (grad_W, grad_b, loss) and the row count.
    All sets are evaluated in one pass over ``df`` (columns x0.., label).
    """
    aggs = [a for s, (W, b) in enumerate(params) for a in _sums(W, b, str(s))[0]]
    row = df.agg(F.count(F.lit(1)).alias("n"), *aggs).collect()[0]
    n = row["n"]
    return [tuple(part / n for part in _gradient(row, W.shape, str(s))) for s, (W, _) in enumerate(params)], n


# Score intervals in which the AUC of a training step counts pairs as ties.
AUC_BINS = 1000


def gradient_and_metrics(df: DataFrame, W: np.ndarray, b: np.ndarray) -> tuple[tuple, dict[str, float | None]]:
    """The gradient over the training rows of a two-class model, and the metrics of its weights, in one pass.

    ``df`` has x0.., label and ``held`` (true for validation rows). The sums are
    grouped by score interval, so that AUCs follow from the same few rows.
    Metrics are loss, and accuracy and AUC of both sides; they are None where
    a side has no rows or one class only.
    """
    aggs, (_, p) = _sums(W, b, "")
    hit = F.when((p > 0.5) == (F.col("label") == 1), 1).otherwise(0)
    rows = df.groupBy("held", "label", F.floor(p * AUC_BINS).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits"), *aggs).collect()
    parts = [_gradient(r, W.shape, "") for r in rows if not r.held]
    n = sum(r.n for r in rows if not r.held)
    gradient = tuple(sum(part) / n for part in zip(*parts))
    metrics: dict[str, float | None] = {"loss": float(gradient[2])}
    for side, held in (("train", False), ("validate", True)):
        counts = np.zeros((2, AUC_BINS + 1))
        for r in rows:
            if r.held == held:
                counts[r.label, r.bin] += r.n
        neg, pos = counts
        hits = sum(r.hits for r in rows if r.held == held)
        metrics[f"{side}_accuracy"] = float(hits / counts.sum()) if counts.any() else None
        wins = (pos * (np.cumsum(neg) - neg / 2)).sum()
        metrics[f"{side}_auc"] = float(wins / (pos.sum() * neg.sum())) if pos.any() and neg.any() else None
    return gradient, metrics


def weight_rows(W: np.ndarray, b: np.ndarray):
    """(tensor, flat_index, value) rows: weights row-major, then biases."""
    rows = [("weights", i, float(v)) for i, v in enumerate(W.ravel())]
    rows += [("biases", i, float(v)) for i, v in enumerate(b.ravel())]
    return rows


WEIGHT_SCHEMA = "tensor string, flat_index int, value double"


def least_squares(df: DataFrame, d: int):
    """Converged least-squares (w, b) of label on x0..x{d-1}, no penalty.

    Two passes: means, then centred cross-products, which keeps precision
    when features have large offsets. Raises on a rank-deficient input.
    """
    cols = [f"x{j}" for j in range(d)]
    means = df.agg(*[F.avg(c).alias(c) for c in cols], F.avg("y").alias("y"),
                   F.count(F.lit(1)).alias("n")).collect()[0]
    n = means["n"]
    mu = np.array([means[c] for c in cols])
    my = means["y"]
    cen = [F.col(c) - float(mu[j]) for j, c in enumerate(cols)]
    yc = F.col("y") - float(my)
    aggs = []
    for i in range(d):
        aggs.append(F.sum(cen[i] * yc).alias(f"xy{i}"))
        for j in range(i, d):
            aggs.append(F.sum(cen[i] * cen[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    A = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            A[i, j] = A[j, i] = row[f"xx{i}_{j}"]
    v = np.array([row[f"xy{i}"] for i in range(d)])
    if n <= d or np.linalg.matrix_rank(A) < d:
        raise ValueError("least squares input is rank deficient")
    w = np.linalg.solve(A, v)
    return w, my - mu @ w
