"""Full-batch logistic training of many models in one pass per step.

Each model leaves out one fold of the rows. A step sends all weights to the
executors, which add up the gradients of every model over their rows in
NumPy; Spark adds the sums of the partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.session import ship_package
from quiver.training.optimizers import Optimizer


@dataclass
class FoldModel:
    """A model and the fold it is tested on. ``weights`` has a last row of biases."""
    optimizer: Optimizer
    fold: int
    weights: np.ndarray


# Logits that are worked on at the same time, so that they stay in a processor's cache.
PIECE = 1 << 15


def _partial_sums(x: np.ndarray, label: np.ndarray, fold: np.ndarray, weights: np.ndarray,
                  folds: np.ndarray) -> np.ndarray:
    """Per model: gradient sums and row count of the other folds, then loss
    sum, hits and row count of its own."""
    m, _, k = weights.shape
    step = max(1, PIECE // (m * k))
    return sum(_piece_sums(x[i:i + step], label[i:i + step], fold[i:i + step], weights, folds) for i in range(0, len(x), step))


def _piece_sums(x, label, fold, weights, folds):
    # Rows are the last axis: what is done to each class or model then runs over adjacent numbers.
    n, (m, d, k) = len(x), weights.shape
    x = np.vstack([x.T, np.ones(n)])
    z = (weights.transpose(2, 0, 1).reshape(k * m, d) @ x).reshape(k, m, n)
    true = (label == np.arange(k)[:, None])[:, None]
    top, best = z[0], np.zeros((m, n), np.int64)
    for c in range(1, k):
        best = np.maximum(best, c * (z[c] > top))
        top = np.maximum(top, z[c])
    z -= top
    loss = -(z * true).sum(0)
    np.exp(z, out=z)
    total = z.sum(0)
    loss += np.log(total)
    z /= total
    z -= true
    own = fold == folds[:, None]
    z *= ~own
    gradient = (z.reshape(k * m, n) @ x.T).reshape(k, m, d).transpose(1, 2, 0).reshape(m, d * k)
    return np.column_stack([gradient, (~own).sum(1), (loss * own).sum(1), ((best == label) & own).sum(1), own.sum(1)])


def fold_sums(rows: DataFrame, models: list[FoldModel]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean gradients, test losses, test accuracies) of all models over
    ``rows`` (features, label, fold)."""
    ship_package(rows.sparkSession)
    weights = np.stack([m.weights for m in models])
    sent = rows.sparkSession.sparkContext.broadcast((weights, np.array([m.fold for m in models])))

    def add(batches):
        sums = 0.0
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            label, fold = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("label", "fold"))
            if len(label):
                sums = sums + _partial_sums(x.reshape(len(label), -1), label, fold, *sent.value)
        flat = np.ravel(sums) if np.ndim(sums) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["i", "v"])

    sums = np.zeros(weights.shape[0] * (weights[0].size + 4))
    for r in rows.select("features", "label", "fold").mapInArrow(add, "i bigint, v double").groupBy("i").agg(
            F.sum("v").alias("v")).collect():
        sums[r.i] = r.v
    sent.destroy()
    sums = sums.reshape(len(models), -1)
    gradient, (trained, loss, hits, tested) = sums[:, :-4].reshape(weights.shape), sums[:, -4:].T
    tested = np.where(tested > 0, tested, np.nan)
    return gradient / np.maximum(trained, 1)[:, None, None], loss / tested, hits / tested


def train(rows: DataFrame, models: list[FoldModel], steps: int) -> None:
    """Take ``steps`` full-batch steps with every model, each on the folds other than its own."""
    for _ in range(steps):
        gradients, _, _ = fold_sums(rows, models)
        for model, gradient in zip(models, gradients):
            model.optimizer.step({"w": model.weights}, {"w": gradient})
