"""Scoring DataFrames with loaded models.

The model travels once per executor as a broadcast variable; rows stream
through ``mapInArrow`` in Arrow batches and are scored with one NumPy matrix
product per layer. Filter and project before scoring: the Python stage is
opaque to the optimizer.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quiver.operators.models import Model, dense_logits, softmax_np, sparse_logits
from quiver.session import ship_package

SCORE_FIELDS = "logits array<double>, prediction bigint, softmax array<double>"


def _list_column(matrix: np.ndarray) -> pa.Array:
    n, k = matrix.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.float64()))


def _dense_matrix(col: pa.Array, width: int) -> np.ndarray:
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(col), width)


def sparse_triples(ids: pa.Array, values: pa.Array):
    """Lists of ids and values as flat (row, id, value) arrays."""
    lengths = ids.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(ids)), lengths)
    flat_ids = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    flat_vals = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return rows, flat_ids, flat_vals


def _ddl(df: DataFrame, keep: Sequence[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"`{c}` {fields[c]}" for c in keep)


def _outputs(batch: pa.RecordBatch, keep: Sequence[str], z: np.ndarray) -> pa.RecordBatch:
    cols = [batch.column(c) for c in keep]
    if len(z):
        pred = np.argmax(z, axis=1)
        prob = softmax_np(z)
    else:
        pred = np.zeros(0, dtype=np.int64)
        prob = z
    cols += [_list_column(z), pa.array(pred.astype(np.int64)), _list_column(prob)]
    return pa.RecordBatch.from_arrays(cols, names=list(keep) + ["logits", "prediction", "softmax"])


def score_dense(df: DataFrame, model: Model, keep: Sequence[str],
                features: str = "features") -> DataFrame:
    """Add logits, prediction (lowest index of the largest logit) and softmax.

    Rows must already hold exactly ``model.feature_size`` finite values.
    """
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(model)
    width = model.feature_size
    keep = list(keep)

    def run(batches):
        m = bc.value
        for b in batches:
            x = _dense_matrix(b.column(features), width)
            z = dense_logits(m, x) if len(x) else np.zeros((0, m.label_size))
            yield _outputs(b, keep, z)

    return df.select(*keep, features).mapInArrow(run, f"{_ddl(df, keep)}, {SCORE_FIELDS}")


def score_sparse(df: DataFrame, model: Model, keep: Sequence[str], ids: str = "ids",
                 values: str = "values") -> DataFrame:
    """Sparse counterpart of :func:`score_dense`; ids must lie in
    0..feature_size-1 and match ``values`` in length."""
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(model)
    keep = list(keep)

    def run(batches):
        m = bc.value
        for b in batches:
            rows, i, v = sparse_triples(b.column(ids), b.column(values))
            z = sparse_logits(m, rows, i, v, b.num_rows)
            yield _outputs(b, keep, z)

    return df.select(*keep, ids, values).mapInArrow(run, f"{_ddl(df, keep)}, {SCORE_FIELDS}")


def regress_dense(df: DataFrame, model: Model, keep: Sequence[str],
                  features: str = "features") -> DataFrame:
    """Add ``output``: the raw single output of a regression model."""
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(model)
    width = model.feature_size
    keep = list(keep)

    def run(batches):
        m = bc.value
        for b in batches:
            x = _dense_matrix(b.column(features), width)
            out = dense_logits(m, x)[:, 0] if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + [pa.array(out, pa.float64())],
                                             names=keep + ["output"])

    return df.select(*keep, features).mapInArrow(run, f"{_ddl(df, keep)}, output double")


def score_many(df: DataFrame, models: list[Model], keep: Sequence[str], kind: str,
               route: str | None = None) -> DataFrame:
    """Score each row with every model that applies to it, in one pass.

    ``kind`` is "dense" (column ``features``) or "sparse" (``ids``,
    ``values``). With ``route``, a dense model only scores rows whose
    ``route`` column names its task. Output: keep columns, model_name,
    version, logits.
    """
    from quiver.operators.models import TASK_BY_FEATURE_SIZE
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(models)
    keep = list(keep)
    cols = keep + ([route] if route and route not in keep else []) + (
        ["features"] if kind == "dense" else ["ids", "values"])

    def run(batches):
        ms = bc.value
        for b in batches:
            for m in ms:
                if kind == "dense":
                    sel = np.ones(b.num_rows, dtype=bool)
                    if route:
                        task = TASK_BY_FEATURE_SIZE.get(m.feature_size)
                        sel = np.asarray(b.column(route).to_pylist(), dtype=object) == task
                    feats = b.column("features")
                    lens = feats.value_lengths().to_numpy(zero_copy_only=False)
                    sel &= lens == m.feature_size
                    idx = np.nonzero(sel)[0]
                    if not len(idx):
                        continue
                    sub = b.take(pa.array(idx))
                    z = dense_logits(m, _dense_matrix(sub.column("features"), m.feature_size))
                else:
                    sub = b
                    rows, i, v = sparse_triples(sub.column("ids"), sub.column("values"))
                    z = sparse_logits(m, rows, i, v, sub.num_rows)
                n = sub.num_rows
                yield pa.RecordBatch.from_arrays(
                    [sub.column(c) for c in keep]
                    + [pa.array([m.name] * n, pa.string()), pa.array(np.full(n, m.version, np.int64)),
                       _list_column(z)],
                    names=keep + ["model_name", "version", "logits"])

    schema = f"{_ddl(df, keep)}, model_name string, version bigint, logits array<double>"
    # All models run on each row, which is worth an exchange that evens out the scan's partitions.
    return df.select(*cols).repartition(keep[0]).mapInArrow(run, schema)
