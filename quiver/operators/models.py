"""Versioned model store: manifest, chunked tensors, loading and forward passes.

A model version is one manifest row (model_versions) plus its tensors, each
stored row-major in chunks (model_tensors: tensor, shape, offset, values).
Weights are parameters, not data: their size is fixed by the manifest's
shapes, so a loaded model is small enough to ship to every task as a
broadcast variable. The forward pass runs on Arrow batches with NumPy.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass, field

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.sources.tables import read_table

DENSE_CLASSIFIERS = ("lr", "dnn", "wide_and_deep")
SPARSE_CLASSIFIERS = ("sparse_lr", "sparse_dnn")
REGRESSORS = ("linear_regression", "dnn_regression")
# Feature count of a dense model -> the example task it serves.
TASK_BY_FEATURE_SIZE = {9: "tumor", 4: "flower"}


class ModelNotFound(ValueError):
    """No such model name or version in the manifest."""


class VersionExists(ValueError):
    """The version to export is already taken."""


VERSION_SCHEMA = ("model_name string, version bigint, model_type string, feature_size int, label_size int, "
                  "hidden array<int>, signatures array<string>, exported_at timestamp, path string")
TENSOR_SCHEMA = "model_name string, version bigint, tensor string, shape array<int>, offset bigint, values array<double>"
# Values in one stored chunk of a tensor.
CHUNK = 1024


def stored_versions(spark: SparkSession, store_dir: str, model_name: str) -> set[int]:
    """Versions of a model in the store at ``store_dir``, on any file system."""
    try:
        rows = spark.read.parquet(os.path.join(store_dir, "model_versions"))
    except AnalysisException:
        return set()
    return {r.version for r in rows.where(F.col("model_name") == model_name).select("version").collect()}


def free_version(taken: set[int], model_name: str, version: int | None = None) -> int:
    """``version`` if it is free, by default the one after the greatest taken."""
    if version is None:
        return max(taken, default=0) + 1
    if version in taken:
        raise VersionExists(f"{model_name} version {version} already exists")
    return version


def write_version(spark: SparkSession, store_dir: str, model_name: str, version: int, model_type: str,
                  feature_size: int, label_size: int, tensors: dict, hidden=(),
                  signatures=("serving_default", "serving_detail")) -> None:
    """Add a model version to the store; an existing one fails.

    Tensors are written first and the manifest row last, so a reader never
    sees a version without its weights.
    """
    free_version(stored_versions(spark, store_dir, model_name), model_name, version)
    rows = [(model_name, int(version), name, [int(n) for n in np.shape(v)], start,
             [float(x) for x in np.ravel(v)[start:start + CHUNK]])
            for name, v in sorted(tensors.items()) for start in range(0, max(np.size(v), 1), CHUNK)]
    spark.createDataFrame(rows, TENSOR_SCHEMA).write.mode("append").parquet(os.path.join(store_dir, "model_tensors"))
    row = (model_name, int(version), model_type, feature_size, label_size, [int(h) for h in hidden], list(signatures),
           _dt.datetime.now(_dt.timezone.utc), f"models/{model_name}/{version}")
    spark.createDataFrame([row], VERSION_SCHEMA).write.mode("append").parquet(os.path.join(store_dir, "model_versions"))


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model_versions table with copied rows removed."""
    return read_table(spark, data_dir, "model_versions").dropDuplicates(["model_name", "version"])


def resolve(spark: SparkSession, data_dir: str, model_name: str, version: int | None = None):
    """The manifest row of a model version; the numerically greatest when
    ``version`` is None. Unknown names or versions raise ModelNotFound."""
    rows = manifest(spark, data_dir).where(F.col("model_name") == model_name)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    row = rows.orderBy(F.col("version").desc()).limit(1).collect()
    if not row:
        raise ModelNotFound(f"model {model_name!r} version {version!r} is not in the manifest")
    return row[0]


def whole_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_name, version, tensor, shape, values): chunks joined in offset order."""
    chunks = read_table(spark, data_dir, "model_tensors").dropDuplicates(
        ["model_name", "version", "tensor", "offset"])
    grouped = chunks.groupBy("model_name", "version", "tensor").agg(
        F.first("shape").alias("shape"),
        F.array_sort(F.collect_list(F.struct("offset", "values"))).alias("_c"))
    return grouped.select("model_name", "version", "tensor", "shape",
                          F.flatten(F.transform("_c", lambda c: c["values"])).alias("values"))


def tensor_rows(spark: SparkSession, data_dir: str, version, tensor: str, width: int) -> DataFrame:
    """(id, w): the rows of a matrix with ``width`` columns, of the model in the manifest row ``version``."""
    cells = read_table(spark, data_dir, "model_tensors").where(
        (F.col("model_name") == version.model_name) & (F.col("version") == version.version)
        & (F.col("tensor") == tensor)).dropDuplicates(["offset"]).select("offset", F.posexplode("values"))
    at = F.col("offset").cast("bigint") + F.col("pos")
    return cells.select(F.floor(at / width).alias("id"), (at % width).alias("j"), F.col("col").cast("double").alias("w")).groupBy(
        "id").agg(F.transform(F.array_sort(F.collect_list(F.struct("j", "w"))), lambda c: c["w"]).alias("w"))


@dataclass
class Model:
    """One loaded model version."""
    name: str
    version: int
    model_type: str
    feature_size: int
    label_size: int
    hidden: list = field(default_factory=list)
    signatures: list = field(default_factory=list)
    tensors: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.tensors[name]


def load(spark: SparkSession, data_dir: str, model_name: str, version: int | None = None) -> Model:
    """Fetch one model version's tensors to the driver as NumPy arrays."""
    row = resolve(spark, data_dir, model_name, version)
    t = whole_tensors(spark, data_dir).where(
        (F.col("model_name") == row.model_name) & (F.col("version") == row.version)).collect()
    tensors = {r.tensor: np.asarray(r["values"], dtype=np.float64).reshape(r.shape) for r in t}
    return Model(row.model_name, row.version, row.model_type, row.feature_size, row.label_size,
                 list(row.hidden or []), list(row.signatures or []), tensors)


def load_all(spark: SparkSession, data_dir: str, types=None) -> list[Model]:
    """Every model version (optionally of the given types), in two jobs:
    one for the manifest and one for all tensors."""
    rows = manifest(spark, data_dir)
    if types:
        rows = rows.where(F.col("model_type").isin(list(types)))
    rows = rows.collect()
    wanted = {(r.model_name, r.version) for r in rows}
    tensors: dict = {}
    for t in whole_tensors(spark, data_dir).collect():
        if (t.model_name, t.version) in wanted:
            tensors.setdefault((t.model_name, t.version), {})[t.tensor] = np.asarray(
                t["values"], dtype=np.float64).reshape(t.shape)
    return [Model(r.model_name, r.version, r.model_type, r.feature_size, r.label_size,
                  list(r.hidden or []), list(r.signatures or []),
                  tensors.get((r.model_name, r.version), {})) for r in rows]


# ---------------------------------------------------------------- forward pass

def _mlp(model: Model, h: np.ndarray, prefix: str = "", start: int = 0) -> np.ndarray:
    """ReLU layers ``<prefix>layer<i>`` from ``start`` on, then ``<prefix>output``."""
    i = start
    while f"{prefix}layer{i}/weights" in model.tensors:
        h = np.maximum(h @ model[f"{prefix}layer{i}/weights"] + model[f"{prefix}layer{i}/biases"], 0.0)
        i += 1
    return h @ model[f"{prefix}output/weights"] + model[f"{prefix}output/biases"]


def dense_logits(model: Model, x: np.ndarray) -> np.ndarray:
    """Logits (or the raw regression output) of dense inputs ``x`` [n, d]."""
    t = model.model_type
    if t in ("lr", "linear_regression"):
        return x @ model["weights"] + model["biases"]
    if t in ("dnn", "dnn_regression"):
        return _mlp(model, x)
    if t == "wide_and_deep":
        return x @ model["wide/weights"] + model["wide/biases"] + _mlp(model, x, "deep/")
    raise ValueError(f"{t!r} is not a dense model type")


def sparse_sum(weights: np.ndarray, rows: np.ndarray, ids: np.ndarray, values: np.ndarray,
               n: int) -> np.ndarray:
    """Per row: sum of value * weights[id] over its pairs (repeated ids add)."""
    out = np.zeros((n, weights.shape[1]))
    if len(ids):
        np.add.at(out, rows, values[:, None] * weights[ids])
    return out


def sparse_logits(model: Model, rows: np.ndarray, ids: np.ndarray, values: np.ndarray,
                  n: int) -> np.ndarray:
    """Logits of sparse rows given as flat (row, id, value) triples."""
    if model.model_type == "sparse_lr":
        return model["biases"] + sparse_sum(model["weights"], rows, ids, values, n)
    if model.model_type == "sparse_dnn":
        h = np.maximum(model["layer0/biases"] + sparse_sum(model["layer0/weights"], rows, ids,
                                                          values, n), 0.0)
        return _mlp(model, h, start=1)
    raise ValueError(f"{model.model_type!r} is not a sparse model type")


def softmax_np(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
