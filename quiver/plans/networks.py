"""Network training jobs: dense, sparse, convolutional and recurrent models
trained data-parallel on Spark, validated, checkpointed and exported.

Dense jobs use tumor examples with 9 finite features and a 0/1 label; rows
whose example_id is a multiple of 10 are held out for validation.
"""

from __future__ import annotations

import datetime as _dt
import os

import numpy as np

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import models, prepare
from quiver.plans.linear_training import clean_examples
from quiver.session import job_dir
from quiver.sources import text_lines
from quiver.sources.tables import read_table
from quiver.training import architectures
from quiver.training.trainer import (
    TrainOptions, Trainer, export_tensors,
)
from quiver.training.validation import accuracy_and_auc

# Files that a run adds to the metric log at most.
LOG_FILES = 8


def held_out():
    """Rows whose example_id is a multiple of 10 validate; the rest train."""
    return F.col("example_id") % 10 == 0


def _tumor_split(spark, data_dir):
    df = clean_examples(spark, data_dir, "tumor").select("example_id", "features", "label")
    return df.where(~held_out()), df.where(held_out())


def _sparse_split(spark, data_dir, feature_size=124):
    ex = read_table(spark, data_dir, "sparse_examples")
    ok = (F.col("label").isin(0, 1) & (F.size("ids") == F.size("values"))
          & F.forall("ids", lambda i: (i >= 0) & (i < feature_size)))
    clean = ex.where(ok).select("example_id", "ids", "values", "label")
    return clean.where(~held_out()), clean.where(held_out()), ex.where(~ok | ok.isNull())


def validation(held: DataFrame, positive: int = 1, with_training: bool = False):
    """Callback computing accuracy and exact AUC on the held-out rows, and on the training rows if asked for.

    The held-out rows are kept, as every round scores them."""
    held = held.persist(StorageLevel.MEMORY_AND_DISK)

    def run(trainer: Trainer) -> dict:
        sides = {"validate": held} | ({"train": trainer.rows} if with_training else {})
        return accuracy_and_auc(trainer, sides, positive)
    return run


def write_metric_log(spark: SparkSession, trainer: Trainer, run_id: str, store_dir: str) -> None:
    """Append (run_id, wall_time, step, tag, value) rows to the store's metric
    log: the loss of every tenth step, other metrics after every round."""
    def at(seconds: float) -> _dt.datetime:
        return _dt.datetime.fromtimestamp(seconds, _dt.timezone.utc)

    rows = [(run_id, at(e["wall_time"]), e["step"], tag, float(e[tag])) for e in trainer.log
             for tag in ("train_accuracy", "train_auc", "validate_accuracy", "validate_auc") if e.get(tag) is not None]
    log = spark.createDataFrame(rows, "run_id string, wall_time timestamp, step bigint, tag string, value double")
    for losses in trainer.losses:
        log = log.unionByName(losses.select(F.lit(run_id).alias("run_id"), "wall_time", "step",
                                            F.lit("loss").alias("tag"), F.col("loss").alias("value")))
    log.coalesce(LOG_FILES).write.mode("append").parquet(os.path.join(store_dir, "metric_events"))
    trainer.forget_losses()


def free_version(spark: SparkSession, store_dir: str, model_name: str, version: int | None) -> int:
    """The version to export to, by default the next one; a taken one fails before any training."""
    return models.free_version(models.stored_versions(spark, store_dir, model_name), model_name, version)


def export_model(spark: SparkSession, trainer: Trainer, store_dir: str, model_name: str,
                 version: int, model_type: str, feature_size: int, label_size: int,
                 signatures=("serving_default", "serving_detail")) -> None:
    """Write the trained weights as a new model version."""
    models.write_version(spark, store_dir, model_name, version, model_type, feature_size, label_size,
                         export_tensors(trainer.snapshot()), trainer.spec.get("hidden", []), signatures)


def _predict_held(trainer: Trainer, held: DataFrame) -> DataFrame:
    return trainer.predict(held, ["example_id"]).select("example_id", "prediction", "softmax")


def _fit_and_predict(spark, data_dir, spec, epochs=20, batch_size=64, seed=0, **kw):
    train, held = _tumor_split(spark, data_dir)
    trainer = Trainer(spec, TrainOptions(epochs=epochs, batch_size=batch_size, seed=seed, **kw))
    trainer.fit(train)
    return _predict_held(trainer, held)


# ------------------------------------------------------------ dense networks

def train_dense_classifier(spark: SparkSession, data_dir: str, epochs: int = 100,
                           batch_size: int = 64, hidden=(128, 32, 8), model_name: str = "tumor_dnn",
                           version: int | None = None, store_dir: str | None = None) -> DataFrame:
    """The default dense classifier: ReLU 128-32-8, Adagrad 0.01, batch 64.

    Each round logs loss and train/validation accuracy and AUC, and
    checkpoints weights, update-rule state and step; the final model is
    exported as ``version`` under ``store_dir``.
    """
    store_dir = store_dir or job_dir(spark, "dense-classifier")
    version = free_version(spark, store_dir, model_name, version)
    ex = read_table(spark, data_dir, "examples").where(F.col("task") == "tumor")
    ok = prepare.clean_dense(F.col("features"), 9) & F.col("label").isin(0, 1)
    clean = ex.where(ok).select("example_id", "features", "label")
    train, held = clean.where(~held_out()), clean.where(held_out())
    spec = {"kind": "dnn", "features": 9, "classes": 2, "hidden": list(hidden)}
    opts = TrainOptions(epochs=epochs, batch_size=batch_size,
                        checkpoint_dir=os.path.join(store_dir, "checkpoints"), keep_losses=True)
    trainer = Trainer(spec, opts).fit(train, validation(held, with_training=True))
    write_metric_log(spark, trainer, f"{model_name}/train", store_dir)
    export_model(spark, trainer, store_dir, model_name, version, "dnn", 9, 2)
    n_train, n_held = train.count(), held.count()
    last = trainer.log[-1]
    return spark.createDataFrame(
        [(n_train, n_held, ex.where(~ok | ok.isNull()).count(), trainer.step,
          last["validate_accuracy"], last["validate_auc"])],
        "rows_trained bigint, rows_validated bigint, rows_skipped bigint, steps bigint, "
        "validate_accuracy double, validate_auc double")


def train_queue_classifier(spark: SparkSession, data_dir: str, epochs: int = 1000,
                           batch_size: int = 1024, store_dir: str | None = None,
                           model_name: str = "tumor_dnn", version: int | None = None) -> DataFrame:
    """The queue trainer's defaults: rows shuffled one by one across the
    repeated input, batch 1,024, the short final batch dropped. Resumes from
    the checkpoint in ``store_dir`` when one exists."""
    store_dir = store_dir or job_dir(spark, "queue-classifier")
    version = free_version(spark, store_dir, model_name, version)
    train, held = _tumor_split(spark, data_dir)
    spec = {"kind": "dnn", "features": 9, "classes": 2, "hidden": [128, 32, 8]}
    opts = TrainOptions(epochs=epochs, batch_size=batch_size, shuffle=True, drop_last=True,
                        checkpoint_dir=os.path.join(store_dir, "checkpoints"), keep_losses=True)
    trainer = Trainer(spec, opts).fit(train, validation(held))
    write_metric_log(spark, trainer, f"{model_name}/queue", store_dir)
    export_model(spark, trainer, store_dir, model_name, version, "dnn", 9, 2)
    n_train = train.count()
    last = trainer.log[-1]
    return spark.createDataFrame(
        [(n_train, held.count(), trainer.step,
          last["validate_accuracy"], last["validate_auc"])],
        "rows_trained bigint, rows_validated bigint, steps bigint, validate_accuracy double, "
        "validate_auc double")


def train_mlp_dropout(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """ReLU 128-32-8 with dropout (keep 0.5) after the last hidden layer."""
    spec = {"kind": "dnn", "features": 9, "classes": 2, "hidden": [128, 32, 8], "dropout": 0.5}
    return _fit_and_predict(spark, data_dir, spec, epochs)


def train_wide_deep(spark: SparkSession, data_dir: str, epochs: int = 20,
                    hidden=(128, 32, 8)) -> DataFrame:
    """Linear part plus ReLU network on the same features, logits summed."""
    spec = {"kind": "wide_and_deep", "features": 9, "classes": 2, "hidden": list(hidden)}
    return _fit_and_predict(spark, data_dir, spec, epochs)


def train_with_batch_norm(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """ReLU 128-32-8 with batch normalisation on every fully connected layer."""
    spec = {"kind": "dnn", "features": 9, "classes": 2, "hidden": [128, 32, 8], "batch_norm": True}
    return _fit_and_predict(spark, data_dir, spec, epochs)


def train_cnn(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """3x3 convolution (8 filters, same padding, ReLU) over the 9 features as
    a 3x3 image, then a linear output."""
    spec = {"kind": "cnn", "features": 9, "classes": 2, "height": 3, "width": 3, "filters": 8}
    return _fit_and_predict(spark, data_dir, spec, epochs)


def train_lstm(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """LSTM (128 units, forget bias 1) over 3 steps of 3 features."""
    spec = {"kind": "lstm", "features": 9, "classes": 2, "steps": 3, "width": 3, "units": 128}
    return _fit_and_predict(spark, data_dir, spec, epochs)


def train_bilstm(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """Forward and backward LSTMs of 64 units; last-step outputs joined."""
    spec = {"kind": "bilstm", "features": 9, "classes": 2, "steps": 3, "width": 3, "units": 64}
    return _fit_and_predict(spark, data_dir, spec, epochs)


def train_gru(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """GRU (128 units) over 3 steps of 3 features."""
    spec = {"kind": "gru", "features": 9, "classes": 2, "steps": 3, "width": 3, "units": 128}
    return _fit_and_predict(spark, data_dir, spec, epochs)


def train_data_parallel(spark: SparkSession, data_dir: str, workers: int = 2, rounds: int = 5,
                        epochs_per_round: int = 20, store_dir: str | None = None) -> DataFrame:
    """ReLU 10-20 network, plain gradient descent, batch 1,024, trained by
    ``workers`` shards (more for large data) whose weights are averaged after every round."""
    store_dir = store_dir or job_dir(spark, "data-parallel")
    train, held = _tumor_split(spark, data_dir)
    spec = {"kind": "dnn", "features": 9, "classes": 2, "hidden": [10, 20], "init": "truncated_normal"}
    opts = TrainOptions(epochs=rounds * epochs_per_round, rounds=rounds, batch_size=1024,
                        optimizer="sgd", rate=0.01, shards=workers,
                        checkpoint_dir=os.path.join(store_dir, "checkpoints"))
    trainer = Trainer(spec, opts).fit(train, validation(held))
    rows = [(e["round"], e["rows"], e["validate_accuracy"]) for e in trainer.log]
    return spark.createDataFrame(rows, "round int, rows_seen bigint, validate_accuracy double")


def train_dense_from_csv(spark: SparkSession, data_dir: str, folder: str = "raw/tumor/",
                         epochs: int = 100, store_dir: str | None = None,
                         model_name: str = "tumor_dnn", version: int | None = None) -> DataFrame:
    """The default dense classifier trained straight from label-last CSV
    lines; empty fields take defaults (0.0, label 0), lines whose
    line_no is a multiple of 10 validate."""
    store_dir = store_dir or job_dir(spark, "dense-from-csv")
    version = free_version(spark, store_dir, model_name, version)
    lines = text_lines.select_files(read_table(spark, data_dir, "source_lines"), folder, ".csv")
    parsed = text_lines.parse_dense_csv(lines, "label_last", 9, fill_empty=True)
    ok = parsed.where((F.col("status") == "ok") & F.col("label").isin(0.0, 1.0))
    rows = ok.select(F.col("line_no").alias("example_id"), "features",
                     F.col("label").cast("bigint").alias("label")).persist()
    train, held = rows.where(~held_out()), rows.where(held_out())
    spec = {"kind": "dnn", "features": 9, "classes": 2, "hidden": [128, 32, 8]}
    opts = TrainOptions(epochs=epochs, batch_size=64,
                        checkpoint_dir=os.path.join(store_dir, "checkpoints"), keep_losses=True)
    trainer = Trainer(spec, opts).fit(train, validation(held, with_training=True))
    write_metric_log(spark, trainer, f"{model_name}/csv", store_dir)
    export_model(spark, trainer, store_dir, model_name, version, "dnn", 9, 2)
    last = trainer.log[-1]
    return spark.createDataFrame(
        [(train.count(), held.count(), last["validate_accuracy"], last["validate_auc"])],
        "rows_trained bigint, rows_validated bigint, validate_accuracy double, validate_auc double")


# -------------------------------------------------------------- regression

def train_queue_regressor(spark: SparkSession, data_dir: str, epochs: int = 200,
                          batch_size: int = 1024, store_dir: str | None = None,
                          model_name: str = "estate_dnn", version: int | None = None) -> DataFrame:
    """ReLU 128-32-8 with one linear output and squared loss on valuations.

    Features are standardised with the training rows' mean and deviation
    (computed by one aggregate and folded into the exported first layer).
    """
    store_dir = store_dir or job_dir(spark, "queue-regressor")
    version = free_version(spark, store_dir, model_name, version)
    val = read_table(spark, data_dir, "valuations")
    ok = prepare.clean_dense(F.col("features"), 13) & F.col("target").isNotNull()
    clean = val.where(ok).select("example_id", "features", F.col("target").alias("label"))
    train, held = clean.where(~held_out()), clean.where(held_out())
    stats = train.select(F.posexplode("features").alias("j", "x")).groupBy("j").agg(
        F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).orderBy("j").collect()
    mean = [r.m for r in stats]
    std = [r.s if r.s and r.s > 0 else 1.0 for r in stats]

    def scaled(df):
        return df.withColumn("features", F.transform(
            "features", lambda x, j: ((x - F.element_at(F.array(*map(F.lit, mean)), j + 1))
                                      / F.element_at(F.array(*map(F.lit, std)), j + 1)).cast("float")))

    spec = {"kind": "dnn", "features": 13, "classes": 1, "hidden": [128, 32, 8], "regression": True}
    opts = TrainOptions(epochs=epochs, batch_size=batch_size, drop_last=True, loss="mse",
                        checkpoint_dir=os.path.join(store_dir, "checkpoints"), keep_losses=True)
    trainer = Trainer(spec, opts).fit(scaled(train))
    write_metric_log(spark, trainer, f"{model_name}/queue", store_dir)
    tensors = export_tensors(trainer.snapshot())
    # The exported first layer takes raw features.
    weights = tensors["layer0/weights"] / np.array(std)[:, None]
    tensors |= {"layer0/weights": weights, "layer0/biases": tensors["layer0/biases"] - np.array(mean) @ weights}
    models.write_version(spark, store_dir, model_name, version, "dnn_regression", 13, 1, tensors, trainer.spec["hidden"])
    mean_target = train.agg(F.avg("label")).collect()[0][0]
    pred = trainer.predict(scaled(held), ["label"])
    r = pred.agg(F.avg(F.pow(F.col("output") - F.col("label"), 2)).alias("mse"),
                 F.avg(F.pow(F.lit(mean_target) - F.col("label"), 2)).alias("base")).collect()[0]
    return spark.createDataFrame(
        [(train.count(), held.count(), val.where(~ok | ok.isNull()).count(), r.base, r.mse)],
        "rows_trained bigint, rows_validated bigint, rows_skipped bigint, baseline_mse double, "
        "validate_mse double")


# ------------------------------------------------------------ sparse networks

def train_sparse_classifier(spark: SparkSession, data_dir: str, epochs: int = 10,
                            store_dir: str | None = None, model_name: str = "adult_sparse_dnn",
                            version: int | None = None) -> DataFrame:
    """The default sparse classifier: a summed first layer over id:value
    pairs, ReLU 128-32-8, Adagrad 0.01, batch 64. Resumes from the latest
    checkpoint in ``store_dir``; class 0 is positive for the AUC."""
    store_dir = store_dir or job_dir(spark, "sparse-classifier")
    version = free_version(spark, store_dir, model_name, version)
    train, held, bad = _sparse_split(spark, data_dir)
    spec = {"kind": "sparse_dnn", "features": 124, "classes": 2, "hidden": [128, 32, 8]}
    opts = TrainOptions(epochs=epochs, batch_size=64,
                        checkpoint_dir=os.path.join(store_dir, "checkpoints"), keep_losses=True)
    trainer = Trainer(spec, opts).fit(train, validation(held, positive=0, with_training=True))
    write_metric_log(spark, trainer, f"{model_name}/train", store_dir)
    export_model(spark, trainer, store_dir, model_name, version, "sparse_dnn", 124, 2, ("serving_default",))
    last = trainer.log[-1]
    return spark.createDataFrame(
        [(train.count(), held.count(), bad.count(), last["validate_accuracy"], last["validate_auc"])],
        "rows_trained bigint, rows_validated bigint, rows_skipped bigint, validate_accuracy double, "
        "validate_auc double")


def _sparse_fit_predict(spark, data_dir, spec, epochs):
    train, held, _ = _sparse_split(spark, data_dir)
    trainer = Trainer(spec, TrainOptions(epochs=epochs, batch_size=64)).fit(train)
    return _predict_held(trainer, held)


def train_sparse_mlp_dropout(spark: SparkSession, data_dir: str, epochs: int = 10) -> DataFrame:
    """Sparse first layer of 128 units, ReLU 32 and 8, dropout after the last."""
    spec = {"kind": "sparse_dnn", "features": 124, "classes": 2, "hidden": [128, 32, 8], "dropout": 0.5}
    return _sparse_fit_predict(spark, data_dir, spec, epochs)


def train_sparse_wide_deep(spark: SparkSession, data_dir: str, epochs: int = 10,
                           hidden=(128, 32, 8)) -> DataFrame:
    """Sparse linear model plus sparse ReLU network, logits summed."""
    spec = {"kind": "sparse_wide_and_deep", "features": 124, "classes": 2, "hidden": list(hidden)}
    return _sparse_fit_predict(spark, data_dir, spec, epochs)


# --------------------------------------------------------- small classical net

def fit_small_mlp(spark: SparkSession, data_dir: str, solvers=("sgd", "lbfgs", "adam")) -> DataFrame:
    """ReLU 5-2 network with a logistic output and L2 penalty 1e-5.

    sgd: batch 64, rate 0.001, 100 epochs; adam: batch 200, rate 0.001,
    200 epochs; lbfgs: full-batch limited-memory BFGS on Spark-summed
    gradients (see quiver.training.lbfgs).
    """
    from quiver.training.lbfgs import fit_lbfgs
    train, held = _tumor_split(spark, data_dir)
    n = train.count()
    spec = {"kind": "dnn", "features": 9, "classes": 2, "hidden": [5, 2]}
    out = []
    for solver in solvers:
        if solver == "lbfgs":
            trainer = fit_lbfgs(train, spec, l2=1e-5 / n, iterations=60, seed=1)
        else:
            cfg = {"sgd": dict(optimizer="sgd", rate=0.001, batch_size=64, epochs=100),
                   "adam": dict(optimizer="adam", rate=0.001, batch_size=200, epochs=200)}[solver]
            trainer = Trainer(spec, TrainOptions(l2=1e-5 / n, seed=1, **cfg)).fit(train)
        out.append(_predict_held(trainer, held).select(
            F.lit(solver).alias("solver"), "example_id", "prediction"))
    res = out[0]
    for p in out[1:]:
        res = res.unionByName(p)
    return res


# ------------------------------------------------------------ custom models

def _two_layer_tanh(spec, rng):
    """Example user model: tanh layer of ``units`` units, then a linear output."""
    from quiver.training import layers as Lyr

    class Tanh(Lyr.Layer):
        def forward(self, x, train, rng=None):
            self.y = np.tanh(x)
            return self.y

        def backward(self, g):
            return g * (1 - self.y * self.y)

    u = spec.get("units", 16)
    return Lyr.Sequential([Lyr.Dense("layer0", spec["features"], u, rng), Tanh(),
                           Lyr.Dense("output", u, spec["classes"], rng)])


def register_custom_model(spark: SparkSession, data_dir: str, epochs: int = 10) -> DataFrame:
    """Define a model from layers, train it on the tumor training rows, and
    score the held-out rows from SQL through a registered function."""
    from quiver.training.custom import register_model, register_sql_scorer
    register_model("tanh_net", _two_layer_tanh)
    train, held = _tumor_split(spark, data_dir)
    spec = {"kind": "tanh_net", "features": 9, "classes": 2, "units": 16, "builder": _two_layer_tanh}
    trainer = Trainer(spec, TrainOptions(epochs=epochs)).fit(train)
    register_sql_scorer(spark, "tanh_net_predict", trainer, _two_layer_tanh)
    held.createOrReplaceTempView("held_out_examples")
    return spark.sql("SELECT example_id, tanh_net_predict(features) AS prediction "
                     "FROM held_out_examples")
