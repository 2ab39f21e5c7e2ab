"""Choosing what to train and what to export: run rankings, tuning, promotion."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import models
from quiver.operators.ranking import sum_above
from quiver.plans.linear_training import clean_examples
from quiver.session import job_dir
from quiver.sources.tables import read_table
from quiver.training import cross_validation
from quiver.training.cross_validation import FoldModel
from quiver.training.optimizers import Optimizer


def rank_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's best step, and its place among the runs of its model.

    A model is judged by validate_auc if any of its runs logged a finite one,
    else by loss. A step that was logged again counts with its latest value.
    Runs without a finite value have no place.
    """
    tag = F.when(F.col("tag") == "loss_1", "loss").otherwise(F.col("tag"))
    last = read_table(spark, data_dir, "metric_events").groupBy("run_id", "step", tag.alias("tag")).agg(
        F.max(F.struct("wall_time", "value"))["value"].alias("value"))
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    # Greater is better: the loss is negated, and so is the step, for the earliest on a tie.
    runs = last.groupBy("run_id").agg(
        F.max("step").alias("last_step"),
        F.max(F.when(finite & (F.col("tag") == "validate_auc"), F.struct(F.col("value").alias("good"), (-F.col("step")).alias("turn")))).alias("_auc"),
        F.max(F.when(finite & (F.col("tag") == "loss"), F.struct((-F.col("value")).alias("good"), (-F.col("step")).alias("turn")))).alias("_loss"))
    runs = runs.withColumn("model", F.substring_index("run_id", "/", 1)).persist(StorageLevel.MEMORY_AND_DISK)
    by_auc = runs.groupBy("model").agg(F.max(F.col("_auc").isNotNull()).alias("_by_auc"))
    best = F.when(F.col("_by_auc"), F.col("_auc")).otherwise(F.col("_loss"))
    judged = runs.join(by_auc, "model").select(
        "run_id", "model", "last_step", F.when(F.col("_by_auc"), "validate_auc").otherwise("loss").alias("metric"),
        best["good"].alias("_good"), (-best["turn"]).alias("step"))
    counts = judged.where("_good is not null").groupBy("model", "_good").agg(F.count("*").alias("n"))
    places = sum_above(counts, ["model"], "_good", ["n"]).select("model", "_good", (F.col("above_n") + 1).alias("rank"))
    value = F.when(F.col("metric") == "loss", -F.col("_good")).otherwise(F.col("_good"))
    return judged.join(places, ["model", "_good"], "left").select(
        "run_id", "model", "metric", "step", value.alias("value"), "last_step", F.col("rank").cast("int").alias("rank"))


def fold_rows(examples: DataFrame, fold: Column) -> DataFrame:
    """Cached training rows with the number of their fold."""
    return examples.select("features", "label", fold.cast("int").alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)


def tune_hyperparameters(spark: SparkSession, data_dir: str, optimizers=("sgd", "momentum", "adagrad"),
                         rates=(0.001, 0.01, 0.1), folds: int = 5, steps: int = 20) -> DataFrame:
    """Update rules and rates for the logistic tumor model, ranked by their
    loss in cross-validation. All settings and folds train together."""
    examples = clean_examples(spark, data_dir)
    rows = fold_rows(examples, F.pmod("example_id", F.lit(folds)))
    settings = [(name, rate) for name in optimizers for rate in rates]
    trained = [FoldModel(Optimizer(*s), f, np.zeros((10, 2))) for s in settings for f in range(folds)]
    cross_validation.train(rows, trained, steps)
    _, loss, accuracy = cross_validation.fold_sums(rows, trained)
    sizes = dict(rows.groupBy("fold").count().collect())
    rows.unpersist()
    share = np.array([sizes.get(f, 0) for f in range(folds)]) / max(1, sum(sizes.values()))
    loss, accuracy = (np.nan_to_num(v).reshape(-1, folds) @ share for v in (loss, accuracy))
    out = [(*s, float(a), float(b), int((loss < a).sum()) + 1) for s, a, b in zip(settings, loss, accuracy)]
    return spark.createDataFrame(out if sizes else [], "optimizer string, rate double, loss double, accuracy double, rank int")


def retrain_and_promote(spark: SparkSession, data_dir: str, model_name: str = "tumor_lr", steps: int = 100,
                        rate: float = 0.01, store_dir: str | None = None) -> DataFrame:
    """The exported logistic tumor model against one retrained on all training
    examples, compared on the held-out ones (example_id a multiple of 10).

    The retrained model becomes the next version in the store at
    ``store_dir`` only if its loss is lower.
    """
    store_dir = store_dir or job_dir(spark, "promoted-models")
    exported = models.load(spark, data_dir, model_name)
    version = max(models.stored_versions(spark, store_dir, model_name) | {exported.version}) + 1
    rows = fold_rows(clean_examples(spark, data_dir), F.pmod("example_id", F.lit(10)) == 0)
    old = FoldModel(Optimizer("sgd"), 1, np.vstack([exported["weights"], exported["biases"]]))
    new = FoldModel(Optimizer("adagrad", rate), 1, np.zeros_like(old.weights))
    cross_validation.train(rows, [new], steps)
    _, loss, accuracy = (v.tolist() for v in cross_validation.fold_sums(rows, [old, new]))
    rows.unpersist()
    better = loss[1] < loss[0]
    if better:
        models.write_version(spark, store_dir, model_name, version, "lr", len(new.weights) - 1, new.weights.shape[1],
                             {"weights": new.weights[:-1], "biases": new.weights[-1]})
    return spark.createDataFrame(
        [("exported", exported.version, accuracy[0], loss[0], not better),
         ("retrained", version, accuracy[1], loss[1], better)],
        "model string, version bigint, accuracy double, loss double, chosen boolean")
