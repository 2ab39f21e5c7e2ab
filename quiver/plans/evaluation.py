"""Metrics over logged evaluation outputs of training runs.

Input table ``eval_outputs``: (run_id, step, example_id, label, logits). Each
(run_id, step) is one evaluation; the jobs below report per evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.arrays import argmax, one_hot, softmax
from quiver.operators import metrics
from quiver.sources.tables import read_table

EVAL_KEYS = ["run_id", "step"]


def _outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_outputs")


def _binary(df: DataFrame) -> DataFrame:
    return df.where(F.size("logits") == 2)


def accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correctly predicted examples for every (run, step)."""
    df = _outputs(spark, data_dir).select(*EVAL_KEYS, argmax("logits").alias("prediction"), "label")
    return metrics.accuracy(df, EVAL_KEYS)


def sparse_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean softmax cross-entropy against integer labels per (run, step)."""
    return metrics.sparse_cross_entropy(_outputs(spark, data_dir), EVAL_KEYS)


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean softmax cross-entropy against one-hot label vectors per (run, step)."""
    df = _outputs(spark, data_dir)
    df = df.withColumn("target", one_hot("label", F.size("logits")))
    return metrics.cross_entropy(df, EVAL_KEYS)


def softmax_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and the most likely class of every logged row."""
    return _outputs(spark, data_dir).select(
        *EVAL_KEYS, "example_id", softmax("logits").alias("probabilities"),
        argmax("logits").alias("prediction"))


def top_classes(spark: SparkSession, data_dir: str, n: int = 5,
                threshold: float = 0.1) -> DataFrame:
    """Each row's best classes with probability >= threshold, best first.

    Equal probabilities put the higher class index first; rows with no class
    reaching the threshold give no output.
    """
    df = _outputs(spark, data_dir).select(*EVAL_KEYS, "example_id", softmax("logits").alias("p"))
    ranked = F.slice(
        F.sort_array(
            F.filter(
                F.transform("p", lambda x, j: F.struct(x.alias("probability"),
                                                      j.cast("bigint").alias("class_id"))),
                lambda s: s["probability"] >= threshold),
            asc=False),
        1, n)
    out = df.select(*EVAL_KEYS, "example_id", F.posexplode(ranked).alias("pos", "c"))
    return out.select(*EVAL_KEYS, "example_id", (F.col("pos") + 1).alias("rank"),
                      F.col("c.class_id").alias("class_id"),
                      F.col("c.probability").alias("probability"))


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of true positive and true negative rates of predicted labels."""
    df = _binary(_outputs(spark, data_dir)).select(
        *EVAL_KEYS, argmax("logits").alias("prediction"), "label")
    return metrics.hard_label_auc(df, EVAL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of softmax[1] for every binary evaluation, ties half."""
    df = _binary(_outputs(spark, data_dir))
    return metrics.roc_auc(df, EVAL_KEYS, metrics.binary_score("logits"), F.col("label") == 1)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ROC curve, one point per distinct score, for binary evaluations."""
    df = _binary(_outputs(spark, data_dir))
    return metrics.roc_curve(df, EVAL_KEYS, metrics.binary_score("logits"), F.col("label") == 1)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of softmax[1] from a bounded histogram, within 2 % of the exact value.

    Evaluations with one class are left out.
    """
    df = _binary(_outputs(spark, data_dir))
    return metrics.approx_roc_auc(df, EVAL_KEYS, metrics.binary_score("logits"), F.col("label") == 1)


def bucketed_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-time AUC estimate over all (row, class) pairs per (run, step)."""
    df = _outputs(spark, data_dir).select(*EVAL_KEYS, "label",
                                          softmax("logits").alias("probabilities"))
    return metrics.bucketed_auc(df, EVAL_KEYS)
