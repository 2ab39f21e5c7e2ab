"""Running bucketed AUC of each training run as evaluation outputs stream in.

The stream keeps, per (run, step, threshold bin), the counts of positive and
negative (row, class) pairs; the state is bounded by steps x 201 bins, never
by rows. Each micro-batch publishes the full count table, from which the AUC
accumulated over all evaluations up to each step is computed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.arrays import softmax
from quiver.operators import metrics
from quiver.session import job_dir
from quiver.streaming.sources import read_stream

KEYS = ["run_id"]


def start(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int | None = None):
    ev = read_stream(spark, data_dir, "eval_outputs", max_files_per_trigger)
    ev = ev.where(F.size("logits") == 2).select("run_id", "step", "label",
                                                softmax("logits").alias("probabilities"))
    hist = metrics.pair_histogram(ev, ["run_id", "step"])

    def each(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(os.path.join(output_dir, "counts"))

    return (hist.writeStream.outputMode("complete").foreachBatch(each)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def running_auc(spark: SparkSession, output_dir: str) -> DataFrame:
    counts = spark.read.parquet(os.path.join(output_dir, "counts"))
    return metrics.running_bucketed_auc(counts, KEYS, "step")


def stream_running_auc(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the evaluation outputs and return the running AUC per (run, step)."""
    output_dir = output_dir or job_dir(spark, "running-auc")
    q = start(spark, data_dir, output_dir, os.path.join(output_dir, "_checkpoint"))
    q.awaitTermination()
    return running_auc(spark, output_dir).select("run_id", "step", "pairs", "auc")
