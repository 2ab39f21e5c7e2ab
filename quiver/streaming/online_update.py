"""Online model updates from a stream of labelled examples.

Each micro-batch of clean tumor examples takes one full-batch Adagrad step
of a logistic model. The model state (weights, accumulators, last batch id)
is checkpointed under the batch id with a commit marker written last; a
batch id that is already committed is skipped, so a replayed micro-batch
after a restart updates the model exactly once.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import prepare
from quiver.session import job_dir
from quiver.streaming.sources import read_stream
from quiver.training import checkpoints, full_batch
from quiver.training.optimizers import Optimizer


def start(spark: SparkSession, data_dir: str, state_dir: str, checkpoint_dir: str,
          rate: float = 0.01, max_files_per_trigger: int | None = None):
    ex = read_stream(spark, data_dir, "examples", max_files_per_trigger)
    ex = ex.where((F.col("task") == "tumor") & prepare.clean_dense(F.col("features"), 9)
                  & F.col("label").isin(0, 1))

    def each(batch: DataFrame, batch_id: int):
        restored = checkpoints.restore_latest(spark, state_dir)
        opt = Optimizer("adagrad", rate)
        params = {"weights": np.zeros((9, 2)), "biases": np.zeros(2)}
        opt.init_slots(params)
        if restored:
            step, t = restored
            if step > batch_id:
                return
            params = {"weights": t["weights"], "biases": t["biases"]}
            opt.set_state({k[4:]: v for k, v in t.items() if k.startswith("opt/")} | {"t": step})
        cols = full_batch.with_columns(batch, 9)
        if cols.limit(1).count():
            [(gW, gb, loss)], n = full_batch.softmax_gradients(
                cols, [(params["weights"], params["biases"])])
            opt.step(params, {"weights": gW, "biases": gb})
        else:
            loss, n = float("nan"), 0
        cols.unpersist()
        state = dict(params) | {f"opt/{k}": v for k, v in opt.get_state().items() if k != "t"}
        state["log"] = np.array([batch_id, n, loss], dtype=np.float64)
        checkpoints.save(spark, state_dir, batch_id + 1, state)

    return (ex.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def online_update_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         rate: float = 0.01) -> DataFrame:
    """Run the update stream over the available examples and return the
    committed model weights (tensor, flat_index, value)."""
    output_dir = output_dir or job_dir(spark, "online-update")
    state_dir = os.path.join(output_dir, "model_state")
    start(spark, data_dir, state_dir, os.path.join(output_dir, "_checkpoint"), rate).awaitTermination()
    restored = checkpoints.restore_latest(spark, state_dir)
    if not restored:
        return spark.createDataFrame([], full_batch.WEIGHT_SCHEMA)
    _, t = restored
    return spark.createDataFrame(full_batch.weight_rows(t["weights"], t["biases"]),
                                 full_batch.WEIGHT_SCHEMA)
