"""Checkpoints of small parameter sets, written with Spark to a shared folder.

A checkpoint is a Parquet table of (name, shape, values) under
``<dir>/step=<n>``; a commit row under ``<dir>/_commits`` is written last,
so a checkpoint counts only once it is complete. Resuming reads the latest
committed step.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SCHEMA = "name string, shape array<int>, values array<double>"


def save(spark: SparkSession, ckpt_dir: str, step: int, tensors: dict) -> None:
    rows = [(k, [int(s) for s in np.shape(v)], [float(x) for x in np.ravel(v)])
            for k, v in tensors.items()]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(ckpt_dir, f"step={step}"))
    spark.createDataFrame([(step,)], "step bigint").write.mode("append").parquet(
        os.path.join(ckpt_dir, "_commits"))


def latest_step(spark: SparkSession, ckpt_dir: str) -> int | None:
    try:
        row = spark.read.parquet(os.path.join(ckpt_dir, "_commits")).agg(F.max("step")).collect()
    except AnalysisException:
        return None
    return row[0][0]


def load(spark: SparkSession, ckpt_dir: str, step: int) -> dict:
    rows = spark.read.parquet(os.path.join(ckpt_dir, f"step={step}")).collect()
    return {r.name: np.asarray(r["values"], dtype=np.float64).reshape(r.shape) for r in rows}


def restore_latest(spark: SparkSession, ckpt_dir: str):
    """(step, tensors) of the latest committed checkpoint, or None."""
    step = latest_step(spark, ckpt_dir)
    if step is None:
        return None
    return step, load(spark, ckpt_dir, step)
