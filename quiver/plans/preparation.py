"""Preparation jobs over example tables: assembly, checks, encodings,
sparse layouts, epochs and batches, shuffles, splits and previews."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.functions.arrays import one_hot
from quiver.functions.text import float_text
from quiver.operators import prepare
from quiver.session import job_dir
from quiver.sources.tables import read_table


def assemble_examples(spark: SparkSession, data_dir: str,
                      feature_cols=("l_quantity", "l_discount", "l_tax"),
                      label_col: str = "l_extendedprice") -> DataFrame:
    """One float-vector example per line item: quantity, discount and tax
    predict the extended price."""
    df = read_table(spark, data_dir, "lineitem")
    return prepare.assemble(df, ["l_orderkey", "l_linenumber"], list(feature_cols), label_col)


def validate_examples(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Every dense example that breaks its task's specification, with the reason."""
    return prepare.validate(read_table(spark, data_dir, "examples"), fail=fail)


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class label -> 0/1 vector with one slot per class of the task."""
    df = read_table(spark, data_dir, "examples")
    k = prepare.task_label_size(F.col("task"))
    vec = F.when(k.isNull(), F.lit(None)).otherwise(one_hot("label", k))
    return df.select("example_id", vec.alias("one_hot"))


def sparse_to_coo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse examples flattened to (example_id, pos, id, value)."""
    return prepare.sparse_to_coo(read_table(spark, data_dir, "sparse_examples"))


def reshape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat row-major scan pixels viewed as height x width images."""
    df = read_table(spark, data_dir, "scans")
    ok = F.col("pixels").isNotNull() & (F.size("pixels") == F.col("height") * F.col("width"))
    return df.where(ok).select(
        "scan_id", prepare.reshape_rows(F.col("pixels"), F.col("height"), F.col("width")).alias("image"))


def reshape_skipped(spark: SparkSession, data_dir: str) -> int:
    """Number of scans whose pixels cannot form their declared image."""
    df = read_table(spark, data_dir, "scans")
    ok = F.col("pixels").isNotNull() & (F.size("pixels") == F.col("height") * F.col("width"))
    return df.where(~ok | ok.isNull()).count()


def _task_examples(spark, data_dir, task):
    return read_table(spark, data_dir, "examples").where(F.col("task") == task)


def repeat_epochs(spark: SparkSession, data_dir: str, task: str = "tumor", epochs: int = 3,
                  max_steps: int | None = None, batch_size: int | None = None) -> DataFrame:
    """(example_id, epoch) for every example in every epoch.

    ``epochs <= 0`` repeats forever and is cut at ``max_steps * batch_size``
    rows of the endless sequence (epochs list examples in id order).
    """
    df = _task_examples(spark, data_dir, task).select("example_id")
    if epochs >= 1:
        return prepare.repeat(df, epochs).select("example_id", F.col("epoch").cast("int"))
    if not max_steps or not batch_size:
        raise ValueError("repeating forever needs max_steps and batch_size")
    total = max_steps * batch_size
    n = df.count()
    if n == 0:
        return df.select("example_id", F.lit(0).alias("epoch"))
    needed = -(-total // n)
    r = prepare.ranked(df)
    out = prepare.repeat(r, needed).where(F.col("epoch") * n + F.col("rank") < total)
    return out.select("example_id", F.col("epoch").cast("int"))


def assign_batches(spark: SparkSession, data_dir: str, task: str = "tumor", epochs: int = 3,
                   batch_size: int = 64, drop_last: bool = False) -> DataFrame:
    """Fixed-size batches over the repeated, id-ordered examples; batches run
    across epoch ends. ``drop_last`` leaves out a short final batch."""
    df = _task_examples(spark, data_dir, task).select("example_id")
    n = df.count()
    r = prepare.repeat(prepare.ranked(df), epochs)
    pos = F.col("epoch").cast("bigint") * n + F.col("rank")
    out = r.select("example_id", F.col("epoch").cast("int"),
                   F.floor(pos / batch_size).cast("bigint").alias("batch_id"))
    total = n * epochs
    if drop_last and total % batch_size:
        out = out.where(F.col("batch_id") < total // batch_size)
    return out


def shuffle_examples(spark: SparkSession, data_dir: str, task: str = "tumor", epochs: int = 2,
                     seed: int = 7, unit: str = "row", batch_size: int = 64) -> DataFrame:
    """Per-epoch seeded order of the examples, as a position 0..n-1.

    ``unit="row"`` shuffles single rows; ``unit="batch"`` moves whole
    id-ordered blocks of ``batch_size`` rows, keeping each block's inner order.
    The order depends only on seed and epoch, never on partitioning.
    """
    df = _task_examples(spark, data_dir, task).select("example_id")
    if unit == "row":
        keyed = prepare.repeat(df, epochs).withColumn(
            "_h", prepare.seeded_order(seed, F.col("epoch"), F.col("example_id")))
        out = prepare.ranked(keyed, ["epoch"], ["_h", "example_id"])
        return out.select("example_id", F.col("epoch").cast("int"), F.col("rank").alias("position"))
    if unit != "batch":
        raise ValueError(f"unknown shuffle unit {unit!r}")
    n = df.count()
    r = prepare.ranked(df).withColumn("_b", F.floor(F.col("rank") / batch_size).cast("bigint"))
    r = prepare.repeat(r, epochs)
    batches = r.groupBy("epoch", "_b").agg(F.count(F.lit(1)).alias("_size"))
    batches = batches.withColumn("_h", prepare.seeded_order(seed, F.col("epoch"), F.col("_b")))
    batches = prepare.ranked(batches, ["epoch"], ["_h", "_b"])
    last = (n - 1) // batch_size if n else 0
    short = n % batch_size
    # Blocks before a batch in the shuffled order each hold batch_size rows,
    # except the short final block (if any), which holds n % batch_size.
    short_rank = batches.where(F.col("_b") == last).select(
        "epoch", F.col("rank").alias("_short_rank"))
    batches = batches.join(short_rank, "epoch")
    start = F.col("rank") * batch_size - F.when(
        F.lit(short > 0) & (F.col("_short_rank") < F.col("rank")),
        F.lit(batch_size - short)).otherwise(0)
    batches = batches.select("epoch", "_b", start.alias("_start"))
    out = r.join(batches, ["epoch", "_b"])
    return out.select("example_id", F.col("epoch").cast("int"),
                      (F.col("_start") + F.col("rank") % batch_size).cast("bigint").alias("position"))


def split_train_test(spark: SparkSession, data_dir: str, task: str = "flower",
                     fraction: float = 0.9, seed: int = 42,
                     output_dir: str | None = None) -> DataFrame:
    """Seeded shuffle, then exactly floor(n * fraction) train rows, the rest
    test, each as a label-first CSV line. The two sets are
    also written to ``output_dir`` as text, in ``csv/split=train`` and ``csv/split=test``."""
    df = _task_examples(spark, data_dir, task).select("example_id", "features", "label")
    n = df.count()
    n_train = int(n * fraction)
    keyed = df.withColumn("_h", prepare.seeded_order(seed, F.col("example_id")))
    out = prepare.ranked(keyed, [], ["_h", "example_id"]).select(
        "example_id",
        F.when(F.col("rank") < n_train, "train").otherwise("test").alias("split"),
        prepare.csv_line(F.col("label"), F.col("features")).alias("csv_line"))
    path = os.path.join(output_dir or job_dir(spark, "split-examples"), "csv")
    out.select("split", "csv_line").write.partitionBy("split").text(path)
    return out


def batch_normalize(spark: SparkSession, data_dir: str, task: str = "tumor", scale: float = 1.0,
                    shift: float = 0.0, eps: float = 0.001) -> DataFrame:
    """Features normalised within their batch (their source file)."""
    n, _ = prepare.TASK_SPECS[task]
    df = _task_examples(spark, data_dir, task).where(prepare.clean_dense(F.col("features"), n))
    return prepare.batch_normalize(df, "source_file", scale=scale, shift=shift, eps=eps)


REPORT_TAGS = ["loss", "train_accuracy", "train_auc", "validate_accuracy", "validate_auc"]


def metric_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, step): the five logged metrics and the seconds since
    the run's previous report. Re-logged steps (after a restart) take their
    latest values."""
    ev = read_table(spark, data_dir, "metric_events")
    tag = F.when(F.col("tag") == "loss_1", "loss").otherwise(F.col("tag"))
    ev = ev.select("run_id", "step", tag.alias("tag"), "wall_time", "value").where(
        F.col("tag").isin(REPORT_TAGS))
    # Latest wall time wins; on equal times the greatest value (NaN above all).
    last = ev.groupBy("run_id", "step", "tag").agg(
        F.max(F.struct("wall_time", "value")).alias("w"))
    per_step = last.groupBy("run_id", "step").agg(
        F.max("w.wall_time").alias("wall_time"),
        *[F.max(F.when(F.col("tag") == t, F.col("w.value"))).alias(t) for t in REPORT_TAGS])
    prev = F.lag("wall_time").over(Window.partitionBy("run_id").orderBy("step"))
    gap = (F.unix_micros("wall_time") - F.unix_micros(prev)) / 1e6
    return per_step.select("run_id", "step", "wall_time", *REPORT_TAGS,
                           gap.alias("seconds_since_previous"))


def preview_record_files(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records of each sparse example file, rendered as
    ``id:value`` text."""
    df = read_table(spark, data_dir, "sparse_examples")
    idx = F.row_number().over(Window.partitionBy("source_file").orderBy("example_id"))
    # Compared as it is, the number lets Spark keep only n rows a file before the shuffle.
    first = df.select("source_file", "label", "ids", "values", idx.alias("number")).where(
        F.col("number") <= n).withColumn("index", F.col("number") - 1)
    m = F.least(F.size("ids"), F.size("values"))
    pairs = F.zip_with(F.slice("ids", 1, m), F.slice("values", 1, m),
                       lambda i, v: F.concat(i.cast("string"), F.lit(":"), float_text(v)))
    return first.select("source_file", F.col("index").cast("int"), "label",
                        F.array_join(pairs, " ").alias("text"))
