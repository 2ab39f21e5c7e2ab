"""Example preparation: assembly, checks, label encodings, sparse layouts,
epochs, batches, shuffles, splits and batch normalisation."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.functions.text import float_text
from quiver.operators.ranking import dense_rank0

# Dense tasks the example tables carry: feature count and class count.
TASK_SPECS = {"tumor": (9, 2), "flower": (4, 3)}


def task_feature_size(task: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, (n, _) in TASK_SPECS.items():
        expr = F.when(task == name, F.lit(n)).otherwise(expr)
    return expr


def task_label_size(task: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, (_, k) in TASK_SPECS.items():
        expr = F.when(task == name, F.lit(k)).otherwise(expr)
    return expr


def assemble(df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str],
             label_col: str, label_type: str = "double") -> DataFrame:
    """Stack numeric columns into a 4-byte float vector and separate the label."""
    feats = F.array(*[F.col(c).cast("float") for c in feature_cols])
    return df.select(*keys, feats.alias("features"), F.col(label_col).cast(label_type).alias("label"))


def clean_dense(features: Column, size) -> Column:
    """True when the vector holds exactly ``size`` non-null, finite values."""
    n = size if isinstance(size, Column) else F.lit(size)
    return (features.isNotNull() & (F.size(features) == n)
            & F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x)
                       & (F.abs(x) < float("inf"))))


def rejection_reason(task: Column, features: Column, label: Column) -> Column:
    """First failed check of a dense example, or null when it passes."""
    n = task_feature_size(task)
    k = task_label_size(task)
    return (F.when(n.isNull(), "unknown_task")
            .when(F.size(features) != n, "length")
            .when(F.exists(features, lambda x: x.isNull()), "null_element")
            .when(F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == float("inf"))),
                  "not_finite")
            .when(label.isNull(), "null_label")
            .when((label < 0) | (label >= k), "label_range"))


def validate(df: DataFrame, fail: bool = False) -> DataFrame:
    """Rows of (example_id, task, features, label) that fail their task's spec,
    with the reason. With ``fail=True`` the job raises on the first one."""
    reason = rejection_reason(F.col("task"), F.col("features"), F.col("label"))
    checked = df.select("example_id", "task", reason.alias("reason"))
    if not fail:
        return checked.where(F.col("reason").isNotNull())
    # In the filter, so that no later column pruning can leave the error out.
    message = F.concat_ws("", F.lit("rejected example "), F.col("example_id").cast("string"), F.lit(": "), F.col("reason"))
    return checked.where(F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(False))


def sparse_to_coo(df: DataFrame, key: str = "example_id") -> DataFrame:
    """One row per stored (id, value) with its 0-based position in the row."""
    out = df.select(key, "values", F.posexplode("ids").alias("pos", "id"))
    return out.select(key, F.col("pos").cast("int").alias("pos"), "id",
                      F.try_element_at("values", F.col("pos") + 1).alias("value"))


def reshape_rows(pixels: Column, height: Column, width: Column) -> Column:
    """Row-major flat array -> ``height`` arrays of ``width`` values."""
    return F.transform(F.sequence(F.lit(0), height - 1),
                       lambda r: F.slice(pixels, r * width + 1, width))


def repeat(df: DataFrame, epochs: int) -> DataFrame:
    """One copy of every row per epoch, with its ``epoch`` number."""
    if epochs < 1:
        raise ValueError("epochs must be at least 1 here; endless repeats need max_steps")
    return df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))


def ranked(df: DataFrame, by: Sequence[str] = (), order: Sequence[str] = ("example_id",)) -> DataFrame:
    """Add ``rank`` 0..n-1 in ``order`` (distributed, see operators.ranking)."""
    return dense_rank0(df, list(by), list(order), out="rank")


def seeded_order(seed: int, *cols) -> Column:
    """A pseudo-random, partitioning-independent sort key."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *cols)


def csv_line(label: Column, features: Column) -> Column:
    """Label-first CSV text; null labels and elements become empty fields."""
    feats = F.transform(features, lambda x: F.coalesce(float_text(x), F.lit("")))
    return F.concat_ws(",", F.coalesce(label.cast("string"), F.lit("")), F.array_join(feats, ","))


def batch_normalize(df: DataFrame, batch: str, key: str = "example_id",
                    features: str = "features", scale: float = 1.0, shift: float = 0.0,
                    eps: float = 0.001) -> DataFrame:
    """scale * (x - mean) / sqrt(var_pop + eps) + shift per batch and position.

    Statistics come from a partial aggregation over exploded values, then
    travel back to the rows as one small array pair per batch.
    """
    cells = df.select(batch, F.posexplode(features).alias("_pos", "_x"))
    stats = (cells.groupBy(batch, "_pos")
             .agg(F.avg(F.col("_x").cast("double")).alias("_m"),
                  F.var_pop(F.col("_x").cast("double")).alias("_v")))
    per_batch = stats.groupBy(batch).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_m", "_v"))).alias("_s"))
    joined = df.join(per_batch, batch)
    normed = F.zip_with(features, "_s", lambda x, s: F.lit(scale) * (x.cast("double") - s["_m"])
                        / F.sqrt(s["_v"] + F.lit(eps)) + F.lit(shift))
    return joined.select(key, normed.alias("normalized"))
