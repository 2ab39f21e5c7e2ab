"""Training jobs for linear models, each step one Spark aggregate.

Dense inputs are the tumor (or flower) examples with the task's feature
count, finite values and a label among the task's classes.
"""

from __future__ import annotations

import datetime
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import models, prepare
from quiver.session import job_dir, shared_dir
from quiver.sources.tables import read_table
from quiver.training import checkpoints, full_batch
from quiver.training.optimizers import OPTIMIZERS, Optimizer


def clean_examples(spark: SparkSession, data_dir: str, task: str = "tumor") -> DataFrame:
    """Examples of ``task`` that meet its specification."""
    n, k = prepare.TASK_SPECS[task]
    ex = read_table(spark, data_dir, "examples").where(F.col("task") == task)
    return ex.where(prepare.clean_dense(F.col("features"), n)
                    & (F.col("label") >= 0) & (F.col("label") < k))


def _zero(task):
    d, k = prepare.TASK_SPECS[task]
    return np.zeros((d, k)), np.zeros(k)


def train_logistic(spark: SparkSession, data_dir: str, task: str = "tumor", steps: int = 3,
                   rate: float = 0.01) -> DataFrame:
    """Multinomial logistic regression by full-batch gradient steps from zero."""
    d, _ = prepare.TASK_SPECS[task]
    df = full_batch.with_columns(clean_examples(spark, data_dir, task), d)
    W, b = _zero(task)
    for _ in range(steps):
        [(gW, gb, _)], _ = full_batch.softmax_gradients(df, [(W, b)])
        W, b = W - rate * gW, b - rate * gb
    df.unpersist()
    return spark.createDataFrame(full_batch.weight_rows(W, b), full_batch.WEIGHT_SCHEMA)


def train_with_optimizer(spark: SparkSession, data_dir: str, optimizers=OPTIMIZERS,
                         steps: int = 3, rate: float = 0.01) -> DataFrame:
    """A few full-batch logistic steps under each update rule.

    All rules advance together: every step is one pass over the data that
    returns the gradients of every rule's current weights.
    """
    opts = [Optimizer(name, rate) for name in optimizers]
    df = full_batch.with_columns(clean_examples(spark, data_dir), 9)
    params = [dict(zip(("weights", "biases"), _zero("tumor"))) for _ in opts]
    for _ in range(steps):
        grads, _ = full_batch.softmax_gradients(df, [(p["weights"], p["biases"]) for p in params])
        for opt, p, (gW, gb, _) in zip(opts, params, grads):
            opt.step(p, {"weights": gW, "biases": gb})
    df.unpersist()
    rows = [(opt.name, *r) for opt, p in zip(opts, params)
            for r in full_batch.weight_rows(p["weights"], p["biases"])]
    return spark.createDataFrame(rows, "optimizer string, " + full_batch.WEIGHT_SCHEMA)


def decayed_rate(rate: float, decay: float, every: int, step: int) -> float:
    """rate * decay ^ floor(step / every) (staircase decay)."""
    return rate * decay ** (step // every)


def train_with_lr_decay(spark: SparkSession, data_dir: str, steps: int = 5, rate: float = 0.01,
                        decay: float = 0.96, every: int = 100000) -> DataFrame:
    """Full-batch logistic training with a staircase-decayed rate; one row per
    step with the rate used and the loss before that step's update."""
    df = full_batch.with_columns(clean_examples(spark, data_dir), 9)
    W, b = _zero("tumor")
    log = []
    for s in range(steps):
        lr = decayed_rate(rate, decay, every, s)
        [(gW, gb, loss)], _ = full_batch.softmax_gradients(df, [(W, b)])
        log.append((s, lr, float(loss)))
        W, b = W - lr * gW, b - lr * gb
    df.unpersist()
    return spark.createDataFrame(log, "step bigint, learning_rate double, loss double")


def _restored(spark: SparkSession, ckpt_dir: str, opt: Optimizer) -> tuple[int, dict[str, np.ndarray]]:
    """(step, weights) of the latest checkpoint, whose state ``opt`` takes over, or zero weights."""
    restored = checkpoints.restore_latest(spark, ckpt_dir)
    if not restored:
        return 0, dict(zip(("weights", "biases"), _zero("tumor")))
    step, t = restored
    opt.set_state({k[len("opt/"):]: v for k, v in t.items() if k.startswith("opt/")} | {"t": int(t["step"][0])})
    return step, {"weights": t["weights"], "biases": t["biases"]}


def _checkpoint(spark: SparkSession, ckpt_dir: str, step: int, opt: Optimizer, params: dict[str, np.ndarray]) -> None:
    tensors = dict(params) | {f"opt/{k}": v for k, v in opt.get_state().items() if k != "t"}
    checkpoints.save(spark, ckpt_dir, step, tensors | {"step": np.array([step], dtype=np.float64)})


def adagrad_run(spark: SparkSession, df: DataFrame, ckpt_dir: str, until: int,
                rate: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Full-batch Adagrad logistic training to step ``until``, resuming from
    the latest checkpoint in ``ckpt_dir`` and checkpointing after every step
    (weights, accumulators and the step)."""
    opt = Optimizer("adagrad", rate)
    step, params = _restored(spark, ckpt_dir, opt)
    while step < until:
        [(gW, gb, _)], _ = full_batch.softmax_gradients(df, [(params["weights"], params["biases"])])
        opt.step(params, {"weights": gW, "biases": gb})
        step += 1
        _checkpoint(spark, ckpt_dir, step, opt, params)
    return params["weights"], params["biases"]


def train_with_validation(spark: SparkSession, data_dir: str, steps: int = 30, every: int = 10, rate: float = 0.1,
                          run_id: str = "tumor_lr/validated", store_dir: str | None = None) -> DataFrame:
    """Logistic training that reports and checkpoints every tenth step; one row per report.

    Examples whose id is a multiple of 10 validate. A report has the loss and
    both sides' accuracy and AUC (within 0.1 %) of the weights after that step,
    from the pass over the data that also gives the next gradient. ``store_dir``
    gets the reports as a metric log (``metric_events/``) and the checkpoints,
    from which a stopped run goes on.
    """
    store_dir = store_dir or job_dir(spark, "validated")
    ckpt_dir = os.path.join(store_dir, "checkpoints")
    cols = [F.element_at("features", j + 1).cast("double").alias(f"x{j}") for j in range(9)]
    df = clean_examples(spark, data_dir).select(
        *cols, F.col("label").cast("int").alias("label"), (F.col("example_id") % 10 == 0).alias("held")).persist()
    train = df.where("not held")
    names = ("loss", "train_accuracy", "train_auc", "validate_accuracy", "validate_auc")
    opt = Optimizer("adagrad", rate)
    step, params = _restored(spark, ckpt_dir, opt)
    log, events, begun = [], [], step
    while True:
        weights = params["weights"], params["biases"]
        report = step > begun and step % every == 0
        if report:
            (gW, gb, _), found = full_batch.gradient_and_metrics(df, *weights)
            now = datetime.datetime.now(datetime.timezone.utc)
            log.append((step, *(found[name] for name in names)))
            events += [(run_id, now, step, name, found[name]) for name in names if found[name] is not None]
            _checkpoint(spark, ckpt_dir, step, opt, params)
        if step >= steps:
            break
        if not report:
            [(gW, gb, _)], _ = full_batch.softmax_gradients(train, [weights])
        opt.step(params, {"weights": gW, "biases": gb})
        step += 1
    df.unpersist()
    if events:
        spark.createDataFrame(events, "run_id string, wall_time timestamp, step bigint, tag string, value double") \
            .write.mode("append").parquet(os.path.join(store_dir, "metric_events"))
    return spark.createDataFrame(log, "step bigint, " + ", ".join(f"{name} double" for name in names))


def resume_after_stop(spark: SparkSession, data_dir: str, steps: int = 3, stop_after: int = 1,
                      ckpt_dir: str | None = None) -> DataFrame:
    """Train for ``stop_after`` steps, stop, then resume from the checkpoint
    up to ``steps``; the weights equal those of an unbroken run."""
    if not 0 < stop_after < steps:
        raise ValueError("stop_after must lie strictly between 0 and steps")
    ckpt_dir = ckpt_dir or job_dir(spark, "resume-checkpoints")
    df = full_batch.with_columns(clean_examples(spark, data_dir), 9)
    adagrad_run(spark, df, ckpt_dir, stop_after)
    W, b = adagrad_run(spark, df, ckpt_dir, steps)
    df.unpersist()
    return spark.createDataFrame(full_batch.weight_rows(W, b), full_batch.WEIGHT_SCHEMA)


def train_sparse_logistic(spark: SparkSession, data_dir: str, steps: int = 3, rate: float = 0.01,
                          feature_size: int = 124) -> DataFrame:
    """Logistic regression on sparse id:value rows by full-batch steps.

    The weights are a table that is joined to the entries of the rows and
    updated in Spark, so a vocabulary may be larger than the driver's memory.
    The biases are the weights of one more id, which every row has once. As
    the entries stay partitioned by row, a step shuffles only gradient sums and,
    if the weights are too many to broadcast, the join with them.
    """
    examples = read_table(spark, data_dir, "sparse_examples").where(
        F.col("label").isin(0, 1) & (F.size("ids") == F.size("values"))
        & F.forall("ids", lambda i: (i >= 0) & (i < feature_size)))
    bias = F.struct(F.lit(feature_size).cast("bigint").alias("ids"), F.lit(1.0).cast("double").alias("values"))
    pairs = F.transform(F.arrays_zip("ids", "values"), lambda e: F.struct(
        e["ids"].cast("bigint").alias("ids"), e["values"].cast("double").alias("values")))
    entries = examples.select("example_id", F.col("label").cast("int").alias("label"), F.explode(F.concat(pairs, F.array(bias))).alias("e"))
    entries = entries.select("example_id", "label", F.col("e.ids").alias("id"), F.col("e.values").alias("value"))
    entries = entries.repartition("example_id").persist()
    n = entries.where(F.col("id") == feature_size).count()
    weights = spark.range(feature_size + 1).select("id", F.lit(0.0).alias("w0"), F.lit(0.0).alias("w1"))
    shared_dir(spark)
    for _ in range(steps if n else 0):
        margin = F.sum(F.col("value") * (F.col("w1") - F.col("w0")))
        wrong = entries.join(weights, "id").groupBy("example_id").agg(
            (1 / (1 + F.exp(-margin)) - F.first("label")).alias("wrong"))
        gradient = entries.join(wrong, "example_id").groupBy("id").agg((F.sum(F.col("value") * F.col("wrong")) / n).alias("g"))
        move = rate * F.coalesce("g", F.lit(0.0))
        weights = weights.join(gradient, "id", "left").select(
            "id", (F.col("w0") + move).alias("w0"), (F.col("w1") - move).alias("w1")).checkpoint()
    entries.unpersist()
    is_bias = F.col("id") == feature_size
    return weights.select("id", F.posexplode(F.array("w0", "w1")).alias("class", "value")).select(
        F.when(is_bias, "biases").otherwise("weights").alias("tensor"),
        (F.when(is_bias, 0).otherwise(2 * F.col("id")) + F.col("class")).cast("int").alias("flat_index"), "value")


def train_linear_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged least-squares fit of valuation targets on their 13 raw features."""
    val = read_table(spark, data_dir, "valuations").where(
        prepare.clean_dense(F.col("features"), 13) & F.col("target").isNotNull())
    df = val.select(*[F.element_at("features", j + 1).cast("double").alias(f"x{j}") for j in range(13)],
                    F.col("target").alias("y")).persist()
    w, b = full_batch.least_squares(df, 13)
    df.unpersist()
    rows = [(f"w{j}", float(v)) for j, v in enumerate(w)] + [("b", float(b))]
    return spark.createDataFrame(rows, "name string, value double")


def train_univariate(spark: SparkSession, data_dir: str, position: int = 4, epochs: int = 10, rate: float = 0.01,
                     store_dir: str | None = None, model_name: str = "univariate") -> DataFrame:
    """A line y = w x + b fitted to one feature of the valuations, from w = b = 1.

    An epoch is one step over all rows, as large as the step for a squared
    error summed over 10 rows. One Spark aggregate gives all the sums that
    the steps need. ``store_dir`` gets w and b after every epoch
    (``checkpoints/``) and the final line as the next model version.
    """
    x, y = F.element_at("features", position + 1).cast("double"), F.col("target").cast("double")
    finite = [c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in (x, y)]
    rows = read_table(spark, data_dir, "valuations").where(F.size("features") == 13).where(finite[0] & finite[1])
    m = rows.agg(F.avg(x).alias("x"), F.avg(y).alias("y"), F.var_pop(x).alias("xx"), F.var_pop(y).alias("yy"),
                 F.covar_pop(x, y).alias("xy")).first()
    schema = "epoch int, w double, b double, loss double"
    if m.x is None:
        return spark.createDataFrame([], schema)
    store_dir = store_dir or job_dir(spark, "univariate")
    w, b, log = 1.0, 1.0, []
    for epoch in range(1, epochs + 1):
        error = w * m.x + b - m.y
        slope = w * m.xx - m.xy + error * m.x
        w, b = w - rate * 20 * slope, b - rate * 20 * error
        loss = w * w * m.xx - 2 * w * m.xy + m.yy + (w * m.x + b - m.y) ** 2
        log.append((epoch, w, b, loss))
        checkpoints.save(spark, os.path.join(store_dir, "checkpoints"), epoch, {"w": np.array([w]), "b": np.array([b])})
    version = models.free_version(models.stored_versions(spark, store_dir, model_name), model_name)
    models.write_version(spark, store_dir, model_name, version, "linear_regression", 1, 1,
                         {"weights": np.array([[w]]), "biases": np.array([b])})
    return spark.createDataFrame(log, schema)
