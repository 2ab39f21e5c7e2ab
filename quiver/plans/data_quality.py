"""Checks of training data: copies and leaks, and drift of serving requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import prepare
from quiver.operators.ranking import sum_above
from quiver.sources.tables import read_table


def deduplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example for each distinct feature vector of a task.

    It carries the most frequent label of its copies (the smallest on a tie).
    ``conflicting`` counts copies with another label; ``leaks`` tells whether
    copies are both in the training and the held-out examples.
    """
    examples = read_table(spark, data_dir, "examples")
    clean = examples.where(prepare.clean_dense(F.col("features"), prepare.task_feature_size(F.col("task")))
                           & F.col("label").between(0, prepare.task_label_size(F.col("task")) - 1))
    held_out = F.pmod("example_id", F.lit(10)) == 0
    # Grouped by label first, so that a vector with very many copies is combined before each shuffle.
    labels = clean.groupBy("task", "features", "label").agg(
        F.count("*").alias("n"), F.min(F.struct("example_id", F.col("features").alias("own"))).alias("first"),
        F.max(held_out).alias("held"), F.max(~held_out).alias("trained"))
    vectors = labels.groupBy("task", "features").agg(
        F.max(F.struct("n", (-F.col("label")).alias("label"), "first")).alias("best"), F.sum("n").alias("copies"),
        (F.max("held") & F.max("trained")).alias("leaks"))
    return vectors.select(
        F.col("best.first.example_id").alias("example_id"), "task", F.col("best.first.own").alias("features"),
        (-F.col("best.label")).alias("label"), "copies", (F.col("copies") - F.col("best.n")).alias("conflicting"), "leaks")


def request_vectors(requests: DataFrame) -> DataFrame:
    """(task, features) of every well-formed feature vector in dense requests."""
    task = F.lit(None).cast("string")
    for name in prepare.TASK_SPECS:
        task = F.when(F.startswith("model_name", F.lit(f"{name}_")), name).otherwise(task)
    asked = requests.dropDuplicates(["request_id"]).select(task.alias("task"), "body").where("task is not null")
    lists = F.try_variant_get(F.try_parse_json("body"), "$.features", "array<variant>")
    vectors = asked.select("task", F.explode(lists).alias("_v")).select(
        "task", F.try_variant_get("_v", "$", "array<variant>").alias("_v"))
    numbers = F.forall("_v", lambda x: F.coalesce(F.schema_of_variant(x).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False)))
    fits = (F.size("_v") == prepare.task_feature_size(F.col("task"))) & numbers
    return vectors.where(fits).select(
        "task", F.transform("_v", lambda x: F.try_variant_get(x, "$", "double").cast("float")).alias("features"))


def _value_counts(vectors: DataFrame, count: str) -> DataFrame:
    values = vectors.select("task", F.posexplode("features").alias("position", "value"))
    return values.groupBy("task", "position", "value").agg(F.count("*").alias(count))


def serving_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature by feature, how far the values in scoring requests are from the
    training examples: means, and the greatest distance between the shares of
    values up to any number (the Kolmogorov-Smirnov statistic)."""
    examples = read_table(spark, data_dir, "examples")
    trained = examples.where(prepare.clean_dense(F.col("features"), prepare.task_feature_size(F.col("task"))))
    sides = ["trained", "requested"]
    counts = _value_counts(trained, "trained").join(
        _value_counts(request_vectors(read_table(spark, data_dir, "requests")), "requested"),
        ["task", "position", "value"], "full").na.fill(0, sides)
    key = ["task", "position"]
    above = sum_above(counts, key, "value", sides)
    value = F.col("value").cast("double")

    def mean(side: str) -> Column:
        return F.try_divide(F.sum(value * F.col(side)), F.sum(side))

    totals = above.groupBy(*key).agg(*(F.sum(s).alias(s) for s in sides), mean("trained").alias("train_mean"),
                                     mean("requested").alias("request_mean"))
    share = [F.try_divide(F.col(f"above_{s}"), F.col(f"_n_{s}")) for s in sides]
    named = totals.select(*key, *(F.col(s).alias(f"_n_{s}") for s in sides))
    distance = above.join(F.broadcast(named), key).groupBy(*key).agg(F.max(F.abs(share[0] - share[1])).alias("distance"))
    features = spark.createDataFrame([(t, j) for t, (n, _) in prepare.TASK_SPECS.items() for j in range(n)],
                                     "task string, position int")
    return features.join(totals, key, "left").join(distance, key, "left").na.fill(0, sides).select(
        *key, *sides, "train_mean", "request_mean", "distance")
