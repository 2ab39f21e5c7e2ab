"""Toxicity scores from gradient-boosted trees over dense text features."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.llm.labelled import MAX_ROWS, labelled_sample
from quiver.llm.tables import held, prepared
from quiver.llm.text_bytes import as_bytes
from quiver.llm.toxic_features import features, stem

# Stems of the lexicon are in this many toxic training texts and this share of
# them at least, and this many times as often as in the others.
MIN_TOXIC, MIN_TOXIC_SHARE, MIN_RATIO, MAX_LEXICON = 5, 0.01, 5.0, 5000


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """{stem: log ratio} of word stems far more frequent in toxic texts.

    Texts count once however often they are copied. The lexicon has at most
    ``MAX_LEXICON`` stems, those in most toxic texts.
    """
    prepared(sample.sparkSession)

    @F.arrow_udf("array<string>")
    def stems(texts: pa.Array) -> pa.Array:
        return pa.array([list({stem(w) for w in t.as_py().decode("utf-8", "replace").lower().split()} - {""})
                         for t in as_bytes(texts)], pa.list_(pa.string()))

    once = sample.groupBy(F.sha1(F.col("text")).alias("same")).agg(F.max("label").alias("label"), F.first("text").alias("text"))
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    totals = sample.agg(toxic, clean).first()
    ratio = (F.col("toxic") / max(1, totals[0] or 0)) / ((F.col("clean") + 0.5) / max(1, totals[1] or 0))
    rows = (once.select("label", F.explode(stems("text")).alias("stem")).groupBy("stem")
            .agg(toxic.alias("toxic"), clean.alias("clean"))
            .where((F.col("toxic") >= max(MIN_TOXIC, MIN_TOXIC_SHARE * (totals[0] or 0))) & (ratio >= MIN_RATIO))
            .select("stem", F.log(ratio).alias("weight"), "toxic")
            .orderBy(F.desc("toxic"), "stem").limit(MAX_LEXICON))
    return {r.stem: r.weight for r in rows.collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees, and the steps that turn their output into probabilities."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    steps: tuple[list[float], list[float]]
    base_rate: float


def _featured(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    @F.arrow_udf("array<double>")
    def dense(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py(), lexicon) for t in as_bytes(texts)], pa.list_(pa.float64()))
    return docs.withColumn("_features", array_to_vector(dense("text")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                 max_rows: int = MAX_ROWS, trees: int = 12, depth: int = 4) -> ToxicityModel:
    """Fit on at most about ``max_rows`` labelled documents outside one fold.

    A quarter of them is kept from the trees and calibrates their output by
    isotonic regression. If labels of one kind only are there, every text
    scores their rate.
    """
    prepared(docs.sparkSession)
    sample = held(labelled_sample(docs, labels, "toxic", folds, held_out, max_rows), "toxicity-sample")
    rate, least, most = sample.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if least == most:
        return ToxicityModel({}, None, ([], []), rate if rate is not None else 0.0)
    lexicon = learn_lexicon(sample)
    rows = held(_featured(sample, lexicon).select("_features", F.col("label").cast("double").alias("label"),
                (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("calibrates")), "toxicity-features").coalesce(4)
    both_kinds = rows.where("not calibrates").agg(F.countDistinct("label")).first()[0] == 2
    grown = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3,
                          seed=7, minInstancesPerNode=5, maxBins=64).fit(rows.where("not calibrates") if both_kinds else rows)
    raw = grown.transform(rows.where("calibrates")).select(
        vector_to_array("probability")[1].alias("raw"), "label")
    if raw.isEmpty():
        return ToxicityModel(lexicon, grown, ([0.0, 1.0], [0.0, 1.0]), rate)
    steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)
    return ToxicityModel(lexicon, grown, (steps.boundaries.toArray().tolist(), steps.predictions.toArray().tolist()), rate)


def _calibrated(raw: Column, x: list[float], y: list[float]) -> Column:
    """The line through the points (x, y) at ``raw``, level beyond its ends."""
    xs, ys = (F.array(*map(F.lit, v)) for v in (x, y))
    at = F.size(F.filter(xs, lambda v: v <= raw))
    share = (raw - F.get(xs, at - 1)) / F.nullif(F.get(xs, at) - F.get(xs, at - 1), F.lit(0.0))
    between = F.get(ys, at - 1) + share * (F.get(ys, at) - F.get(ys, at - 1))
    value = F.when(at == 0, y[0]).when(at == len(x), y[-1]).otherwise(F.coalesce(between, F.get(ys, at - 1)))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each text is toxic.

    Null and empty texts have a score too, that of a text without words.
    """
    prepared(docs.sparkSession)
    if model.trees is None:
        return docs.withColumn(column, F.lit(model.base_rate))
    names = [F.col(f"`{c}`") for c in docs.columns if c != column]
    rows = _featured(docs.select(F.struct(*names).alias("row"), "text"), model.lexicon).select("row", "_features")
    scored = model.trees.copy().setRawPredictionCol("_raw").setProbabilityCol("_probability").setPredictionCol(
        "_prediction").transform(rows)
    return scored.select("row.*", _calibrated(vector_to_array("_probability")[1], *model.steps).alias(column))
