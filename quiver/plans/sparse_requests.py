"""Sparse rows from the flat lists of sparse scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.sources.tables import read_table

BODY = ("keys array<bigint>, indexs array<array<int>>, ids array<bigint>, values array<double>, "
        "shape array<int>")


def parse_sparse_requests(requests: DataFrame) -> DataFrame:
    """(request_id, body, reason) of requests with a sparse body, copies taken once.

    ``reason`` is null for a good request, "length" if its lists differ in
    length, and "row_range" if an entry names a row outside the shape.
    """
    parsed = requests.select("request_id", F.from_json("body", BODY).alias("body")).where(
        " and ".join(f"body.{c} is not null" for c in ("keys", "indexs", "ids", "values", "shape")))
    inside = F.forall("body.indexs", lambda x: F.coalesce(
        (F.get(x, F.lit(0)) >= 0) & (F.get(x, F.lit(0)) < F.get("body.shape", F.lit(0))), F.lit(False)))
    same = (F.size("body.ids") == F.size("body.values")) & (F.size("body.ids") == F.size("body.indexs"))
    return parsed.dropDuplicates(["request_id"]).withColumn(
        "reason", F.when(~same, "length").when(~inside, "row_range"))


def rejected_sparse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse requests that cannot be rebuilt, with the reason."""
    return parse_sparse_requests(read_table(spark, data_dir, "requests")).where(
        "reason is not null").select("request_id", "reason")


def coo_to_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row of every good sparse request: its key, and its ids and
    values in order of position. The entries of a request are grouped once."""
    good = parse_sparse_requests(read_table(spark, data_dir, "requests")).where("reason is null")
    rows = good.where("body.shape[0] > 0").select("request_id", F.explode(F.sequence(
        F.lit(0), F.get("body.shape", F.lit(0)) - 1)).alias("row_index"), F.get("body.keys", F.col("row_index")).alias("key"))
    entry = F.explode(F.arrays_zip(F.col("body.indexs").alias("at"), F.col("body.ids").alias("id"),
                                   F.col("body.values").alias("value"))).alias("e")
    entries = good.select("request_id", entry).groupBy("request_id", F.col("e.at")[0].alias("row_index")).agg(
        F.sort_array(F.collect_list(F.struct(F.get("e.at", F.lit(1)).alias("position"), "e.id", "e.value"))).alias("e"))
    return rows.join(entries, ["request_id", "row_index"], "left").select(
        "request_id", "row_index", "key",
        F.coalesce("e.id", F.array().cast("array<bigint>")).alias("ids"),
        F.coalesce("e.value", F.array().cast("array<double>")).alias("values"))
