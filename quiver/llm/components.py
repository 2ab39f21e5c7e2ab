"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.tables import held


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long).

    ``component`` is the smallest node that can be reached. Each round points
    the neighbours of a node at the smallest of them (first the larger ones,
    then the smaller ones), until the links no longer change; the number of
    rounds grows with the logarithm of a component's diameter. Only per-node
    minima are aggregated, so a node with very many links is no hot group.
    An empty table gives no rows; self links and repeated links do no harm.
    """
    ends = links.where("a is not null and b is not null and a <> b")
    edges = held(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small_least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(small_least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small_least.select("u", F.col("m").alias("v"))).distinct())
        edges = held(small, "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct().toDF("node", "component"))
