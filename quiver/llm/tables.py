"""Intermediate tables in the shared folder, and joins that fit their sizes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.session import job_dir, ship_package

# A side of a join is broadcast only when its measured bytes stay below this.
BROADCAST_BYTES = 24 << 20
# Texts that a Python worker holds at a time.
BATCH_ROWS = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def held(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps start from the files, so neither a lost executor nor a second
    use computes ``df`` again.
    """
    path = os.path.join(job_dir(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def size_of(df: DataFrame, *wide: str) -> int:
    """Bytes of a table of fixed-width columns plus the given binary or string ones."""
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in wide), F.lit(16 * len(df.columns)))
    return df.agg(F.sum(width.cast("bigint"))).first()[0] or 0


def join_held(rows: DataFrame, side: DataFrame, on: list[str], how: str, wide: tuple[str, ...] = (),
              limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``rows`` with a held table: broadcast if it was measured to be small,
    else by a shuffle, where adaptive execution splits hot keys."""
    return rows.join(F.broadcast(side) if size_of(side, *wide) <= limit else side, on, how)


def prepared(spark: SparkSession) -> None:
    """Let the Python workers of every executor import this package, and send
    them whole texts in batches of at most ``BATCH_ROWS``.

    The session keeps the setting; a smaller one of its own stays.
    """
    ship_package(spark)
    if int(spark.conf.get(_BATCH_SETTING)) not in range(1, BATCH_ROWS):
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
