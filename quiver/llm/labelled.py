"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that a classifier is fitted on, at most (about).
MAX_ROWS = 20_000


def fold(folds: int):
    """The fold of a document: CRC-32 of its doc_id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    max_rows: int = MAX_ROWS) -> DataFrame:
    """(doc_id, text, label) of labelled documents outside the fold ``held_out``.

    If there are more than ``max_rows``, a hash of the doc_id picks about that
    many. Rows without a label are left out.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(folds) != held_out))
    usable = usable.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(picked), F.col("doc_id") == F.col("_labelled")).select("doc_id", "text", "label")
