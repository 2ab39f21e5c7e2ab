"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm import benchmark_overlap, line_index, packing, simhash_groups, toxicity
from quiver.llm.tables import held
from quiver.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model fitted on the labelled ones."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5")
    return scored.select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that a later document repeats; n_chars follows the text."""
    kept = line_index.deduplicate_lines(docs)
    new = {"n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "bigint"))}
    return kept.select(*(new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return simhash_groups.one_per_group(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_overlap.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the documents that are left."""
    same = F.xxhash64(F.lower(F.trim("text")))
    return packing.pack_documents(docs, packing.n_words(F.col("text")), same)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = held(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
