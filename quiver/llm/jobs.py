"""Jobs over a folder of Parquet tables: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm import (
    benchmark_overlap, divergence_rules, line_index, middle_filling, packing, page_text, quality_model, simhash_groups,
    span_removal, toxicity, web_archives,
)
from quiver.llm.labelled import fold
from quiver.sources.tables import read_table


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that three documents or more share, dropped from all but the last."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_index.deduplicate_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their SimHash fingerprints."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = simhash_groups.near_duplicate_groups(docs, shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return benchmark_overlap.benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC records in ZIP packages, and read back from them."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    packages = web_archives.write_archives(pages, web_archives.archive_folder(pages))
    return web_archives.read_archives(packages, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences; near duplicates never share one."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_groups.near_duplicate_groups(docs.select("doc_id", F.lower("text").alias("text")), shingle=3, max_bits=2)
    # One row for each doc_id, so that the join repeats no document.
    clusters = groups.groupBy("doc_id").agg(F.min("component_id").alias("_cluster"))
    same = F.when(F.col("text").isNotNull(), F.coalesce("_cluster", F.xxhash64(F.lower(F.trim("text")))))
    return packing.pack_documents(docs.join(clusters, "doc_id", "left"), packing.n_words(F.col("text")), same)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def _scored(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (fold(folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic; one fold in five is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), folds=5, held_out=0)
    return _scored(toxicity.score_toxicity(docs, model), 5, 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality; one fold in three is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.fit_quality(docs, read_table(spark, data_dir, "labels"), folds=3, held_out=1)
    return _scored(quality_model.score_quality(docs, model), 3, 1)


def language_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of all documents, and whether each is like its language."""
    return divergence_rules.check_divergence(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts without the 400-byte strings that occur more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = span_removal.remove_repeated_spans(docs)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filled_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts rearranged to train filling in the middle, with hashes of the outputs and of the texts rebuilt from them."""
    made = middle_filling.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = middle_filling.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))
