"""Benchmark passages inside training documents, found by spaced seeds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.tables import prepared
from quiver.llm.text_bytes import as_bytes, buffers, mix, prefix_sums, slices, span_hashes

# Word positions that each seed reads; the positions between them may differ.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 8), (0, 1, 4, 7, 8), (0, 3, 4, 6, 9))
# Items of MIN_ITEM to LONG_ITEM - 1 words have seeds of three words: with one word in five
# replaced, one of these still fits somewhere.
SHORT_SEEDS = ((0, 1, 2), (0, 1, 3))
MIN_ITEM, LONG_ITEM = 5, 12
# Bytes of text that are searched at a time.
SLICE_BYTES = 1 << 19
# Words of benchmark items that one pass over the documents looks for.
BLOCK_WORDS = 1 << 20

# ASCII letters and digits, A-Z as a-z; 0 separates words. Other bytes stand for themselves.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every word of a large_binary array, punctuation and case ignored."""
    offsets, data = buffers(texts)
    folded = _FOLD[data]
    # Latin capitals with accents are C3 80 to C3 9E, the small ones C3 A0 to C3 BE.
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    folded[1:][capital] += 0x20
    inside = np.concatenate([[False], folded != 0, [False]])
    first = inside[1:] & ~inside[:-1]
    first[offsets[:-1]] = inside[offsets[:-1] + 1]
    last = inside[:-1] & ~inside[1:]
    last[offsets[1:]] = inside[offsets[1:]]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return span_hashes(prefix_sums(folded), starts, ends), np.searchsorted(offsets, starts, "right") - 1


def seed_hashes(words: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """The seed's hash at every word that has ``seed[-1]`` words after it."""
    n = max(0, len(words) - seed[-1])
    out = np.zeros(n, np.uint64)
    for offset in seed:
        out = (out ^ words[offset:offset + n]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(31)
    return mix(out)


class ItemIndex:
    """Seed hashes of a block of benchmark items."""

    def __init__(self, item_ids: list[int], texts: pa.Array) -> None:
        self.ids = item_ids
        words, row = word_hashes(texts)
        bounds = np.searchsorted(row, np.arange(len(item_ids) + 1))
        self.words = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        lengths = np.diff(bounds)
        self.tables = [self._table(seed, np.flatnonzero((lengths >= low) & (lengths < high))) for seeds, low, high in (
            (SHORT_SEEDS, MIN_ITEM, LONG_ITEM), (SEEDS, LONG_ITEM, np.inf)) for seed in seeds]

    def _table(self, seed: tuple[int, ...], items: np.ndarray) -> tuple:
        """The seed, its sorted hashes in some items with item and place of each, and a bitmap of their first bits."""
        found = [seed_hashes(self.words[i], seed) for i in items]
        hashes = np.concatenate([*found, np.zeros(0, np.uint64)])
        item = np.repeat(items, [len(h) for h in found]).astype(np.int64)
        place = np.concatenate([*(np.arange(len(h)) for h in found), np.zeros(0, np.int64)])
        order = np.argsort(hashes, kind="stable")
        some = np.zeros(1 << 22, bool)
        some[hashes >> np.uint64(42)] = True
        return seed, hashes[order], item[order], place[order], some

    def overlaps(self, words: np.ndarray, row: np.ndarray, min_words: int, min_share: float) -> dict:
        """{(row, item): (equal words, words compared, first word of the document's part)}."""
        row_start = np.searchsorted(row, np.arange(row[-1] + 2)) if len(row) else np.zeros(1, np.int64)
        lines = set()
        for seed, hashes, item, place, some in self.tables:
            h = seed_hashes(words, seed)
            at = np.flatnonzero(some[h >> np.uint64(42)])
            at = at[row[at] == row[at + seed[-1]]]
            low, high = np.searchsorted(hashes, h[at], "left"), np.searchsorted(hashes, h[at], "right")
            n = high - low
            hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = np.repeat(at, n)
            lines.update(zip(row[at].tolist(), item[hit].tolist(), (at - place[hit]).tolist()))
        best: dict = {}
        for r, i, start in lines:
            item_words = self.words[i]
            a, b = max(start, row_start[r]), min(start + len(item_words), row_start[r + 1])
            equal = words[a:b] == item_words[a - start:b - start]
            window = min(min_words, len(item_words))
            if len(equal) < window:
                continue
            sums = np.concatenate([[0], np.cumsum(equal)])
            if (sums[window:] - sums[:-window]).max() >= min_share * window:
                score = (int(equal.sum()), len(equal), int(a - row_start[r]))
                best[r, i] = max(best.get((r, i), score), score)
        return best


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], pa.Array]]:
    """Items in blocks of bounded size; the driver holds one block at a time."""
    ids, texts, words = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(item_id)
        texts.append(text.encode())
        words += len(texts[-1]) // 2
        if words >= BLOCK_WORDS:
            yield ids, pa.array(texts, pa.large_binary())
            ids, texts, words = [], [], 0
    if ids:
        yield ids, pa.array(texts, pa.large_binary())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 20,
                       min_share: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item:
    doc_id, item_id, n_equal, n_compared, first_word.

    Words are compared without case and punctuation. Spaced seeds of five
    words find places where a document and an item agree although some words
    were replaced; items under twelve words have seeds of three. There both are laid side by side: the document contains
    the item if some ``min_words`` neighbouring words (or the whole item, if
    shorter) agree in at least ``min_share`` of the places. ``first_word`` is
    where the compared part starts in the document. Items under five words
    are no evidence and never match. Null or empty texts match nothing. A
    repeated document or item gives repeated rows.

    The benchmark is the query set: it is searched in blocks of bounded size,
    each sent to all executors and run over all documents.
    """
    spark = docs.sparkSession
    prepared(spark)
    schema = "doc_id bigint, item_id bigint, n_equal bigint, n_compared bigint, first_word bigint"
    found = spark.createDataFrame([], schema)
    for ids, texts in _blocks(benchmark):
        index = spark.sparkContext.broadcast((ids, texts.to_pylist()))
        found = found.union(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            _search(index, min_words, min_share), schema))
    return found


def _search(index, min_words: int, min_share: float):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = index.value
        items = ItemIndex(ids, pa.array(texts, pa.large_binary()))
        for batch in batches:
            text = as_bytes(batch.column(1))
            rows = []
            for start, stop in slices(text, SLICE_BYTES):
                words, row = word_hashes(text.slice(start, stop - start))
                best = items.overlaps(words, row, min_words, min_share)
                rows += [(start + r, items.ids[i], *score) for (r, i), score in sorted(best.items())]
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [pc.take(batch.column(0), columns[0]), *columns[1:]],
                    ["doc_id", "item_id", "n_equal", "n_compared", "first_word"])
    return search


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_words: int = 20,
                      min_share: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, columns unchanged. Rows
    without a doc_id cannot be told apart and stay."""
    found = benchmark_overlaps(docs, benchmark, min_words, min_share).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
