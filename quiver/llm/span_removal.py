"""Byte strings that occur more than once in a corpus, found by difference covers.

A window is a byte string of fixed length inside one text. The result is
whether each window also starts elsewhere, which a suffix array would tell by
comparing neighbours. No suffix array is built and nothing is sorted: grouping
by hashes replaces the order of suffixes, as only equality counts. Windows are
settled in two steps:

1. Content anchors. Every window names its smallest fixed-length substring as
   its anchor. Equal windows have equal anchors, and neighbouring windows share
   one. All windows of an anchor that occurs once are unique, and all windows
   of anchors with equal surroundings are repeated.
2. Difference covers, for the windows that are left. Two equal windows, moved
   by the same few bytes, both reach a place of the cover. So the prefixes
   from the cover's places are named by their hashes and counted first, and
   only windows next to a repeated name go on to the next, denser cover. With
   the last cover every remaining window is named by the hash of all its bytes,
   and those whose name occurs twice or more are repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.tables import held, prepared
from quiver.llm.text_bytes import as_bytes, mix, prefix_sums, span_hashes

WINDOW = 400
# (period, places): each difference modulo the period is a difference of two places.
COVERS = ((21, (3, 6, 7, 12, 14)), (1, (0,)))
_PLACE_BITS = 24
_SEGMENT = 1 << 23


def anchor_ranges(text: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, name of its surroundings, first window, last window), one
    entry for each run of windows with the same anchor."""
    size = window // 2
    reach = window - size + 1
    found = []
    for start in range(0, max(0, len(text) - window + 1), _SEGMENT):
        part = text[start:start + _SEGMENT + window - 1]
        sums = prefix_sums(part)
        at = np.arange(len(part) - size + 1)
        hashes = span_hashes(sums, at, at + size)
        # The smallest hash of each window, the leftmost of equal ones.
        keys = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | at.astype(np.uint64)
        blocks = np.concatenate([keys, np.full(-len(keys) % reach, ~np.uint64(0))]).reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        n = len(part) - window + 1
        anchor = (np.minimum(behind[:n], ahead[reach - 1:reach - 1 + n]) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.concatenate([first[1:], [n]]) - 1
        place = anchor[first]
        shape = ((place - first) * window + last - first).astype(np.uint64)
        around = mix(span_hashes(sums, first, last + window) ^ mix(shape))
        found.append((hashes[place], around, first + start, last + start))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _marked(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of n places are in one of the ranges [start, stop)."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.clip(starts, 0, n), 1)
    np.add.at(edges, np.clip(stops, 0, n), -1)
    return np.cumsum(edges[:-1]) > 0


def cover_names(text: np.ndarray, open_windows: np.ndarray, period: int, places: tuple[int, ...],
                window: int) -> tuple[np.ndarray, np.ndarray]:
    """(name, place) of the prefixes that start at the cover's places from 0
    to ``period - 1`` bytes after an open window."""
    length = window - period + 1
    starts = np.flatnonzero(open_windows)
    near = _marked(len(text) - length + 1, starts, starts + period)
    at = np.flatnonzero(near & np.isin(np.arange(len(near)) % period, places))
    return span_hashes(prefix_sums(text), at, at + length), at


def _lists(column: pa.Array) -> list[np.ndarray]:
    return [np.zeros(0, np.int64) if x is None else np.asarray(x, np.int64) for x in column.to_pylist()]


def _by_text(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per text, with a list of each column in the same order."""
    listed = rows.groupBy("key").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return listed.select("key", *(F.col(f"rows.{c}").alias(c) for c in columns))


def _repeated_windows(texts: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Ranges (key, first, last) of windows that are repeated, and of those still open."""
    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchor_ranges(np.frombuffer(t.as_py(), np.uint8), window) for t in as_bytes(batch.column(1))]
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            anchor, around, first, last = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)), keys, pa.array(first), pa.array(last)],
                ["anchor", "around", "key", "first", "last"])

    rows = held(texts.mapInArrow(anchors, "anchor bigint, around bigint, key bigint, first bigint, last bigint"), "anchors")
    shared = rows.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("alike")).where("n > 1").drop("n")
    shared = held(rows.join(shared, "anchor"), "shared-anchors")
    mixed = shared.where("not alike")
    kinds = held(mixed.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one")), "anchor-surroundings")
    repeated = shared.where("alike").select("key", "first", "last").union(
        mixed.join(kinds.where("n > 1"), ["anchor", "around"]).select("key", "first", "last"))
    # One of several equal surroundings stands for all as a partner of the others.
    return repeated, kinds.select("one.key", "one.first", "one.last")


def _cover_step(open_texts: DataFrame, window: int, level: int, points: DataFrame | None) -> DataFrame:
    """(key, place) of the repeated names of one cover, among the open windows
    next to ``points``, the result of the cover before."""
    period, places = COVERS[level]
    before = COVERS[level - 1][0] if level else 0
    near = F.lit(None).cast("array<bigint>").alias("place")
    rows = open_texts.select("*", near) if points is None else open_texts.join(_by_text(points, "place"), "key")

    def names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), *(_lists(batch.column(i)) for i in (2, 3, 4)))
            for key, text, first, last, near in columns:
                data = np.frombuffer(text.as_py(), np.uint8)
                is_open = _marked(len(data) - window + 1, first, last + 1)
                if before:
                    is_open &= _marked(len(is_open), near - before + 1, near + 1)
                name, at = cover_names(data, is_open, period, places, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(np.full(len(at), key, np.int64)), pa.array(at)],
                    ["name", "key", "place"])

    named = held(rows.mapInArrow(names, "name bigint, key bigint, place bigint"), "names")
    twice = named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return held(named.join(twice, "name").select("key", "place"), "repeated-names")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with columns kept (binary), n_bytes, n_removed, n_spans.

    Every byte goes that is in a string of ``window`` bytes which starts
    anywhere else too, in the same text or another. Strings never cross texts
    and are judged on the input, so all copies go. ``n_spans`` counts the
    maximal removed runs. A null text counts as empty; a text shorter than the
    window stays whole. Repeated rows are copies of each other. A cut may split
    a character, which is why ``kept`` is binary. Strings are compared by
    64-bit hashes.
    """
    prepared(docs.sparkSession)
    key = F.xxhash64(F.lit("text"), "doc_id", "text")
    texts = docs.where(F.octet_length("text") >= window).select(key.alias("key"), "text")
    repeated, ranges = _repeated_windows(texts, window)
    # Few texts have open windows; the covers work on a copy of these alone.
    open_texts = held(texts.join(_by_text(ranges, "first", "last"), "key"), "open-texts")
    points = None
    for level in range(len(COVERS)):
        points = _cover_step(open_texts, window, level, points)
    spans = repeated.union(points.select("key", F.col("place").alias("first"), F.col("place").alias("last")))
    lists = _by_text(spans, "first", "last").toDF("_text_key", "_first", "_last")

    @F.arrow_udf("struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    def without(column: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, a, b in zip(as_bytes(column), _lists(first), _lists(last)):
            text = text.as_py()
            if len(a):
                gone = _marked(len(text), a, b + window)
                n_spans = int(gone[0]) + int((np.diff(gone.astype(np.int8)) == 1).sum())
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            else:
                n_spans = 0
                kept.append(text)
            counts.append((len(text), len(text) - len(kept[-1]), n_spans))
        columns = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))] if counts else [
            pa.array([], pa.binary()), *[pa.array([], pa.int64())] * 3]
        return pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.withColumn("_text_key", key).join(lists, "_text_key", "left").withColumn(
        "_kept", without("text", "_first", "_last"))
    new = ("kept", "n_bytes", "n_removed", "n_spans")
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns if c not in new), *(F.col(f"_kept.{c}") for c in new))
