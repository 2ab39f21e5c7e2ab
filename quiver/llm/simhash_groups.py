"""Near-duplicate groups by SimHash fingerprints and sharded BK-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.llm.components import connected_components
from quiver.llm.tables import held, prepared
from quiver.llm.text_bytes import as_bytes


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text: a bit is 1 if over half its word shingles have it set.

    Words are separated by ASCII white space, A-Z count as a-z. A shingle's
    hash is XXH64 with seed 42. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
        starts[:len(starts) - last].tolist(), ends[last:].tolist())], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of every text, as a signed 64-bit number."""
    @F.arrow_udf("bigint")
    def prints(column: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in as_bytes(column)], np.uint64)
        return pa.array(found.view(np.int64))
    return prints(text)


class BKTree:
    """Fingerprints in a tree whose children are keyed by their Hamming
    distance to the parent. A search follows only edges within the radius."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        stack = [self.root] if self.root else []
        while stack:
            held_value, children = stack.pop()
            distance = (held_value ^ value).bit_count()
            if distance <= radius:
                yield held_value
            stack.extend(child for d, child in children.items() if distance - radius <= d <= distance + radius)


def shard_masks(radius: int) -> list[int]:
    """Bit masks such that two fingerprints at most ``radius`` bits apart agree
    under one of them at least.

    The 64 bits fall into ``radius + 1`` blocks, of which one is equal; the
    bits outside it again fall into ``radius + 1`` blocks, of which one is
    equal too. Both together are the shard's key.
    """
    masks = []
    for block in np.array_split(np.arange(64), radius + 1):
        rest = np.setdiff1d(np.arange(64), block)
        for inner in np.array_split(rest, radius + 1):
            masks.append(sum(1 << int(i) for i in (*block, *inner)))
    return masks


def _shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join everything within the radius inside one shard. A link
    whose ends are joined already is left out."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        parent[value] = value
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                yield value, other
        tree.add(value)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``max_bits`` apart,
    enough of them to connect all that are linked.

    Every shard (a key from ``shard_masks``) gets a BK-tree of its own, and a
    fingerprint only searches the trees of its own keys: a tree elsewhere
    cannot hold a neighbour.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in shard_masks(max_bits)]
    keyed = prints.select("fp", F.explode(F.array(*(F.struct(
        F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)))).alias("s"))
    keyed = keyed.select("s.mask", "s.key", "fp").repartition("mask", "key").sortWithinPartitions("mask", "key", "fp")

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.array([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], np.int64)
            rest = np.concatenate([rest, rows], 1)
            new = np.flatnonzero((np.diff(rest[:2]) != 0).any(0)) + 1
            if len(new):
                yield from found(rest[:, :new[-1]])
                rest = rest[:, new[-1]:]
        yield from found(rest)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.flatnonzero((np.diff(rows[:2]) != 0).any(0)) + 1
        bounds = np.concatenate([[0], new, [rows.shape[1]]])
        pairs = []
        for i in np.flatnonzero(np.diff(bounds) > 1):
            values = rows[2, bounds[i]:bounds[i + 1]].view(np.uint64).tolist()
            pairs += _shard_links(values, max_bits)
        if pairs:
            ends = np.array(pairs, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return keyed.mapInArrow(links, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fp (signed fingerprint), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest doc_id that links reach.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows each return; rows without a doc_id are left out of the
    choice of the smallest and may have a null component.
    """
    prepared(docs.sparkSession)
    prints = held(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    nodes = held(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = fingerprint_links(nodes, max_bits)
    first = nodes.select(F.col("fp").alias("a"), F.col("first_id").alias("first_a"))
    other = nodes.select(F.col("fp").alias("b"), F.col("first_id").alias("first_b"))
    by_id = links.join(first, "a").join(other, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    groups = connected_components(by_id)
    settled = nodes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(settled, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without the near duplicates of an earlier document.

    The document with the smallest doc_id of every group stays; rows without a
    doc_id stay too. Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
