"""Reversible line deduplication: exact reference tables behind sharded cuckoo filters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.tables import BROADCAST_BYTES, held, prepared, size_of
from quiver.llm.text_bytes import SPACE, as_bytes

MIN_POINTS = 20
MIN_DOCS = 3
SLOTS = 4
# Keys that one filter shard is planned for.
SHARD_KEYS = 1 << 18


def line_key(line: bytes, min_points: int = MIN_POINTS) -> bytes | None:
    """The 16-byte key of a line without outer white space, A-Z as a-z; None if
    it has fewer than ``min_points`` code points."""
    line = line.strip(SPACE)
    if len(line) < min_points or len(line) < 4 * min_points and len(line.decode("utf-8", "replace")) < min_points:
        return None
    return xxhash.xxh3_128_digest(line.lower())


class CuckooFilter:
    """A set of 64-bit keys in two candidate buckets of 16-bit fingerprints each.

    It never misses a key that was added, knows others by chance about once in
    8,000 times, and forgets keys again. Fingerprints that find no bucket go to
    ``rest``, so no key is ever lost.
    """

    def __init__(self, n_keys: int = 1, state: bytes | None = None) -> None:
        if state is None:
            buckets = 1 << max(1, int(np.ceil(np.log2(max(1, n_keys) / (SLOTS * 0.85)))))
            self.table, self.rest = np.zeros((buckets, SLOTS), np.uint16), []
        else:
            buckets = int.from_bytes(state[:8], "little")
            cells = np.frombuffer(state, np.uint16, buckets * SLOTS, 8)
            self.table = cells.reshape(buckets, SLOTS).copy()
            self.rest = [tuple(x) for x in np.frombuffer(state, np.int64, -1, 8 + cells.nbytes).reshape(-1, 2).tolist()]

    def state(self) -> bytes:
        return len(self.table).to_bytes(8, "little") + self.table.tobytes() + np.array(self.rest, np.int64).tobytes()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, first bucket, second bucket) of every key."""
        keys = keys.astype(np.int64).view(np.uint64)
        prints = (keys >> np.uint64(48)).astype(np.int64) | 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ (prints * 0x5BD1E995 & len(self.table) - 1)

    def add(self, keys: np.ndarray) -> None:
        for mark, a, b in zip(*(x.tolist() for x in self.places(keys))):
            for turn in range(200):
                free = np.flatnonzero(self.table[a] == 0)
                if not len(free):
                    a, b = b, a
                    free = np.flatnonzero(self.table[a] == 0)
                if len(free):
                    self.table[a, free[0]] = mark
                    break
                slot = turn % SLOTS
                mark, self.table[a, slot] = int(self.table[a, slot]), mark
                b = a
                a = int(self._other(a, mark))
            else:
                self.rest.append((min(a, int(self._other(a, mark))), mark))

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added before."""
        for mark, a, b in zip(*(x.tolist() for x in self.places(keys))):
            for bucket in (a, b):
                slot = np.flatnonzero(self.table[bucket] == mark)
                if len(slot):
                    self.table[bucket, slot[0]] = 0
                    break
            else:
                self.rest.remove((min(a, b), mark))

    def has(self, keys: np.ndarray) -> np.ndarray:
        prints, a, b = self.places(keys)
        found = (self.table[a] == prints[:, None]).any(1) | (self.table[b] == prints[:, None]).any(1)
        if self.rest:
            rest = set(self.rest)
            found |= np.fromiter(((min(x, y), m) in rest for m, x, y in zip(
                prints.tolist(), a.tolist(), b.tolist())), bool, len(keys))
        return found


@dataclass(frozen=True)
class LineIndex:
    """What is known of the lines of all documents added so far.

    references: (k1, k2, doc_id), each line key of each document once.
    counts: (k1, k2, n_docs, last_id), the exact number of documents that hold
    a key, and the largest of them.
    filters: (shard, state), cuckoo filters of the keys in ``min_docs``
    documents or more; a key's shard is ``k2 mod shards``. They have room for
    ``planned`` keys, and are made anew from the counts when there are more.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    planned: int
    min_docs: int = MIN_DOCS
    min_points: int = MIN_POINTS


def line_references(docs: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """(k1, k2, doc_id): the distinct keys of every document's lines."""
    prepared(docs.sparkSession)

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for text in as_bytes(batch.column(1)):
                own = {line_key(x, min_points) for x in text.as_py().split(b"\n")} - {None}
                found += own
                counts.append(len(own))
            k = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([pa.array(k[:, 0]), pa.array(k[:, 1]), ids], ["k1", "k2", "doc_id"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(keys, "k1 bigint, k2 bigint, doc_id bigint")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("k1", "k2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))


def build_index(docs: DataFrame, min_docs: int = MIN_DOCS, min_points: int = MIN_POINTS,
                keep_references: bool = True) -> LineIndex:
    """Index all lines of ``docs``, whose doc_ids are distinct.

    Without ``keep_references`` only keys of ``min_docs`` documents or more are
    counted; such an index removes duplicates but takes no further changes.
    """
    references = line_references(docs, min_points)
    if keep_references:
        references = held(references, "line-references")
        counts = held(_count(references), "line-counts")
    else:
        counts = held(_count(references).where(F.col("n_docs") >= min_docs), "line-counts")
    return LineIndex(references, counts, *_new_filters(counts, min_docs), min_docs, min_points)


def _new_filters(counts: DataFrame, min_docs: int) -> tuple[DataFrame, int, int]:
    """(filters, shards, planned) with room for twice the keys of today."""
    shared = counts.where(F.col("n_docs") >= min_docs)
    n = shared.count()
    shards = n // SHARD_KEYS + 1
    empty = counts.sparkSession.createDataFrame([], "shard int, state binary")
    return _changed_filters(empty, shared.select("k1", "k2", F.lit(True).alias("add")), shards), shards, 2 * n


def _changed_filters(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """Filters after adding and removing keys (k1, k2, add), each shard in a task of its own."""
    kinds = pa.schema([("shard", pa.int32()), ("state", pa.binary())])

    def change(old: pa.Table, new: pa.Table) -> pa.Table:
        k1, added = (new[c].to_numpy() for c in ("k1", "add"))
        shard = (old if len(old) else new)["shard"][0].as_py()
        known = CuckooFilter(state=old["state"][0].as_py()) if len(old) else CuckooFilter(2 * int(added.sum()))
        known.remove(k1[~added])
        known.add(k1[added])
        return pa.Table.from_pylist([{"shard": shard, "state": known.state()}], kinds)

    keyed = changes.withColumn("shard", F.pmod("k2", F.lit(shards)).cast("int"))
    return held(filters.groupBy("shard").cogroup(keyed.groupBy("shard")).applyInArrow(
        change, "shard int, state binary"), "line-filters")


def _after(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index over ``references``, of which only ``touched`` keys have changed."""
    touched = held(touched.select("k1", "k2").distinct(), "touched-lines")
    fresh = held(_count(references.join(touched, ["k1", "k2"], "left_semi")), "fresh-counts")
    counts = held(index.counts.join(touched, ["k1", "k2"], "left_anti").unionByName(fresh), "line-counts")
    was = index.counts.where(F.col("n_docs") >= index.min_docs).select("k1", "k2", F.lit(True).alias("was"))
    now = fresh.where(F.col("n_docs") >= index.min_docs).select("k1", "k2", F.lit(True).alias("now"))
    changes = (touched.join(was, ["k1", "k2"], "left").join(now, ["k1", "k2"], "left")
               .where("(was is null) <> (now is null)")
               .select("k1", "k2", F.col("now").isNotNull().alias("add")))
    if counts.where(F.col("n_docs") >= index.min_docs).count() > index.planned:
        filters = _new_filters(counts, index.min_docs)
    else:
        filters = _changed_filters(index.filters, changes, index.shards), index.shards, index.planned
    return LineIndex(references, counts, *filters, index.min_docs, index.min_points)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with new documents, whose doc_ids it does not hold yet."""
    new = held(line_references(docs, index.min_points), "line-references")
    return _after(index, index.references.unionByName(new), new)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents named in column doc_id had never been added."""
    ids = doc_ids.select("doc_id").distinct()
    gone = held(index.references.join(ids, "doc_id", "left_semi"), "line-references")
    return _after(index, held(index.references.join(ids, "doc_id", "left_anti"), "line-references"), gone)


def _shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """(k1, k2, doc_id) of lines that many documents hold, and perhaps a few others.

    The filters go to all executors if they are small, and rule out nearly all
    lines there. If not, every line goes on to the exact table.
    """
    references = line_references(docs, index.min_points)
    if size_of(index.filters, "state") > BROADCAST_BYTES:
        return references
    states = docs.sparkSession.sparkContext.broadcast({r.shard: bytes(r.state) for r in index.filters.collect()})
    shards = index.shards

    def probable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {shard: CuckooFilter(state=state) for shard, state in states.value.items()}
        for batch in batches:
            k1, k2 = (batch.column(i).to_numpy() for i in (0, 1))
            keep = np.zeros(len(k1), bool)
            of = k2 % shards
            for shard, known in filters.items():
                at = np.flatnonzero(of == shard)
                keep[at] = known.has(k1[at])
            yield batch.filter(pa.array(keep))

    return references.mapInArrow(probable, references.schema)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with columns text (repeated lines removed), n_lines and n_dropped.

    A line goes if its key is in ``min_docs`` documents or more and the document
    is not the last of them by doc_id. Line breaks are \\n; a null or empty text
    is one empty line and comes back empty. A document left without lines has
    an empty text. Other columns stay; n_lines and n_dropped replace columns of
    these names.
    """
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs)
    lines = _shared_lines(docs, index).join(repeated, ["k1", "k2"]).where("doc_id < last_id")
    drops = held(lines.groupBy("doc_id").agg(F.collect_list(F.struct("k1", "k2")).alias("keys")).select(
        F.col("doc_id").alias("of"), "keys.k1", "keys.k2"), "dropped-lines")
    min_points = index.min_points

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def without(texts: pa.Array, k1: pa.Array, k2: pa.Array) -> pa.Array:
        out, n_lines, n_dropped = [], [], []
        for text, a, b in zip(as_bytes(texts), k1, k2):
            lines = text.as_py().split(b"\n")
            n_lines.append(len(lines))
            if a.is_valid:
                pairs = np.stack([a.values.to_numpy(), b.values.to_numpy()], 1).tobytes()
                gone = {pairs[i:i + 16] for i in range(0, len(pairs), 16)}
                lines = [x for x in lines if line_key(x, min_points) not in gone]
            n_dropped.append(n_lines[-1] - len(lines))
            out.append(b"\n".join(lines))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    # A document's line keys are bounded by its own text; the measure counts them.
    small = (drops.agg(F.sum(F.size("k1") * 16)).first()[0] or 0) + size_of(drops.select("of")) <= BROADCAST_BYTES
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))
    joined = rows.join(F.broadcast(drops) if small else drops, F.col("row.doc_id") == F.col("of"), "left")
    result = joined.select("row", without("row.text", "k1", "k2").alias("lines"))
    return result.select(*(F.col("lines.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns),
                         "lines.n_lines", "lines.n_dropped")


def deduplicate_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_points: int = MIN_POINTS) -> DataFrame:
    """``drop_repeated_lines`` over an index of just these documents."""
    return drop_repeated_lines(docs, build_index(docs, min_docs, min_points, keep_references=False))
