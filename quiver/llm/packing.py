"""Training sequences filled by conflict-constrained best fit."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.llm.tables import prepared

CAPACITY = 2048
PER_SOURCE = 4
# Documents that are packed together, on average.
SHARD_DOCS = 4096


def n_words(text: Column) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


class Bins:
    """Open bins in order of the room that is left in them.

    Each carries a bitmap of its sources, ``per_source`` bits for each, and
    one of its duplicate clusters. Clusters share 64 bits; where a bit is set,
    the bin's own list of clusters decides.
    """

    def __init__(self, per_source: int) -> None:
        self.order: list[tuple[int, int]] = []
        self.sources: list[int] = []
        self.cluster_bits: list[int] = []
        self.clusters: list[set] = []
        self.per_source = per_source

    def place(self, length: int, source: int, cluster: int, capacity: int) -> int:
        """The tightest bin that has room and no conflict, or else a new one."""
        low = source * self.per_source
        full = (1 << self.per_source) - 1
        bit = 1 << (cluster & 63)
        for i in range(bisect_left(self.order, (length, -1)), len(self.order)):
            room, number = self.order[i]
            if self.sources[number] >> low & full == full:
                continue
            if self.cluster_bits[number] & bit and cluster in self.clusters[number]:
                continue
            del self.order[i]
            break
        else:
            room, number = capacity, len(self.sources)
            self.sources.append(0)
            self.cluster_bits.append(0)
            self.clusters.append(set())
        taken = self.sources[number] >> low & full
        self.sources[number] |= (taken + 1) << low
        self.cluster_bits[number] |= bit
        self.clusters[number].add(cluster)
        if room > length:
            insort(self.order, (room - length, number))
        return number


SEQUENCE = pa.schema([("sequence_id", pa.int64()), *((name, pa.list_(pa.int64())) for name in ("doc_ids", "starts", "lengths")),
                      ("n_words", pa.int64())])


def _pack(docs: pa.Table, capacity: int, per_source: int) -> list[dict]:
    """Bins of one shard, the longest pieces first."""
    docs = docs.sort_by([(c, "descending") for c in ("length", "doc_id", "cluster", "source")]).combine_chunks()
    ids, lengths = docs["doc_id"].to_pylist(), docs["length"].to_pylist()
    source, cluster = (docs[c].combine_chunks().dictionary_encode().indices.to_pylist() for c in ("source", "cluster"))
    pieces = []
    for row, length in enumerate(lengths):
        for start in range(0, max(length, 1), capacity):
            pieces.append((min(capacity, length - start), -row, start))
    pieces.sort(reverse=True)
    bins, out = Bins(per_source), []
    for length, row, start in pieces:
        number = bins.place(length, source[-row], cluster[-row], capacity)
        if number == len(out):
            out.append({"doc_ids": [], "starts": [], "lengths": [], "n_words": 0})
        held = out[number]
        held["doc_ids"].append(ids[-row])
        held["starts"].append(start)
        held["lengths"].append(length)
        held["n_words"] += length
    return out


def pack_documents(docs: DataFrame, length: Column, cluster: Column, capacity: int = CAPACITY,
                   per_source: int = PER_SOURCE) -> DataFrame:
    """Sequences of at most ``capacity`` words, one row each: sequence_id,
    doc_ids, starts, lengths (parallel lists of pieces) and n_words.

    A document longer than a sequence is cut into pieces; every word of every
    document is in exactly one. Pieces go longest first into the fullest
    sequence that has room, holds no piece of the same duplicate cluster and
    fewer than ``per_source`` of the same source (a null source counts as
    one; a null cluster conflicts with nothing but its own document). Empty
    documents take no room but are listed. Rows with the same doc_id are
    packed each on their own.

    Shards of some thousand documents are drawn by a hash of the doc_id and
    packed in parallel, so one source or cluster never meets in one task.
    """
    prepared(docs.sparkSession)
    shards = docs.count() // SHARD_DOCS + 1
    own = F.xxhash64(F.lit("own"), "doc_id")
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(length.cast("bigint"), F.lit(0)).alias("length"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(cluster.cast("bigint"), own).alias("cluster"),
        F.pmod(F.xxhash64("doc_id", length), F.lit(shards)).alias("shard"))

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        first = key[0].as_py() << 24
        packed = _pack(group, capacity, per_source)
        return pa.Table.from_pylist([{"sequence_id": first + i, **row} for i, row in enumerate(packed)], SEQUENCE)

    return rows.groupBy("shard").applyInArrow(
        pack, "sequence_id bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>, n_words bigint")
