"""Line, span and near-duplicate removal against plain versions."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quiver.llm import jobs, line_index, simhash_groups, span_removal
from quiver.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LONG = "A sentence that many of these texts share. "


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)


def plain_lines(rows, min_docs=3, min_points=20):
    key = lambda line: bytes(line.strip(" \t\n\x0b\x0c\r").encode().lower()).decode()
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_points:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


ODD_TEXTS = [None, "", " \n\n", LONG, LONG.upper() + "\r\nown line", "x\n" + LONG + "\n" + LONG, "é" * 19, "é" * 20,
             "É" * 20 + "\n" + "é" * 20, "\x0b" + "é" * 20, "é" * 20 + " ", "short\nshort", LONG, "tail\n\n"]


def test_repeated_lines_match_a_plain_version(spark):
    rows = list(enumerate(ODD_TEXTS))
    got = line_index.deduplicate_lines(documents(spark, ODD_TEXTS)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == plain_lines(rows)
    assert set(got[0].asDict()) == {"doc_id", "text", "lang", "source", "n_chars", "n_lines", "n_dropped"}


def test_line_index_forgets_removed_documents(spark):
    docs = documents(spark, ODD_TEXTS)
    late, early = docs.where("doc_id >= 8"), docs.where("doc_id < 8")
    index = line_index.add_documents(line_index.build_index(early), late)
    whole = line_index.build_index(docs)
    assert sorted(index.counts.collect()) == sorted(whole.counts.collect())
    index = line_index.remove_documents(index, late)
    assert sorted(index.counts.collect()) == sorted(line_index.build_index(early).counts.collect())
    got = line_index.drop_repeated_lines(early, index).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == plain_lines(list(enumerate(ODD_TEXTS[:8])))


def test_filters_grow_with_the_index(spark):
    lines = [f"Line number {i} is in many documents." for i in range(400)]
    few, many = documents(spark, ["\n".join(lines[:10])] * 3), documents(spark, ["\n".join(lines)] * 4)
    index = line_index.build_index(few)
    grown = line_index.add_documents(index, many.withColumn("doc_id", F.col("doc_id") + 3))
    assert grown.planned >= 400 > index.planned
    known = [line_index.CuckooFilter(state=bytes(r.state)) for r in grown.filters.collect()]
    keys = np.array([r.k1 for r in grown.counts.collect()])
    assert len(keys) == 400 and known[0].has(keys).all() and not known[0].rest


def test_cuckoo_filter_keeps_every_key_until_removed():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5000)
    known = line_index.CuckooFilter(len(keys) // 2)
    known.add(keys)
    known = line_index.CuckooFilter(state=known.state())
    assert known.has(keys).all()
    known.remove(keys[:4000])
    assert known.has(keys[4000:]).all()
    assert known.has(keys[:4000]).mean() < 0.01


def plain_spans(texts, window):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                gone[i:i + window] = True
        spans = int(gone[0]) + int((np.diff(gone.astype(int)) == 1).sum())
        out.append((len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])))
    return out


def test_repeated_spans_match_a_plain_version(spark):
    made = np.random.default_rng(3)
    letters = lambda n: "".join(made.choice(list("abcdé "), n))
    parts = [letters(n) for n in (39, 40, 41, 60, 90, 150)]
    texts = [None, "", "ab" * 100, "a" * 39, "a" * 40, "a" * 41, parts[1], parts[1], parts[0], parts[0]]
    texts += [letters(made.integers(0, 50)) + parts[i % 6][made.integers(0, 5):] + letters(3) + parts[(i * 5 + 1) % 6]
              for i in range(40)]
    got = span_removal.remove_repeated_spans(documents(spark, texts), window=40).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain_spans(texts, 40)


def test_covers_reach_every_difference():
    for period, places in span_removal.COVERS:
        assert {(a - b) % period for a in places for b in places} == set(range(period))


def plain_fingerprint(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in low.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_plain_version(spark, sf001):
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and component[b] < component[a]:
                    component[a], changed = component[b], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicates(spark, sf001).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def test_shard_masks_miss_no_neighbour():
    masks = simhash_groups.shard_masks(2)
    for a in range(64):
        for b in range(64):
            assert any(not m & (1 << a | 1 << b) for m in masks)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (100, None)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("operator", [
    line_index.deduplicate_lines, span_removal.remove_repeated_spans, simhash_groups.near_duplicate_groups,
    simhash_groups.one_per_group])
def test_empty_tables_and_odd_columns(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    odd = documents(spark, ["a text", None]).selectExpr("*", "1 as key", "2 as first", "3 as fp", "4 as n_removed", "5 as place")
    assert operator(odd.union(odd).union(odd.withColumn("doc_id", F.lit(None)))).count() >= 2


def test_line_job_returns_hashes_of_the_kept_text(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(sf001 + "/documents.parquet").collect()]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.repeated_lines(spark, sf001).collect()}
    assert got == {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in plain_lines(rows).items()}
