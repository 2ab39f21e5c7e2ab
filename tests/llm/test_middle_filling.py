"""Fill-in-the-middle texts against a plain version over characters."""

import hashlib

import numpy as np
import pytest

from quiver.llm import jobs, middle_filling

ODD_TEXTS = [None, "", "a", "é", "😀", "a😀é z", "é" * 50, "with <P> inside", "<S>", "a <M", "<", ">" * 9, "\n\n", "x" * 300_000 + "ß",
             "<P", "S>M>", "😀" * 3000, "áé"]


def plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_outputs_match_a_plain_version(spark):
    rows = [(i, t) for i in range(12) for t in ODD_TEXTS] + [(None, "no id"), (None, None), (-5, "é minus"), (2**62, "large id")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, n int, made string")
    made = middle_filling.fill_in_middle(docs)
    got = made.select("*", middle_filling.restored(made.output, made.form).alias("text")).collect()
    expected = [(i, *plain(i, t), t or "") for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_all_documents(spark, sf001):
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    docs = {r.doc_id: r.text for r in spark.read.parquet(sf001 + "/documents.parquet").collect()}
    got = {r[0]: tuple(r)[1:] for r in jobs.filled_middles(spark, sf001).collect()}
    assert got == {i: (*plain(i, t)[:4], sha(plain(i, t)[4]), sha(t or "")) for i, t in docs.items()}


def test_empty_table(spark):
    assert middle_filling.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("text", ["", "ascii", "é😀a€" * 7, "€"])
def test_places_convert_both_ways(text):
    index = middle_filling.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == places).all() and (index.to_chars(places) == chars).all()
