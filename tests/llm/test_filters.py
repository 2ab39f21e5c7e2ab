"""Benchmark overlap, divergence rules and the two classifiers."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quiver.llm import benchmark_overlap, divergence_rules, jobs, quality_model, toxicity

WORDS = [f"w{i}" for i in range(4000)]


def texts_frame(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")


def test_benchmark_items_are_found_with_replaced_words(spark):
    made = np.random.default_rng(5)
    items = [" ".join(made.choice(WORDS, n)) for n in (4, 8, 25, 60)]
    replaced = items[2].split()
    replaced[3] = replaced[11] = replaced[19] = "other"
    clean = " ".join(made.choice(WORDS, 300))
    docs = [None, "", clean, clean + " " + items[1].upper().replace(" ", ", "), " ".join(replaced), clean + items[3][7:],
            " ".join(items[3].split()[20:45]), " ".join(items[3].split()[:9]) + clean, items[0]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id bigint, text string")
    found = benchmark_overlap.benchmark_overlaps(texts_frame(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (4, 2), (5, 3), (6, 3)}
    assert next((r.n_equal, r.n_compared, r.first_word) for r in found if r.doc_id == 4) == (22, 25, 0)
    left = benchmark_overlap.without_benchmark(texts_frame(spark, docs), benchmark)
    assert {r.doc_id for r in left.collect()} == {0, 1, 2, 7, 8}


@pytest.mark.parametrize("n_words", [5, 6, 7, 9, 10, 11, 12, 14, 15, 19, 20])
def test_items_are_found_with_any_fifth_of_their_words_replaced(n_words):
    made = np.random.default_rng(n_words)
    items = [made.choice(WORDS, n_words).tolist() for _ in range(150)]
    docs = []
    for item in items:
        changed = [*item]
        for i in made.choice(n_words, n_words // 5, replace=False):
            changed[i] = "other"
        docs.append(" ".join([*made.choice(WORDS, 9), *changed, *made.choice(WORDS, 9)]).encode())
    index = benchmark_overlap.ItemIndex([*range(150)], pa.array([" ".join(i).encode() for i in items], pa.large_binary()))
    found = index.overlaps(*benchmark_overlap.word_hashes(pa.array(docs, pa.large_binary())), 20, 0.8)
    recall = sum((i, i) in found for i in range(150)) / 150
    assert recall == 1 and all(row == item for row, item in found)


def test_benchmark_search_in_small_blocks_finds_the_same(spark, sf001, monkeypatch):
    whole = sorted(jobs.benchmark_leaks(spark, sf001).collect())
    monkeypatch.setattr(benchmark_overlap, "BLOCK_WORDS", 1500)
    assert whole and sorted(jobs.benchmark_leaks(spark, sf001).collect()) == whole


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_a_plain_version(spark, sf001, monkeypatch):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    odd = [None, "", " ", "a", "a b", "a b c", "a b c a b c", "a a a a", " x\n\n x\n \n", "#*$%&|<> é 😀\r\nx\r"]
    docs = texts_frame(spark, odd).union(spark.read.parquet(sf001 + "/documents.parquet").selectExpr("doc_id + 100", "text", "lang"))
    expected = {r.doc_id: plain_counts(r.text) for r in docs.collect()}
    for few in (0, 40):
        monkeypatch.setattr(divergence_rules, "FEW", few)
        got = divergence_rules.check_divergence(docs).collect()
        assert {r.doc_id: tuple(r[n] for n in names) for r in got} == expected
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


def test_distance_is_jensen_shannon(spark):
    row = spark.createDataFrame([([3.0, 1.0, 0.0], [0.0, 1.0, 1.0])], "p array<double>, q array<double>")
    got = row.select(divergence_rules.distance(row.p, row.q), divergence_rules.distance(row.p, row.p)).first()
    p, q = np.array([.75, .25, 0]), np.array([0, .5, .5])
    m = (p + q) / 2
    part = lambda a: sum(x * math.log2(x / y) for x, y in zip(a, m) if x)
    assert got[0] == pytest.approx(math.sqrt((part(p) + part(q)) / 2)) and got[1] == pytest.approx(0)


def test_texts_in_a_wrong_language_or_without_common_words_are_dropped(spark):
    made = np.random.default_rng(7)
    common = {"en": "the of and to in is that".split(), "de": "die der und den das zu".split()}

    def text(lang, n, share=0.15):  # made-up words between real common ones
        return " ".join(made.choice(common[lang]) if made.random() < share else made.choice(WORDS) for _ in range(n))

    clean = [(text(lang, int(made.integers(60, 900))), lang) for lang in common for _ in range(100)]
    clean += [(text("en", 90), None), (text("en", 200), None), (text("en", 300), "fr")]
    unlike = [(text(lang, 300, share), other) for lang, other, share in
              (("de", "en", 0.15), ("en", "de", 0.15), ("en", "en", 0), ("de", "de", 0)) for _ in range(4)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(clean + unlike)], "doc_id bigint, text string, lang string")
    kept = [r.kept for r in sorted(divergence_rules.check_divergence(docs).collect())]
    clean, unlike = kept[:len(clean)], kept[len(clean):]
    assert not any(unlike)
    assert sum(clean) >= 0.98 * len(clean) and all(clean[-3:])


def accuracy(spark, data, scores, label):
    joined = scores.join(spark.read.parquet(data + "/labels.parquet"), "doc_id").where(f"held_out and {label} is not null")
    assert scores.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.5)").isEmpty()
    return joined.selectExpr(f"avg(int(predicted = {label}))").first()[0]


def test_quality_on_held_out_documents(spark, sf01):
    assert accuracy(spark, sf01, jobs.quality_scores(spark, sf01), "quality") > 0.95


def test_toxicity_on_held_out_documents(spark, sf01):
    assert accuracy(spark, sf01, jobs.toxicity_scores(spark, sf01), "toxic") > 0.9


def test_most_toxic_held_out_documents_are_found(spark, sf01):
    data = os.path.join(os.path.dirname(sf01), "sf0.1")
    toxic = spark.read.parquet(data + "/labels.parquet").where("toxic = 1")
    found = jobs.toxicity_scores(spark, data).where("held_out").join(toxic, "doc_id").selectExpr("avg(predicted)")
    assert found.first()[0] >= 0.85


def test_discriminant_equals_normal_densities():
    made = np.random.default_rng(0)
    x = np.concatenate([made.normal(0, 1, (4000, 2)), made.normal([2, 1], [2, 0.5], (4000, 2))])
    model = quality_model.fit_discriminant(x, np.repeat([0, 1], 4000), shrinkage=0.0)
    density = lambda v, m, s: math.prod(math.exp(-((a - b) / c) ** 2 / 2) / c for a, b, c in zip(v, m, s))
    for v in ([0, 0], [2, 1], [1, 0.5], [-1, 2]):
        a, b = density(v, (0, 0), (1, 1)), density(v, (2, 1), (2, 0.5))
        assert model.probability(np.array([v], float))[0] == pytest.approx(b / (a + b), abs=0.05)


def test_models_without_labels_or_texts(spark):
    docs = texts_frame(spark, [None, "", "a text"])
    for labels in ([], [(2, 1, 1)], [(2, None, None)]):
        known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).where("score between 0 and 1").count() == 3
        assert quality_model.score_quality(docs, quality_model.fit_quality(docs, known)).where("score between 0 and 1").count() == 3
