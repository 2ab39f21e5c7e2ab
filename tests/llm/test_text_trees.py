"""Merkle trees of texts: equality, edits and likeness."""

import numpy as np

from quiver.llm.text_trees import compare_versions, differences, grow, likeness

ODD_TEXTS = ["", " ", "\n", "\n\n\n", "a", "a b", "é 😀", "a.\n\nb.\n", "a.\n\nb.", "a. b. a. b.", "one two three four five six", "x" * 100_000,
             "\n\na\n \nb", " a", "a ", "a\r\n\r\nb", "same line\n" * 50]


def outside(text, ranges):
    ends = [0, *(e for _, e in ranges)]
    return [text[a:b] for a, b in zip(ends, [*(s for s, _ in ranges), len(text)])]


def test_texts_are_equal_outside_the_edits():
    made = np.random.default_rng(2)
    texts = [*ODD_TEXTS]
    for _ in range(60):
        parts = made.choice(["the one", " and", ". ", "\n", "\n\n", " other words ", "more. Of", " it"], made.integers(1, 80))
        texts.append("".join(parts))
    for a in texts:
        for b in (*texts[:len(ODD_TEXTS)], a, a[:len(a) // 2] + " new " + a[len(a) // 2:], *texts[-5:]):
            edits = differences(grow(a), grow(b))
            assert outside(a, [e[:2] for e in edits]) == outside(b, [e[2:] for e in edits])
            assert (grow(a).root == grow(b).root) == (a == b) == (not edits)
            assert 0 <= likeness(grow(a), grow(b), edits) <= 1


def test_edits_are_located():
    sections = [[f"Line {i} of section {s} has words. It ends here.\n" for i in range(5)] for s in range(6)]
    text = "\n".join("".join(s) for s in sections)
    new = text.replace("Line 3 of section 4", "Line 3 of chapter 4")
    (edit,) = differences(grow(text), grow(new))
    assert text[edit[0]:edit[1]] == "Line 3 of section " and new[edit[2]:edit[3]] == "Line 3 of chapter "
    moved = text[text.index("Line 0 of section 1"):]
    (edit,) = differences(grow(text), grow(moved))
    assert text[:edit[1]] + moved == text and edit[2] == edit[3] == 0


def test_versions_of_a_table(spark):
    rows = [(i, t, ODD_TEXTS[i - 1], 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, None, "", 2, "y"), (None, "a", None, 3, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, other string, trees int, fingerprint string")
    got = compare_versions(docs, "text", {"old": "other"})
    assert got.columns == ["doc_id", "text", "other", "trees", "fingerprint", "old"]
    for r in got.collect():
        a, b = grow(r.text or ""), grow(r.other or "")
        assert (r.fingerprint, r.old.fingerprint) == (a.root, b.root)
        assert [tuple(e) for e in r.old.edits] == differences(a, b)
    assert compare_versions(docs.limit(0), "text", {}).collect() == []
