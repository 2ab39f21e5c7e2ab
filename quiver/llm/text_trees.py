"""Merkle trees over the sections, paragraphs and phrases of texts."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from quiver.llm.tables import prepared

# A paragraph is a line with its line break. A phrase has up to four words and ends with a sentence.
PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")
PHRASE = re.compile(r"\s*(?:\S*[^\s.!?]\s+){0,3}\S+\s*|\s+", re.ASCII)
PHRASES = 2
EDIT = pa.struct([(name, pa.int64()) for name in ("start", "end", "new_start", "new_end")])
VERSION = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64()), ("edits", pa.list_(EDIT))])


class Tree(NamedTuple):
    """Nodes of the three levels: sections, paragraphs, phrases.

    ``hashes[level]`` has a hash for every node in text order, made from the
    hashes of its children or, for a phrase, from its text. ``starts[level]``
    has the number of each node's first child or, for a phrase, its first
    character; the end of the last node follows.
    """

    root: str
    hashes: tuple[list[bytes], list[bytes], list[bytes]]
    starts: tuple[list[int], list[int], list[int]]


@lru_cache(maxsize=3)
def grow(text: str) -> Tree:
    """The tree of a text. Blank lines end a section and belong to it."""
    sections, paragraphs, phrases, hashes = [0], [0], [0], []
    after_blank = False
    for line in PARAGRAPH.findall(text):
        blank = line.isspace()
        if after_blank and not blank:
            sections.append(len(paragraphs) - 1)
        after_blank = blank
        for phrase in PHRASE.findall(line):
            hashes.append(xxh3_128_digest(phrase))
            phrases.append(phrases[-1] + len(phrase))
        paragraphs.append(len(hashes))
    sections.append(len(paragraphs) - 1)
    lines = [xxh3_128_digest(b"".join(hashes[a:b])) for a, b in zip(paragraphs, paragraphs[1:])]
    parts = [xxh3_128_digest(b"".join(lines[a:b])) for a, b in zip(sections, sections[1:])]
    return Tree(xxh3_128_digest(b"".join(parts)).hex(), (parts, lines, hashes), (sections, paragraphs, phrases))


def _anchors(old: Sequence[bytes], new: Sequence[bytes]) -> list[tuple[int, int]]:
    """Places of hashes that occur once in both, as many as can keep their order."""
    in_old, in_new = Counter(old), Counter(new)
    place = {h: j for j, h in enumerate(new) if in_new[h] == in_old[h] == 1}
    ends: list[int] = []
    chains: list[tuple] = []
    for i, h in enumerate(old):
        if h in place:
            at = bisect_left(ends, place[h])
            ends[at:at + 1] = [place[h]]
            chains[at:at + 1] = [((i, place[h]), chains[at - 1] if at else None)]
    chain, kept = chains[-1] if chains else None, []
    while chain:
        kept.append(chain[0])
        chain = chain[1]
    return kept[::-1]


def differences(old: Tree, new: Tree) -> list[tuple[int, int, int, int]]:
    """Character ranges (start, end, new_start, new_end) in which two texts differ, in order."""

    def below(level: int, i: int, i_end: int, j: int, j_end: int) -> Iterator[tuple[int, int, int, int]]:
        a, b = old.hashes[level], new.hashes[level]
        while i < i_end and j < j_end and a[i] == b[j]:
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
        first_i, first_j = i, j
        for p, q in [*_anchors(a[i:i_end], b[j:j_end]), (i_end - i, j_end - j)]:
            p, q = p + first_i, q + first_j
            if i < p or j < q:
                places = (old.starts[level][i], old.starts[level][p], new.starts[level][j], new.starts[level][q])
                if level == PHRASES:
                    yield places
                else:
                    yield from below(level + 1, *places)
            i, j = p + 1, q + 1

    return [] if old.root == new.root else list(below(0, 0, len(old.hashes[0]), 0, len(new.hashes[0])))


def likeness(old: Tree, new: Tree, edits: list[tuple[int, int, int, int]]) -> float:
    """The share of both texts' characters outside the edits; 1 for equal texts."""
    size = old.starts[PHRASES][-1] + new.starts[PHRASES][-1]
    return 1 - sum(b - a + d - c for a, b, c, d in edits) / size if edits else 1.0


def compare_versions(docs: DataFrame, text: str, versions: dict[str, str]) -> DataFrame:
    """``docs`` with the column ``fingerprint``, the root hash of its ``text``, and a column for each version.

    ``versions`` maps new column names to columns with other texts. Each new
    column has the other text's ``fingerprint``, the ``likeness`` of the two
    trees (0 to 1), and the ``edits`` as character ranges of both. Equal
    texts have equal fingerprints, a null text that of an empty one. Columns
    of the same names are replaced.
    """
    prepared(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(pa.list_(VERSION)))
    def compared(texts: pa.Array) -> pa.Array:
        rows = []
        for row in texts:
            first, *others = map(grow, row.as_py())
            edits = [differences(first, other) for other in others]
            rows.append([(first.root, None, None), *((o.root, likeness(first, o, e), e) for o, e in zip(others, edits))])
        return pa.array(rows, pa.list_(VERSION))

    made = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (text, *versions.values())]
    names = [F.col(f"`{c}`") for c in docs.columns if c not in ("fingerprint", *versions)]
    trees = docs.select(F.struct(*names).alias("row"), compared(F.array(*made)).alias("trees"))
    return trees.select("row.*", F.col("trees")[0]["fingerprint"].alias("fingerprint"),
                        *(F.col("trees")[i].alias(name) for i, name in enumerate(versions, 1)))
