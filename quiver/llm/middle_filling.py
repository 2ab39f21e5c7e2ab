"""Fill-in-the-middle training texts, cut at any character of UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.llm.tables import prepared
from quiver.llm.text_bytes import as_bytes, buffers, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Documents in a hundred that are rearranged, and of those the ones that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
_FIELDS = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}


class CharacterIndex:
    """Converts between character and byte places of UTF-8 data.

    Only characters of more than one byte are recorded: where they begin, and
    how many bytes they and those before them take beyond one each. A place
    is found by a binary search among them and an addition, so ASCII text
    costs nothing.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.byte_places = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte_places]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.char_places = self.byte_places - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        return chars + self.excess[np.searchsorted(self.char_places, chars)]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """For byte places at which a character begins, or the end."""
        return places - self.excess[np.searchsorted(self.byte_places, places)]


def draws(key: Column, seed: int = 1) -> Column:
    """Four numbers below 2**32 from the SHA-256 of ``<seed>:<key>``; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)))


def _rearrange(texts: pa.Array, drawn: np.ndarray) -> dict[str, list]:
    """The columns of ``_FIELDS`` for some texts, with four draws for each."""
    offsets, data = buffers(texts)
    index = CharacterIndex(data)
    starts = index.to_chars(offsets)
    n = np.diff(starts)
    cuts = np.sort(drawn[:, :2] % (n[:, None] + 1), axis=1)
    places = index.to_bytes(starts[:-1, None] + cuts) - offsets[:-1, None]
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    out: dict[str, list] = {name: [] for name in _FIELDS}
    for i, value in enumerate(texts):
        text, (a, b) = value.as_py(), places[i]
        form = "spm" if drawn[i, 3] % 100 < SUFFIX_FIRST else "psm"
        if not text or drawn[i, 2] % 100 >= REARRANGED or any(m in text for m in markers):
            form = "plain"
        parts = [markers[0] + text[:a], markers[1] + text[b:], markers[2] + text[a:b]]
        output = {"plain": [text], "psm": parts, "spm": [parts[1], parts[0], parts[2]]}[form]
        chars = (None, None) if form == "plain" else (int(cuts[i, 0]), int(cuts[i, 1] - cuts[i, 0]))
        for name, v in zip(_FIELDS, (int(n[i]), form, *chars, b"".join(output).decode())):
            out[name].append(v)
    return out


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, n (characters), form, prefix_chars, middle_chars, output.

    A text is cut at two characters drawn from a hash of its doc_id. ``psm``
    is prefix, suffix, middle and ``spm`` suffix, prefix, middle, each part
    behind its marker. One text in ten stays ``plain``, and so does every text
    that is null (then it is empty), empty, or holds a marker itself. Rows
    with equal doc_id and text, or no doc_id, are rearranged alike.
    """
    prepared(docs.sparkSession)

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def rearranged(column: pa.Array, drawn: pa.Array) -> pa.Array:
        texts, numbers = as_bytes(column), drawn.flatten().to_numpy().reshape(-1, 4)
        parts = [_rearrange(texts[a:b], numbers[a:b]) for a, b in slices(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([v for p in parts for v in p[name]], kind) for name, kind in _FIELDS.items()], list(_FIELDS))

    rows = docs.select("doc_id", rearranged("text", draws(F.col("doc_id"), seed)).alias("made"))
    return rows.select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
