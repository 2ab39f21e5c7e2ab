"""Dense features of a text that tell toxic from clean ones.

This module stands alone, so that Python workers import little.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

STEM = 4
NEAR = 4
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros vuestro".split())
OBFUSCATED = re.compile(rb"[A-Za-z][0-9@$*!]+[A-Za-z]")
FEATURES = ("lexicon_share", "lexicon_hits", "lexicon_strength", "lexicon_weight", "repeated_stem", "second_person_share", "near_second_person",
            "capital_share", "shouted_share", "emphasis_share", "punctuation_share", "obfuscated_share", "words")
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_PUNCTUATION = b".,;:!?'\"()-"


def stem(word: str) -> str:
    """The first letters of a lower-case word without punctuation before it."""
    return word.lstrip("\"'([{<*_-.,;:!?¡¿")[:STEM]


def features(text: bytes, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for one text; an empty text has zeros."""
    words = text.decode("utf-8", "replace").lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    hits = [i for i, w in enumerate(words) if w[:STEM] in lexicon or not w[0].isalnum() and stem(w) in lexicon]
    found = Counter(stem(words[i]) for i in hits)
    weights = [lexicon.get(s, 0.0) * k for s, k in found.items()]
    people = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if hits and people:
        at = np.searchsorted(people, hits)
        places = np.array([-10**9, *people, 10**9])
        near = int((np.minimum(np.abs(places[at] - hits), np.abs(places[at + 1] - hits)) <= NEAR).sum())
    letters = size - len(text.translate(None, _LETTERS))
    capitals = size - len(text.translate(None, _CAPITALS))
    return [
        len(hits) / n, math.log1p(len(hits)), max((lexicon.get(s, 0.0) for s in found), default=0.0),
        sum(weights) / n, max(weights, default=0.0) / n,
        len(people) / n, near / n, capitals / max(1, letters), float(capitals > 0.6 * letters),
        (text.count(b"!") + text.count(b"?")) / n, (size - len(text.translate(None, _PUNCTUATION))) / size,
        len(OBFUSCATED.findall(text)) / n, math.log1p(n)]
