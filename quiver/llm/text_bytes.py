"""Texts of an Arrow batch as UTF-8 bytes, and hashes of their parts in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words everywhere in this package.
SPACE = b" \t\n\x0b\x0c\r"

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(
    1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def as_bytes(column: pa.Array) -> pa.Array:
    """The column as binary, null texts as empty ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.string()) if pa.types.is_null(column.type) else column
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def slices(column: pa.Array, limit: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, one row at least.

    A range bounds the working memory of the vectorised steps; no text is cut.
    """
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield start, stop
        start = stop


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, data) of a large_binary array; offsets start at 0."""
    raw = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or raw[-1] == raw[0]:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    return raw - raw[0], np.frombuffer(data, np.uint8)[raw[0]:raw[-1]]


class Powers:
    """Powers of the hash base and of its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            self.up, self.down = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(size, b, np.uint64)])) for b in (_BASE, _BASE_INVERSE))


_POWERS = Powers()


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any byte range in O(1).

    The hash is a polynomial modulo 2**64 over random odd values per byte.
    """
    _POWERS.reach(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _POWERS.up[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges [start, end), equal for equal bytes."""
    h = (sums[ends] - sums[starts]) * _POWERS.down[starts]
    return mix(h)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))
