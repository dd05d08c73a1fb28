"""Vectorised helpers over the raw bytes of a column of texts.

Texts stay in their Arrow buffer; words, lines and hashes are found for thousands of rows at
once with numpy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C13)


@dataclass
class Slice:
    """Consecutive rows of a batch: `data` holds their bytes, row i spans offsets[i]:offsets[i+1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole rows of about `limit` bytes (null counts as empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        low, high = offsets[first], offsets[last]
        yield Slice(first, data[low:high], offsets[first:last + 1] - low)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finishing step of a hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(seed: int = 1) -> np.ndarray:
    """One random-looking odd 64-bit code for each byte value."""
    return mix(np.arange(256, dtype=np.uint64) + np.uint64(seed << 16)) | np.uint64(1)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(count, _BASE), np.full(count, inverse)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class SpanHasher:
    """Position-independent 64-bit hashes of any byte spans of one buffer."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        self._up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_codes(seed)[data] * self._up[:-1], out=self._sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hashes: raw(a + b) = raw(a) + base**len(a) * raw(b)."""
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(np.uint64))

    def joined(self, starts: np.ndarray, cuts: np.ndarray, resumes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hashes of spans that leave out their part cuts:resumes."""
        return self.raw(starts, cuts) + self._up[cuts - starts] * self.raw(resumes, ends)


def _outside(*separators: int) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Byte table that lower-cases A-Z and nothing else.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words between ASCII white space.
SPACED = _outside(0x20, *range(0x09, 0x0E))
#: Bytes of runs of ASCII letters and digits and all other characters beyond ASCII.
ALPHANUMERIC = _outside(*(b for b in range(128) if not chr(b).isalnum()))


def words(part: Slice, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every run of member bytes in a slice; none crosses rows."""
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = member[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return np.searchsorted(part.offsets, starts, "right") - 1, starts, ends
