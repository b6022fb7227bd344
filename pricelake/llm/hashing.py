"""Vectorised splitting and hashing of the words of many texts at once.

Arrow hands a column of texts over as one byte buffer with offsets. The functions here find the
words in such a buffer and hash them, and runs of them, with NumPy alone, so that no Python object
is made for a word. All hashes are polynomials modulo 2**64 over random values for each byte,
followed by a mixing step; they are equal for equal words in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of each hash over all 64 bits; another seed gives an independent hash."""
    h = h ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def _running(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=out[1:])
    return out


@dataclass
class Block:
    """Some consecutive texts of a batch: rows ``first`` to ``first + n - 1``, null texts empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    @cached_property
    def _sums(self) -> np.ndarray:
        return _running(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data)))

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``[start, end)``."""
        return mix((self._sums[end] - self._sums[start]) * powers(_INVERSE, len(self.data) + 1)[start])

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value for each byte over every text."""
        return np.diff(_running(per_byte.astype(np.int64))[self.offsets])

    @property
    def words(self) -> Words:
        """The words, found anew at each use: a block that kept them would be in a cycle, and its memory freed late."""
        inside = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.empty(len(inside), bool)
        before[:1] = False
        before[1:] = inside[:-1]
        after = np.empty(len(inside), bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return Words(self, start, end, np.searchsorted(start, self.offsets))


@dataclass
class Words:
    """The maximal runs of non-space bytes of a block, in order; those of text i are ``bounds[i]:bounds[i+1]``."""

    block: Block
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.block.n), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.block.span_hashes(self.start, self.end)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the first words of all runs of ``n`` words within one text, and the runs' hashes."""
        at = np.flatnonzero(np.arange(len(self.start)) + n <= self.bounds[1:][self.text_of])
        return at, run_hashes(self.hashes, at, at + n)


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``[start, end)`` of a sequence of hashes."""
    sums = _running(hashes * powers(_BASE, len(hashes)))
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(hashes) + 1)[start])


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``size`` bytes; a longer text gets a block of its own."""
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        own = offsets[first:last + 1]
        yield Block(first, data[own[0]:own[-1]], own - own[0])
        first = last


def pack(rows: list[np.ndarray], kind: pa.DataType = pa.binary()) -> pa.Array:
    """A binary column from one array for each row."""
    return pa.array([x.tobytes() for x in rows], kind)
