"""CRC-32 checksums of joined texts from those of their parts, for many texts at once."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

_REVERSED_POLYNOMIAL = 0xEDB88320


def _tables(images: list[int]) -> np.ndarray:
    """A linear map of 32-bit values, given by its values at the single bits, as one table for each byte."""
    tables = np.zeros((4, 256), np.uint32)
    for byte in range(4):
        for bit in range(8):
            half = 1 << bit
            tables[byte, half:2 * half] = tables[byte, :half] ^ np.uint32(images[8 * byte + bit])
    return tables


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = tables[0][values & 0xFF]
    for byte in range(1, 4):
        out = out ^ tables[byte][values >> np.uint32(8 * byte) & np.uint32(0xFF)]
    return out


@lru_cache(maxsize=64)
def _zeros(power: int) -> np.ndarray:
    """What ``2 ** power`` zero bytes do to the register of a checksum."""
    if power:
        half = _zeros(power - 1)
        return _tables(_apply(half, _apply(half, np.uint32(1) << np.arange(32, dtype=np.uint32))).tolist())
    images = []
    for bit in range(32):
        value = 1 << bit
        for _ in range(8):
            value = value >> 1 ^ (_REVERSED_POLYNOMIAL if value & 1 else 0)
        images.append(value)
    return _tables(images)


def joined_crc32(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """Checksums of texts made of two parts, from the parts' checksums and the second part's bytes."""
    out, power = first.astype(np.uint32), 0
    while (second_length >> power).any():
        long = (second_length >> power & 1).astype(bool)
        out = np.where(long, _apply(_zeros(power), out), out)
        power += 1
    return out ^ second.astype(np.uint32)


SPACE = np.uint32(zlib.crc32(b" "))
