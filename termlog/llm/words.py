"""Hashes of words and word windows, computed for whole Arrow text columns at once.

Words are runs of anything but ASCII white space. Hashes are 64-bit polynomials, mixed
at the end, so that equal sequences have equal hashes and others differ but for a chance
of one in 2^64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters and all bytes of other characters.
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, b, dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span."""
    up, down = _power_table(base, 1 << max(20, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Block:
    """Words of some neighbouring rows. ``first[i]`` to ``first[i + 1]`` are the words of row ``row + i``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they all lie in its row."""
        n = len(self.hashes)
        whole = np.zeros(n, dtype=bool)
        if n < size:
            return np.zeros(n, dtype=np.uint64), whole
        at = np.arange(n - size + 1)
        out = np.zeros(n, dtype=np.uint64)
        out[:len(at)] = _span_hashes(self.hashes, at, at + size, WORD_BASE)
        row_end = np.repeat(self.first[1:], np.diff(self.first))
        whole[:] = np.arange(n) + size <= row_end
        return out, whole

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start up to its end."""
        return _span_hashes(self.hashes, starts, ends, WORD_BASE) ^ mix((ends - starts).astype(np.uint64))

    def rows(self) -> np.ndarray:
        """The row of each word, counted from the block's first."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(texts: pa.Array, lower: bool = False, inside: np.ndarray = IS_WORD) -> Iterator[Block]:
    """Split a text column into blocks of about a megabyte, or one longer text; null counts as empty.

    ``inside`` tells for each byte whether it belongs to a word; ``lower`` ignores the case of ASCII letters.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield _block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], lower, inside)
        row = end


def _block(row: int, data: np.ndarray, offsets: np.ndarray, lower: bool, table: np.ndarray) -> Block:
    inside = table[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders], after[borders - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    text = (LOWER[data] if lower else data)
    hashes = np.empty(len(starts), dtype=np.uint64)
    piece = BLOCK_BYTES // 4
    for i in range(0, len(starts), piece):  # a long text is hashed in pieces
        lo, s, e = starts[i], starts[i:i + piece], ends[i:i + piece]
        hashes[i:i + piece] = _span_hashes(text[lo:e[-1]].astype(np.uint64) + np.uint64(1), s - lo, e - lo, BYTE_BASE)
    return Block(row, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)
