"""Words, lines and hashed n-grams of a batch of texts as numpy arrays.

A batch is one UTF-8 buffer with a start and end offset per text, so every step below runs
once per batch instead of once per word.  Words are the runs of characters other than the
space and the controls U+0009 to U+000D.  Hashes are polynomials in the bytes, modulo 2**64,
finished with a bit mixer; they depend on the bytes alone and so agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1; computed for rounded sizes so that batches share them."""
    return _powers(int(base), 1 << max(16, int(n).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows, as (first, last + 1), whose sizes add up to ``most`` or less; a larger row is a run of its own."""
    ends, first = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, last
        first = last


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = 1_000_000, breaks: np.ndarray = IS_SPACE):
    """Runs of rows whose texts hold about ``max_bytes`` bytes, as (first row, TextBlock).

    ``breaks`` marks the bytes between words.  A NULL counts as an empty text.  A longer single text forms a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # no chunk at all
        column = pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8) if n and column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], breaks)
        first = last


class TextBlock:
    """Texts side by side in one byte buffer; ``offsets`` has one entry more than there are texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        space = breaks[data]
        inside = ~space
        begins = inside.copy()
        begins[1:] &= space[:-1]
        ends = inside.copy()
        ends[:-1] &= space[1:]
        if len(data):  # a text's first and last bytes bound words too
            filled = offsets[:-1][offsets[1:] > offsets[:-1]]
            begins[filled] |= inside[filled]
            closing = offsets[1:][offsets[1:] > offsets[:-1]] - 1
            ends[closing] |= inside[closing]
        #: Of each word: first byte, byte after the last, text it belongs to.
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.word_offsets = np.searchsorted(self.starts, offsets)
        self.word_doc = np.repeat(np.arange(self.n), np.diff(self.word_offsets))

    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array within each text."""
        total = np.zeros(len(marks) + 1, dtype=np.int64 if marks.dtype != np.float64 else np.float64)
        np.cumsum(marks, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of the bytes of each span; ``lower`` treats A-Z as a-z."""
        data = self.data
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
        h = (total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts]
        return mix(h)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends, lower)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring hashes, in order; shorter inputs give none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * BASE + hashes[k : k + n]
    return mix(out)


def word_runs(block: TextBlock, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of the first word, hash) of each run of ``size`` words within one text."""
    out = runs(hashes, size)
    at = np.flatnonzero(block.word_doc[: len(out)] == block.word_doc[size - 1 :]) if len(out) else np.zeros(0, np.int64)
    return at, out[at]
