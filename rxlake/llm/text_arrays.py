"""Words, word hashes and word-window hashes of many texts at once.

Tasks receive texts as Arrow columns.  Instead of splitting each text into
Python strings, the functions here work on the UTF-8 bytes of a block of rows
with numpy, so the cost per word is a few array operations.  A word is a
maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  A null text has no words.

Hashes are 64-bit polynomial hashes (odd base, arithmetic modulo 2**64) that
are mixed afterwards; equal words or windows always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Rows are handled in blocks of about this many bytes, so arrays stay small.
BLOCK_BYTES = 1 << 18
_SEGMENT_BYTES = 1 << 18
_BYTE_BASE = 0x9E3779B97F4A7C15
WINDOW_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_WORD = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=4)
def _byte_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BYTE_BASE, size), _powers(pow(_BYTE_BASE, -1, 1 << 64), size)


class TextBlock:
    """The bytes of consecutive rows; row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self.rows = len(bounds) - 1
        self._spans: tuple[np.ndarray, np.ndarray] | None = None

    @property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word, in order."""
        if self._spans is None:
            data = self.data
            inside = (data != 32) & ((data < 9) | (data > 13))
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            last = inside.copy()
            last[:-1] &= ~inside[1:]
            # A row's edge ends a word even without white space there.
            edges = self.bounds[1:-1]
            edges = edges[(edges > 0) & (edges < len(data))]
            first[edges] = inside[edges]
            last[edges - 1] = inside[edges - 1]
            self._spans = np.flatnonzero(first), np.flatnonzero(last) + 1
        return self._spans

    @property
    def first_word(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(self.spans[0], self.bounds)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` folds A-Z to a-z first."""
        return self.span_hashes(*self.spans, lower=lower)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each of the byte ranges, which follow each other."""
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            base = starts[at]
            upto = max(at + 1, int(np.searchsorted(ends, base + _SEGMENT_BYTES, "right")))
            raw = self.data[base : ends[upto - 1]]
            if lower:
                raw = raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)
            size = _SEGMENT_BYTES if len(raw) <= _SEGMENT_BYTES else 1 << int(len(raw)).bit_length()
            powers, inverse = _byte_powers(size)
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
            lo, hi = starts[at:upto] - base, ends[at:upto] - base
            out[at:upto] = (sums[hi] - sums[lo]) * inverse[lo] + (hi - lo).astype(np.uint64)
            at = upto
        return mix64(out)

    def word_rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(self.rows), np.diff(self.first_word))


def window_hashes(words: np.ndarray, size: int, base: int = WINDOW_BASES[0]) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes (by its start)."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    done, done_size, part, part_size, left = None, 0, words, 1, size
    while left:
        if left & 1:
            if done is None:
                done, done_size = part, part_size
            else:
                shift = np.uint64(pow(base, done_size, 1 << 64))
                n = len(words) - done_size - part_size + 1
                done = done[:n] + part[done_size : done_size + n] * shift
                done_size += part_size
        left >>= 1
        if left:
            shift = np.uint64(pow(base, part_size, 1 << 64))
            n = max(0, len(words) - 2 * part_size + 1)
            part = part[:n] + part[part_size : part_size + n] * shift
            part_size *= 2
    return mix64(done)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = 1 << 30) -> Iterator[tuple[int, TextBlock]]:
    """The rows of a string column in blocks, each with the index of its first
    row.  A longer text makes a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
        upto = min(upto, at + max_rows)
        yield at, TextBlock(raw[bounds[at] : bounds[upto]], bounds[at : upto + 1] - bounds[at])
        at = upto


def binary_column(pieces: list[bytes]) -> pa.Array:
    return pa.array(pieces, pa.binary())


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column whose row ``i`` holds the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))
