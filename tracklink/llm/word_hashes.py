"""Words of whole Arrow columns as arrays of 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word's hash is a polynomial over its bytes modulo 2**64, with a random 64-bit value for each byte, so
running sums give the hashes of all words of a batch at once. Upper-case ASCII letters hash like lower
case. Which bytes belong to words is a table of 256 flags; bytes from 0x80 on are parts of non-ASCII
characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of whole rows of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_VALUES = _RANDOM.integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_BASE = int(_RANDOM.integers(1 << 62, 1 << 63)) * 2 + 1
_GRAM = np.uint64(int(_RANDOM.integers(1 << 62, 1 << 63)) * 2 + 1)
_POWERS = {}


def not_space() -> np.ndarray:
    """Flags of the bytes that are not ASCII white space (0x20, 0x09 to 0x0D)."""
    flags = np.ones(256, dtype=bool)
    flags[[0x20, *range(0x09, 0x0E)]] = False
    return flags


def letters_and_digits() -> np.ndarray:
    """Flags of ASCII letters and digits and of all non-ASCII characters."""
    flags = np.zeros(256, dtype=bool)
    flags[0x30:0x3A] = flags[0x41:0x5B] = flags[0x61:0x7B] = flags[0x80:] = True
    return flags


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, RUN_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a run of rows: byte range, hash and row of each, and the number of words of each row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    value: np.ndarray
    first: np.ndarray  # of each row, its first word; one more entry ends the last row
    rows: range  # of the column, the rows of this run

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every ``n`` consecutive words of one row."""
        count = len(self.value) - n + 1
        if count <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        total = self.value[:count].copy()
        for j in range(1, n):
            total *= _GRAM
            total += self.value[j:j + count]
        at = np.flatnonzero(self.row[:count] == self.row[n - 1:])
        return at, mixed(total[at])

    def text(self, first: int, last: int) -> bytes:
        """Bytes from word ``first`` to word ``last``."""
        return self.data[self.start[first]:self.end[last]].tobytes()


def word_runs(column: pa.Array, flags: np.ndarray) -> Iterator[Words]:
    """The words (longest runs of flagged bytes) of a string column, NULL counting as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
        yield _words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], range(at, to), flags)
        at = to


def _words(data: np.ndarray, offsets: np.ndarray, rows: range, flags: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = flags[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    ends = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=total[1:])
    value = mixed((total[end] - total[start]) * down[start])
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, np.repeat(np.arange(len(rows)), np.diff(first)), value, first, rows)
