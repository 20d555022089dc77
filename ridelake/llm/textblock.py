"""Vectorised word, line and window statistics over a run of texts held in one byte buffer.

A run of texts is one UTF-8 buffer with offsets, as Arrow stores it. Words and lines are
found with byte tables and hashed by prefix sums, so the cost is a few numpy passes over the
buffer and no Python work per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20240229)
#: A random odd 64-bit value for every byte, and the base of the rolling hash with its inverse modulo 2**64.
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

#: Words parted by blanks only, as they stand.
BLANKS = np.ones(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = False
#: Words of letters and digits; every other ASCII character parts them.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Lines parted by line feeds.
LINES = np.arange(256) != 0x0A

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size - 1, b, np.uint64))])
            for b in (BASE, INVERSE)
        )
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class TextBlock:
    """A run of texts; a null text counts as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if lower:
            texts = pc.utf8_lower(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.n = len(texts)
        self._sums: np.ndarray | None = None

    def runs(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text number) of each longest run of bytes that ``table`` marks, within one text."""
        size = len(self.data)
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = table[self.data]
        edge = np.zeros(size + 1, bool)
        edge[self.offsets] = True
        before, after = inside[:-1], inside[1:]
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal bytes give equal hashes wherever they stand."""
        up, down = powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[self.data] * up[:-1], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes that ``table`` marks."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(table[self.data], out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def windows(words: np.ndarray, text_no: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` words in a row, and where each begins; none crosses two texts."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k : k + n]
    at = np.flatnonzero(text_no[:n] == text_no[width - 1 :])
    return mix(total[at]), at


def repeated(values: np.ndarray, text_no: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the values that occur twice or more in their text, and of those that occurred before in it."""
    keys = values ^ mix(text_no.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def per_text(marks: np.ndarray, text_no: np.ndarray, n: int) -> np.ndarray:
    """Per text, how many of its marks are set (or the sum of its values)."""
    return np.bincount(text_no, weights=marks, minlength=n).astype(np.int64)
