"""A minimal perfect hash: every one of n known keys gets its own number from 0 to n - 1.

Keys are thrown into a bit array; those that land alone keep their place and the others go on
to the next, smaller array. A key's number is the count of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ridelake.llm.textblock import mix

_STEP = 0x9E3779B97F4A7C15


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * _STEP % 2**64)
    return (mix(keys ^ seed) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key by which a foreign key is told apart, but for one in four thousand million."""
    return (mix(mix(keys) + np.uint64(_STEP)) >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class PerfectHash:
    """``bits`` holds the arrays of all levels; ``before`` the set bits before each position."""

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, room: float = 2.0) -> PerfectHash:
        """From distinct unsigned 64-bit keys."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = max(8, int(room * len(keys)))
            at = _place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls.load(np.array([len(x) for x in levels], np.int64), bits)

    @classmethod
    def load(cls, sizes: np.ndarray, bits: np.ndarray) -> PerfectHash:
        return cls(sizes, bits, np.concatenate([[0], np.cumsum(bits)]).astype(np.int64))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that was not built in."""
        out = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _place(keys[left], level, int(size))
            here = self.bits[at]
            out[left[here]] = self.before[at[here]]
            left, start = left[~here], start + int(size)
        return out
