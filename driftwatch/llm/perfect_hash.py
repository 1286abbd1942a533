"""A minimal perfect hash: distinct 64-bit keys to the numbers 0 to n - 1, in about three bits a key.

Keys are hashed into a bit table.  Those that have a bit to themselves are
placed; the others move on to the next, smaller table.  A key's number is the
count of placed bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPREAD = 1.3


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values of the keys, different for each seed."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """``sizes`` of the tables in 64-bit words, their ``bits`` one after another, and the ``ranks`` before each word."""

    sizes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        tables = []
        while len(keys):
            words = int(len(keys) * _SPREAD) // 64 + 1
            at = (mix(keys, len(tables)) % np.uint64(words * 64)).astype(np.int64)
            alone = np.bincount(at, minlength=words * 64) == 1
            tables.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
            if len(tables) > 200:
                raise ValueError("keys repeat")
        bits = np.concatenate(tables) if tables else np.zeros(0, "<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])[: len(bits)]
        return cls(np.array([len(t) for t in tables], np.int64), bits, ranks.astype(np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for a key that was not built in, any number or -1."""
        found, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.sizes.tolist()):
            at = mix(keys[open_], level) % np.uint64(words * 64)
            word, bit = start + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            placed = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[placed]] = (self.ranks[word] + np.bitwise_count(below))[placed]
            open_, start = open_[~placed], start + words
        return found
