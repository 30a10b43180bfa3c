"""Minimal perfect hashing: every known key gets a number of its own, without gaps.

Keys are hashed into a bit array twice their number; those that meet no other
key there keep their bit, the rest go on to the next level. A key's number is
the count of bits before its own. Unknown keys get some number as well, so a
caller compares the key stored under it. Keys are dealt to buckets first, so
that functions for any number of keys are built in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np

from genmix.llm.hashing import mix

LEVELS = 40
WORD = np.arange(64, dtype=np.uint64)


def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each key in a level's bit array."""
    return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """``levels`` holds each level's bits, packed into 64-bit words."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.size = int(self.before[-1])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """The function for distinct keys (unsigned 64 bits)."""
        levels: list[np.ndarray] = []
        rest = keys
        while len(rest):
            if len(levels) == LEVELS:
                raise ValueError("the keys are not distinct")
            size = -(-2 * len(rest) // 64) * 64
            place = places(rest, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            levels.append(bits)
            rest = rest[~alone[place]]
        return cls(levels)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; known keys have different ones from 0 to ``size`` - 1."""
        found = np.zeros(len(keys), np.int64)
        rest, first = np.arange(len(keys)), 0
        for level, bits in enumerate(self.levels):
            place = places(keys[rest], level, 64 * len(bits))
            word, bit = first + place // 64, (place % 64).astype(np.uint64)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            lower = self.words[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[rest[hit]] = self.before[word[hit]] + np.bitwise_count(lower)
            rest = rest[~hit]
            first += len(bits)
        return found
