"""A minimal perfect hash over the 128-bit keys of one shard (Limasset et al., 2017).

Keys are hashed into a bit array. Keys that do not collide set their bit, and colliding keys move on to the
next, smaller level. A key's slot is the rank of its bit, i.e. the number of set bits before it. This uses
fewer than four bits per key.
"""

from dataclasses import dataclass

import numpy as np

from cornerwise.llm.batches import scramble

_BITS_PER_KEY = 2


def _bit_position(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    mixed = scramble(
        scramble(high.view(np.uint64) + np.uint64(level)) ^ low.view(np.uint64)
    )
    return (mixed % np.uint64(n_words * 64)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels concatenated as 64-bit words, and the word count of each level."""

    words: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys, each given as two 64-bit halves."""
        levels = []
        while len(high) or not levels:
            n_words = len(high) * _BITS_PER_KEY // 64 + 1
            positions = _bit_position(high, low, len(levels), n_words)
            collision_free = np.bincount(positions, minlength=n_words * 64) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            high = high[~collision_free[positions]]
            low = low[~collision_free[positions]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels]))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the build set map to -1 or to another key's slot."""
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        word_ranks = np.cumsum(popcounts) - popcounts
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_position(high[pending], low[pending], level, n_words)
            word_idx = level_offset + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = self.words[word_idx] & bit_mask != 0
            ranks = word_ranks[word_idx] + np.bitwise_count(
                self.words[word_idx] & (bit_mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots
