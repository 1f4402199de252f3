"""A minimal perfect hash function over 128-bit keys (Limasset et al., 2017).

Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are
retried at the next, smaller level. A key's slot is its rank (the number of set bits before its
own), so n keys map to slots 0 to n - 1 using about five bits per key, without storing the keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from scoredesk.llm.chunks import lengths_to_bounds
from scoredesk.llm.words import mix64

NO_SLOT = -1
_BITS_PER_KEY = 2
_MAX_LEVELS = 100


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels packed into 64-bit words, with each level's size in bits."""

    words: np.ndarray
    level_sizes: list[int]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for distinct ``keys``, each a row of two uint64 halves."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys must be distinct")
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate([np.empty(0, bool), *levels])
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"), list(map(len, levels))
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to an arbitrary slot or ``NO_SLOT``."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            word_index, bit_index = np.divmod(
                level_offset + _bit_positions(keys[pending], level, size), 64
            )
            prefix_bits = self.words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            ranks = self._set_before[word_index] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_bounds(np.bitwise_count(self.words))


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys[:, 0] ^ mix64(keys[:, 1] + level)) % size).astype(np.int64)
