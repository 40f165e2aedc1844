"""A minimal perfect hash function for one shard of keys, using about three bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
"""

from typing import NamedTuple

import numpy as np

from reelrank.llm.texts import hash_rows

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """A multi-level bit array. Each key sets a bit in the first level where it has no collision."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from a 64-bit integer matrix whose rows are distinct keys."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            list(map(len, levels)), np.packbits(np.concatenate(levels)).tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map the n known keys to unique slots 0 to n - 1; unknown keys get any of those slots."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        start = 0
        for level, size in enumerate(self.level_sizes):
            positions = start + _hash_to_positions(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, start = pending[~found], start + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hash_rows(keys, seed=level) % np.uint64(size)).view(np.int64)
