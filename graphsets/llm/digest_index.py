"""A minimal perfect hash index over distinct 32-byte digests.

Keys go through levels of bit tables. A key that has its bit to itself stays on that level; the
others try the next one with another hash. The number of set bits before a key's bit is its
slot, so ``n`` keys fill exactly the slots 0 to ``n - 1``. Any other digest is also sent to some
slot or to none, so each slot holds its full digest, and a lookup compares all 32 bytes.
"""

from __future__ import annotations

import numpy as np

DIGEST = 32
_BITS_PER_KEY = 2.0


def _bits(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each digest has on a level: its own 64-bit words, mixed with the level."""
    words = digests.view(np.uint64).reshape(len(digests), 4)
    mixed = words[:, level % 4] + np.uint64(level + 1) * words[:, (level + 1) % 4] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(8)) % np.uint64(size)


class DigestIndex:
    """Finds the position of digests in ``digests``, an (n, 32) array of distinct rows of bytes."""

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # set bits, and set bits before each
        self.slots = np.empty_like(digests)
        self.positions = np.empty(len(digests), np.int64)
        left, taken = np.arange(len(digests)), 0
        while len(left):
            size = max(1, int(_BITS_PER_KEY * len(left)))
            at = _bits(digests[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            before = taken + np.cumsum(alone) - alone
            placed = alone[at]
            slots = before[at[placed]]
            self.slots[slots] = digests[left[placed]]
            self.positions[slots] = left[placed]
            self.levels.append((alone, before))
            taken += int(placed.sum())
            left = left[~placed]

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The position of each digest, or -1 where the index does not hold it."""
        found = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for level, (alone, before) in enumerate(self.levels):
            at = _bits(digests[left], level, len(alone))
            hit = alone[at]
            slots = before[at[hit]]
            same = (self.slots[slots] == digests[left[hit]]).all(axis=1)
            found[left[hit][same]] = self.positions[slots[same]]
            left = left[~hit]
        return found
