"""A minimal perfect hash over the 128-bit keys of terms."""

from __future__ import annotations

import numpy as np

_BITS_PER_KEY = 2


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each key has on a level: both halves, mixed with the level."""
    mixed = keys[:, 0] + np.uint64(2 * level + 1) * keys[:, 1]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(7)) % np.uint64(size)


class TermIndex:
    """Gives each of ``keys``, distinct (n, 2) rows of unsigned 64-bit numbers, a slot from 0 to n - 1.

    A key that has its bit on a level to itself stays there; the others try the next level. Its
    slot is the number of such bits before its own. Slots hold their keys, so that others are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # set bits, and set bits before each
        self.keys = np.empty_like(keys)
        taken = 0
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            at = _bits(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            before = (taken + np.cumsum(alone) - alone).astype(np.int32)
            placed = alone[at]
            self.keys[before[at[placed]]] = keys[placed]
            self.levels.append((alone, before))
            taken, keys = taken + int(placed.sum()), keys[~placed]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of those ``keys`` that the index holds, repeats included, in any order."""
        found = [np.empty(0, np.int32)]
        for level, (alone, before) in enumerate(self.levels):
            at = _bits(keys, level, len(alone))
            hit = alone[at]
            slots = before[at[hit]]
            found.append(slots[(self.keys[slots] == keys[hit]).all(axis=1)])
            keys = keys[~hit]
        return np.concatenate(found)
