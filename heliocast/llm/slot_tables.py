"""A minimal perfect hash of 128-bit digests in numpy: a slot for each, without gaps."""

from __future__ import annotations

import numpy as np

from heliocast.llm.arrow_text import mix


def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    return (mix(digests[:, 0] + seed) ^ mix(digests[:, 1] ^ seed)) % np.uint64(size)


class SlotTable:
    """Slots 0 to n - 1 for the n distinct rows of ``digests``, an array of uint64 pairs.

    On each level one digest claims a cell. All rows that fall there are compared with it in
    full: equal ones share its slot, the others move on to the next, smaller level.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.slots = np.full(len(digests), -1, np.int64)
        owners, left = [np.zeros(0, np.int64)], np.arange(len(digests))
        taken = 0
        while len(left):
            size = 2 * len(left) + 1
            cells = _cells(digests[left], len(self.levels), size)
            owner = np.full(size, -1, np.int64)
            owner[cells] = left
            claimed = np.flatnonzero(owner >= 0)
            slot = np.full(size, -1, np.int64)
            slot[claimed] = taken + np.arange(len(claimed))
            taken += len(claimed)
            owners.append(owner[claimed])
            same = (digests[owner[cells]] == digests[left]).all(axis=1)
            self.slots[left[same]] = slot[cells[same]]
            self.levels.append(slot)
            left = left[~same]
        self.rows = np.concatenate(owners)  # one row of the input for each slot
        self.digests = digests[self.rows]

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table does not hold."""
        found = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for level, slot in enumerate(self.levels):
            here = slot[_cells(digests[left], level, len(slot))]
            same = (here >= 0) & (self.digests[here] == digests[left]).all(axis=1)
            found[left[same]] = here[same]
            left = left[~same]
        return found
