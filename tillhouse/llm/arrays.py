"""Vectorized NumPy utilities for processing batches of texts within a task."""

from collections.abc import Iterator

import numpy as np

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_and_position_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given the group sizes."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slices_within_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices costing at most ``budget``. An item over budget gets its own slice."""
    cumulative_costs = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


class HashIndex:
    """A hash index over distinct unsigned 64-bit keys, with vectorized lookups."""

    def __init__(self, keys: np.ndarray):
        bits = max(16, (4 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        home_slots = self._homes(keys)
        order = np.argsort(home_slots, kind="stable")
        rank = np.arange(len(keys))
        # Linear probing: each key takes its home slot or, if occupied, the next free slot.
        slots = np.maximum.accumulate(home_slots[order] - rank) + rank
        self._places = np.full(2**bits + len(keys) + 1, -1, np.int32)
        self._places[slots] = order
        self._keys = np.append(keys, np.uint64(0))

    @property
    def keys(self) -> np.ndarray:
        """The indexed keys, in their original order."""
        return self._keys[:-1]

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in ``self.keys``, or -1 if it is missing."""
        slots = self._homes(keys)
        indices = self._places[slots].astype(np.int64)
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        while len(pending):
            slots[pending] += 1
            indices[pending] = candidates = self._places[slots[pending]]
            pending = pending[
                (candidates >= 0) & (self._keys[candidates] != keys[pending])
            ]
        return indices
