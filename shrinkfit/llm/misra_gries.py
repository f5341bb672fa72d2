"""Mergeable Misra-Gries summaries (Agarwal et al., 2012) for finding the heavy hitters of a stream in bounded memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shrinkfit.llm.arrays import count_by_key

# Overprovision counters by this factor beyond what the guarantee requires, so few keys below the threshold are reported.
SPARE_CAPACITY = 8


def required_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity that retains every key with at least ``threshold`` of ``total_count`` occurrences."""
    return SPARE_CAPACITY * total_count // threshold + 1


@dataclass(frozen=True)
class MisraGriesSummary:
    """Approximate key counts. Each counter underestimates by at most ``error``; absent keys have a counter of 0."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def merged(self, other: MisraGriesSummary, capacity: int) -> MisraGriesSummary:
        """Merge two summaries by summing their counters, then decrementing all equally until at most ``capacity`` remain.

        Each unit decrement discards more than ``capacity`` occurrences. For summaries of the same capacity, the
        error therefore stays below their total count divided by ``capacity``, regardless of merge order.
        """
        keys, counts = count_by_key(
            np.concatenate([self.keys, other.keys]),
            np.concatenate([self.counts, other.counts]),
        )
        decrement = (
            int(np.partition(counts, -capacity - 1)[-capacity - 1])
            if len(keys) > capacity
            else 0
        )
        keep_mask = counts > decrement
        return MisraGriesSummary(
            keys[keep_mask],
            counts[keep_mask] - decrement,
            self.error + other.error + decrement,
        )

    def survivors(self, threshold: int) -> np.ndarray:
        """Return the candidate heavy hitters: a superset of the keys that occurred at least ``threshold`` times."""
        if self.error >= threshold:
            raise ValueError("the summary has too few counters for this threshold")
        return self.keys[self.counts + self.error >= threshold]
