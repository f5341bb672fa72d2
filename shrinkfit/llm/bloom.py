"""A log-frequency Bloom filter (Talbot and Osborne, 2007): counts stored in unary on a logarithmic scale.

A key whose count quantises to level q is inserted q times, as (key, 1) to (key, q). A lookup probes successive
levels until one is absent. It never underestimates the level, and the probability of overestimating it by d
decays exponentially in d. All bits of an entry are in one 64-bit word, so each probe is a single memory access.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shrinkfit.llm.arrays import GOLDEN_RATIO_64, mix64, hash_to_bucket

_BITS_SET_PER_ENTRY = 5
# This many consecutive false positives are practically impossible, so higher levels reuse the same bound.
_MAX_PLAUSIBLE_LEVELS = 24


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Level thresholds grow by a factor of ``base``. Ten bits per entry give a 2% false positive rate."""

    base: float = 1.5
    bits_per_entry: int = 10

    def __post_init__(self) -> None:
        if self.base < 1.2 or self.bits_per_entry < 1:
            raise ValueError(
                "base must be at least 1.2, so that a level fits a byte, and bits_per_entry positive"
            )

    @cached_property
    def floors(self) -> np.ndarray:
        """The minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2**60, self.base)))
        ).astype(np.int64)

    @cached_property
    def false_positive_rate(self) -> float:
        """The probability that a probe matches an entry that was never inserted. Entries per word are Poisson distributed."""
        mean_entries = 64 / self.bits_per_entry
        n_entries = np.arange(1, 256)
        fill_ratio = 1 - (63 / 64) ** (_BITS_SET_PER_ENTRY * n_entries)
        return float(
            math.exp(-mean_entries)
            * np.cumprod(mean_entries / n_entries)
            @ fill_ratio**_BITS_SET_PER_ENTRY
        )

    def credible(self, levels: np.ndarray, expected_counts: np.ndarray) -> np.ndarray:
        """Return a plausible upper bound for counts read at ``levels``, given their ``expected_counts``.

        A false read of level q has probability ``false_positive_rate ** q``. With this bound, successive levels add an
        average error of at most 1/2, 1/4, ... of the expected count, so the total is at most the expected count.
        """
        return expected_counts * (
            (2 * self.false_positive_rate) ** -np.arange(_MAX_PLAUSIBLE_LEVELS)
        ).take(levels, mode="clip")

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Map each count to its level. A count of 0 maps to level 0."""
        return np.searchsorted(self.floors, counts, "right")

    def estimate(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the midpoint of its range."""
        return np.concatenate(
            [[0], (self.floors[:-1] + self.floors[1:] - 1) / 2, self.floors[-1:]]
        )[levels]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized to hold the counts of distinct ``keys``, and return it as 64-bit words."""
        levels = self.quantise(counts)
        words = np.zeros(math.ceil(levels.sum() * self.bits_per_entry / 64), np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *_bit_locations(keys, level, len(words)))
        return words

    def read(
        self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Look up the level of each key. ``starts`` and ``sizes`` locate each key's filter within ``words``."""
        levels = np.zeros(len(keys), np.uint8)
        candidates = np.flatnonzero(sizes)
        for level in range(1, len(self.floors) + 1):
            word_indices, masks = _bit_locations(
                keys[candidates], level, sizes[candidates]
            )
            candidates = candidates[
                words[starts[candidates] + word_indices] & masks == masks
            ]
            if not len(candidates):
                break
            levels[candidates] = level
        return levels


def _bit_locations(
    keys: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each (key, level), from the high and low halves of its hash respectively."""
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_RATIO_64) % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << ((hashes >> 6 * i) & 63)
    return hash_to_bucket(hashes, n_words), masks
