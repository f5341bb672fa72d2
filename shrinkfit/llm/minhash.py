"""MinHash signatures and Bayesian candidate pruning, one batch of hashes at a time (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np

from shrinkfit.llm.arrays import mix64
from shrinkfit.llm.texts import HashSequences

BATCH_HASHES = 32
# Store 16 bits per minimum. Collisions can only overestimate similarity, so they cause no false negatives.
HASH_TYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is missed with probability at most ``miss_probability``, and more similar pairs
    far less often. This false negative budget is split evenly between LSH banding and pruning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 192
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold and miss_probability between 0 and 1"
            )
        if self.n_hashes % BATCH_HASHES or not self.band_rows:
            raise ValueError(
                f"n_hashes must be a multiple of {BATCH_HASHES} that can keep the miss probability"
            )

    @cached_property
    def band_rows(self) -> int:
        """Maximum hashes per band (and so the fewest candidates) within banding's half of the false negative budget."""

        def false_negative_rate(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.n_hashes // rows)

        return max(
            (
                n
                for n in range(1, self.n_hashes + 1)
                if false_negative_rate(n) <= self.miss_probability / 2
            ),
            default=0,
        )

    @property
    def n_bands(self) -> int:
        """Number of LSH bands. Two documents are a candidate pair if they match on all rows of any band."""
        return self.n_hashes // self.band_rows

    @cached_property
    def matches_needed(self) -> list[int]:
        """Minimum cumulative number of matching hashes a pair needs after each batch to avoid being pruned.

        A pair is pruned once the posterior probability that it meets the threshold falls to a cutoff. The
        cutoff is scaled by 1 - threshold so that it also bounds the probability of pruning a true match.
        """
        hash_counts = range(BATCH_HASHES, self.n_hashes + 1, BATCH_HASHES)
        cutoff = (1 - self.threshold) * self.miss_probability / 2 / len(hash_counts)
        return [
            sum(posterior <= cutoff for posterior in posteriors(n, self.threshold)[:n])
            for n in hash_counts
        ]

    def reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``intersection / union`` meets the threshold, using exact arithmetic."""
        return (
            intersection * self._fraction.denominator
            >= union * self._fraction.numerator
        )

    def largest_partner(self, size: np.ndarray, intersection: np.ndarray) -> np.ndarray:
        """Return the largest set size that meets the threshold against a set of ``size``, given ``intersection``."""
        return (
            intersection * self._fraction.denominator // self._fraction.numerator
            + intersection
            - size
        )

    def signatures(self, sets: HashSequences) -> np.ndarray:
        """Compute one signature row of ``n_hashes`` values per set. Empty sets get all zeros."""
        values = (sets.values >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.lengths)
        starts = sets.offsets[non_empty]
        permuted = np.empty_like(values)
        minima = np.empty((self.n_hashes, len(non_empty)), np.uint32)
        for row, multiplier in zip(minima, self._multipliers):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(sets.lengths), self.n_hashes), HASH_TYPE)
        signatures[non_empty] = mix64(minima.T.astype(np.uint64)).astype(HASH_TYPE)
        return signatures

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of signature rows that pass every batch. Most others are pruned after the first batch."""
        matches = np.zeros(len(left), np.int32)
        for batch, min_matches in zip(
            np.hsplit(signatures, len(self.matches_needed)), self.matches_needed
        ):
            match_flags = (batch[left] == batch[right]).view(np.uint64)
            matches = matches + sum(np.bitwise_count(match_flags).T)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the first matching band for each pair of signature rows, or ``n_bands`` if there is none."""
        banded = signatures[:, : self.n_bands * self.band_rows].reshape(
            -1, self.n_bands, self.band_rows
        )
        band_keys = np.zeros((len(signatures), self.n_bands + 1), np.uint64)
        for row in range(self.band_rows):
            band_keys[:, :-1] = mix64(band_keys[:, :-1] + banded[:, :, row] + 1)
        return (band_keys[left] == band_keys[right]).argmax(axis=1)

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)) | 1).astype(
            np.uint32
        )


def posteriors(n: int, threshold: float) -> list[float]:
    """Return P(similarity >= ``threshold`` | m of ``n`` hashes match) for m from 0 to n, under a uniform prior.

    The posterior is Beta(m + 1, n - m + 1), whose upper tail is the lower tail of Binomial(n + 1, threshold).
    """
    if threshold == 1:
        return [0.0] * (n + 1)
    log_terms = (
        math.log(math.comb(n + 1, m))
        + m * math.log(threshold)
        + (n + 1 - m) * math.log1p(-threshold)
        for m in range(n + 1)
    )
    return list(accumulate(map(math.exp, log_terms)))
