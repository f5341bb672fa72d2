"""Suffix arrays, longest previous factors, and the anchors (minimizers) that group suffixes for sorting.

A *window* is the substring of ``width`` bytes that starts at a position. A *run* is a sequence of consecutive windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shrinkfit.llm.arrays import (
    GOLDEN_RATIO_64,
    interval_mask,
    mix64,
    lengths_to_offsets,
    reduce_segments,
    portions,
    concat_ranges,
    run_offsets,
)
from shrinkfit.llm.texts import TextArray, sliding_uint64

# Target number of suffixes per sort. Groups are never split, so a batch can be larger.
SORT_BATCH_SIZE = 2**13
# Number of windows per anchor scan. The position within a batch is packed into the low bits of a hash.
_SCAN_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_NO_WINDOW = np.uint64(2**64 - 1)
MAX_WIDTH = 2**16


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns their indexes in sorted order, and the longest common prefix (LCP) length of each adjacent pair.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes.take(order, axis=0)
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[(lcp == 0) & ~mismatches[:, 0]] = depth
    return order, lcp


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix of smaller index, or 0 if below ``min_length``.

    Of all earlier suffixes, the best match is the nearest one on either side in suffix order
    (Crochemore and Ilie, 2008).
    """
    left_lcp = _match_with_previous_smaller(order, lcp, min_length)
    right_lcp = _match_with_previous_smaller(order[::-1], lcp[::-1], min_length)[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return np.where(factors >= min_length, factors, 0)


def _match_with_previous_smaller(
    order: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest smaller-index suffix to its left, using vectorized pointer jumping."""
    pointers = np.arange(-1, len(order) - 1)
    match_lengths = np.concatenate([[0], lcp])
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[order[pointers[active]] > order[active]]):
        targets = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[targets]),
            pointers[targets],
        )
        active = active[match_lengths[active] >= min_length]
    return match_lengths


@dataclass(frozen=True)
class RunClassification:
    """Run segments: the ``count`` windows at offset ``skipped`` in ``run`` are either all ``repeated`` or all new."""

    run: np.ndarray
    skipped: np.ndarray
    count: np.ndarray
    repeated: np.ndarray


def classify_runs(
    data: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    corpus_positions: np.ndarray,
    group_offsets: np.ndarray,
    width: int,
) -> RunClassification:
    """Find the windows that duplicate an earlier window.

    ``corpus_positions`` orders the runs in the corpus. ``group_offsets`` delimits runs that must be sorted together.
    """
    results = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)]
    for batch in portions(
        np.diff(lengths_to_offsets(counts)[group_offsets]), SORT_BATCH_SIZE
    ):
        sorted_runs = group_offsets[batch.start] + np.argsort(
            corpus_positions[group_offsets[batch.start] : group_offsets[batch.stop]]
        )
        run_ids = np.repeat(sorted_runs, counts[sorted_runs])
        window_offsets = concat_ranges(0, counts[sorted_runs])
        is_repeated = (
            longest_previous_factors(
                *suffix_array(data, starts[run_ids] + window_offsets, width), width
            )
            > 0
        )
        bounds = run_offsets(run_ids, is_repeated)
        results.append(
            (
                run_ids[bounds[:-1]],
                window_offsets[bounds[:-1]],
                np.diff(bounds),
                is_repeated[bounds[:-1]],
            )
        )
    return RunClassification(*map(np.concatenate, zip(*results)))


@dataclass(frozen=True)
class AnchoredRuns:
    """Runs of ``count`` windows from ``start`` that share an ``anchor``, with its number of ``occurrences`` per run."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchored_runs(texts: TextArray, width: int) -> AnchoredRuns:
    """Group all windows that lie within a single text into runs by anchor.

    A window's anchor is its minimizer: the leftmost substring with the smallest hash, among those of about a third
    of the window's width. Equal windows have equal anchors at equal offsets, so a window can repeat only if
    its anchor occurs at least twice, and only windows with the same anchor need to be compared.
    """
    text_starts = texts.offsets[:-1]
    is_within_text = interval_mask(
        text_starts,
        np.maximum(text_starts, texts.offsets[1:] - width + 1),
        len(texts.data),
    )
    results = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, np.uint64),
            np.zeros(0, np.int64),
        )
    ]
    for offset in range(0, len(texts.data) - width + 1, _SCAN_BATCH_SIZE):
        hashes, minima = _minimizers(
            texts.data[offset : offset + _SCAN_BATCH_SIZE + width - 1], width
        )
        minima[~is_within_text[offset : offset + len(minima)]] = _NO_WINDOW
        bounds = run_offsets(minima)
        is_valid = minima[bounds[:-1]] != _NO_WINDOW
        starts = bounds[:-1][is_valid]
        counts = np.diff(bounds)[is_valid]
        anchors = mix64(hashes[minima[starts] & _POSITION_MASK])
        # Periodic text repeats its anchor every few bytes, so merge adjacent runs with the same anchor.
        merged_bounds = run_offsets(anchors, starts - lengths_to_offsets(counts)[:-1])
        first_runs = merged_bounds[:-1]
        results.append(
            (
                offset + starts[first_runs],
                reduce_segments(np.add, counts, merged_bounds),
                anchors[first_runs],
                np.diff(merged_bounds),
            )
        )
    return AnchoredRuns(*map(np.concatenate, zip(*results)))


def _minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all anchor-length substrings, and each window's minimum hash packed with its position."""
    anchor_bytes = 1 << max(width // 3, 1).bit_length() - 1
    length = min(anchor_bytes, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - length + 1]
        & np.uint64((1 << 8 * length) - 1)
    )
    while length < anchor_bytes:
        hashes = (
            hashes[:-length] ^ (hashes[:-length] >> 29)
        ) * GOLDEN_RATIO_64 + hashes[length:]
        length *= 2
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, width - anchor_bytes + 1 - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return hashes, minima
