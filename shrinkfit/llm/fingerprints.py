"""TLSH-style locality-sensitive fingerprints: similar texts get similar digests (Oliver et al., 2013).

A five-byte window slides over the text. Its last byte forms a triplet with each pair of the other four, and
the triplets are hashed into 128 buckets. The digest records which quartile each bucket count falls in.
Its 70 hex digits encode a checksum, the log-scaled length, the quartile ratios, and two bits
per bucket.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    conv,
    isnotnull,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from shrinkfit.llm.arrays import mix64
from shrinkfit.llm.batches import Columns, annotate
from shrinkfit.llm.texts import TextArray

BUCKETS = 128
_WINDOW = 5
_WINDOWS_AT_ONCE = 2**16
_HEADER_BYTES = 3
_LENGTH_STEPS_PER_DOUBLING = 4
# Per-step penalty applied when two lengths or two quartile ratios differ by more than one step.
_STEP_PENALTY = 12
# Distance cap, slightly above the distance between two random digests from their buckets alone.
MAX_DIFFERENCE = 300

# Lags of each triplet's other two bytes from the window's last byte, and one hash multiplier per triplet type.
_TRIPLETS = list(combinations(range(1, _WINDOW), 2))
_MULTIPLIERS = (mix64(np.arange(1, len(_TRIPLETS) + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the digest of the full text.

    The digest depends only on the text, so identical texts have identical fingerprints. Null text is treated as empty.
    Any text length is supported; texts under five bytes have no triplets and differ only in length and checksum.
    Other columns and duplicate rows are preserved. Empty input returns no rows.
    """
    return annotate(docs, _compute_digests, "fingerprint STRING", _WINDOWS_AT_ONCE)


def difference(first: Column | str, second: Column | str) -> Column:
    """Return the distance between two fingerprints, from 0 (identical) to ``MAX_DIFFERENCE``. Null if either is null."""

    def parse_fields(offset: int, n_digits: int) -> list[Column]:
        return [
            conv(substring(digest, offset + 1, n_digits), 16, 10).cast("bigint")
            for digest in (first, second)
        ]

    def step_distance(a: Column, b: Column) -> Column:
        return F.abs(a - b) * when(F.abs(a - b) > 1, _STEP_PENALTY).otherwise(1)

    def quartile_distance(a: Column, b: Column) -> Column:
        """Sum the distance over 16 packed buckets. Quartiles that are 1, 2 and 3 apart cost 1, 2 and 6 respectively."""
        low_mask = lit(0x55555555)
        diff_bits = a.bitwiseXOR(b)
        low_diff = diff_bits.bitwiseAND(low_mask)
        high_diff = shiftright(diff_bits, 1).bitwiseAND(low_mask)
        is_inner_quartile = a.bitwiseXOR(shiftright(a, 1))
        both_diff = low_diff.bitwiseAND(high_diff)
        adjacent = both_diff.bitwiseAND(is_inner_quartile)
        return (
            bit_count(low_diff)
            + 2 * bit_count(high_diff)
            + 3 * bit_count(both_diff)
            - 5 * bit_count(adjacent)
        )

    checksums = parse_fields(0, 2)
    header_distance = (
        (checksums[0] != checksums[1]).cast("int")
        + step_distance(*parse_fields(2, 2))
        + step_distance(*parse_fields(4, 1))
        + step_distance(*parse_fields(5, 1))
    )
    total = header_distance + sum(
        quartile_distance(*parse_fields(2 * _HEADER_BYTES + offset, 8))
        for offset in range(0, BUCKETS // 2, 8)
    )
    return when(
        isnotnull(first) & isnotnull(second),
        least(total, lit(MAX_DIFFERENCE)).cast("int"),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Convert the ``difference`` of two fingerprints to a similarity from 0 to 1, where 1 means identical."""
    return 1 - difference(first, second) / MAX_DIFFERENCE


def bucket_counts(texts: TextArray) -> np.ndarray:
    """Count the triplets in each bucket, returning one row per text."""
    counts = np.zeros((len(texts) + 1) * BUCKETS, np.int64)
    padded = np.concatenate([np.zeros(_WINDOW - 1, np.uint8), texts.data])
    # The first windows of each text overlap the previous text, so count them in an extra row that is discarded.
    row_indices = np.column_stack(
        [np.full(len(texts), len(texts)), np.arange(len(texts))]
    ).ravel()
    boundaries = np.sort(
        [
            *texts.offsets,
            *np.minimum(texts.offsets[:-1] + _WINDOW - 1, texts.offsets[1:]),
        ]
    )
    for start in range(0, len(texts.data), _WINDOWS_AT_ONCE):
        row_offsets = np.repeat(
            row_indices * BUCKETS,
            np.diff(boundaries.clip(start, start + _WINDOWS_AT_ONCE)),
        )
        block = padded[start : start + _WINDOWS_AT_ONCE + _WINDOW - 1].astype(np.uint32)
        lagged = [block[_WINDOW - 1 - lag : len(block) - lag] for lag in range(_WINDOW)]
        for (near_lag, far_lag), multiplier in zip(_TRIPLETS, _MULTIPLIERS):
            triplet = lagged[0] | lagged[near_lag] << 8 | lagged[far_lag] << 16
            counts += np.bincount(
                row_offsets + (triplet * multiplier >> 25), minlength=len(counts)
            )
    return counts.reshape(-1, BUCKETS)[:-1]


def _compute_digests(texts: TextArray) -> Columns:
    counts = bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    ratios = np.minimum(16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1), 15)

    digests = np.empty((len(texts), _HEADER_BYTES + BUCKETS // 4), np.uint8)
    digests[:, 0] = [zlib.crc32(text) % 256 for text in texts]
    digests[:, 1] = np.log2(texts.lengths + 1) * _LENGTH_STEPS_PER_DOUBLING
    digests[:, 2] = ratios @ [16, 1]
    digests[:, _HEADER_BYTES:] = codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1]
    return [pa.array([digest.tobytes().hex() for digest in digests])]
