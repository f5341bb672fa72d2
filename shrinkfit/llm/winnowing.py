"""Winnowing (Schleimer et al., 2003) implemented with built-in Spark expressions.

In each window of consecutive k-grams, the one with the smallest hash is selected as a fingerprint. Selection depends
only on the window, so two texts that share all the words of a window share a fingerprint at the same offset within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# Texts are split into segments of this many windows, so that the exploded per-word rows never carry a long text.
SEGMENT_WINDOWS = 512
# A packed fingerprint holds a k-gram's position in these low bits and its hash in the high bits, so ties between hashes
# go to the leftmost k-gram. No string has enough words to overflow the position.
_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that detects every shared sequence of ``span`` words."""

    span: int

    @property
    def gram_words(self) -> int:
        """The k-gram length. A larger k gives fewer spurious matches, and a smaller k gives fewer fingerprints."""
        return self.span // 2 + 1

    def minimum(
        self, hashes: Sequence[Column], positions: Sequence[Column | int]
    ) -> Column:
        """Return the smallest packed fingerprint in the window that starts with these word hashes and positions."""
        candidates = [
            xxhash64(*hashes[n : n + self.gram_words])
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(positions[n])
            for n in range(self.span - self.gram_words + 1)
        ]
        return least(*candidates) if len(candidates) > 1 else candidates[0]


def unpack_fingerprint(packed: Column) -> dict[str, Column]:
    """Split a packed fingerprint into its ``fingerprint`` hash and its zero-based word ``position``."""
    return {
        "fingerprint": shiftright(packed, _POSITION_BITS),
        "position": packed.bitwiseAND(_POSITION_MASK),
    }


def winnow(rows: DataFrame, schemes: Sequence[Winnowing]) -> DataFrame:
    """Explode each ``words`` array into one row per ``fingerprint`` and ``position``, plus one row with both null.

    Windows are exploded into rows to benefit from code generation; Spark interprets higher-order array functions.
    """
    passthrough_cols = rows.drop("words").columns
    max_span = max(scheme.span for scheme in schemes)

    def build_segment(base: Column) -> Column:
        words = F.slice("words", base + 1, SEGMENT_WINDOWS + max_span - 1)
        return struct(
            base.alias("base"),
            transform(words, lambda word: xxhash64(word)).alias("hashes"),
        )

    segment_starts = sequence(lit(0), size("words"), lit(SEGMENT_WINDOWS))
    segments = rows.select(
        *passthrough_cols, inline(transform(segment_starts, build_segment))
    )
    windows = segments.selectExpr(
        "*", f"explode(sequence(0, least(size(hashes), {SEGMENT_WINDOWS - 1}))) AS at"
    )
    # Start one word before the window, to check whether its minimum differs from the previous window's.
    hash_cols = [f"hash_{n}" for n in range(max_span + 1)]
    hashes = list(map(col, hash_cols))
    positions = [col("base") + col("at") + n for n in range(-1, max_span)]
    windows = windows.withColumns(
        {name: get("hashes", col("at") + n) for n, name in enumerate(hash_cols, -1)}
    )

    selected = [when(positions[1] == 0, array(lit(None))).otherwise(array())]
    for scheme in schemes:
        name, minimum = f"mark_{scheme.span}", scheme.minimum(hashes[1:], positions[1:])
        is_new = hashes[0].isNull() | (minimum != scheme.minimum(hashes, positions))
        windows = windows.withColumn(
            name, when(is_new & hashes[scheme.span].isNotNull(), minimum)
        )
        selected.append(when(isnotnull(name), array(name)).otherwise(array()))
    packed_df = windows.select(
        *passthrough_cols, explode(concat(*selected)).alias("mark")
    )
    return packed_df.withColumns(unpack_fingerprint(col("mark"))).drop("mark")
