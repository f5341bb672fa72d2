"""Exact, deterministic stratified sampling of a ratings table.

Each row's sampling hash is the MD5 of a seed and the row's content, and the rows with the lowest
hashes are sampled from each stratum. The result is independent of input order and partitioning.

Ranking a stratum's rows would sort a quarter of the data in one task. Instead, rows are counted in 256
buckets by the first two hex digits of their hash. All but one of a stratum's buckets are then fully in or
out of the sample, so only that boundary bucket is sorted. The other rows are never shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shrinkfit.functions.sql_text import double
from shrinkfit.operators.ranking import with_global_rank

NUM_BUCKETS = 256
# Ratings come from a discrete scale. Limiting its size bounds the counts collected to the driver.
MAX_RATING_LEVELS = 256


def bucket_column(seed: int) -> str:
    """Return the name of the bucket column that ``with_buckets`` adds for ``seed``."""
    return f"_bucket_{seed}".replace("-", "minus_")


def with_buckets(ratings: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Add a bucket column per seed and a row ID to distinguish duplicates. Materialize the result before sampling."""
    bucket_exprs = [
        f"int(conv(left({sampling_hash_sql(seed)}, 2), 16, 10)) AS {bucket_column(seed)}"
        for seed in set(seeds)
    ]
    return ratings.selectExpr(
        "*", *bucket_exprs, "monotonically_increasing_id() AS _row_id"
    )


@dataclass(frozen=True)
class BoundaryBucket:
    """The bucket containing a stratum's sampling cutoff, with its total and sampled row counts."""

    stratum: int
    bucket: int
    n_rows: int
    n_drawn: int


@dataclass(frozen=True)
class StratifiedSample:
    """A sample of ceil(n * fraction) rows from each stratum of n rows.

    Strata are the right-closed intervals between the distinct rating quartiles, so there are at most four.
    """

    seed: int
    cuts: list[float]
    borders: list[BoundaryBucket]

    @classmethod
    def plan(cls, df: DataFrame, fraction: float, seed: int) -> StratifiedSample:
        """Compute the strata and their boundary buckets from the row counts per rating and bucket."""
        max_groups = MAX_RATING_LEVELS * NUM_BUCKETS
        group_counts = (
            df.groupBy("rating", bucket_column(seed))
            .count()
            .limit(max_groups + 1)
            .collect()
        )
        if len(group_counts) > max_groups:
            raise ValueError(
                f"ratings must come from a scale of at most {MAX_RATING_LEVELS} values"
            )
        level_counts = Counter()
        for rating, _, n in group_counts:
            level_counts[rating] += n
        cuts = inner_quartiles(level_counts)
        bucket_counts = defaultdict(Counter)
        for rating, bucket, n in group_counts:
            bucket_counts[1 + bisect_left(cuts, rating)][bucket] += n
        return cls(
            seed,
            cuts,
            [
                _find_boundary_bucket(*stratum, fraction)
                for stratum in sorted(bucket_counts.items())
            ],
        )

    @property
    def last_bucket(self) -> int:
        """The highest bucket that contains a sampled row."""
        return max((boundary.bucket for boundary in self.borders), default=-1)

    @property
    def stratum_sql(self) -> str:
        """SQL for a row's stratum, numbered from 1 by ascending rating."""
        return (
            "("
            + " + ".join(["1", *(f"int(rating > {double(cut)})" for cut in self.cuts)])
            + ")"
        )

    def drawn_sql(self, df: DataFrame) -> str:
        """Find each stratum's cutoff hash in ``df`` and return a SQL predicate that is true for sampled rows."""
        if not self.borders:
            return "false"
        bucket = bucket_column(self.seed)
        stratum = self.stratum_sql
        # The row ID breaks ties, so the cutoff can fall within a group of duplicate rows.
        sort_key = f"concat({sampling_hash_sql(self.seed)}, _row_id)"
        boundary_filter = " OR ".join(
            f"{bucket} = {boundary.bucket} AND {stratum} = {boundary.stratum}"
            for boundary in self.borders
        )
        boundary_df = df.where(boundary_filter).selectExpr(
            f"{stratum} AS stratum", f"{sort_key} AS ticket"
        )
        *offsets, n_boundary_rows = accumulate(
            (boundary.n_rows for boundary in self.borders), initial=0
        )
        is_cutoff = col("place").isin(
            [
                offset + boundary.n_drawn
                for offset, boundary in zip(offsets, self.borders)
            ]
        )
        cutoff_rows = (
            with_global_rank(boundary_df, boundary_df.columns, n_boundary_rows)
            .where(is_cutoff)
            .collect()
        )
        cutoff_cases = " ".join(
            f"WHEN {row.stratum} THEN '{row.ticket}'" for row in cutoff_rows
        )
        # Short-circuit on the stored bucket to avoid rehashing nearly all rows.
        return (
            f"CASE WHEN {bucket} > {self.last_bucket} THEN false"
            f" WHEN {bucket} < {min(boundary.bucket for boundary in self.borders)} THEN true"
            f" ELSE {sort_key} <= CASE {stratum} {cutoff_cases} END END"
        )


def inner_quartiles(level_counts: Mapping[float, int]) -> list[float]:
    """Return the distinct, linearly interpolated quartiles strictly between the minimum and maximum."""
    if not level_counts:
        return []
    levels = sorted(level_counts)
    cumulative_counts = list(accumulate(level_counts[level] for level in levels))
    quartiles = set()
    for quarter in (1, 2, 3):
        index, remainder = divmod(quarter * (cumulative_counts[-1] - 1), 4)
        lower = levels[bisect_right(cumulative_counts, index)]
        upper = (
            levels[bisect_right(cumulative_counts, index + 1)] if remainder else lower
        )
        quartiles.add(lower + (upper - lower) * remainder / 4)
    return sorted(quartiles - {levels[0], levels[-1]})


def sampling_hash_sql(seed: int) -> str:
    """Return SQL for a rating's hexadecimal sampling hash under ``seed``."""
    # The inner concat_ws is a common subexpression across seeds, so Spark evaluates it once per row.
    return (
        f"md5(concat('{seed}|', concat_ws('|', user_id, item_id, ts, int(2 * rating))))"
    )


def _find_boundary_bucket(
    stratum: int, bucket_counts: Counter, fraction: float
) -> BoundaryBucket:
    # Use exact arithmetic: in floating point, 100 * 0.07 is slightly above 7 and would round up to 8.
    sample_size = math.ceil(bucket_counts.total() * Fraction(str(fraction)))
    buckets = sorted(bucket_counts)
    cumulative_counts = list(accumulate(bucket_counts[bucket] for bucket in buckets))
    index = bisect_left(cumulative_counts, sample_size)
    n_rows = bucket_counts[buckets[index]]
    return BoundaryBucket(
        stratum,
        buckets[index],
        n_rows,
        sample_size - (cumulative_counts[index] - n_rows),
    )
