"""Regression tree on a single unordered categorical feature."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_element_at

from shrinkfit.functions.sql_text import double
from shrinkfit.operators.ranking import with_running_sums
from shrinkfit.sources.scratch import checkpoint, checkpoint_with_totals

# A split point in the sorted category means: (cumulative rating count, cumulative deviation, last mean on its left).
Cut = tuple[int, float, float]


def fit_category_tree(categories: DataFrame, max_depth: int = 3) -> DataFrame:
    """Add ``leaf`` and its mean rating ``pred`` to categories that have ``n_ratings`` and ``avg_rating``.

    Optimal leaves are contiguous segments of the categories sorted by exact mean, so cumulative sums in that
    order give the gain of every split. Only the best split per node is collected. A balanced tree can represent
    any 2**max_depth segments, so the tree is grown to twice ``max_depth`` and the best subset of those splits is
    kept, which recovers most of what greedy splitting misses. Leaves are numbered from 1 by ascending prediction.
    """
    categories, totals = checkpoint_with_totals(
        categories,
        n="coalesce(sum(n_ratings), 0)",
        mu="coalesce(sum(n_ratings * avg_rating) / sum(n_ratings), 0)",
    )
    means = categories.groupBy("avg_rating").agg(F.sum("n_ratings").alias("weight"))
    deviation_sql = f"weight * (avg_rating - {double(totals['mu'])})"
    running_sums = checkpoint(
        with_running_sums(means, ["avg_rating"], n="weight", total=deviation_sql)
    )
    cuts = [(0, 0.0, -np.inf), (totals["n"], 0.0, np.inf)]
    for _ in range(2 * max_depth):
        if not (splits := _find_best_splits(running_sums, cuts)):
            break
        cuts = sorted(cuts + splits)

    counts, sums = np.diff([cut[:2] for cut in cuts], axis=0).T
    segments = _find_optimal_segments(counts, sums, 2**max_depth)
    leaf_sql = " + ".join(
        [
            "1",
            *(
                f"int(avg_rating > {double(cuts[segment.start][2])})"
                for segment in segments[1:]
            ),
        ]
    )
    preds = lit(
        [
            totals["mu"] + float(sums[segment].sum() / max(counts[segment].sum(), 1))
            for segment in segments
        ]
    )
    return categories.withColumn("leaf", expr(leaf_sql)).withColumn(
        "pred", try_element_at(preds, col("leaf"))
    )


def _find_best_splits(running_sums: DataFrame, cuts: list[Cut]) -> list[Cut]:
    """Return the highest-gain split between each pair of adjacent cuts, where one exists."""
    when_clauses = []
    for (start, start_total, _), (end, end_total, _) in pairwise(cuts):
        gain = f"pow(total - {double(start_total)}, 2) / (n - {start}) + pow({double(end_total)} - total, 2) / ({end} - n)"
        when_clauses.append(
            f"WHEN n > {start} AND n < {end} THEN named_struct('start', {start}L, 'gain', {gain})"
        )
    candidates = running_sums.withColumn(
        "node", expr(f"CASE {' '.join(when_clauses)} END")
    ).where("node IS NOT NULL")
    best_splits = candidates.groupBy("node.start").agg(
        expr("max(struct(node.gain, n, total, avg_rating)) AS split")
    )
    return [tuple(row.split[1:]) for row in best_splits.collect()]


def _find_optimal_segments(
    counts: np.ndarray, sums: np.ndarray, max_segments: int
) -> list[slice]:
    """Split a sequence of weighted groups into segments that minimize squared error, using dynamic programming."""
    prefix_counts, prefix_sums = (
        np.concatenate([[0.0], np.cumsum(values)]) for values in (counts, sums)
    )
    segment_counts = prefix_counts - prefix_counts[:, None]
    # Minimizing within-segment error is equivalent to maximizing the sum of squares explained by the segment means.
    gains = np.where(
        segment_counts > 0,
        (prefix_sums - prefix_sums[:, None]) ** 2 / np.maximum(segment_counts, 1),
        -np.inf,
    )
    best_gains = np.where(np.arange(len(prefix_counts)) == 0, 0.0, -np.inf)
    backpointers = []
    for _ in range(min(max_segments, len(counts))):
        candidate_gains = best_gains[:, None] + gains
        backpointers.append(candidate_gains.argmax(axis=0))
        best_gains = candidate_gains.max(axis=0)
    segments, end = [], len(counts)
    for start_by_end in reversed(backpointers):
        segments.insert(0, slice(start_by_end[end], end))
        end = start_by_end[end]
    return segments
