"""Approximate aggregations using fixed-size sketches, which are merged per task and avoid shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shrinkfit.functions.sql_text import inline_rows

# A theta sketch keeps the 2**14 lowest hashes: exact up to that cardinality, then about 0.8% standard error.
SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def approx_count_users_and_items(ratings: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ``n_ratings`` and approximate distinct user and item counts per group.

    The estimates depend only on which ids occur, not on row order or duplicates.
    """
    return ratings.groupBy(group_col).agg(
        expr("count(*) AS n_ratings"),
        expr(
            f"theta_sketch_estimate(theta_sketch_agg(user_id, {SKETCH_BITS})) AS approx_users"
        ),
        expr(
            f"theta_sketch_estimate(theta_sketch_agg(item_id, {SKETCH_BITS})) AS approx_items"
        ),
    )


def approx_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percents: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Return, per group and ``pct``, the exact ``n`` and an observed value near that percentile as ``output_col``."""
    fractions_sql = ", ".join(f"{percent}D / 100" for percent in percents)
    aggregated_df = df.groupBy(group_col).agg(
        expr("count(*) AS n"),
        expr(
            f"percentile_approx({value_col}, array({fractions_sql}), {PERCENTILE_ACCURACY}) AS points"
        ),
    )
    unpivot_sql = inline_rows(
        {"pct": percent, output_col: f"points[{index}]"}
        for index, percent in enumerate(percents)
    )
    return aggregated_df.selectExpr(group_col, "n", unpivot_sql).select(
        group_col, "pct", "n", output_col
    )
