"""Measure the benefit of regularization by training set size, using nested random samples of exact sizes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, count, expr, left, lit, when

from shrinkfit.functions.sql_text import double, inline_rows
from shrinkfit.operators.draws import sampling_hash_sql
from shrinkfit.operators.lookup import (
    BLOCK_COLUMN,
    LookupTable,
    repartitioned_lookup,
    lookup,
)
from shrinkfit.operators.ranking import with_running_sums
from shrinkfit.settings import (
    SPARSE_ITEM_THRESHOLD,
    SPARSE_USER_THRESHOLD,
    SHARED_LAMBDA,
)
from shrinkfit.sources.scratch import materialize

PERCENTS = (1, 2, 5, 10, 20, 50, 100)
SAMPLE_SEED = 3
# Hashes are bucketed by this many leading hex digits. Only buckets that contain a sample boundary are sorted.
_PREFIX_DIGITS = 3


def compute_learning_curve(
    train: DataFrame,
    holdout: DataFrame,
    percents: Sequence[int] = PERCENTS,
    lam: float = SHARED_LAMBDA,
) -> DataFrame:
    """Return ``pct, n_train, sparse_item_share, sparse_user_share, n, n_cold, rmse_plain, rmse_shrunk`` per sample.

    Item and user effects are fitted on each sample with and without ``lam``, then evaluated on the full ``holdout``
    with missing effects treated as 0. All samples and both variants share one pass for the items, one for the users
    and one for scoring.
    """
    percents, lambdas = sorted(percents), {"plain": double(0), "shrunk": double(lam)}
    sample_ids = range(len(percents))
    sampled, sizes = build_nested_samples(train, percents)

    def sum_over_sample(sample_id: int, value_sql: str, name: str) -> Column:
        return expr(
            f"sum(IF(first_sample <= {sample_id}, copies * ({value_sql}), NULL)) AS {name}{sample_id}"
        )

    def sparse_share_exprs(count_col: str, threshold: int) -> dict[str, str]:
        return {
            f"sparse{s}": f"try_divide(count_if({count_col}{s} < {threshold}), count({count_col}{s}))"
            for s in sample_ids
        }

    item_sums = [
        column
        for s in sample_ids
        for column in (
            sum_over_sample(s, "1", "n_i"),
            sum_over_sample(s, "rating", "stars"),
        )
    ]
    items = LookupTable.store(
        sampled.groupBy("item_id").agg(*item_sums),
        "item_id",
        **{f"mu{s}": f"sum(stars{s}) / sum(n_i{s})" for s in sample_ids},
        **sparse_share_exprs("n_i", SPARSE_ITEM_THRESHOLD),
    )

    def item_residual_sql(s: int, variant: str) -> str:
        mu = double(items.totals[f"mu{s}"])
        return f"rating - {mu} - coalesce((stars{s} - n_i{s} * {mu}) / (n_i{s} + {lambdas[variant]}), 0)"

    by_user = repartitioned_lookup(sampled, "user_id", sizes[-1], items).groupBy(
        BLOCK_COLUMN, "user_id"
    )
    user_sums = [
        sum_over_sample(s, item_residual_sql(s, variant), variant)
        for s in sample_ids
        for variant in lambdas
    ]
    user_sums += [sum_over_sample(s, "1", "n_u") for s in sample_ids]
    users = LookupTable.store(
        by_user.agg(*user_sums).drop(BLOCK_COLUMN),
        "user_id",
        **sparse_share_exprs("n_u", SPARSE_USER_THRESHOLD),
    )

    def rmse_sql(s: int, variant: str) -> str:
        return f"sqrt(avg(pow({item_residual_sql(s, variant)} - coalesce({variant}{s} / (n_u{s} + {lambdas[variant]}), 0), 2)))"

    curve_sql = inline_rows(
        {
            "pct": percents[s],
            "n_train": f"{sizes[s]}L",
            "sparse_item_share": double(items.totals[f"sparse{s}"]),
            "sparse_user_share": double(users.totals[f"sparse{s}"]),
            "n": "count(*)",
            "n_cold": f"count_if(n_i{s} IS NULL OR n_u{s} IS NULL)",
            **{f"rmse_{variant}": rmse_sql(s, variant) for variant in lambdas},
        }
        for s in sample_ids
    )
    return lookup(holdout, items, users).selectExpr(curve_sql)


def build_nested_samples(
    ratings: DataFrame, percents: Sequence[int], seed: int = SAMPLE_SEED
) -> tuple[DataFrame, list[int]]:
    """Return the ratings with a ``copies`` weight and the ``first_sample`` that includes them, plus the sample sizes.

    ``percents`` must be ascending. Each sample takes that percentage of rows, rounded up, with the lowest sampling
    hashes. Duplicate rows share a hash, so if a sample boundary falls among them, they are emitted as one weighted
    row for each sample that adds some of the duplicates.
    """
    columns = ("user_id", "item_id", "rating")
    sampling_hash = expr(sampling_hash_sql(seed))
    prefix = col("prefix")
    # The full hash is several times larger than its rating, so store the prefix and rehash the few rows that need it.
    hashed = materialize(
        ratings.select(
            *columns, "ts", left(sampling_hash, lit(_PREFIX_DIGITS)).alias("prefix")
        )
    )
    bucket_counts = sorted(hashed.groupBy(prefix).count().collect())
    cumulative_counts = list(accumulate(n for _, n in bucket_counts))
    sizes = [
        -(-percent * (cumulative_counts or [0])[-1] // 100) for percent in percents
    ]

    # Buckets without a sample boundary collapse to one row each in the running count.
    in_boundary_bucket = prefix.isin(
        [
            bucket_counts[bisect_left(cumulative_counts, size)][0]
            for size in sizes
            if size
        ]
    )
    hashed = hashed.withColumn(
        "ticket", when(in_boundary_bucket, sampling_hash).otherwise(prefix)
    )
    groups = hashed.groupBy("ticket")
    groups = groups.agg(
        count("*").alias("n"), *(any_value(column).alias(column) for column in columns)
    )
    is_boundary_sql = " OR ".join(
        f"{size} BETWEEN through - n + 1 AND through" for size in sizes
    )
    boundary_rows = (
        with_running_sums(groups, ["ticket"], through="n")
        .where(is_boundary_sql)
        .collect()
    )

    past_boundary_exprs = (
        f"int(ticket > '{row.ticket}')"
        for size in sizes
        for row in boundary_rows
        if 0 <= row.through - size < row.n
    )
    result = hashed.where(~col("ticket").isin([row.ticket for row in boundary_rows]))
    result = result.selectExpr(
        *columns,
        "1L AS copies",
        f"{' + '.join(['0', *past_boundary_exprs])} AS first_sample",
    )
    weighted_rows = [
        {
            "user_id": row.user_id,
            "item_id": row.item_id,
            "rating": double(row.rating),
            "copies": n,
            "first_sample": s,
        }
        for row in boundary_rows
        for s, (low, high) in enumerate(pairwise([0, *sizes]))
        if (n := min(high, row.through) - max(low, row.through - row.n)) > 0
    ]
    return (
        result.union(ratings.sparkSession.sql(f"SELECT {inline_rows(weighted_rows)}"))
        if weighted_rows
        else result
    ), sizes
