"""Tests that approximate queries match exact reference results within a tolerance."""

import math
import re

import numpy as np
import pytest

from shrinkfit.operators.sketches import (
    approx_percentiles,
    approx_count_users_and_items,
)
from shrinkfit.plans import distributions, evaluation, genres, shrinkage
from tests import brute_force
from tests.odd_tables import COMPLETE_FEED, COMPLETE_RATINGS, MOVIES
from tests.support import assert_rows, to_sorted_rows

HOLDOUT = [row[1:5] for row in COMPLETE_FEED]
MAIN_GENRES = {
    item: found[0]
    for item, _, genre_str in MOVIES
    if (found := re.search("[A-z]{1,11}", genre_str or ""))
}


def assert_percentile(estimate, values, pct):
    values = np.array(values)
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert 100 * np.mean(values < estimate - 1e-9) <= pct + 0.5
    assert 100 * np.mean(values <= estimate + 1e-9) >= pct - 0.5


def test_activity_quantiles(spark, odd_dir):
    rows = distributions.approx_activity_quantiles(spark, odd_dir).collect()
    assert len(rows) == 14
    for kind, pct, n, estimate in rows:
        groups = brute_force.group_by_key(
            (row[kind == "item"], row) for row in COMPLETE_RATINGS
        )
        assert n == len(groups)
        assert_percentile(estimate, [len(group) for group in groups.values()], pct)


def test_error_quantiles(spark, odd_dir):
    residuals = brute_force.residuals(COMPLETE_RATINGS, HOLDOUT)
    errors = brute_force.group_by_key(
        (MAIN_GENRES.get(item), abs(residual)) for _, item, residual in residuals
    )
    rows = evaluation.approx_error_quantiles(spark, odd_dir).collect()
    assert len(rows) == 3 * len(errors)
    for genre, pct, n, estimate in rows:
        assert n == len(errors[genre])
        assert_percentile(estimate, errors[genre], pct)


def test_percentiles_when_input_exceeds_sketch_capacity(spark):
    values_df = spark.range(500_000).selectExpr(
        "'all' AS kind", "id * 7919 % 500000 AS x"
    )
    for _, pct, _, estimate in approx_percentiles(
        values_df, "kind", "x", [1, 50, 99], "estimate"
    ).collect():
        assert_percentile(estimate, range(500_000), pct)


def test_reach_is_exact_for_small_genres(spark, odd_dir):
    groups = brute_force.group_by_key(
        (MAIN_GENRES.get(row[1]), row) for row in COMPLETE_RATINGS
    )
    expected = [
        (genre, len(rows), len({r[0] for r in rows}), len({r[1] for r in rows}))
        for genre, rows in groups.items()
    ]
    assert_rows(genres.approx_genre_reach(spark, odd_dir), expected)


def test_reach_of_large_genres_is_within_tolerance_and_ignores_duplicates(spark):
    ratings_df = spark.range(300_000).selectExpr(
        "'all' AS genre", "id AS user_id", "id % 50000 AS item_id"
    )
    ((_, _, n_users, n_items),) = to_sorted_rows(
        approx_count_users_and_items(ratings_df.coalesce(1), "genre")
    )
    assert (n_users, n_items) == pytest.approx((300_000, 50_000), rel=0.03)
    assert to_sorted_rows(
        approx_count_users_and_items(
            ratings_df.union(ratings_df).repartition(5), "genre"
        )
    ) == [("all", 600_000, n_users, n_items)]


def test_bootstrap_interval_matches_normal_approximation_and_is_deterministic(
    spark, odd_dir
):
    squared_errors = np.square(
        [residual for *_, residual in brute_force.residuals(COMPLETE_RATINGS, HOLDOUT)]
    )
    exact_rmse = math.sqrt(squared_errors.mean())
    std_error = squared_errors.std(ddof=1) / (
        2 * exact_rmse * math.sqrt(len(squared_errors))
    )
    interval = evaluation.bootstrap_rmse_interval(spark, odd_dir).first()
    assert (interval.n, interval.rmse) == (
        len(squared_errors),
        pytest.approx(exact_rmse),
    )
    assert (interval.lo, interval.hi) == pytest.approx(
        (exact_rmse - 1.96 * std_error, exact_rmse + 1.96 * std_error),
        abs=0.7 * std_error,
    )
    assert_rows(evaluation.bootstrap_rmse_interval(spark, odd_dir), [interval])


def test_refined_lambda_is_no_worse_than_fine_grid_search(spark, odd_dir):
    def compute_rmse(lam):
        return brute_force.root_mean_square(
            row[2] for row in brute_force.residuals(COMPLETE_RATINGS, HOLDOUT, lam)
        )

    best = shrinkage.refine_lambda(spark, odd_dir).first()
    assert 0 <= best.lam <= 20
    assert best.rmse == pytest.approx(compute_rmse(best.lam), rel=1e-12)
    assert best.rmse <= min(map(compute_rmse, np.linspace(0, 20, 401))) * (1 + 1e-9)
