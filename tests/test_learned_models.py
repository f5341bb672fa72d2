"""Test joint fits against direct solutions, and evaluate learned predictors on held-out ratings."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from shrinkfit.models.tree import fit_category_tree
from shrinkfit.plans import effects
from shrinkfit.sources.tables import RATING_SCHEMA, movies
from tests import brute_force
from tests.odd_tables import COMPLETE_FEED, COMPLETE_RATINGS, MOVIES
from tests.support import create_df

MU, ITEM_EFFECTS, USER_EFFECTS = brute_force.fit(COMPLETE_RATINGS)
CENTRED_RATINGS = [row[2] - MU for row in COMPLETE_RATINGS]


def expected_ridge_rows(features_per_rating):
    weights = brute_force.fit_ridge(features_per_rating, CENTRED_RATINGS)
    counts = Counter(
        feature for features in features_per_rating for feature in features
    )
    return [
        (feature, counts[feature], weight, MU + weight)
        for feature, weight in weights.items()
    ]


def gain_over_baseline(rows):
    model_rmse, baseline_rmse = (
        brute_force.root_mean_square(row.rating - row[column] for row in rows)
        for column in ("pred", "baseline_pred")
    )
    return 1 - model_rmse / baseline_rmse


def test_tree_minimizes_squared_error_over_all_groupings(spark):
    rng = random.Random(3)
    categories = sorted(
        (1 + 4 * rng.random(), rng.randrange(1, 500)) for _ in range(12)
    )

    def sum_squared_errors(leaves):
        ratings_per_leaf = (np.repeat(*zip(*leaf)) for leaf in leaves)
        return sum(ratings.var() * len(ratings) for ratings in ratings_per_leaf)

    tree = fit_category_tree(
        create_df(spark, categories, "avg_rating DOUBLE, n_ratings BIGINT"), max_depth=2
    ).collect()
    groupings = (
        [categories[a:b] for a, b in pairwise((0, *split_points, 12))]
        for split_points in combinations(range(1, 12), 3)
    )
    assert {row.leaf for row in tree} == {1, 2, 3, 4}
    min_sse = min(map(sum_squared_errors, groupings))
    assert sum(
        row.n_ratings * (row.avg_rating - row.pred) ** 2 for row in tree
    ) == pytest.approx(min_sse)


def test_tree_separates_large_similar_categories_despite_outliers(spark):
    categories = [(0.5, 1), (5.0, 1), *((3.5 + n / 10_000, 10**10) for n in range(8))]
    tree = fit_category_tree(
        create_df(spark, categories, "avg_rating DOUBLE, n_ratings BIGINT")
    ).collect()
    weights = [row.n_ratings for row in tree]
    explained_variance, total_variance = (
        np.cov([row[column] for row in tree], fweights=weights)
        for column in ("pred", "avg_rating")
    )
    assert explained_variance > 0.99 * total_variance


def test_tree_leaves_predict_their_weighted_mean(spark, odd_dir):
    leaves = brute_force.group_by_key(
        (row.leaf, row) for row in effects.main_genre_tree(spark, odd_dir).collect()
    )
    assert len(leaves) == 8
    for rows in leaves.values():
        mean = np.average(
            [row.avg_rating for row in rows], weights=[row.n_ratings for row in rows]
        )
        assert [row.pred for row in rows] == pytest.approx([mean] * len(rows))


def synthetic_clustered_ratings(spark):
    """Generate ratings with three clusters, where users rate movies in their own cluster high and all others low."""
    rng = random.Random(1)
    pairs = [(user, item) for user in range(150) for item in rng.sample(range(90), 30)]
    return create_df(
        spark,
        [(user, item, 5.0 if user % 3 == item % 3 else 2.0, 0) for user, item in pairs],
        RATING_SCHEMA,
    )
