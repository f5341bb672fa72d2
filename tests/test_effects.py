"""Test the effect models on a table small enough to compute the expected values by hand as exact fractions."""

import pytest

from shrinkfit.models import tuning
from shrinkfit.models.effects import (
    GENRES,
    ITEM,
    ITEM_USER_GENRES,
    USER,
    fit,
    fit_family,
    fit_with_genres,
)
from shrinkfit.operators.profiles import main_genre_profile, aggregate_rating_totals
from shrinkfit.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA
from tests.support import assert_rows, create_df, to_sorted_rows

SECONDS_PER_DAY = 86_400
TRAIN = [
    (1, 10, 5.0, 0),
    (1, 20, 3.0, SECONDS_PER_DAY),
    (2, 10, 4.0, 2 * SECONDS_PER_DAY),
    (2, 30, 2.0, 3 * SECONDS_PER_DAY),
    (3, 10, 4.5, 4 * SECONDS_PER_DAY),
    (3, 20, 2.5, 5 * SECONDS_PER_DAY // 2),
]
TEST = [
    (1, 30, 3.0, 5 * SECONDS_PER_DAY),
    (2, 20, 3.0, 5 * SECONDS_PER_DAY),
    (3, 30, 1.5, 5 * SECONDS_PER_DAY),
]
MOVIES = [
    (10, "A", "Chase|Saga"),
    (20, "B", "Farce"),
    (30, "C", "Chase|Saga"),
    (40, "Unrated", "Farce"),
]


@pytest.fixture
def train(spark):
    return create_df(spark, TRAIN, RATING_SCHEMA)


@pytest.fixture
def movies(spark):
    return create_df(spark, MOVIES, MOVIE_SCHEMA)


@pytest.mark.parametrize(
    ("lam", "items", "users", "genres"),
    [
        (0, [1, -3 / 4, -3 / 2, None], [3 / 8, -1 / 4, -1 / 8], [1 / 16, -1 / 8]),
        (1, [3 / 4, -1 / 2, -3 / 4, None], [1 / 4, -1 / 3, -1 / 12], [1 / 10, -2 / 9]),
    ],
)
def test_effects_are_fitted_sequentially_on_residuals(
    train, movies, lam, items, users, genres
):
    model = fit_with_genres(train, movies, lam)
    assert model.mu == 3.5
    for term, expected in ((ITEM, items), (USER, users), (GENRES, genres)):
        fitted = model.table(term).rows.orderBy(term.key).collect()
        assert [row[term.effect] for row in fitted] == pytest.approx(expected)


def test_model_family_scores_candidates_with_any_number_of_effects(
    spark, train, movies
):
    expected_rmse = {
        (): 1.224745,
        (0,): 0.661438,
        (1,): 0.735980,
        (0, 0): 0.510310,
        (1, 1): 0.700529,
        (0, 0, 0): 0.547247,
        (1, 1, 1): 0.800643,
    }
    family = fit_family(train, ITEM_USER_GENRES, expected_rmse, movies.drop("title"))
    points = [
        (candidate, {"number": index}) for index, candidate in enumerate(expected_rmse)
    ]
    scores_df = family.errors(
        family.attach(create_df(spark, TEST, RATING_SCHEMA)), points
    )
    assert_rows(
        scores_df,
        [(index, 3, rmse) for index, rmse in enumerate(expected_rmse.values())],
        tolerance=1e-6,
    )


def test_rmse_is_null_when_holdout_has_unknown_user(spark, train):
    holdout = create_df(spark, [*TEST, (9, 10, 1.0, 0)], RATING_SCHEMA)
    assert to_sorted_rows(
        tuning.evaluate(train, holdout, {tuning.PLAIN_ITEM_USER: 0}).select("n", "rmse")
    ) == [(4, None)]


def test_method_score_is_independent_of_other_evaluated_methods(spark, train):
    holdout = create_df(spark, [*TEST, (9, 10, 1.0, 0)], RATING_SCHEMA)
    all_scores_df = tuning.evaluate(
        train, holdout, dict.fromkeys(tuning.PLAIN_METHODS, 0)
    )
    assert_rows(
        all_scores_df.where("step = 2"),
        to_sorted_rows(tuning.evaluate(train, holdout, {tuning.PLAIN_ITEM: 0})),
    )


def test_fallback_applies_genre_effect_to_unrated_movie(spark, train, movies):
    requests = create_df(
        spark, [(1, 40), (None, None)], "user_id BIGINT, item_id BIGINT"
    )
    model = fit_with_genres(train, movies, lam=1)
    assert to_sorted_rows(model.predict(requests).select("pred")) == [(None,), (None,)]
    assert_rows(
        model.predict(requests, fallback=True).select("pred"),
        [(3.5 + 1 / 4 - 2 / 9,), (3.5,)],
    )


def test_genre_means_are_weighted_by_rating_count(train, movies):
    profile = main_genre_profile(aggregate_rating_totals(train, "item_id"), movies)
    assert_rows(
        profile, [("Farce", 2, 1, 2.0, 2.75, 1.5), ("Chase", 4, 2, 2.0, 3.875, 3.0)]
    )


def test_lambda_grids_have_no_floating_point_drift():
    assert tuning.lambda_grid(3, 7, 0.1) == tuple(
        tenths / 10 for tenths in range(30, 71)
    )
    assert [len(method.grid) for method in tuning.REGULARIZED_METHODS] == [51, 41, 25]


def test_invalid_fit_arguments_raise_value_error(train):
    with pytest.raises(ValueError, match="negative"):
        fit(train, lam=-1)
    with pytest.raises(ValueError, match="needs movies"):
        tuning.sweep(train, train, [tuning.REGULARIZED_ITEM_USER_GENRES])
    with pytest.raises(ValueError, match="same order"):
        tuning.sweep(
            train,
            train,
            [
                tuning.REGULARIZED_ITEM_USER,
                tuning.Method(7, "Users alone", (USER,), (1.0,)),
            ],
        )
