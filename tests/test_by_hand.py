"""Check named queries against pure-Python references on the edge-case tables, complementing the SQL checks."""

import math
import re
from collections import Counter
from datetime import datetime, timezone
from functools import cache
from itertools import product
from statistics import fmean, stdev

import pytest

from shrinkfit.models.learning_curve import build_nested_samples
from shrinkfit.plans.index import get_named_queries
from shrinkfit.sources.tables import RATING_SCHEMA
from tests import brute_force
from tests.brute_force import group_by_key, root_mean_square, regularized_means
from tests.odd_tables import COMPLETE_FEED, COMPLETE_RATINGS, MOVIES, RATINGS
from tests.support import assert_rows, create_df

HISTORY = COMPLETE_RATINGS
TITLES = {item: title for item, title, _ in MOVIES}
GENRES = {item: genres for item, _, genres in MOVIES}
PER_USER, PER_ITEM = (
    Counter(row[key_index] for row in HISTORY) for key_index in (0, 1)
)
SCORABLE_RATINGS = [
    row[1:5] for row in COMPLETE_FEED if row[1] in PER_USER and row[2] in PER_ITEM
]
SPLITS = group_by_key((row[4], row[:4]) for row in brute_force.nested_split(HISTORY))
DEV = SPLITS["train"] + SPLITS["test"]


@cache
def model(lam):
    return brute_force.fit_predictor(HISTORY, GENRES, lam)


def left(row, n_effects=2, lam=4.6):
    """Return a rating's residual after subtracting the mean and the first n_effects effects fitted on HISTORY."""
    return row[2] - sum(model(lam)(*row[:2])[: n_effects + 1])


def year(row):
    return datetime.fromtimestamp(row[3], timezone.utc).year


def parse_release_year(title):
    match = re.fullmatch(r".*\(([0-9]{4})\) *", title or "", re.DOTALL)
    return match and int(match[1])


def age(row):
    return parse_release_year(TITLES.get(row[1])) and year(row) - parse_release_year(
        TITLES.get(row[1])
    )


def split_genres(item):
    return {name.strip(" ") for name in (GENRES.get(item) or "").split("|")} - {""}


def main_genre(item):
    match = re.search("[A-z]+", GENRES.get(item) or "")
    return match and match[0][:11]


def flag_best_point(points, error_index):
    best = min(points, key=lambda point: round(point[error_index], 9))
    return [(*point, point is best) for point in points]


def top_ten(scores):
    return sorted(scores, key=lambda item: (-round(scores[item], 9), item))[:10]


def errors_with_fallback(train, holdout, lam):
    """Return the holdout's cold-start row count and its RMSE, with missing effects defaulting to 0."""
    mu, item_effects, user_effects = brute_force.fit(train, lam)
    n_cold = sum(
        user not in user_effects or item not in item_effects
        for user, item, *_ in holdout
    )
    return n_cold, root_mean_square(
        row[2] - mu - item_effects.get(row[1], 0) - user_effects.get(row[0], 0)
        for row in holdout
    )


def audit_ratings():
    for name, column in zip(("user", "item", "rating", "ts"), zip(*RATINGS)):
        yield f"null_{name}", column.count(None), len(RATINGS)
    yield "repeated_row", len(HISTORY) - len(set(HISTORY)), len(HISTORY)
    yield "repeated_pair", len(HISTORY) - len({row[:2] for row in HISTORY}), len(
        HISTORY
    )
    yield "unlisted_item", sum(row[1] not in TITLES for row in HISTORY), len(HISTORY)
    yield "no_genres", sum(not GENRES.get(row[1], "unlisted") for row in HISTORY), len(
        HISTORY
    )
    yield "before_release", sum((age(row) or 0) < 0 for row in HISTORY), len(HISTORY)
    yield "unrated_movie", len(set(TITLES) - set(PER_ITEM)), len(MOVIES)
    yield "shared_title", sum(
        n for title, n in Counter(TITLES.values()).items() if title and n > 1
    ), len(MOVIES)
    yield "no_year", sum(
        not parse_release_year(title) for title in TITLES.values()
    ), len(MOVIES)


def sparsity_report():
    measures = [
        (
            "dev_titles",
            5,
            Counter(TITLES.get(row[1]) for row in DEV),
            len({row[1] for row in DEV}),
        ),
        ("dev_users", 20, Counter(row[0] for row in DEV), len({row[0] for row in DEV})),
        ("full_users", 30, PER_USER, len(PER_USER)),
        ("full_items", 5, PER_ITEM, len(PER_ITEM)),
    ]
    for name, threshold, counts, n_base in measures:
        n_low = sum(n < threshold for n in counts.values())
        yield name, threshold, len(counts), n_low, n_base, n_low / n_base


def single_genre_effects():
    for genre, rows in group_by_key(
        (genre, row) for row in HISTORY for genre in split_genres(row[1])
    ).items():
        weights = [1 / len(split_genres(row[1])) for row in rows]
        effect = math.sumprod(weights, map(left, rows)) / (sum(weights) + 4.6)
        yield genre, len(rows), len({row[1] for row in rows}), fmean(
            row[2] for row in rows
        ), sum(weights), effect


def user_genre_effects():
    for key, residuals in group_by_key(
        ((row[0], genre), left(row))
        for row in HISTORY
        for genre in split_genres(row[1])
    ).items():
        yield *key, len(residuals), sum(residuals) / (len(residuals) + 4.6)


def release_age_effects():
    for release_age, rows in group_by_key((age(row), row) for row in HISTORY).items():
        yield release_age, len(rows), fmean(row[2] for row in rows), sum(
            map(left, rows)
        ) / (len(rows) + 4.6)


def extra_effect_comparison():
    def fit_effect_by(key_fn):
        effects = regularized_means(((key_fn(row), left(row)) for row in HISTORY), 4.6)
        return lambda row: effects.get(key_fn(row), 0)

    by_genre = {row[0]: row[-1] for row in single_genre_effects()}
    by_user_genre = {row[:2]: row[-1] for row in user_genre_effects()}
    extra_effects = {
        "none": lambda row: 0,
        "genres": fit_effect_by(lambda row: GENRES.get(row[1])),
        "main_genre": fit_effect_by(lambda row: main_genre(row[1])),
        "single_genres": lambda row: fmean(
            [by_genre.get(genre, 0) for genre in split_genres(row[1])] or [0]
        ),
        "user_genres": lambda row: fmean(
            [by_user_genre.get((row[0], genre), 0) for genre in split_genres(row[1])]
            or [0]
        ),
        "release_age": fit_effect_by(age),
    }
    for name, effect_fn in extra_effects.items():
        yield name, len(SCORABLE_RATINGS), root_mean_square(
            left(row) - effect_fn(row) for row in SCORABLE_RATINGS
        )


def error_by_support():
    def get_support_bands(row):
        item_band = max(n for n in (1, 5, 250) if n <= PER_ITEM[row[1]])
        return item_band, max(n for n in (1, 20, 30, 250) if n <= PER_USER[row[0]])

    for key, rows in group_by_key(
        (get_support_bands(row), row) for row in SCORABLE_RATINGS
    ).items():
        yield *key, len(rows), *(
            root_mean_square(left(row, lam=lam) for row in rows) for lam in (0, 4.6)
        )


def prediction_calibration():
    predictions = [
        (round(row[2] - left(row, 3), 9), row[2]) for row in SCORABLE_RATINGS
    ]
    for half_stars, pairs in group_by_key(
        (math.floor(2 * pred + 0.5), (pred, rating)) for pred, rating in predictions
    ).items():
        rmse = root_mean_square(rating - pred for pred, rating in pairs)
        clipped_rmse = root_mean_square(
            rating - min(5, max(0.5, pred)) for pred, rating in pairs
        )
        yield half_stars, len(pairs), *map(fmean, zip(*pairs)), rmse, sum(
            not 0.5 <= p <= 5 for p, _ in pairs
        ), clipped_rmse


def model_gain_significance():
    steps = dict(enumerate([(0, 0), (1, 0), (2, 0), (1, 1.6), (2, 4.6), (3, 4.6)], 1))
    for base, step in [(1, 2), (2, 3), (2, 4), (3, 5), (5, 6)]:
        gains = [
            left(row, *steps[base]) ** 2 - left(row, *steps[step]) ** 2
            for row in SCORABLE_RATINGS
        ]
        std_error = stdev(gains) / math.sqrt(len(gains))
        yield base, step, len(gains), fmean(gains), std_error, fmean(gains) / std_error


def cross_validate_lambda():
    holdouts = group_by_key((row[3] % 5, row) for row in HISTORY)
    folds = [
        ([row for row in HISTORY if row[3] % 5 != fold], rows)
        for fold, rows in holdouts.items()
    ]
    points = []
    for point, tenths in enumerate(range(30, 71), 1):
        fold_residuals = [
            [row[2] for row in brute_force.residuals(*fold, tenths / 10)]
            for fold in folds
        ]
        fold_rmses = list(map(root_mean_square, fold_residuals))
        points.append(
            (
                point,
                tenths / 10,
                sum(map(len, fold_residuals)),
                fmean(fold_rmses),
                stdev(fold_rmses),
            )
        )
    return flag_best_point(points, 3)


def tune_separate_lambdas():
    points = []
    for item_lam, user_lam in product(range(6), range(3, 8)):
        user_effects = regularized_means(
            ((row[0], left(row, 1, item_lam)) for row in HISTORY), user_lam
        )
        rmse = root_mean_square(
            left(row, 1, item_lam) - user_effects[row[0]] for row in SCORABLE_RATINGS
        )
        points.append((item_lam, user_lam, len(SCORABLE_RATINGS), rmse))
    return flag_best_point(points, 3)


def yearly_backtest():
    for test_year, rows in sorted(
        group_by_key((year(row), row) for row in HISTORY).items()
    )[1:]:
        train = [row for row in HISTORY if year(row) < test_year]
        (n_cold, rmse), mu = errors_with_fallback(train, rows, 4.6), fmean(
            row[2] for row in train
        )
        yield test_year, len(train), len(rows), n_cold, root_mean_square(
            row[2] - mu for row in rows
        ), rmse


def ranking_quality():
    rated = group_by_key(row[:2] for row in HISTORY)
    liked = group_by_key(
        row[:2]
        for row in SCORABLE_RATINGS
        if row[2] >= 4 and row[1] not in rated[row[0]]
    )
    for ranker, scores in (
        ("effect", brute_force.fit(HISTORY, 1.6)[1]),
        ("popularity", PER_ITEM),
    ):
        user_metrics = []
        for user, relevant in liked.items():
            recommended = top_ten(
                {
                    item: score
                    for item, score in scores.items()
                    if item not in rated[user]
                }
            )
            hit_gains = [
                1 / math.log2(rank + 1)
                for rank, item in enumerate(recommended, 1)
                if item in relevant
            ]
            ideal_dcg = sum(
                1 / math.log2(rank + 2) for rank in range(min(10, len(set(relevant))))
            )
            user_metrics.append(
                (
                    len(hit_gains) / 10,
                    len(hit_gains) / len(set(relevant)),
                    sum(hit_gains) / ideal_dcg,
                )
            )
        yield ranker, len(user_metrics), *map(fmean, zip(*user_metrics))


def top_items_by_effect():
    effects = brute_force.fit(HISTORY, 0)[1]
    return [
        (rank, item, TITLES.get(item), effects[item], PER_ITEM[item])
        for rank, item in enumerate(top_ten(effects), 1)
    ]


def top_items_per_genre():
    effects = brute_force.fit(HISTORY, 1.6)[1]
    for genre, genre_items in group_by_key(
        (main_genre(item), (item, effect)) for item, effect in effects.items()
    ).items():
        for rank, item in enumerate(top_ten(dict(genre_items)), 1):
            yield genre, rank, item, TITLES.get(item), effects[item], PER_ITEM[item]


def shrinkage_learning_curve():
    shuffled = sorted(DEV, key=lambda row: brute_force.ticket(row, 3))
    for percent in (1, 2, 5, 10, 20, 50, 100):
        sample = shuffled[: -(-percent * len(shuffled) // 100)]
        per_user, per_item = (
            Counter(row[key_index] for row in sample).values() for key_index in (0, 1)
        )
        sparse_fractions = fmean(n < 5 for n in per_item), fmean(
            n < 20 for n in per_user
        )
        (n_cold, plain_rmse), (_, regularized_rmse) = (
            errors_with_fallback(sample, SPLITS["validation"], lam) for lam in (0, 4.6)
        )
        yield percent, len(sample), *sparse_fractions, len(
            SPLITS["validation"]
        ), n_cold, plain_rmse, regularized_rmse


REFERENCE_CHECKED_QUERIES = [
    audit_ratings,
    sparsity_report,
    single_genre_effects,
    user_genre_effects,
    release_age_effects,
    extra_effect_comparison,
    error_by_support,
    prediction_calibration,
    model_gain_significance,
    cross_validate_lambda,
    tune_separate_lambdas,
    yearly_backtest,
    ranking_quality,
    top_items_by_effect,
    top_items_per_genre,
    shrinkage_learning_curve,
]


@pytest.mark.parametrize("by_hand", REFERENCE_CHECKED_QUERIES)
def test_query_matches_reference(spark, odd_dir, by_hand):
    assert_rows(get_named_queries()[by_hand.__name__].run(spark, odd_dir), by_hand())


def test_sample_sizes_are_exact_when_cutoff_splits_duplicate_rows(spark):
    rows = [(1, 1, 3.0, 0)] * 90 + [(n, n, 4.0, n) for n in range(2, 13)]
    sampled_df, sizes = build_nested_samples(
        create_df(spark, rows, RATING_SCHEMA), [1, 20, 50, 100]
    )
    assert sizes == [2, 21, 51, 101]
    assert_rows(
        sampled_df.groupBy("first_sample").sum("copies"), enumerate([2, 19, 30, 50])
    )
