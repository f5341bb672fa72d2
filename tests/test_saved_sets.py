"""Test jobs that read the saved splits, and models that persist across runs."""

from datetime import timedelta

import pytest

from shrinkfit.jobs import promotion
from shrinkfit.plans import comparison, distributions, splitting, upkeep
from shrinkfit.plans.index import get_named_queries
from shrinkfit.sources.saved import load_table
from tests import brute_force
from tests.odd_tables import COMPLETE_FEED, COMPLETE_RATINGS, FEED, MOVIES, RATINGS
from tests.support import assert_rows, append_table_file, to_sorted_rows, stop

GENRES = {item: genres for item, _, genres in MOVIES}
SPLITS = brute_force.group_by_key(
    (row[4], row[:4]) for row in brute_force.nested_split(COMPLETE_RATINGS)
)
DEV = SPLITS["train"] + SPLITS["test"]
# (number of effects, grid of shrinkage values) for each step.
STEPS = [
    (0, [0]),
    (1, [0]),
    (2, [0]),
    (1, [n / 10 for n in range(51)]),
    (2, [n / 10 for n in range(30, 71)]),
]
STEPS.append((3, [n / 4 for n in range(25)]))


def error(train_rows, holdout_rows, lam=4.6, n_effects=3):
    predict_components = brute_force.fit_predictor(train_rows, GENRES, lam)
    return brute_force.root_mean_square(
        row[2] - sum(predict_components(*row[:2])[: n_effects + 1])
        for row in holdout_rows
    )


def best_lam(n_effects, grid):
    return min(
        grid,
        key=lambda lam: round(
            error(SPLITS["train"], SPLITS["test"], lam, n_effects), 9
        ),
    )


@pytest.fixture(scope="module")
def saved(spark, odd_dir, tmp_path_factory):
    """Return a directory that contains the saved splits but no source tables."""
    output_dir = str(tmp_path_factory.mktemp("saved"))
    splitting.saved_test_set(spark, odd_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name", ["model_leaderboard", "sparsity_report", "genre_trend_report"]
)
def test_queries_run_from_saved_sets_without_source_tables(spark, odd_dir, saved, name):
    query = get_named_queries()[name]
    assert_rows(query.run(spark, saved), to_sorted_rows(query.run(spark, odd_dir)))


def test_trials_match_independent_fits_and_rerun_is_idempotent(spark, saved):
    expected = []
    for step, (n_effects, grid) in enumerate(STEPS, 1):
        selected_lam = best_lam(n_effects, grid)
        for grid_index, lam in enumerate(grid, 1):
            validation_rmse = (
                error(DEV, SPLITS["validation"], lam, n_effects)
                if lam == selected_lam
                else None
            )
            tuning_rmse = error(SPLITS["train"], SPLITS["test"], lam, n_effects)
            expected.append(
                (
                    step,
                    grid_index,
                    lam,
                    tuning_rmse,
                    lam == selected_lam,
                    validation_rmse,
                )
            )
    for _ in range(2):
        assert_rows(
            comparison.compare_from_saved_sets(spark, "no such folder", saved).drop(
                "method"
            ),
            expected,
        )
    assert load_table(spark, f"{saved}/results").count() == 6


def test_profile_saved_set_computes_only_requested_profile(spark, saved):
    profile_df = distributions.profile_saved_set(
        spark, saved, set_name="test", wanted=["genre_combination_counts"]
    )
    expected = brute_force.group_by_key(
        (GENRES.get(row[1]), row) for row in SPLITS["test"]
    )
    assert_rows(
        profile_df.select("label", "n"),
        [(genres, len(rows)) for genres, rows in expected.items()],
    )
    with pytest.raises(ValueError, match="choose one or more"):
        distributions.profile_saved_set(spark, saved, wanted=["no such profile"])


def reference_promotion_decisions(feed):
    rows_by_week = brute_force.group_by_key(
        (row[5].date() - timedelta(row[5].weekday()), row[1:5]) for row in feed
    )
    live_train_rows = COMPLETE_RATINGS
    live_since_week = None
    candidate_train_rows = COMPLETE_RATINGS
    for week, rows in sorted(rows_by_week.items()):
        rmses = error(live_train_rows, rows), error(candidate_train_rows, rows)
        promoted = round(rmses[1], 9) < round(rmses[0], 9)
        yield week, len(candidate_train_rows), len(
            rows
        ), live_since_week, *rmses, promoted
        if promoted:
            live_train_rows = candidate_train_rows
            live_since_week = week
        candidate_train_rows = candidate_train_rows + rows


def test_promotion_recovers_from_interruption_and_handles_late_arriving_rows(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    expected = list(reference_promotion_decisions(COMPLETE_FEED))
    assert {row[-1] for row in expected[1:]} == {True, False}
    late_rows = [row for row in FEED if row[0] % 2 and row[5].date() >= expected[2][0]]
    for name, rows in {
        "ratings": RATINGS,
        "movies": MOVIES,
        "rating_feed": [r for r in FEED if r not in late_rows],
    }.items():
        append_table_file(data_dir, name, rows)

    def save_then_interrupt(*args, original_save=promotion.save_model):
        original_save(*args)
        if promotion.ModelRegistry(spark, output_dir).decisions.exists():
            stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(promotion, "save_model", save_then_interrupt)
        upkeep.retrain_and_promote(spark, str(data_dir), output_dir)
    assert promotion.ModelRegistry(spark, output_dir).live_model().mu == pytest.approx(
        brute_force.fit(COMPLETE_RATINGS)[0]
    )
    upkeep.retrain_and_promote(spark, str(data_dir), output_dir)
    append_table_file(data_dir, "rating_feed", late_rows)
    for _ in range(2):
        assert_rows(
            upkeep.retrain_and_promote(spark, str(data_dir), output_dir), expected
        )
