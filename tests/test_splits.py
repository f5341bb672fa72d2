from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shrinkfit.operators import splits
from shrinkfit.operators.core import filter_k_core
from shrinkfit.operators.draws import inner_quartiles
from shrinkfit.sources.tables import RATING_SCHEMA
from tests import brute_force
from tests.odd_tables import COMPLETE_RATINGS
from tests.support import assert_rows, create_df, to_sorted_rows


@given(st.lists(st.integers(1, 10).map(lambda half_stars: half_stars / 2), min_size=1))
def test_quartiles_from_counts_match_numpy(ratings):
    boundaries = sorted(set(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1])))
    assert inner_quartiles(Counter(ratings)) == boundaries[1:-1]


@pytest.mark.parametrize(
    ("rows", "share", "seed"),
    [
        pytest.param(COMPLETE_RATINGS, "0.25", -5, id="odd rows"),
        pytest.param(
            [(user, 1, 4.0, 0) for user in range(100)],
            "0.07",
            1,
            id="a share that floats overstate",
        ),
        pytest.param([(1, 1, 4.0, 0)] * 95, "0.1", 1, id="only copies"),
        pytest.param([(1, 1, 1.0, 0), (2, 2, 5.0, 0)], "0.1", 1, id="empty strata"),
    ],
)
def test_stratified_split_samples_rows_with_lowest_sampling_keys(
    spark, rows, share, seed
):
    split_df = splits.stratified_split(
        create_df(spark, rows, RATING_SCHEMA), float(share), seed
    )
    assert_rows(split_df, brute_force.stratified_sample(rows, seed, share))


def test_stratified_split_rejects_share_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="share"):
        splits.stratified_split(create_df(spark, [], RATING_SCHEMA), share=10)


def test_nested_split_is_independent_of_row_order_and_partitioning(spark):
    ratings_df = create_df(spark, COMPLETE_RATINGS[::-1], RATING_SCHEMA).repartition(13)
    assert_rows(
        splits.nested_split(ratings_df), brute_force.nested_split(COMPLETE_RATINGS)
    )


def test_nested_split_when_most_rows_are_not_holdout_candidates(spark):
    rows = [(number % 7_000, number % 5_003, 4.0, number) for number in range(10_000)]
    labelled_df = splits.nested_split(create_df(spark, rows, RATING_SCHEMA))
    assert any("_safe=true" in path for path in labelled_df.inputFiles())
    assert_rows(labelled_df, brute_force.nested_split(rows))


def test_nested_split_when_duplicates_skew_sampling_threshold(spark):
    max_key_row = brute_force.stratified_sample(COMPLETE_RATINGS, 1)[-1][:4]
    rows = COMPLETE_RATINGS + [max_key_row] * 1_500
    assert_rows(
        splits.nested_split(create_df(spark, rows, RATING_SCHEMA)),
        brute_force.nested_split(rows),
    )


def test_cold_start_repair_runs_once_against_original_training_set(spark):
    train_rows = [(1, 10, False), (2, 30, False)]
    holdout_candidates = [(1, 30, True), (9, 10, True), (1, 99, True), (2, 99, True)]
    df = create_df(
        spark,
        train_rows + holdout_candidates,
        "user_id BIGINT, item_id BIGINT, holdout BOOLEAN",
    )
    repaired_df = splits.repair_cold_starts(df)
    assert to_sorted_rows(
        repaired_df.where("holdout").select("user_id", "item_id")
    ) == [(1, 30)]
    assert to_sorted_rows(repaired_df.where("moved").select("user_id", "item_id")) == [
        (1, 99),
        (2, 99),
        (9, 10),
    ]
    assert repaired_df.count() == 6


def reference_k_core(rows, min_items, min_users):
    while True:
        pairs = {row[:2] for row in rows}
        items_per_user, users_per_item = (
            Counter(pair[index] for pair in pairs) for index in (0, 1)
        )
        filtered_rows = [
            row
            for row in rows
            if items_per_user[row[0]] >= min_items
            and users_per_item[row[1]] >= min_users
        ]
        if len(filtered_rows) == len(rows):
            return rows
        rows = filtered_rows


def test_k_core_filter_cascades_removals(spark):
    core_pairs = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 2)]
    chain_pairs = [
        (user, item) for user in range(3, 7) for item in (user - 1, user)
    ] + [(6, 6)]
    rows = [(*pair, 3.0, 0) for pair in core_pairs + chain_pairs]
    assert_rows(
        filter_k_core(create_df(spark, rows, RATING_SCHEMA), 2, 2),
        rows[: len(core_pairs)],
    )
    assert filter_k_core(create_df(spark, rows, RATING_SCHEMA), 3, 3).isEmpty()
