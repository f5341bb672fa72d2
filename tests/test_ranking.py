import random

import pytest

from shrinkfit.operators.ranking import (
    flag_best,
    get_top_k_per_group,
    with_global_rank,
    with_running_sums,
)
from shrinkfit.operators.unseen import get_top_k_unseen
from tests.support import assert_rows, create_df, get_executed_plan


def check_row_numbers(spark):
    sorted_names = [None, "", "B", "a", "\uffee", "\U0001f3ac"]
    rows = [(number, name) for number in range(50) for name in sorted_names]
    shuffled_df = create_df(
        spark, random.Random(1).sample(rows, len(rows)), "number INT, name STRING"
    )
    assert_rows(
        with_global_rank(shuffled_df, ["number", "name"]),
        [(*row, rank) for rank, row in enumerate(rows, start=1)],
    )


def test_global_rank_orders_by_code_point_with_nulls_first(spark):
    check_row_numbers(spark)


def test_flag_best_ignores_floating_point_noise_and_nulls(spark):
    curve_df = create_df(
        spark,
        [(0.0, None), (1.0, 2.0), (2.0, 1 + 1e-12), (3.0, 1.0)],
        "lam DOUBLE, rmse DOUBLE",
    )
    assert [
        row.lam
        for row in flag_best(curve_df, "rmse", ["lam"]).where("is_best").collect()
    ] == [2.0]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        get_top_k_per_group(
            spark.range(100).selectExpr("id", "id % 2 AS side"), ["side"], ["id"], 3
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("k", [10, 70])
def test_top_k_unseen_is_exact_for_heavy_raters(spark, k):
    items = random.Random(2).sample(range(1_000), 400)
    seen_by_user = {
        1: [],
        2: items[:55] * 2,
        3: items[:64] + items[70:300],
        4: items[:397],
        5: items,
        6: [item for index, item in enumerate(items) if index % 50],
        7: items[64:] + [-1],
    }
    interactions = [
        (user, item) for user, seen_items in seen_by_user.items() for item in seen_items
    ]
    top_k_df = get_top_k_unseen(
        create_df(spark, [(user,) for user in seen_by_user], "user_id BIGINT"),
        create_df(
            spark, [(99, items[0]), *interactions], "user_id BIGINT, item_id BIGINT"
        ),
        create_df(
            spark, list(enumerate(items, start=1)), "place BIGINT, item_id BIGINT"
        ),
        k,
    )
    unseen_by_user = {
        user: [item for item in items if item not in seen_items][:k]
        for user, seen_items in seen_by_user.items()
    }
    assert_rows(
        top_k_df,
        [
            (user, *entry)
            for user, unseen_items in unseen_by_user.items()
            for entry in enumerate(unseen_items, start=1)
        ],
    )


def test_running_sums_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = with_running_sums(session.range(100), ["id"], n="1", total="id / 2")
    assert_rows(result_df, [(n, n + 1, n * (n + 1) / 4) for n in range(100)])
