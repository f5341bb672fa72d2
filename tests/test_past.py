"""Test point-in-time features against a reference that scans all rows for each rating."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql.functions import col

from shrinkfit.functions.cuts import search_sorted, quantile_boundaries
from shrinkfit.sources.saved import load_table
from tests import odd_tables
from tests.support import to_sorted_rows

GENRES = {item: genres for item, _, genres in odd_tables.MOVIES}
# A third of the rows have an unset timestamp (0); the rest share a small range of timestamps, producing many ties.
TIED_TIMESTAMP_RATINGS = [
    (*row[:3], n % 3 and random.Random(n).randrange(200))
    for n, row in enumerate(odd_tables.COMPLETE_RATINGS)
]


def by_hand(rows):
    for user, item, rating, ts in rows:
        history = [row for row in rows if row[3] < ts]
        mu = sum(row[2] for row in history) / len(history) if history else None
        item_history, user_history = [row for row in history if row[1] == item], [
            row for row in history if row[0] == user
        ]
        groups = (
            item_history,
            user_history,
            [row for row in history if GENRES.get(row[1]) == GENRES.get(item)],
        )
        deviations = (
            sum(row[2] - mu for row in group) / (len(group) + 4.6) for group in groups
        )
        item_age_days = (
            (ts - min(row[3] for row in item_history)) / 86_400
            if item_history
            else None
        )
        yield user, item, rating, ts, mu, *map(len, groups), *deviations, item_age_days


@pytest.mark.parametrize("n_cuts", [0, 1, 2, 7, 8, 1000])
def test_search_sorted_matches_bisect_right(spark, n_cuts):
    boundaries = [3 * n - 5 for n in range(n_cuts)]
    result_df = spark.range(-9, 3 * n_cuts).select(
        "id", search_sorted(boundaries, col("id"))
    )
    assert to_sorted_rows(result_df) == [
        (value, bisect_right(boundaries, value)) for value in range(-9, 3 * n_cuts)
    ]


def test_quantile_boundaries_start_at_minimum_and_are_distinct(spark):
    values_df = spark.range(100).selectExpr("greatest(id, 60) AS x")
    (boundaries,), (empty_boundaries,) = (
        df.agg(quantile_boundaries("x", 4)).first()
        for df in (values_df, values_df.limit(0))
    )
    assert boundaries == [60, pytest.approx(75, abs=4)] and empty_boundaries == []
