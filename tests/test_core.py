from collections import Counter

from shrinkfit.operators import core
from shrinkfit.sources.tables import RATING_SCHEMA
from tests.odd_tables import COMPLETE_RATINGS
from tests.support import assert_rows, create_df


def reference_k_core(rows, min_items, min_users):
    while True:
        user_degrees, item_degrees = (
            Counter(ids) for ids in zip(*{row[:2] for row in rows})
        )
        remaining = [
            row
            for row in rows
            if user_degrees[row[0]] >= min_items and item_degrees[row[1]] >= min_users
        ]
        if remaining in (rows, []):
            return remaining
        rows = remaining


def make_chain_ratings(length):
    """Build a user-item path attached to item 0. With both thresholds at 2, each iteration prunes one node."""
    return [
        (-n, item, 3.0, 0) for n in range(1, length // 2 + 1) for item in (1 - n, -n)
    ]


def test_k_core_matches_reference(spark):
    expected = reference_k_core(COMPLETE_RATINGS, 15, 12)
    assert 0 < len(expected) < len(COMPLETE_RATINGS)
    assert_rows(
        core.filter_k_core(create_df(spark, COMPLETE_RATINGS, RATING_SCHEMA), 15, 12),
        expected,
    )


def test_chain_is_fully_pruned_across_edge_table_rebuilds(spark):
    core_ratings = [(user, item, 3.0, 0) for user in (0, 1) for item in (0, 1)]
    assert_rows(
        core.filter_k_core(
            create_df(spark, core_ratings + make_chain_ratings(12), RATING_SCHEMA), 2, 2
        ),
        core_ratings,
    )


def test_each_iteration_reads_a_small_fraction_of_edges(spark, event_log, monkeypatch):
    monkeypatch.setattr(core, "BUCKET_LINKS", 1_400)
    dense_df = spark.range(20_000).selectExpr(
        "id % 200 AS user_id", "id DIV 200 AS item_id", "3D AS rating", "0L AS ts"
    )
    records_read = []
    for length in (2, 42):
        with event_log.measured(spark) as metrics:
            assert (
                core.filter_k_core(
                    dense_df.union(
                        create_df(spark, make_chain_ratings(length), RATING_SCHEMA)
                    ),
                    2,
                    2,
                ).count()
                == 20_000
            )
        records_read.append(metrics["input.recordsRead"])
    assert 0 < (records_read[1] - records_read[0]) / 40 < 40_000 / 20
