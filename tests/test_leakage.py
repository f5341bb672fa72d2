from shrinkfit.models.leakage import leakage_report
from shrinkfit.operators.splits import RatingSets
from shrinkfit.plans import splitting
from shrinkfit.sources.tables import RATING_SCHEMA
from tests import brute_force, odd_tables
from tests.support import assert_rows, create_df


def error(train_rows, holdout_rows):
    mu, item_effects, user_effects = brute_force.fit(train_rows)
    return brute_force.root_mean_square(
        r - mu - item_effects.get(item, 0) - user_effects.get(user, 0)
        for user, item, r, _ in holdout_rows
    )


def test_leakage_audit_matches_reference_refits(spark, odd_dir):
    labelled_rows = brute_force.nested_split(odd_tables.COMPLETE_RATINGS)
    expected = []
    for holdout_split, train_splits in (
        ("test", ["train"]),
        ("validation", ["train", "test"]),
    ):
        holdout_rows, train_rows = (
            [row[:4] for row in labelled_rows if row[4] in labels]
            for labels in ([holdout_split], train_splits)
        )
        leaked_pairs = {row[:2] for row in holdout_rows} & {
            row[:2] for row in train_rows
        }
        purged_train_rows = [row for row in train_rows if row[:2] not in leaked_pairs]
        groups = brute_force.group_by_key(
            ("same_pair" if row[:2] in leaked_pairs else "none", row)
            for row in holdout_rows
        ) | {"all": holdout_rows}
        for overlap, rows in groups.items():
            rmses = error(train_rows, rows), error(purged_train_rows, rows)
            expected.append(
                (
                    holdout_split,
                    overlap,
                    len(rows),
                    len(rows) / len(holdout_rows),
                    *rmses,
                )
            )
    assert_rows(splitting.audit_holdout_leakage(spark, odd_dir), expected)


def test_undefined_metrics_are_null(spark):
    rows = [(1, 1, 3.0, 0, "train"), (1, 1, 5.0, 1, "test")]
    report_df = leakage_report(
        RatingSets(create_df(spark, rows, f"{RATING_SCHEMA}, split STRING"))
    )
    expected_test = [
        ("test", overlap, 1, 1.0, 2.0, None) for overlap in ("same_pair", "all")
    ]
    expected_validation = [
        ("validation", overlap, 0, None, None, None)
        for overlap in ("same_pair", "none", "all")
    ]
    assert_rows(
        report_df,
        [*expected_test, ("test", "none", 0, 0.0, None, None), *expected_validation],
    )
