"""Tests for the broadcast, shuffle and write volume of the rating jobs. All ratings are synthetic."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from shrinkfit.jobs.prepare import prepare_sets
from shrinkfit.jobs.promotion import ModelRegistry
from shrinkfit.models.effects import (
    GENRES,
    ITEM_USER,
    ITEM_USER_GENRES,
    fit,
    fit_family,
    fit_with_genres,
)
from shrinkfit.models.evaluation import paired_gains, yearly_backtest
from shrinkfit.models.leakage import leakage_report
from shrinkfit.models.learning_curve import build_nested_samples
from shrinkfit.models.search import cross_validate
from shrinkfit.models.tuning import (
    PLAIN_ITEM_USER,
    REGULARIZED_METHODS,
    evaluate,
    fit_methods,
    sweep,
)
from shrinkfit.operators import skew, upsert
from shrinkfit.operators.blocks import BlockStore
from shrinkfit.operators.core import filter_k_core
from shrinkfit.operators.lookup import (
    BLOCK_COLUMN,
    LookupTable,
    repartitioned_lookup,
    lookup,
)
from shrinkfit.operators.splits import RatingSets
from shrinkfit.plans.effects import user_genre_effects
from shrinkfit.plans.upkeep import MERGE_RATING_FEED_SQL, merge_rating_feed
from shrinkfit.streaming.job import read_feed
from shrinkfit.streaming.online import online_model
from tests.event_log import written_plans
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    get_executed_plan,
    to_sorted_rows,
    write_tables,
)

N_RATINGS = 60_000


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the ID key columns of each DataFrame passed to F.broadcast."""
    broadcast_keys = []
    original_broadcast = broadcast

    def record_broadcast(df):
        broadcast_keys.append(
            [column for column in df.columns if column in ("user_id", "item_id")]
        )
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    return broadcast_keys


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that forces the large-input code paths and treats every table as too large to broadcast."""
    monkeypatch.setattr(skew, "SCATTERED_FROM_ROWS", 0)
    return session_with_threshold(spark, -1)


def session_with_threshold(spark, threshold_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(threshold_bytes))
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def ratings(session, n=N_RATINGS):
    """Generate n ratings from 300 users, ordered by movie, with pseudo-random timestamps spanning twenty years."""
    return session.range(0, n, 1, 3).selectExpr(
        "id % 300 AS user_id",
        "id DIV 300 AS item_id",
        "(1 + pmod(hash(id), 10)) / 2 AS rating",
        "pmod(xxhash64(id), 630000000) AS ts",
    )


def movies(session):
    genres_expr = "concat('Drama', id % 5, '|Saga', id % 7) AS genres"
    return session.range(0, 200, 1, 1).selectExpr(
        "id AS item_id", "'Film (1969)' AS title", genres_expr
    )


def test_leakage_report_broadcasts_one_user_table_for_four_models(spark, broadcasts):
    split_expr = "CASE ts % 10 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split"
    assert (
        len(
            leakage_report(
                RatingSets(ratings(spark, 900).selectExpr("*", split_expr))
            ).collect()
        )
        == 6
    )
    assert broadcasts.count(["user_id"]) == 1 and broadcasts.count(["item_id"]) == 2


@pytest.mark.parametrize("hot_rows", [20, 50_000], ids=["a split user", "whole users"])
def test_repartitioned_lookup_matches_plain_lookup(large, monkeypatch, hot_rows):
    monkeypatch.setattr(
        "shrinkfit.operators.lookup.BLOCK_ROWS", 9 if hot_rows == 20 else 200
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 1.0)
    facts = [(n % 2 and n % 97 or None, n % 13 or None) for n in range(600)]
    items = {None: 1, **{n: 10 * n for n in range(3, 20)}}
    users = {None: 2, **{n: -n for n in range(50)}}
    tables = [
        LookupTable.store(
            create_df(large, mapping.items(), f"{key} BIGINT, of_{key} INT"), key
        )
        for key, mapping in (("item_id", items), ("user_id", users))
    ]
    joined = repartitioned_lookup(
        create_df(large, facts, "user_id INT, item_id BIGINT"),
        "user_id",
        len(facts),
        *tables,
    )
    result = joined.toArrow()
    assert_rows(
        result.drop_columns(BLOCK_COLUMN),
        [(user, item, items.get(item), users.get(user)) for user, item in facts],
    )
    assert result.group_by(["user_id", BLOCK_COLUMN]).aggregate([]).num_rows == len(
        {user for user, _ in facts}
    )


def sparse_values(spark):
    """Generate a sparse user-item matrix of 100 users, each with values for 200 of 1,000 movies."""
    item_id_expr = "(id DIV 100 * 5 + pmod(hash(id), 5)) AS item_id"
    return spark.range(0, 20_000, 1, 3).selectExpr(
        "id % 100 AS user_id", item_id_expr, "sin(id * id) AS value"
    )


def test_weekly_retraining_does_not_broadcast_user_table_every_week(
    spark, broadcasts, tmp_path
):
    session = session_with_threshold(spark, 2_000)
    history = ratings(session, 900)
    feed = history.selectExpr(
        "*", "timestamp_seconds(item_id * 7 * 86400) AS received_at"
    )
    assert (
        ModelRegistry(session, str(tmp_path))
        .catch_up(history, movies(session), feed)
        .count()
        == 3
    )
    assert broadcasts.count(["user_id"]) <= 2


def test_backtest_does_not_shuffle_effects_with_ratings(large, event_log):
    with event_log.measured(large) as metrics:
        assert len(yearly_backtest(ratings(large)).collect()) == 19
    assert metrics["shuffle.write.recordsWritten"] < 1.5 * N_RATINGS


def test_user_genre_effects_are_aggregated_within_user_partitions(
    large, event_log, tmp_path
):
    for name, df in (("ratings", ratings(large)), ("movies", movies(large))):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    effects_df = user_genre_effects(large, str(tmp_path))
    with event_log.measured(large) as metrics:
        assert len(effects_df.collect()) == 300 * 12
    assert metrics["shuffle.write.recordsWritten"] < N_RATINGS + 300 * 12


def test_nested_samples_do_not_persist_full_sampling_keys(spark, event_log):
    with event_log.measured(spark) as metrics:
        assert build_nested_samples(ratings(spark), [10, 100])[1] == [
            N_RATINGS // 10,
            N_RATINGS,
        ]
    assert metrics["output.bytesWritten"] < 20 * N_RATINGS


def test_cross_validation_shuffles_ratings_once(large, event_log):
    with event_log.measured(large) as metrics:
        assert [
            row.n_scored
            for row in cross_validate(ratings(large), grid=[3, 4]).collect()
        ] == [N_RATINGS] * 2
    assert metrics["shuffle.write.recordsWritten"] < 1.5 * N_RATINGS


def test_k_core_does_not_persist_edges_to_nodes_pruned_in_first_pass(spark, event_log):
    with event_log.measured(spark) as metrics:
        assert filter_k_core(ratings(spark, 3_000)).isEmpty()
    assert metrics["output.recordsWritten"] == 2 * 3_000


def test_lookup_runs_shuffle_join_before_broadcast_join(spark):
    session = session_with_threshold(spark, 10_000)
    items = LookupTable.store(
        session.range(200).selectExpr("id AS item_id", "sha2(string(id), 512) AS tag"),
        "item_id",
    )
    users = LookupTable.store(
        session.range(3_000).selectExpr("id AS user_id", "id AS found"), "user_id"
    )
    joined = lookup(ratings(session), items, users)
    assert joined.columns == ["user_id", "item_id", "rating", "ts", "tag", "found"]
    assert get_executed_plan(joined).index("BroadcastHashJoin") < get_executed_plan(
        joined
    ).index("ShuffledHashJoin")
    assert (
        joined.where("found = user_id AND tag = sha2(string(item_id), 512)").count()
        == N_RATINGS
    )


def test_grid_fit_shuffles_ratings_once_for_user_aggregates(large, event_log):
    with event_log.measured(large) as metrics:
        assert (
            fit_family(ratings(large), ITEM_USER, [(lam, lam) for lam in range(10)])
            .tables[1]
            .n_rows
            == 300
        )
    assert metrics["shuffle.write.recordsWritten"] < 1.5 * N_RATINGS


def test_multiple_scoring_passes_share_one_broadcast_budget(spark, broadcasts):
    ratings_df = ratings(session_with_threshold(spark, 2_000), 900)
    single_pass, multi_pass = (
        evaluate(ratings_df, ratings_df, {PLAIN_ITEM_USER: 0.0}, n_scorings=n)
        for n in (1, 2)
    )
    assert_rows(multi_pass, single_pass.collect())
    assert broadcasts.count(["user_id"]) == 1


def test_each_block_and_strip_pair_runs_in_separate_task(spark):
    blocks = BlockStore.store(
        spark.range(50),
        spark.range(0),
        "id",
        2,
        lambda rows, _: {"id": rows["id"].to_numpy()},
    )
    assert_rows(
        blocks.meet(
            blocks, lambda _, strip: [pa.table({"n": [len(list(strip))]})], "n BIGINT"
        ),
        [(1,)] * 4,
    )


def test_prepare_sets_splits_and_writes_without_sorting(spark, event_log, tmp_path):
    with written_plans(event_log, spark) as plans:
        assert (
            prepare_sets(
                ratings(spark, 3_000), movies(spark), str(tmp_path)
            ).labelled.count()
            == 3_000
        )
    assert len(plans) == 4 and not any("Sort" in plan for plan in plans)


def test_prepare_sets_writes_compact_output(spark, event_log, tmp_path):
    with event_log.measured(spark) as metrics:
        assert (
            prepare_sets(ratings(spark), movies(spark), str(tmp_path)).labelled.count()
            == N_RATINGS
        )
    assert metrics["output.bytesWritten"] < 20 * N_RATINGS


def test_merge_shuffles_existing_ratings_only_for_bucketing(
    spark, event_log, monkeypatch, tmp_path
):
    monkeypatch.setattr(upsert, "BUCKET_ROWS", N_RATINGS // 3)
    history = ratings(spark).collect()
    feed = [
        (n, user + n % 2 * 300, item, 3.0, 300_000_000, 0)
        for n, (user, item, *_) in enumerate(history[::31])
    ]
    duplicates = [(*row[:2], 5.0, row.ts) for row in history[:99]]
    data_dir = write_tables(tmp_path, ratings=history + duplicates, rating_feed=feed)
    session = session_with_threshold(spark, 2_000)
    with event_log.measured(session) as metrics:
        assert_matches_sql(
            merge_rating_feed(session, data_dir), data_dir, MERGE_RATING_FEED_SQL
        )
    assert metrics["shuffle.write.recordsWritten"] < 1.6 * N_RATINGS


def test_online_model_shuffles_each_rating_once_per_effect(
    large, event_log, monkeypatch, tmp_path
):
    feed = ratings(large, 12_000).selectExpr(
        "user_id + 300 * item_id AS feed_id",
        "IF(ts % 7 = 0, 0, user_id) AS user_id",
        "IF(ts % 5 = 0, 0, item_id) AS item_id",
        "rating",
        "ts",
        "timestamp_seconds(ts % 360000) AS received_at",
    )
    feed.write.parquet(str(tmp_path / "feed"))
    model = fit_with_genres(ratings(large, 900), movies(large))

    def run_online_model(output_name):
        return online_model(
            read_feed(large, str(tmp_path / "feed")), model, str(tmp_path / output_name)
        ).catch_up()

    with event_log.measured(large) as metrics:
        baseline = to_sorted_rows(run_online_model("plain"))
    assert (
        len(baseline) == 12_000 and metrics["shuffle.write.recordsWritten"] < 4 * 12_000
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 1.0)
    assert_rows(run_online_model("hot"), baseline)


def test_grid_fit_shares_one_shuffle_for_user_and_genre_aggregates(
    spark, event_log, monkeypatch
):
    def fit_genre_effects(session):
        grid = [(lam,) * (2 + lam % 2) for lam in range(10)]
        family = fit_family(
            ratings(session), ITEM_USER_GENRES, grid, movies(session).drop("title")
        )
        return to_sorted_rows(family.model(3, 3).table(GENRES).rows)

    expected = fit_genre_effects(spark)
    session = session_with_threshold(spark, 2_000)
    monkeypatch.setattr(skew, "SCATTERED_FROM_ROWS", 0)
    with event_log.measured(session) as metrics:
        actual = fit_genre_effects(session)
    assert_rows(
        create_df(spark, actual, "genres STRING, n_g BIGINT, b_g DOUBLE"), expected
    )
    assert metrics["shuffle.write.recordsWritten"] < 1.5 * N_RATINGS


def test_fit_methods_does_not_shuffle_ratings_when_one_user_effect_is_broadcastable(
    spark, event_log
):
    session = session_with_threshold(spark, 2_000)
    with event_log.measured(session) as metrics:
        fitted = fit_methods(
            ratings(session),
            dict(zip(REGULARIZED_METHODS, (1.0, 2.0, 3.0))),
            movies(session),
        )
    assert metrics["shuffle.write.recordsWritten"] < N_RATINGS / 10
    baseline = fit_with_genres(ratings(spark), movies(spark), 3.0)
    assert_rows(
        fitted.model(REGULARIZED_METHODS[-1]).table(GENRES).rows,
        baseline.table(GENRES).rows.collect(),
    )


def test_paired_gains_fits_genre_effects_without_joining_genres_to_ratings(
    spark, event_log, broadcasts
):
    session = session_with_threshold(spark, 2_000)
    with event_log.measured(session) as metrics:
        gains = paired_gains(
            ratings(session), ratings(session, 900), movies(session)
        ).toArrow()
    assert metrics["shuffle.write.recordsWritten"] < N_RATINGS / 10
    assert broadcasts.count(["item_id"]) == 2
    assert_rows(
        gains,
        paired_gains(ratings(spark), ratings(spark, 900), movies(spark)).collect(),
    )


def test_genre_model_shuffles_ratings_once_when_broadcast_is_disabled(
    spark, large, event_log
):
    with event_log.measured(large) as metrics:
        model = fit_with_genres(ratings(large), movies(large))
    assert metrics["shuffle.write.recordsWritten"] < 1.5 * N_RATINGS
    for table, expected in zip(
        model.tables, fit_with_genres(ratings(spark), movies(spark)).tables, strict=True
    ):
        assert_rows(table.rows, expected.rows.collect())


def test_sweep_keeps_user_aggregates_colocated_with_ratings(spark, event_log):
    session = session_with_threshold(spark, 20_000)
    n_users = N_RATINGS // 6
    train = ratings(session).withColumn(
        "user_id", expr(f"(300 * item_id + user_id) % {n_users}")
    )
    test = train.where("ts % 10 = 0")
    with event_log.measured(session) as metrics:
        assert (
            sweep(train, test, REGULARIZED_METHODS, movies(session))
            .where("is_best")
            .count()
            == 3
        )
    # Shuffling or writing the per-user sums would by itself cost 80 bytes per rating.
    assert (
        metrics["shuffle.write.bytesWritten"] + metrics["output.bytesWritten"]
        < 25 * N_RATINGS
    )
    assert metrics["shuffle.write.recordsWritten"] < 1.2 * N_RATINGS


@pytest.mark.parametrize("hot_rows", [20, 50_000], ids=["a split user", "whole users"])
def test_blockwise_sweep_matches_sweep_from_materialized_tables(
    spark, large, monkeypatch, hot_rows
):
    def make_train_test(session):
        key_exprs = (
            "nullif(IF(ts % 2 = 0, 0, user_id), 7) AS user_id",
            "nullif(item_id, 2) AS item_id",
        )
        ratings_df = ratings(session, 1_800).selectExpr(*key_exprs, "rating", "ts")
        return ratings_df, ratings_df.where("ts % 3 = 0 OR user_id IS NULL")

    method, (train, test) = REGULARIZED_METHODS[-1], make_train_test(spark)
    family = fit_family(
        train,
        method.terms,
        map(method.candidate, method.grid),
        movies(spark).drop("title"),
    )
    grid_points = [(method.candidate(lam), {"lam": f"{lam}D"}) for lam in method.grid]
    expected = (
        family.errors(family.attach(test), grid_points)
        .where("rmse > 0")
        .select("lam", "rmse")
        .collect()
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 1.0)
    assert_rows(
        sweep(*make_train_test(large), [method], movies(large)).select("lam", "rmse"),
        expected,
    )


def test_evaluate_shuffles_holdout_ratings_once_when_movies_are_not_broadcastable(
    spark, event_log
):
    def compute_errors(session):
        return to_sorted_rows(
            evaluate(
                ratings(session),
                ratings(session),
                {REGULARIZED_METHODS[-1]: 3.0},
                movies(session),
            )
        )

    # Only the genre effects table fits under this broadcast threshold.
    session = session_with_threshold(spark, 500)
    with event_log.measured(session) as metrics:
        (actual,) = compute_errors(session)
    assert metrics["shuffle.write.recordsWritten"] < 2.2 * N_RATINGS
    assert actual == pytest.approx(compute_errors(spark)[0], abs=1e-9)
