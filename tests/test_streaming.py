"""Streaming jobs must give the same result regardless of micro-batch boundaries, and after a crash before commit."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import repeat

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shrinkfit.models.effects import fit, fit_with_genres
from shrinkfit.operators import frames, upsert
from shrinkfit.plans import streams
from shrinkfit.sources.saved import LogTable
from shrinkfit.sources.tables import (
    FEED_SCHEMA,
    MOVIE_SCHEMA,
    read_rating_history,
    movies,
)
from shrinkfit.streaming import ingest, online, profiles, scoring
from shrinkfit.streaming.job import read_feed, read_landed_lines
from tests import brute_force, odd_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    append_table_file,
    create_df,
    write_tables,
)

JOBS = {
    "latest_ratings": lambda feed, ratings, movies_df, out: ingest.latest_ratings(
        feed, out
    ),
    "item_activity": lambda feed, ratings, movies_df, out: profiles.item_activity(
        feed, out
    ),
    "genre_weeks": lambda feed, ratings, movies_df, out: profiles.genre_weeks(
        feed, movies_df, out
    ),
    "user_effects": lambda feed, ratings, movies_df, out: scoring.user_effects(
        feed, fit(ratings), out
    ),
    "daily_rmse": lambda feed, ratings, movies_df, out: scoring.daily_errors(
        feed, fit(ratings), out
    ),
    "score_feed": lambda feed, ratings, movies_df, out: scoring.prediction_log(
        feed, fit_with_genres(ratings, movies_df), out
    ),
}
LEARNING_JOBS = {
    "online_model": lambda feed, ratings, movies_df, out: online.online_model(
        feed, fit_with_genres(ratings, movies_df), out
    ),
}


def run_with_crash_and_replay(job, write_batch, batches):
    """Process three batches in turn. The second writes its output, fails before Spark commits it, and is replayed."""

    def write_then_fail(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise InterruptedError

    write_batch(0, batches[0])
    job.catch_up()
    write_batch(1, batches[1])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(job, handle=write_then_fail).catch_up()
    write_batch(2, batches[2])
    return job.catch_up()


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def land_feed(landing):
    return lambda file_id, rows: pq.write_table(
        arrow_table(rows, FEED_SCHEMA), landing / f"{file_id}.parquet"
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_order_batching_and_replay(
    spark, odd_dir, tmp_path, landing, land_feed, name
):
    feed = read_feed(spark, str(landing))
    job = JOBS[name](
        feed,
        read_rating_history(spark, odd_dir),
        movies(spark, odd_dir),
        str(tmp_path / "out"),
    )
    shuffled = random.Random(4).sample(odd_tables.FEED, len(odd_tables.FEED))
    result = run_with_crash_and_replay(
        job, land_feed, [shuffled[offset::3] for offset in range(3)]
    )
    assert_matches_sql(result, odd_dir, getattr(streams, f"STREAM_{name.upper()}_SQL"))


def test_lines_are_appended_or_quarantined_exactly_once(spark, tmp_path, landing):
    def write_lines(file_id, lines):
        (landing / f"{file_id}.dat").write_text("\n".join(lines))

    movies_df = create_df(spark, [(8, "Listed", "Saga")], MOVIE_SCHEMA)
    job = ingest.ingest_enriched_ratings(
        read_landed_lines(spark, str(landing)), movies_df, str(tmp_path / "out")
    )
    result = run_with_crash_and_replay(
        job, write_lines, [["7::8::4::1", "7::9::0.5::2", "not a rating"]] * 3
    )
    assert_rows(
        result,
        [(7, 8, 4.0, 1_000_000, "Listed", "Saga"), (7, 9, 0.5, 2_000_000, None, None)]
        * 3,
    )
    quarantine = LogTable(
        spark, str(tmp_path / "out" / "quarantine"), "file STRING, line STRING"
    ).load()
    assert_rows(
        quarantine, [(f"{file_id}.dat", "not a rating") for file_id in range(3)]
    )


def test_each_rating_lines_file_is_ingested_exactly_once(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "data"
    lines = odd_tables.TABLES["rating_lines"]
    append_table_file(data_dir, "movie_lines", odd_tables.TABLES["movie_lines"])
    for batch in (lines[::2], lines[1::2]):
        append_table_file(data_dir, "rating_lines", batch)
        streams.stream_ingest_ratings(spark, str(data_dir), str(tmp_path / "out"))
    rerun_result = streams.stream_ingest_ratings(
        spark, str(data_dir), str(tmp_path / "out")
    )
    assert_matches_sql(rerun_result, odd_dir, streams.STREAM_INGEST_RATINGS_SQL)


def test_overwritten_single_file_source_raises_instead_of_being_skipped(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, rating_feed=odd_tables.FEED[:10])
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert streams.stream_score_feed(spark, data_dir, output_dir).count() == 10
    with pytest.raises(ValueError, match="has changed since it was read"):
        streams.stream_score_feed(
            spark, write_tables(tmp_path, rating_feed=odd_tables.FEED), output_dir
        )


def test_overwritten_file_in_source_directory_raises(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    for batch in (odd_tables.FEED[:10], odd_tables.FEED[10:20]):
        last_file = append_table_file(data_dir, "rating_feed", batch)
        streams.stream_latest_ratings(spark, str(data_dir), output_dir)
    last_file.write_bytes(
        append_table_file(
            tmp_path / "other", "rating_feed", odd_tables.FEED[10:]
        ).read_bytes()
    )
    with pytest.raises(
        ValueError, match=f"{last_file.name} has changed since it was read"
    ):
        streams.stream_latest_ratings(spark, str(data_dir), output_dir)


def resume_with_corrupted_history(spark, query, base_dir):
    """Run a query on the first half of the feed, corrupt the ratings and movies tables, then resume with the rest."""
    data_dir = base_dir / "data"
    sorted_feed = sorted(odd_tables.FEED, key=lambda row: row[5])
    static_files = [
        append_table_file(data_dir, name, odd_tables.TABLES[name])
        for name in ("ratings", "movies")
    ]
    append_table_file(data_dir, "rating_feed", sorted_feed[:150])
    query(spark, str(data_dir), str(base_dir / "out"))
    for path in static_files:
        path.write_text("no longer readable")
    append_table_file(data_dir, "rating_feed", sorted_feed[150:])
    return query(spark, str(data_dir), str(base_dir / "out"))


@pytest.mark.parametrize(
    "name", ["stream_user_effects", "stream_score_feed", "stream_daily_rmse"]
)
def test_restart_reuses_initial_model(spark, odd_dir, tmp_path, name):
    result = resume_with_corrupted_history(spark, getattr(streams, name), tmp_path)
    assert_matches_sql(result, odd_dir, getattr(streams, f"{name.upper()}_SQL"))


def test_uses_rocksdb_state_store_regardless_of_session_config(
    spark, odd_dir, tmp_path
):
    streams.stream_latest_ratings(spark, odd_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_arriving_ratings_are_written_to_late_table(spark, odd_dir, tmp_path):
    streams.stream_genre_weeks(spark, odd_dir, str(tmp_path))
    late_ids = [
        (feed_id,)
        for feed_id, *_, ts, received_at in odd_tables.COMPLETE_FEED
        if received_at
        > odd_tables.NEW_YEAR + timedelta(days=7, seconds=ts - odd_tables.FEED_START)
    ]
    assert_rows(
        LogTable(spark, str(tmp_path / "late"), "feed_id BIGINT").load(), late_ids
    )


def test_running_stream_picks_up_new_files(
    spark, odd_dir, tmp_path, landing, land_feed
):
    job = ingest.latest_ratings(read_feed(spark, str(landing)), str(tmp_path / "out"))
    queries = job.start("100 milliseconds")
    try:
        land_feed("_incoming", odd_tables.FEED)
        (landing / "_incoming.parquet").rename(landing / "landed.parquet")
        queries.processAllAvailable()
    finally:
        queries.stop()
    assert_matches_sql(job.result(), odd_dir, streams.STREAM_LATEST_RATINGS_SQL)


def reference_online_predictions(feed=odd_tables.COMPLETE_FEED, lam=4.6):
    """Yield (feed_id, pred) from a pure-Python model that predicts each hour's ratings before training on them."""
    genres_by_item = {item: genres for item, _, genres in odd_tables.MOVIES}
    mu = brute_force.fit(odd_tables.COMPLETE_RATINGS)[0]
    residuals = defaultdict(list)

    def effect_keys(user, item):
        return [("item", item), ("user", user), ("genres", genres_by_item.get(item))]

    def compute_effects(keys):
        return [sum(residuals[key]) / (len(residuals[key]) + lam) for key in keys]

    for level in range(3):
        for user, item, rating, _ in odd_tables.COMPLETE_RATINGS:
            residuals[effect_keys(user, item)[level]].append(
                rating - mu - sum(compute_effects(effect_keys(user, item)[:level]))
            )
    rows_by_hour = brute_force.group_by_key(
        (row[5].timestamp() // 3600, row) for row in feed
    )
    for hour in sorted(rows_by_hour):
        for (feed_id, user, item, rating, *_), prior_effects in [
            (row, compute_effects(effect_keys(*row[1:3]))) for row in rows_by_hour[hour]
        ]:
            yield feed_id, mu + sum(prior_effects)
            for level, key in enumerate(effect_keys(user, item)):
                residuals[key].append(rating - mu - sum(prior_effects[:level]))


def test_online_model_predicts_before_updating_and_reuses_initial_fit_on_restart(
    spark, tmp_path
):
    result = resume_with_corrupted_history(spark, streams.stream_online_model, tmp_path)
    assert_rows(result.select("feed_id", "pred"), reference_online_predictions())


def test_online_model_handles_replay_hours_split_across_batches_and_late_data(
    spark, odd_dir, tmp_path, landing, land_feed
):
    def with_received_at(rows, minutes):
        return [
            (*row[:5], odd_tables.NEW_YEAR + timedelta(minutes=n))
            for row, n in zip(rows, minutes)
        ]

    on_time = with_received_at(odd_tables.COMPLETE_FEED, range(300))
    late = odd_tables.COMPLETE_FEED[300:]
    model = fit_with_genres(read_rating_history(spark, odd_dir), movies(spark, odd_dir))
    job = online.online_model(
        read_feed(spark, str(landing)), model, str(tmp_path / "out")
    )
    result = run_with_crash_and_replay(
        job,
        land_feed,
        [
            on_time[:90],
            on_time[90:200],
            on_time[200:] + with_received_at(late, repeat(0)),
        ],
    )
    assert_rows(
        result.select("feed_id", "pred"),
        reference_online_predictions(on_time + with_received_at(late, repeat(199))),
    )


def test_running_online_model_carries_state_across_batches(
    spark, odd_dir, tmp_path, landing, land_feed
):
    sorted_feed = sorted(odd_tables.FEED, key=lambda row: row[5])
    model = fit_with_genres(read_rating_history(spark, odd_dir), movies(spark, odd_dir))
    job = online.online_model(
        read_feed(spark, str(landing)), model, str(tmp_path / "out")
    )
    land_feed(0, sorted_feed[:150])
    queries = job.start("100 milliseconds")
    try:
        queries.job.processAllAvailable()
        land_feed("_incoming", sorted_feed[150:])
        (landing / "_incoming.parquet").rename(landing / "landed.parquet")
        for query in queries:
            query.processAllAvailable()
    finally:
        queries.stop()
    assert_rows(job.result().select("feed_id", "pred"), reference_online_predictions())


def make_single_rating_feed(keys, first_id=0):
    """Build one feed row per key, used as both user and item ID. Each range of 1,000 keys falls in its own week."""
    timestamps = [
        odd_tables.FEED_START + key // 1000 * odd_tables.SECONDS_PER_WEEK + first_id
        for key in keys
    ]
    return [
        (first_id + key, key, key, 4.0, ts, odd_tables.NEW_YEAR)
        for key, ts in zip(keys, timestamps)
    ]


@pytest.mark.parametrize(
    "name", ["user_effects", "item_activity", "genre_weeks", "online_model"]
)
def test_batch_touching_every_bucket_avoids_full_scan(
    spark, event_log, landing, land_feed, monkeypatch, name
):
    monkeypatch.setattr(upsert, "BUCKET_ROWS", 3_000)
    monkeypatch.setattr(frames, "SMALL_INPUT_BYTES", 0)
    ratings = spark.range(30_000).selectExpr(
        "id AS user_id", "id % 9 AS item_id", "1D + id % 4 AS rating", "0L AS ts"
    )
    inputs = (
        read_feed(spark, str(landing)),
        ratings,
        create_df(spark, odd_tables.MOVIES, MOVIE_SCHEMA),
    )
    job = (JOBS | LEARNING_JOBS)[name](*inputs, str(landing.parent / "out"))
    land_feed(0, make_single_rating_feed(range(30_000)))
    job.catch_up()
    land_feed(1, make_single_rating_feed(range(150), first_id=30_000))
    with event_log.measured(spark) as metrics:
        job.catch_up()
    assert 0 < metrics["input.recordsRead"] < 3_000


def test_batch_prunes_unaffected_week_partitions(spark, tmp_path, landing, land_feed):
    job = profiles.genre_weeks(
        read_feed(spark, str(landing)),
        create_df(spark, [], MOVIE_SCHEMA),
        str(tmp_path / "out"),
    )
    land_feed(0, make_single_rating_feed([1, 2, 1001]))
    job.catch_up()
    (other_week_file,) = tmp_path.glob("out/weeks/*/*/part=2024-01-08/*.parquet")
    original_bytes = other_week_file.read_bytes()
    other_week_file.write_text("unreadable for a while")
    land_feed(1, make_single_rating_feed([2, 3], first_id=2000))
    job.catch_up()
    other_week_file.write_bytes(original_bytes)
    assert_rows(
        job.result().selectExpr("day(week_start)", "n_ratings", "n_items"),
        [(1, 4, 3), (8, 1, 1)],
    )
