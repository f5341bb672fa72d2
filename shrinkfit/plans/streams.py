"""Streaming queries, each of which runs until all available input is processed.

When rerun with the same ``output_dir``, a query processes only new files. The first run fits and saves
the model; later runs load it and need neither the history nor the catalogue.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.models.effects import EffectsModel, fit, fit_with_genres
from shrinkfit.models.storage import load_or_fit
from shrinkfit.operators.parsing import parse_movies
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.folders import resolve_append_only_path, resolve_output_folder
from shrinkfit.sources.tables import read_rating_history, movies, read_table
from shrinkfit.streaming import ingest, profiles, scoring
from shrinkfit.streaming.job import StreamJob, land_lines, read_feed, read_landed_lines
from shrinkfit.streaming.online import online_model

_ARRIVAL_DAY = (
    "(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER))"
)


def _read_feed_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_feed(
        spark, resolve_append_only_path(spark, data_dir, "rating_feed", folder)
    )


def _run_with_frozen_model(
    job: Callable[[DataFrame, EffectsModel, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    with_genres: bool,
) -> DataFrame:
    def fit_initial_model() -> EffectsModel:
        ratings = read_rating_history(spark, data_dir)
        return (
            fit_with_genres(ratings, movies(spark, data_dir))
            if with_genres
            else fit(ratings)
        )

    folder = resolve_output_folder(spark, output_dir)
    model = load_or_fit(spark, f"{folder}/model", fit_initial_model)
    return job(_read_feed_stream(spark, data_dir, folder), model, folder).catch_up()


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the archive's ratings in the landing folder and append each valid line to the enriched table exactly once."""
    folder = resolve_output_folder(spark, output_dir)
    lines_path = resolve_append_only_path(spark, data_dir, "rating_lines", folder)
    lines_stream = read_landed_lines(
        spark, land_lines(spark, lines_path, f"{folder}/landing")
    )
    return ingest.ingest_enriched_ratings(
        lines_stream, parse_movies(read_table(spark, data_dir, "movie_lines")), folder
    ).catch_up()


STREAM_INGEST_RATINGS_SQL = sql.build_statement(
    sql.ARCHIVE_CTES,
    "SELECT user_id, item_id, rating, to_timestamp(ts) AS rated_at, title, genres FROM archive",
)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and movie from a feed with late, duplicate and updated ratings."""
    folder = resolve_output_folder(spark, output_dir)
    return ingest.latest_ratings(
        _read_feed_stream(spark, data_dir, folder), folder
    ).catch_up()


STREAM_LATEST_RATINGS_SQL = sql.build_statement(
    sql.RATED_CTES,
    """
    SELECT user_id, item_id, last(rating ORDER BY ts, rating) AS rating, max(ts) AS ts, count(*) AS n_deliveries,
        max(received_at) AS last_received_at
    FROM feed GROUP BY user_id, item_id""",
)


def stream_item_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate rating count, mean and time span per movie over the deduplicated feed."""
    folder = resolve_output_folder(spark, output_dir)
    return profiles.item_activity(
        _read_feed_stream(spark, data_dir, folder), folder
    ).catch_up()


STREAM_ITEM_ACTIVITY_SQL = sql.build_statement(
    sql.RATED_CTES,
    """
    SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts,
        (max(ts) - min(ts)) / 86400 AS time_span, count(*) < 5 AS is_sparse
    FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM feed) GROUP BY item_id""",
)


def stream_genre_weeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ratings by week and main genre, dropping those that arrive more than seven days late."""
    folder = resolve_output_folder(spark, output_dir)
    return profiles.genre_weeks(
        _read_feed_stream(spark, data_dir, folder), movies(spark, data_dir), folder
    ).catch_up()


STREAM_GENRE_WEEKS_SQL = sql.build_statement(
    sql.RATED_CTES,
    f"""
    SELECT CAST(date_trunc('week', {sql.RATING_DAY}) AS DATE) AS week_start, main_genre, count(*) AS n_ratings,
        count(DISTINCT item_id) AS n_items, n_ratings / n_items AS rate, avg(rating) AS avg_rating
    FROM feed WHERE epoch_us(received_at) <= (ts + 604800) * 1000000 GROUP BY 1, 2""",
)


def stream_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user effects with item effects frozen, so new users get personalized predictions without a refit."""
    return _run_with_frozen_model(
        scoring.user_effects, spark, data_dir, output_dir, with_genres=False
    )


STREAM_USER_EFFECTS_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(),
    """
    SELECT user_id, count(*) - count(feed_id) AS n_history, count(feed_id) AS n_feed,
        sum(rating - (SELECT avg(rating) FROM history) - coalesce(b_i, 0)) / (count(*) + 4.6) AS b_u
    FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM feed) LEFT JOIN fit_items USING (item_id)
    GROUP BY user_id HAVING n_feed > 0""",
)


def stream_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the item, user and genre model's prediction and residual for every feed record."""
    return _run_with_frozen_model(
        scoring.prediction_log, spark, data_dir, output_dir, with_genres=True
    )


STREAM_SCORE_FEED_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(),
    "deliveries AS (SELECT * FROM rating_feed LEFT JOIN movies USING (item_id))",
    sql.scoring_ctes("deliveries"),
    """
    SELECT feed_id, mu + b_i + b_u + b_g AS pred, e3 AS residual
    FROM deliveries LEFT JOIN scored_deliveries USING (feed_id)""",
)


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the deployed item and user model's RMSE and cold-start count by rating date."""
    return _run_with_frozen_model(
        scoring.daily_errors, spark, data_dir, output_dir, with_genres=False
    )


STREAM_DAILY_RMSE_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(),
    sql.scoring_ctes("feed"),
    f"""
    SELECT {sql.RATING_DAY} AS rating_day, count(*) AS n, count(*) FILTER ({_ARRIVAL_DAY} > {sql.RATING_DAY}) AS n_late,
        count(*) - count(e2) AS n_cold, {sql.rmse_expr("e2")} AS rmse, avg(e2) AS bias
    FROM feed LEFT JOIN (SELECT feed_id, e2 FROM scored_feed) USING (feed_id) GROUP BY 1""",
)


def stream_online_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update item, user and genre effects online from the feed, predicting each rating before training on it."""
    return _run_with_frozen_model(
        online_model, spark, data_dir, output_dir, with_genres=True
    )
