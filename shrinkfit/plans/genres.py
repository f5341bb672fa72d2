"""Queries for genre statistics and the time span over which movies are rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.functions import genres
from shrinkfit.functions.times import rated_at
from shrinkfit.operators import profiles, report
from shrinkfit.operators.lookup import with_movies
from shrinkfit.operators.sketches import approx_count_users_and_items
from shrinkfit.operators.splits import outer_sets
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.folders import (
    load_catalogue_if_missing,
    resolve_output_folder,
    load_or_split_sets,
)
from shrinkfit.sources.saved import save_table
from shrinkfit.sources.tables import read_rating_history, movies


def _profile_ctes(source: str = "history") -> str:
    return f"""
spans AS (
    SELECT *, (max(ts) OVER film - min(ts) OVER film) / 86400 AS time_span
    FROM {source} WINDOW film AS (PARTITION BY item_id)),
profile AS (
    SELECT main_genre, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, n_ratings / n_items AS rate,
        avg(rating) AS avg_rating, avg(time_span) AS avg_time_span
    FROM spans GROUP BY main_genre)"""


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.aggregate_rating_totals(
        read_rating_history(spark, data_dir), "item_id"
    )


def _build_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.main_genre_profile(_items(spark, data_dir), movies(spark, data_dir))


def main_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's main genre, first separator position, genre prefix and first listed genre."""
    label_cols = (
        genres.main_genre(),
        genres.separator_position(),
        genres.genre_prefix(),
        genres.first_genre(),
    )
    return movies(spark, data_dir).select("item_id", *label_cols)


MAIN_GENRE_LABELS_SQL = sql.build_statement(
    sql.FILMS_CTE,
    """
    SELECT item_id, main_genre, CAST(nullif(strpos(genres, '|'), 0) AS INTEGER) AS separator_at,
        substring(genres, 1, separator_at) AS genre_prefix, string_split(genres, '|')[1] AS first_genre
    FROM films""",
)


def film_main_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each movie's main genre from its genre list."""
    return movies(spark, data_dir).select("item_id", genres.main_genre())


FILM_MAIN_GENRES_SQL = f"SELECT item_id, main_genre FROM ({MAIN_GENRE_LABELS_SQL})"


def first_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of the first separator in each movie's genre list, or null for single-genre movies."""
    return movies(spark, data_dir).select("item_id", genres.separator_position())


FIRST_SEPARATORS_SQL = f"SELECT item_id, separator_at FROM ({MAIN_GENRE_LABELS_SQL})"


def genre_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genre list up to and including the first pipe separator."""
    return movies(spark, data_dir).select("item_id", genres.genre_prefix())


GENRE_PREFIXES_SQL = f"SELECT item_id, genre_prefix FROM ({MAIN_GENRE_LABELS_SQL})"


def genre_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per genre combination, ranked by ascending count."""
    return report.genre_combinations(_items(spark, data_dir), movies(spark, data_dir))


GENRE_COMBINATION_COUNTS_SQL = sql.build_statement(
    sql.RATED_CTES,
    """
    SELECT genres, count(*) AS n, row_number() OVER (ORDER BY count(*), genres NULLS FIRST) AS place
    FROM history GROUP BY genres""",
)


def main_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, movie count, ratings per movie and mean rating per main genre, ranked by ascending mean."""
    return report.ranked_main_genres(_items(spark, data_dir), movies(spark, data_dir))


MAIN_GENRE_PROFILE_SQL = sql.build_statement(
    sql.RATED_CTES,
    _profile_ctes(),
    """
    SELECT * EXCLUDE (avg_time_span),
        CAST(row_number() OVER (ORDER BY round(avg_rating, 9), main_genre NULLS FIRST) AS INTEGER) AS place
    FROM profile""",
)


def main_genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per main genre, sorted by ascending count."""
    return (
        _build_genre_profile(spark, data_dir)
        .selectExpr("main_genre", "n_ratings AS n")
        .orderBy("n", "main_genre")
    )


MAIN_GENRE_RATING_COUNTS_SQL = sql.build_statement(
    sql.RATED_CTES, "SELECT main_genre, count(*) AS n FROM history GROUP BY ALL"
)


def main_genre_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rated movies per main genre, sorted by ascending count."""
    return (
        _build_genre_profile(spark, data_dir)
        .selectExpr("main_genre", "n_items AS n")
        .orderBy("n", "main_genre")
    )


MAIN_GENRE_ITEM_COUNTS_SQL = sql.build_statement(
    sql.RATED_CTES,
    "SELECT main_genre, count(DISTINCT item_id) AS n FROM history GROUP BY ALL",
)


def genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users and movies per main genre."""
    return profiles.count_distinct_users_and_items(
        _load_history_with_main_genre(spark, data_dir), "main_genre"
    )


GENRE_REACH_SQL = sql.build_statement(
    sql.RATED_CTES,
    """
    SELECT main_genre, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
    FROM history GROUP BY ALL""",
)


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per main genre, at lower cost than exact counts."""
    return approx_count_users_and_items(
        _load_history_with_main_genre(spark, data_dir), "main_genre"
    )


def _load_history_with_main_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_movies(
        read_rating_history(spark, data_dir), film_main_genres(spark, data_dir)
    )


def dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with epoch seconds converted to timestamps."""
    return read_rating_history(spark, data_dir).select(
        "user_id", "item_id", "rating", rated_at()
    )


DATED_RATINGS_SQL = f"SELECT user_id, item_id, rating, to_timestamp(ts) AS rated_at FROM ratings WHERE {sql.COMPLETE_PREDICATE}"


def item_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each movie's first and last rating, in fractional days."""
    return profiles.compute_item_time_spans(read_rating_history(spark, data_dir))


ITEM_SPANS_SQL = sql.build_statement(
    sql.RATED_CTES, _profile_ctes(), "SELECT DISTINCT item_id, time_span FROM spans"
)


def item_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its timestamp and the days between the movie's first and last rating."""
    ratings_with_span_df = profiles.with_item_time_span(
        read_rating_history(spark, data_dir)
    )
    return ratings_with_span_df.select(
        "user_id", "item_id", "rating", rated_at(), "time_span"
    )


ITEM_TIME_SPAN_SQL = sql.build_statement(
    sql.RATED_CTES,
    _profile_ctes(),
    "SELECT user_id, item_id, rating, to_timestamp(ts) AS rated_at, time_span FROM spans",
)


def main_genre_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean movie time span and mean rating per main genre."""
    return _build_genre_profile(spark, data_dir).select(
        "main_genre", "n_ratings", "avg_time_span", "avg_rating"
    )


MAIN_GENRE_TIME_SPAN_SQL = sql.build_statement(
    sql.RATED_CTES,
    _profile_ctes(),
    "SELECT main_genre, n_ratings, avg_time_span, avg_rating FROM profile",
)


def genre_trend_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save trend lines of main-genre mean rating against ratings per movie and time span on the dev set."""
    rating_sets = load_or_split_sets(spark, data_dir, outer_sets)
    catalogue_df = (
        load_catalogue_if_missing(rating_sets, data_dir) or rating_sets.catalogue()
    )
    profile_df = profiles.main_genre_profile(
        profiles.aggregate_rating_totals(rating_sets["dev"], "item_id"), catalogue_df
    )
    return save_table(
        report.genre_trends(profile_df),
        resolve_output_folder(spark, output_dir),
        "chart",
    )


def genre_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ratings-per-movie and time-span trend lines, with standard errors, on the full history."""
    return report.genre_trends(_build_genre_profile(spark, data_dir)).drop(
        "band_lo", "band_hi"
    )


def _trend_lines_sql(*tables: str) -> str:
    return sql.build_statement(
        *tables,
        """
        points AS (
            SELECT 'rate' AS chart, main_genre, rate AS x, avg_rating FROM profile
            UNION ALL SELECT 'time_span', main_genre, avg_time_span, avg_rating FROM profile),
        fitted AS (
            SELECT *, count(*) OVER whole AS n, x - avg(x) OVER whole AS dx,
                max(x) OVER whole > min(x) OVER whole AS varies,
                IF(varies, regr_slope(avg_rating, x) OVER whole, NULL) AS slope,
                IF(varies, regr_intercept(avg_rating, x) OVER whole, NULL) AS intercept, intercept + slope * x AS fit
            FROM points WINDOW whole AS (PARTITION BY chart))""",
        """
        SELECT * EXCLUDE (n, dx, varies), sqrt(
            sum(pow(avg_rating - fit, 2)) OVER whole / nullif(n - 2, 0) * (1 / n + dx * dx / sum(dx * dx) OVER whole)
        ) AS se_fit
        FROM fitted WINDOW whole AS (PARTITION BY chart)""",
    )


GENRE_TREND_LINES_SQL = _trend_lines_sql(sql.RATED_CTES, _profile_ctes())
# Matches genre_trend_report except for the confidence bands, because SQL has no t-distribution function.
DEV_TREND_LINES_SQL = _trend_lines_sql(
    sql.RATED_CTES, sql.split_ctes(), _profile_ctes("dev")
)
