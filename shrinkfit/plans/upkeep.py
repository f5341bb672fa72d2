"""Batch queries that incrementally update stored tables and models with new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.jobs import merge
from shrinkfit.jobs.consolidate import consolidate_movies
from shrinkfit.jobs.incremental import HISTORY_BATCH, IncrementalItemModel
from shrinkfit.jobs.promotion import ModelRegistry
from shrinkfit.operators import parsing
from shrinkfit.operators.current import LATEST_RATING_AGGREGATES
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.folders import resolve_append_only_path, resolve_output_folder
from shrinkfit.sources.saved import save_table
from shrinkfit.sources.tables import (
    read_rating_feed,
    read_rating_history,
    movies,
    read_table,
)


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings table, initialized from the history, and return the merge report."""
    table = merge.current_rating_table(spark, resolve_output_folder(spark, output_dir))
    if not table.exists():
        table.fill(read_rating_history(spark, data_dir), **LATEST_RATING_AGGREGATES)
    return merge.merge_ratings(table, read_rating_feed(spark, data_dir)).report()


_NEWEST = "QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1"
_EVERYTHING = (
    "everything AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM feed)"
)
MERGE_RATING_FEED_SQL = sql.build_statement(
    sql.RATED_CTES,
    _EVERYTHING,
    f"""
    SELECT user_id, item_id, merged.rating, merged.ts, CASE WHEN stored.ts IS NULL THEN 'inserted'
        WHEN (stored.ts, stored.rating) = (merged.ts, merged.rating) THEN 'kept' ELSE 'updated' END AS action
    FROM (SELECT * FROM everything {_NEWEST}) merged
    LEFT JOIN (SELECT * FROM history {_NEWEST}) stored USING (user_id, item_id)""",
)


def merge_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archive's movies into the stored catalogue, quarantine invalid lines and return the merge report."""
    folder = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "movie_lines")
    table = merge.catalogue_table(spark, f"{folder}/catalogue")
    if not table.exists():
        table.upsert(movies(spark, data_dir))
    save_table(parsing.get_invalid_movies(lines), f"{folder}/quarantine")
    return merge.merge_movies(table, parsing.parse_movies(lines)).report()


MERGE_CATALOGUE_SQL = sql.build_statement(
    sql.ARCHIVE_MOVIES_CTES,
    """
    SELECT item_id, coalesce(sent.title, movies.title) AS title, coalesce(sent.genres, movies.genres) AS genres,
        CASE WHEN movies.item_id IS NULL THEN 'inserted'
            WHEN sent.item_id IS NULL OR sent.title = movies.title AND sent.genres = movies.genres THEN 'kept'
            ELSE 'updated' END AS action
    FROM movies FULL JOIN archive_movies sent USING (item_id)""",
)


def consolidate_duplicate_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate movies with multiple IDs, save the remapped catalogue and history, and return the ID mapping."""
    return consolidate_movies(
        movies(spark, data_dir),
        read_rating_history(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    ).id_map


CONSOLIDATE_DUPLICATE_FILMS_SQL = sql.build_statement(
    f"""
    rated AS (
        SELECT item_id, title, count(rating) AS n_ratings, sum(rating) AS stars
        FROM movies LEFT JOIN (SELECT * FROM ratings WHERE {sql.COMPLETE_PREDICATE}) USING (item_id) GROUP BY ALL)""",
    r"""
    cleaned AS (
        SELECT *, trim(regexp_replace(lower(nfc_normalize(title)), '[ \t]+', ' ', 'g'), ' ') AS t FROM rated)""",
    r"""
    SELECT item_id, title, n_ratings, first(item_id) OVER (film ORDER BY n_ratings DESC, item_id) AS canonical_id,
        count(*) OVER film AS n_ids, CAST(sum(n_ratings) OVER film AS BIGINT) AS n_merged,
        sum(stars) OVER film / n_merged AS avg_rating
    FROM cleaned WINDOW film AS (PARTITION BY t, IF(regexp_matches(t, '\([0-9]{4}\)$'), NULL, item_id))""",
)


def incremental_item_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the regularized item model from the history, then update it incrementally with each feed batch."""
    folder = resolve_output_folder(spark, output_dir)
    model = IncrementalItemModel(spark, folder)
    if not model.totals.exists():
        model.add(read_rating_history(spark, data_dir), HISTORY_BATCH)
    return model.catch_up(
        resolve_append_only_path(spark, data_dir, "rating_feed", folder)
    )


INCREMENTAL_ITEM_EFFECTS_SQL = sql.build_statement(
    sql.RATED_CTES,
    _EVERYTHING,
    """
    SELECT item_id, count(*) AS n_i, count(feed_id) AS n_new, mu, sum(rating - mu) / (count(*) + 1.6) AS b_i
    FROM (SELECT *, avg(rating) OVER () AS mu FROM everything) GROUP BY item_id, mu""",
)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the item, user and genre model weekly, promoting it only if it beats the live model on that week."""
    registry = ModelRegistry(spark, resolve_output_folder(spark, output_dir))
    return registry.catch_up(
        read_rating_history(spark, data_dir),
        movies(spark, data_dir),
        read_rating_feed(spark, data_dir),
    )
