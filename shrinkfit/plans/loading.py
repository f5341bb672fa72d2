"""Queries that ingest the raw text archive and run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.functions import lines as formats
from shrinkfit.jobs import ingest
from shrinkfit.operators import parsing
from shrinkfit.operators.audit import run_quality_checks
from shrinkfit.operators.frames import union_with_label
from shrinkfit.operators.lookup import with_movies
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.folders import resolve_output_folder, unpack_movies, unpack_ratings
from shrinkfit.sources.saved import save_table
from shrinkfit.sources.tables import read_rating_history, movies, read_table
from shrinkfit.sources.text import read_lines


def ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archive's ratings file into a typed table and quarantine invalid lines."""
    return ingest.ingest_ratings(
        spark, unpack_ratings(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).accepted


INGEST_RATINGS_SQL = sql.build_statement(
    sql.ARCHIVE_RATINGS_CTES, "SELECT * FROM archive_ratings"
)


def ingest_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archive's movies file into a catalogue table, preserving titles and genres verbatim."""
    return ingest.ingest_movies(
        spark, unpack_movies(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).accepted


INGEST_MOVIES_SQL = sql.build_statement(
    sql.ARCHIVE_MOVIES_CTES, "SELECT * FROM archive_movies"
)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid ratings directly from the text files, to preview the data before ingestion."""
    return parsing.parse_ratings(read_lines(spark, unpack_ratings(spark, data_dir)))


READ_RATINGS_SQL = INGEST_RATINGS_SQL


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse movies directly from the text files without writing a table."""
    return parsing.parse_movies(read_lines(spark, unpack_movies(spark, data_dir)))


READ_MOVIES_SQL = INGEST_MOVIES_SQL


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archive line rejected during ingestion, with the reason, so it can be fixed upstream."""
    movie_lines = read_table(spark, data_dir, "movie_lines")
    rejected_by_source = {
        "ratings": parsing.get_rejected_ratings(
            read_table(spark, data_dir, "rating_lines")
        ),
        "movies": parsing.get_invalid_movies(movie_lines).unionByName(
            parsing.get_superseded_movies(movie_lines)
        ),
    }
    return union_with_label("source", rejected_by_source)


REJECTED_LINES_SQL = sql.build_statement(
    sql.ARCHIVE_CTES,
    r"""
    SELECT 'ratings' AS source, line_no, line, reason FROM rating_verdicts WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'movies', line_no, line, CASE
        WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank' WHEN item_id IS NULL THEN 'item_id' ELSE 'superseded' END
    FROM movie_fields QUALIFY item_id IS NULL OR line_no < max(line_no) OVER (PARTITION BY item_id)""",
)


def tab_separated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rating lines to tab-delimited format, for tools that only support single-character delimiters."""
    return read_table(spark, data_dir, "rating_lines").withColumn(
        "line", formats.replace_separator("line")
    )


TAB_SEPARATED_LINES_SQL = (
    "SELECT line_no, replace(line, '::', chr(9)) AS line FROM rating_lines"
)


def raw_movie_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of the movies file into its three raw fields, without validation."""
    fields = formats.split_fixed("line", 3)
    lines = read_table(spark, data_dir, "movie_lines")
    return lines.select("line_no", *fields).toDF("line_no", "id", "title", "genres")


RAW_MOVIE_FIELDS_SQL = """
    SELECT line_no, f[1] AS id, coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines)"""


def typed_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the movies file into typed columns, without deduplicating. Invalid IDs become null."""
    return parsing.parse_movie_fields(read_table(spark, data_dir, "movie_lines")).drop(
        "line"
    )


TYPED_MOVIE_LINES_SQL = sql.build_statement(
    sql.ARCHIVE_MOVIES_CTES, "SELECT * EXCLUDE (line) FROM movie_fields"
)


def joined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the rating history with movie titles and genres. Ratings with no catalogue match are kept."""
    return with_movies(read_rating_history(spark, data_dir), movies(spark, data_dir))


JOINED_RATINGS_SQL = sql.build_statement(
    sql.RATED_CTES, "SELECT user_id, item_id, rating, ts, title, genres FROM history"
)


def save_joined_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched rating history, overwriting any previous output, and return the saved table."""
    return save_table(
        joined_ratings(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


SAVE_JOINED_RATINGS_SQL = JOINED_RATINGS_SQL


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, movies missing from the catalogue and invalid dates before modelling."""
    return run_quality_checks(
        read_table(spark, data_dir, "ratings"), movies(spark, data_dir)
    )


_AUDIT_CHECKS = {
    "ratings": {
        "null_user": "count(*) - count(user_id)",
        "null_item": "count(*) - count(item_id)",
        "null_rating": "count(*) - count(rating)",
        "null_ts": "count(*) - count(ts)",
    },
    "history": {
        "repeated_row": "count(*) - count(DISTINCT (user_id, item_id, rating, ts))",
        "repeated_pair": "count(*) - count(DISTINCT (user_id, item_id))",
        "unlisted_item": "count(*) FILTER (item_id NOT IN (SELECT item_id FROM movies))",
        "no_genres": "count(*) FILTER (item_id IN (SELECT item_id FROM movies) AND coalesce(genres, '') = '')",
        "before_release": "count(*) FILTER (age_years < 0)",
    },
    "films": {
        "unrated_movie": "count(*) FILTER (item_id NOT IN (SELECT item_id FROM history))",
        "shared_title": "count(*) FILTER (title IN (SELECT title FROM movies GROUP BY title HAVING count(title) > 1))",
        "no_year": "count(*) - count(release_year)",
    },
}
AUDIT_RATINGS_SQL = sql.build_statement(
    sql.RATED_CTES,
    " UNION ALL ".join(
        f"SELECT '{check_name}' AS check_name, {count_expr} AS n, count(*) AS n_checked FROM {table}"
        for table, checks in _AUDIT_CHECKS.items()
        for check_name, count_expr in checks.items()
    ),
)
