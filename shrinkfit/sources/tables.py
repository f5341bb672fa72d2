"""Input table schemas and readers. Each table is a Parquet file or directory, always read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_SCHEMA = "item_id BIGINT, title STRING, genres STRING"
JOINED_SCHEMA = f"{RATING_SCHEMA}, title STRING, genres STRING"
LINE_SCHEMA = "line_no BIGINT, line STRING"
FEED_SCHEMA = f"feed_id BIGINT, {RATING_SCHEMA}, received_at TIMESTAMP"
REQUEST_SCHEMA = "request_id BIGINT, user_id BIGINT, item_id BIGINT"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, without filtering."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def filter_complete_ratings(df: DataFrame) -> DataFrame:
    """Drop rows with a null user, item, rating or timestamp. Unlike ``dropna``, this is pushed down to the scan."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in RATING_COLUMNS))


def as_ratings(
    df: DataFrame, user: str, item: str, rating: str, time: str
) -> DataFrame:
    """Cast a table with numeric IDs to the rating schema and drop nulls. ``time`` holds timestamps or epoch seconds."""
    renamed_df = df.select(user, item, rating, time).toDF(*RATING_COLUMNS)
    return filter_complete_ratings(
        renamed_df.selectExpr(
            "bigint(user_id)", "bigint(item_id)", "double(rating)", "bigint(ts)"
        )
    )


def read_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history, dropping incomplete rows but keeping duplicates."""
    return filter_complete_ratings(read_table(spark, data_dir, "ratings"))


def read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings delivered after the history cutoff, dropping incomplete rows."""
    return filter_complete_ratings(read_table(spark, data_dir, "rating_feed"))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue, which has one row per movie."""
    return read_table(spark, data_dir, "movies")
