"""Streaming ingestion jobs for the rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shrinkfit.functions.times import rated_at
from shrinkfit.jobs.ingest import QUARANTINE_SCHEMA
from shrinkfit.operators import parsing
from shrinkfit.operators.current import USER_ITEM_KEY, get_latest_ratings
from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.operators.upsert import KeyedTable
from shrinkfit.sources.saved import LogTable
from shrinkfit.sources.tables import filter_complete_ratings
from shrinkfit.streaming.job import StreamJob

_JOINED_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, title STRING, genres STRING"


def ingest_enriched_ratings(
    lines_df: DataFrame, movies_df: DataFrame, output_dir: str
) -> StreamJob:
    """Append valid ratings, enriched with title and genres, to ``ratings`` and invalid lines to ``quarantine``."""
    ratings_table = LogTable(
        lines_df.sparkSession, f"{output_dir}/ratings", _JOINED_SCHEMA
    )
    quarantine_table = LogTable(
        lines_df.sparkSession, f"{output_dir}/quarantine", QUARANTINE_SCHEMA
    )
    movie_lookup = LookupTable.store(movies_df, "item_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(parsing.get_rejected_ratings(batch_df), batch_id)
        valid_df = parsing.parse_ratings(batch_df)
        ratings_table.append(
            lookup(valid_df, movie_lookup.narrowed_to(valid_df)).select(
                "*", rated_at()
            ),
            batch_id,
        )

    return StreamJob(lines_df, process_batch, ratings_table.load, output_dir)


def latest_ratings(feed: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the latest rating per user and movie into ``latest``, with its delivery count and last arrival time.

    A rating may arrive years late, so there is no watermark and the state keeps one row per user-movie pair.
    """
    updates_df = get_latest_ratings(
        filter_complete_ratings(feed),
        expr("count(*) AS n_deliveries"),
        expr("max(received_at) AS last_received_at"),
    )
    table = KeyedTable(
        feed.sparkSession, f"{output_dir}/latest", updates_df.schema, USER_ITEM_KEY
    )
    return StreamJob(updates_df, table.upsert, table.load, output_dir)
