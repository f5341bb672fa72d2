"""Streaming aggregations that maintain movie and genre profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from shrinkfit.functions.genres import main_genre
from shrinkfit.functions.times import SECONDS_PER_DAY, week_start
from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.operators.upsert import KeyedTable
from shrinkfit.settings import SPARSE_ITEM_THRESHOLD
from shrinkfit.sources.saved import LogTable, PartitionedTable
from shrinkfit.sources.scratch import checkpoint_with_totals
from shrinkfit.sources.tables import (
    FEED_SCHEMA,
    RATING_COLUMNS,
    filter_complete_ratings,
)
from shrinkfit.streaming.job import StreamJob
from shrinkfit.streaming.state import (
    demultiplex_batch,
    deduplicate_stream,
    multiplex_streams,
)

# Allowed lateness. Ratings that arrive later than this are excluded from the weekly aggregates.
MAX_DELAY_SECONDS = 7 * SECONDS_PER_DAY

_WEEK_KEY = ["week_start", "main_genre"]
_WEEK_TOTALS = ["n_ratings", "n_items", "stars"]
_WEEK_SCHEMA = "week_start DATE, main_genre STRING, n_ratings BIGINT, n_items BIGINT, stars DOUBLE, rate DOUBLE, avg_rating DOUBLE"


def item_activity(feed: DataFrame, output_dir: str) -> StreamJob:
    """Upsert each movie's rating count, mean and time span into ``items``, deduplicating redelivered ratings.

    The state store holds the ratings seen and each movie's totals, so a batch writes only the movies that changed.
    """
    grouped_by_item = deduplicate_stream(
        filter_complete_ratings(feed), RATING_COLUMNS
    ).groupBy("item_id")
    updates_df = grouped_by_item.agg(
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS avg_rating"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        expr(f"(max(ts) - min(ts)) / {SECONDS_PER_DAY} AS time_span"),
        expr(f"count(*) < {SPARSE_ITEM_THRESHOLD} AS is_sparse"),
    )
    items_table = KeyedTable(
        feed.sparkSession, f"{output_dir}/items", updates_df.schema, ["item_id"]
    )
    return StreamJob(updates_df, items_table.upsert, items_table.load, output_dir)


def genre_weeks(
    feed: DataFrame,
    movies_df: DataFrame,
    output_dir: str,
    max_delay: int = MAX_DELAY_SECONDS,
) -> StreamJob:
    """Maintain weekly aggregates per main genre in ``weeks``, and append late ratings to ``late``.

    Lateness is a row's arrival time minus its event time. A watermark would make it depend on batch sizes, and one
    future-dated rating would close every open week. The state store tracks the movies already counted for each week,
    which keeps the distinct counts exact. A batch reads and rewrites only the affected week partitions.
    """
    spark = feed.sparkSession
    ratings_df = filter_complete_ratings(feed)
    weeks_table = PartitionedTable(
        spark, f"{output_dir}/weeks", _WEEK_SCHEMA, "week_start"
    )
    late_table = LogTable(spark, f"{output_dir}/late", FEED_SCHEMA)
    genre_lookup = LookupTable.store(
        movies_df.select("item_id", main_genre()), "item_id"
    )
    is_late = expr(f"received_at > timestamp_seconds(ts + {max_delay})")
    # In a stream, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    grouped = (
        ratings_df.where(~is_late)
        .withColumn("batch_time", current_timestamp())
        .groupBy(week_start(), "item_id")
    )
    first_seen_df = grouped.agg(
        expr("bigint(min(batch_time) = max(batch_time)) AS n_items")
    ).where("n_items = 1")
    sum_exprs = [F.sum(name).alias(name) for name in _WEEK_TOTALS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        inputs = demultiplex_batch(batch_df)
        late_table.append(inputs["ratings"].where(is_late), batch_id)
        measure_cols = expr("1L AS n_ratings"), expr("rating AS stars")
        on_time_df = (
            inputs["ratings"]
            .where(~is_late)
            .select(week_start(), "item_id", *measure_cols)
        )
        item_weeks = on_time_df.unionByName(
            inputs["newcomers"], allowMissingColumns=True
        ).groupBy("week_start", "item_id")
        item_weeks, affected = checkpoint_with_totals(
            item_weeks.agg(*sum_exprs), weeks="collect_set(week_start)"
        )
        increments_df = lookup(item_weeks, genre_lookup.narrowed_to(item_weeks)).select(
            *_WEEK_KEY, *_WEEK_TOTALS
        )
        existing_df = weeks_table.load(set(affected["weeks"]), before=batch_id).select(
            *increments_df.columns
        )
        totals_df = existing_df.union(increments_df).groupBy(_WEEK_KEY).agg(*sum_exprs)
        profile_df = totals_df.selectExpr(
            "*", "n_ratings / n_items AS rate", "stars / n_ratings AS avg_rating"
        )
        weeks_table.replace_dates(profile_df, batch_id)

    stream_df = multiplex_streams(ratings=ratings_df, newcomers=first_seen_df)
    return StreamJob(
        stream_df, process_batch, lambda: weeks_table.load().drop("stars"), output_dir
    )
