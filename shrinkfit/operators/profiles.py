"""Rating counts, means and time spans by user, item and category.

Most profiles start from ``aggregate_rating_totals``, which reduces the ratings to one row per item
or user. The catalogue is then joined one-to-one, so popular movies never skew a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from shrinkfit.functions.genres import main_genre
from shrinkfit.functions.sql_text import double
from shrinkfit.functions.times import seconds_to_days
from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.sources.scratch import checkpoint_with_totals


def aggregate_rating_totals(ratings: DataFrame, *key: str) -> DataFrame:
    """Aggregate ratings per key into their count ``n``, their sum ``stars``, ``first_ts`` and ``last_ts``.

    Spark prunes any aggregates that the caller does not use.
    """
    return ratings.groupBy(*key).agg(
        count("*").alias("n"),
        F.sum("rating").alias("stars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def roll_up_totals(totals: DataFrame, *key: str) -> DataFrame:
    """Roll up the output of ``aggregate_rating_totals`` to a coarser key."""
    return totals.groupBy(*key).agg(
        F.sum("n").alias("n"),
        F.sum("stars").alias("stars"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def with_deviation(totals: DataFrame) -> DataFrame:
    """Add ``deviation``, each key's mean rating minus the global mean, to the output of ``aggregate_rating_totals``."""
    checkpointed_df, global_stats = checkpoint_with_totals(
        totals.drop("first_ts", "last_ts"), mu="sum(stars) / sum(n)"
    )
    return checkpointed_df.selectExpr(
        "*", f"stars / n - {double(global_stats['mu'])} AS deviation"
    )


def compute_item_time_spans(ratings: DataFrame) -> DataFrame:
    """Compute each item's ``time_span``, the days between its first and last rating."""
    return aggregate_rating_totals(ratings, "item_id").select(
        "item_id", seconds_to_days(expr("last_ts - first_ts")).alias("time_span")
    )


def with_item_time_span(ratings: DataFrame) -> DataFrame:
    """Join each item's ``time_span`` to its ratings. A window would put all of a popular movie's rows in one task."""
    return lookup(
        ratings, LookupTable.store(compute_item_time_spans(ratings), "item_id")
    )


def category_profile(
    item_totals: DataFrame, movies: DataFrame, category: Column | str
) -> DataFrame:
    """Compute ``n_ratings, n_items, rate, avg_rating, avg_time_span`` per value of a catalogue column.

    ``rate`` is ratings per rated item. Both means are over ratings, not over items. Items not in
    the catalogue fall into the null category.
    """
    categories_df = movies.select("item_id", category)
    return (
        item_totals.join(categories_df, "item_id", "left")
        .groupBy(categories_df.columns[1])
        .agg(
            expr("sum(n) AS n_ratings"),
            expr("count(*) AS n_items"),
            expr("sum(n) / count(*) AS rate"),
            expr("sum(stars) / sum(n) AS avg_rating"),
            seconds_to_days(
                expr("sum(double(n) * (last_ts - first_ts)) / sum(n)")
            ).alias("avg_time_span"),
        )
    )


def main_genre_profile(item_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the ``category_profile`` by main genre."""
    return category_profile(item_totals, movies, main_genre())


def count_distinct_users_and_items(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Count exact ``n_users`` and ``n_items`` per group. Spark also shuffles on the ids, so large groups don't skew."""
    return ratings.groupBy(*group_cols).agg(
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
    )


def low_activity_share(
    groups_df: DataFrame, threshold: int, count_col: str = "n", base: str = "1"
) -> DataFrame:
    """Summarize groups with fewer than ``threshold`` ratings in one row: ``threshold, n_groups, n_low, n_base, share``.

    ``count_col`` holds each group's rating count, and ``base`` is SQL for its contribution to the share's denominator.
    """
    summary_df = groups_df.selectExpr(
        f"{threshold} AS threshold",
        "count(*) AS n_groups",
        f"count_if({count_col} < {threshold}) AS n_low",
        f"coalesce(sum({base}), 0) AS n_base",
    )
    return summary_df.selectExpr("*", "try_divide(n_low, n_base) AS share")


def sparse_title_share(
    item_totals: DataFrame, movies: DataFrame, threshold: int
) -> DataFrame:
    """Compute the ``low_activity_share`` of titles. The denominator is rated item ids, as movies can share a title."""
    return low_activity_share(
        category_profile(item_totals, movies, "title"),
        threshold,
        "n_ratings",
        base="n_items",
    )
