"""Deduplicate ratings to the latest per user and item: highest ``ts``, with ties broken by highest rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

USER_ITEM_KEY = ("user_id", "item_id")
_HALF_STARS = """
    IF(2 * rating = bigint(2 * rating) & 15, bigint(2 * rating), raise_error('not a half-star rating: ' || rating))"""
_LATEST_PACKED_SQL = f"max(ts * 16 + {_HALF_STARS})"
# Aggregate expressions for the latest rating and timestamp of a user-item pair.
LATEST_RATING_AGGREGATES = {
    "rating": f"({_LATEST_PACKED_SQL} & 15) / 2",
    "ts": f"{_LATEST_PACKED_SQL} >> 4",
}


def get_latest_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per user and item with the latest ``rating`` and ``ts``, plus any extra aggregates.

    Also supports streaming DataFrames. The timestamp and half-star count are bit-packed into one integer,
    because ``max`` over an integer uses hash aggregation, while ``max`` over a struct would require a sort.
    """
    latest = ratings.groupBy(*USER_ITEM_KEY).agg(
        expr(f"{_LATEST_PACKED_SQL} AS _latest"), *extra_aggs
    )
    return latest.selectExpr(
        *USER_ITEM_KEY,
        "(_latest & 15) / 2 AS rating",
        "_latest >> 4 AS ts",
        *latest.columns[3:],
    )
