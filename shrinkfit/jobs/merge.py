"""Upserts into the current ratings table and the movie catalogue.

Merges are atomic and idempotent, and write only the rows that change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.operators.current import USER_ITEM_KEY, get_latest_ratings
from shrinkfit.operators.upsert import KeyedTable
from shrinkfit.sources.scratch import checkpoint, checkpoint_with_totals
from shrinkfit.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA


@dataclass(frozen=True)
class MergeResult:
    """The target table after a merge, and the changed rows labelled with their ``action``."""

    table: KeyedTable
    changes: DataFrame
    batch: int

    def report(self) -> DataFrame:
        """Return the full table with an ``action`` column of 'inserted', 'updated' or 'kept'."""
        return (
            self.table.unchanged_since(self.batch)
            .selectExpr("*", "'kept' AS action")
            .unionByName(self.changes)
        )


def current_rating_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the latest rating for each user and movie."""
    return KeyedTable(spark, path, RATING_SCHEMA, USER_ITEM_KEY)


def catalogue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the movie catalogue table, keyed by ``item_id``."""
    return KeyedTable(spark, path, MOVIE_SCHEMA, ["item_id"])


def merge_ratings(table: KeyedTable, updates: DataFrame) -> MergeResult:
    """Upsert complete ratings, which may arrive out of order. A late-arriving rating never overwrites a newer one."""
    return _upsert(
        table,
        get_latest_ratings(updates),
        replaces="(ts, rating) > (stored.ts, stored.rating)",
    )


def merge_movies(table: KeyedTable, updates: DataFrame) -> MergeResult:
    """Upsert movies, given one row per movie. An update overwrites both title and genres."""
    return _upsert(
        table,
        updates,
        replaces="NOT (title <=> stored.title AND genres <=> stored.genres)",
    )


def _upsert(table: KeyedTable, updates: DataFrame, replaces: str) -> MergeResult:
    updates = checkpoint(updates)
    batch = table.versions.next_number()
    existing = table.rows_for(updates).selectExpr(*table.key, "struct(*) AS stored")
    new_or_changed = updates.join(existing, table.key, "left").where(
        f"stored IS NULL OR {replaces}"
    )
    with_action = new_or_changed.selectExpr(
        *updates.columns, "IF(stored IS NULL, 'inserted', 'updated') AS action"
    )
    changes, totals = checkpoint_with_totals(with_action, n="count(*)")
    if totals["n"]:
        table.upsert(changes, batch)
    return MergeResult(table, changes, batch)
