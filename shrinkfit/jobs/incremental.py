"""Incremental batch updates for the regularized item model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shrinkfit.functions.sql_text import double
from shrinkfit.operators.upsert import KeyedTable
from shrinkfit.settings import ITEM_LAMBDA
from shrinkfit.sources.tables import filter_complete_ratings
from shrinkfit.streaming.job import StreamJob, read_feed

HISTORY_BATCH = 0
# Each micro-batch of new files is split into this many batches, using equal-length ``received_at`` intervals.
PERIODS = 3


class IncrementalItemModel:
    """Maintains each item's rating count and sum in a persisted table.

    Unlike effects, counts and sums don't depend on the global mean. A batch therefore updates only its
    own items and never reads earlier ratings, yet the result matches a full refit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = KeyedTable(
            spark,
            path,
            "item_id BIGINT, n_i BIGINT, n_new BIGINT, stars DOUBLE",
            ["item_id"],
        )

    def add(self, ratings: DataFrame, batch: int) -> None:
        """Add a batch of ratings. Use batch 0 for the history, then increasing ids. Replaying a batch is a no-op."""
        if self.totals.versions.has(batch):
            return
        if batch < (next_batch := self.totals.versions.next_number()):
            raise ValueError(
                f"batch {batch} comes too late: batch {next_batch - 1} has already been added"
            )
        batch_totals = ratings.groupBy("item_id").agg(
            expr("count(*) AS n_i"),
            expr(f"{'0L' if batch == HISTORY_BATCH else 'count(*)'} AS n_new"),
            expr("sum(rating) AS stars"),
        )
        self.totals.accumulate(
            batch_totals, batch, n_i="sum(n_i)", n_new="sum(n_new)", stars="sum(stars)"
        )

    def catch_up(self, feed_path: str) -> DataFrame:
        """Ingest all unprocessed feed files and return the updated ``effects``.

        Progress is tracked per file, so late-arriving rows are counted regardless of their ``received_at``.
        """
        feed = filter_complete_ratings(read_feed(self.totals.spark, feed_path))
        return StreamJob(
            feed, self._add_delivery, self.effects, self.totals.versions.path
        ).catch_up()

    def effects(self, lam: float = ITEM_LAMBDA) -> DataFrame:
        """Return the current item effects as ``item_id, n_i, n_new, mu, b_i``."""
        totals = self.totals.load()
        mu = double(totals.selectExpr("sum(stars) / sum(n_i)").collect()[0][0])
        return totals.selectExpr(
            "item_id",
            "n_i",
            "n_new",
            f"{mu} AS mu",
            f"(stars - n_i * {mu}) / (n_i + {double(lam)}) AS b_i",
        )

    def _add_delivery(self, ratings: DataFrame, micro_batch_id: int) -> None:
        min_micros, max_micros = ratings.selectExpr(
            "unix_micros(min(received_at))", "unix_micros(max(received_at))"
        ).collect()[0]
        if min_micros is None:
            return
        period_micros = (max_micros - min_micros) // PERIODS + 1
        for batch, start in enumerate(
            range(min_micros, max_micros + 1, period_micros),
            HISTORY_BATCH + 1 + micro_batch_id * PERIODS,
        ):
            period_filter = f"received_at BETWEEN timestamp_micros({start}) AND timestamp_micros({start + period_micros - 1})"
            self.add(ratings.where(period_filter), batch)
