"""Weekly champion/challenger retraining: a new model is promoted only if it has a lower RMSE on that week's ratings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import batched, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_seconds

from shrinkfit.functions.metrics import rmse
from shrinkfit.functions.times import week_start
from shrinkfit.models.effects import EffectsModel, fit_with_genres
from shrinkfit.models.storage import load_model, save_model
from shrinkfit.models.subsets import fit_subsets
from shrinkfit.session import run_in_parallel
from shrinkfit.settings import COMPARISON_DECIMALS
from shrinkfit.sources.saved import SnapshotTable, VersionStore
from shrinkfit.sources.scratch import materialize

DECISION_SCHEMA = (
    "week_start DATE, n_train BIGINT, n BIGINT, live_from DATE, rmse_live DOUBLE, rmse_challenger DOUBLE,"
    " promoted BOOLEAN, live_version BIGINT"
)
# Number of weekly challengers fitted together, so that they share scans of the ratings.
WEEKS_AT_ONCE = 12
_FITTED_COLUMNS = ("user_id", "item_id", "rating")


class PromotionDecision(NamedTuple):
    """A row of the decisions table. ``live_version`` is the model version that is live after this decision."""

    week_start: date
    n_train: int
    n: int
    live_from: date | None
    rmse_live: float | None
    rmse_challenger: float | None
    promoted: bool
    live_version: int


class ModelRegistry:
    """Stores the initial and promoted models in ``models`` and the weekly promotion decisions in ``decisions``.

    A model is saved before the decision that references it, and only goes live once that decision is committed.
    A failure at any point therefore leaves either the old or the new model live.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.models = VersionStore(spark, f"{output_dir}/models")
        self.decisions = SnapshotTable(
            spark, f"{output_dir}/decisions", DECISION_SCHEMA
        )

    def live_model(self) -> EffectsModel:
        """Load the current live model."""
        return self._live_after(self._decided())

    def catch_up(
        self, history: DataFrame, movies: DataFrame, feed: DataFrame
    ) -> DataFrame:
        """Backfill a promotion decision for each pending week, by arrival time, and return all decisions.

        Each week's challenger is fitted on the history and all earlier weeks. If late data has arrived for a week
        that was already evaluated, that week and all later ones are reprocessed.
        """
        history = history.select(*_FITTED_COLUMNS)
        weekly_df = materialize(
            feed.select(*_FITTED_COLUMNS, week_start(unix_seconds("received_at"))),
            "week_start",
        )
        week_counts, n_train = [], history.count()
        for week, n in sorted(weekly_df.groupBy("week_start").count().collect()):
            week_counts.append((week, n_train, n))
            n_train += n
        if not self.models.latest():
            save_model(self.spark, fit_with_genres(history, movies), self.models.path)

        unchanged = takewhile(
            lambda pair: pair[0][:3] == pair[1], zip(self._decided(), week_counts)
        )
        decisions = [decision for decision, _ in unchanged]
        champion = self._live_after(decisions)
        pending_weeks = week_counts[len(decisions) :]
        challengers = _fit_challengers(
            history, movies, weekly_df, [week for week, _, _ in pending_weeks]
        )
        for (week, n_train, n), challenger in zip(pending_weeks, challengers):
            evaluate = partial(
                _weekly_rmse,
                weekly_df.where(col("week_start") == week),
                2 * len(pending_weeks),
            )
            rmses = run_in_parallel(
                self.spark, partial(evaluate, champion), partial(evaluate, challenger)
            )
            promoted = None not in rmses and round(
                rmses[1], COMPARISON_DECIMALS
            ) < round(rmses[0], COMPARISON_DECIMALS)
            live_from = max(
                (decision.week_start for decision in decisions if decision.promoted),
                default=None,
            )
            version = _get_live_version(decisions)
            if promoted:
                champion = challenger
                version = self.models.next_number()
                save_model(self.spark, challenger, self.models.path)
            decisions.append(
                PromotionDecision(
                    week, n_train, n, live_from, *rmses, promoted, version
                )
            )
            decisions_table = pa.Table.from_pylist(
                [decision._asdict() for decision in decisions]
            )
            self.decisions.replace(
                self.spark.createDataFrame(decisions_table, DECISION_SCHEMA).coalesce(1)
            )
        return self.decisions.load().drop("live_version")

    def _decided(self) -> list[PromotionDecision]:
        return sorted(
            PromotionDecision(*row) for row in self.decisions.load().collect()
        )

    def _live_after(self, decisions: list[PromotionDecision]) -> EffectsModel:
        return load_model(
            self.spark, self.models.path, before=_get_live_version(decisions) + 1
        )


def _get_live_version(decisions: list[PromotionDecision]) -> int:
    return decisions[-1].live_version if decisions else 0


def _fit_challengers(
    history: DataFrame, movies: DataFrame, weekly_df: DataFrame, weeks: Sequence[date]
) -> Iterator[EffectsModel]:
    """Yield one model per week, fitted on the history and all earlier weeks."""
    for week_batch in batched(weeks, WEEKS_AT_ONCE):
        ratings = history.unionByName(
            weekly_df.where(col("week_start") < week_batch[-1]),
            allowMissingColumns=True,
        )
        train_filters = [
            isnull("week_start") | (col("week_start") < week) for week in week_batch
        ]
        yield from map(
            fit_subsets(ratings, train_filters, movies=movies).model,
            range(len(week_batch)),
        )


def _weekly_rmse(
    ratings: DataFrame, n_scorings: int, model: EffectsModel
) -> float | None:
    """Compute a model's RMSE on one week. The tables of all ``n_scorings`` runs share one table's broadcast limit."""
    tables = tuple(
        table.shared_by(n_scorings * len(model.tables)) for table in model.tables
    )
    return (
        replace(model, tables=tables)
        .predict(ratings, fallback=True)
        .agg(rmse())
        .collect()[0][0]
    )
