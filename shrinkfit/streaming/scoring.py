"""Streaming jobs that apply a fitted model to incoming ratings without modifying the model.

Always restart a job with the same model it was started with, for example from ``models.storage.load_or_fit``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_seconds

from shrinkfit.functions.sql_text import double
from shrinkfit.functions.times import utc_date
from shrinkfit.models.effects import ITEM, USER, EffectsModel
from shrinkfit.operators.lookup import lookup
from shrinkfit.operators.skew import Salting
from shrinkfit.operators.upsert import KeyedTable
from shrinkfit.sources.saved import LogTable
from shrinkfit.sources.tables import filter_complete_ratings
from shrinkfit.streaming.job import StreamJob
from shrinkfit.streaming.state import create_bootstrap_stream

_DAY_SCHEMA = (
    "rating_day DATE, n BIGINT, n_late BIGINT, n_cold BIGINT,"
    " residuals DOUBLE, squares DOUBLE, rmse DOUBLE, bias DOUBLE"
)


def prediction_log(feed: DataFrame, model: EffectsModel, output_dir: str) -> StreamJob:
    """Append each feed record's ``pred`` and ``residual`` to ``predictions``. They are null if not computable."""
    log_table = LogTable(
        feed.sparkSession,
        f"{output_dir}/predictions",
        "feed_id BIGINT, pred DOUBLE, residual DOUBLE",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_table.append(model.narrowed_to(batch_df).residuals(batch_df), batch_id)

    return StreamJob(feed, process_batch, log_table.load, output_dir)


def daily_errors(feed: DataFrame, model: EffectsModel, output_dir: str) -> StreamJob:
    """Maintain the model's RMSE, bias and cold-start count per rating date in ``days``. Late rows update their date."""
    days_table = KeyedTable(
        feed.sparkSession, f"{output_dir}/days", _DAY_SCHEMA, ["rating_day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs_df = (
            model.narrowed_to(batch_df)
            .residuals(batch_df)
            .withColumns(
                {
                    "rating_day": utc_date(),
                    "arrival_day": utc_date(unix_seconds("received_at")),
                }
            )
            .groupBy("rating_day")
            .agg(
                expr("count(*) AS n"),
                expr("count_if(arrival_day > rating_day) AS n_late"),
                expr("count_if(residual IS NULL) AS n_cold"),
                expr("sum(residual) AS residuals"),
                expr("sum(residual * residual) AS squares"),
            )
        )
        days_table.accumulate(
            partial_aggs_df,
            batch_id,
            **{
                column: f"sum({column})"
                for column in ("n", "n_late", "n_cold", "residuals", "squares")
            },
            rmse="sqrt(try_divide(sum(squares), sum(n - n_cold)))",
            bias="try_divide(sum(residuals), sum(n - n_cold))",
        )

    return StreamJob(
        filter_complete_ratings(feed),
        process_batch,
        lambda: days_table.load().drop("residuals", "squares"),
        output_dir,
    )


def user_effects(feed: DataFrame, model: EffectsModel, output_dir: str) -> StreamJob:
    """Upsert ``b_u`` into ``users`` for each user in the feed, holding an item and user model's item effects fixed.

    Unknown items have effect 0. Each user's running sums are kept in the state store, which is bootstrapped
    from the history, so a batch writes only the users that changed.
    """
    lam = double(model.lam)
    item_lookup = model.table(ITEM)
    history_df = model.table(USER).rows.selectExpr(
        "user_id", "n_u AS n_history", f"b_u * (n_u + {lam}) AS residual"
    )
    joined_df = lookup(
        filter_complete_ratings(feed),
        item_lookup,
        hot_keys=partial(Salting.by_weight, item_lookup.rows, col(ITEM.count)),
    )
    residuals_df = joined_df.selectExpr(
        "user_id",
        "rating",
        f"rating - {double(model.mu)} - coalesce(b_i, 0) AS residual",
    )
    combined_df = residuals_df.unionByName(
        create_bootstrap_stream(history_df, f"{output_dir}/history"),
        allowMissingColumns=True,
    )
    totals_df = combined_df.groupBy("user_id").agg(
        expr("coalesce(sum(n_history), 0) AS n_history"),
        expr("count(rating) AS n_feed"),
        expr("sum(residual) AS total"),
    )
    effect_expr = f"total / (n_history + n_feed + {lam}) AS b_u"
    updates_df = totals_df.where("n_feed > 0").selectExpr(
        "user_id", "n_history", "n_feed", effect_expr
    )
    users_table = KeyedTable(
        feed.sparkSession, f"{output_dir}/users", updates_df.schema, ["user_id"]
    )
    return StreamJob(updates_df, users_table.upsert, users_table.load, output_dir)
