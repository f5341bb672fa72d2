"""Online learning for the effects model, with prequential (test-then-train) evaluation on the rating feed.

Each effect remains a shrunken mean, based on the residual sum and count of the history plus the ratings received since.
A rating is predicted from all ratings received in earlier periods (hours by default). Available input is processed in
``received_at`` order regardless of file layout, and a key's sums for its latest period are stored separately until a
later period arrives. Periods are monotonic: a rating that arrives after a later period was processed is assigned to it.

Each effect depends only on the preceding effects, so running sums per key and period yield all predictions without
iterating over time. The global mean rating stays fixed at its historical value.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lead,
    lit,
    struct,
    unix_seconds,
    when,
)

from shrinkfit.functions.sql_text import double
from shrinkfit.models.effects import EffectsModel, Term
from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.operators.skew import Salting
from shrinkfit.operators.upsert import KeyedTable
from shrinkfit.session import run_in_parallel
from shrinkfit.sources.saved import LogTable, VersionStore
from shrinkfit.sources.scratch import checkpoint
from shrinkfit.sources.tables import filter_complete_ratings
from shrinkfit.streaming.job import StagingArea, StagedStreamJob
from shrinkfit.streaming.state import (
    demultiplex_batch,
    lookup_current_rows,
    multiplex_streams,
)

# Model update interval, in seconds of arrival time.
PERIOD_SECONDS = 3600

# Initial per-key statistics: the count and residual sum for the latest period, and for all earlier periods combined.
_INITIAL_UPDATE_STATS = {
    "period": "bigint(NULL)",
    "n": "0L",
    "total": "0D",
    "earlier_n": "0L",
    "earlier_total": "0D",
}
_LOG_SCHEMA = "feed_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, frozen_pred DOUBLE, pred DOUBLE, residual DOUBLE"


def online_model(
    feed: DataFrame, model: EffectsModel, output_dir: str, period: int = PERIOD_SECONDS
) -> StagedStreamJob:
    """Append each rating's ``pred`` and ``residual`` to ``predictions``, with the original model's ``frozen_pred``.

    New users and movies start with effect 0. The fitted model and its updates are stored in one table per effect. The
    movie and user tables are mirrored in the state store, so a batch looks up its keys without scanning those tables.
    """
    spark = feed.sparkSession
    log_table = LogTable(spark, f"{output_dir}/predictions", _LOG_SCHEMA)
    period_store = VersionStore(spark, f"{output_dir}/clock")
    init_tasks = (
        partial(_init_effect_table, model.table(term), f"{output_dir}/{term.effect}")
        for term in model.terms
    )
    tables = dict(zip(model.terms, run_in_parallel(spark, *init_tasks)))
    staging = StagingArea(filter_complete_ratings(feed), f"{output_dir}/pool")
    ratings_df = staging.read()
    state_streams = {
        term.effect: lookup_current_rows(table, ratings_df)
        for term, table in tables.items()
        if term.key in ratings_df.columns
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        inputs = demultiplex_batch(batch_df)
        version = batch_id + 1
        last_period = period_store.note(before=batch_id)
        df = inputs["ratings"].select(
            *(
                column
                for column in ratings_df.columns
                if column in (*log_table.schema.names, *(term.key for term in tables))
            ),
            greatest(
                floor(unix_seconds("received_at") / period), lit(last_period)
            ).alias("period"),
            *(
                expr(f"{double(model.mu)} AS {name}")
                for name in ("frozen_pred", "pred")
            ),
        )
        if (max_period := df.agg(F.max("period")).collect()[0][0]) is None:
            return
        upsert_tasks = []
        for term, table in tables.items():
            state_df = (
                inputs[term.effect]
                if term.effect in state_streams
                else table.rows_for(df, before=version)
            )
            df, updates_df = _update_effects(term, model.lam, state_df, df)
            upsert_tasks.append(partial(table.upsert, updates_df, version))
        run_in_parallel(
            spark,
            partial(
                log_table.append,
                df.withColumn("residual", expr("rating - pred")),
                batch_id,
            ),
            *upsert_tasks,
        )
        period_store.leave_note(max_period, batch_id)

    return StagedStreamJob(
        multiplex_streams(ratings=ratings_df, **state_streams),
        process_batch,
        log_table.load,
        output_dir,
        staging,
    )


def _init_effect_table(fitted: LookupTable, path: str) -> KeyedTable:
    """Open or create an effect's table. Version 0 is the fitted model without updates; each batch adds a version."""
    initial_df = fitted.rows.withColumns(
        {name: expr(default) for name, default in _INITIAL_UPDATE_STATS.items()}
    )
    table = KeyedTable(initial_df.sparkSession, path, initial_df.schema, fitted.key)
    if not table.exists():
        table.upsert(initial_df, 0)
    return table


def _update_effects(
    term: Term, lam: float, state_df: DataFrame, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings with a term's effects added to both predictions, and the updated state row for each key.

    Ratings pass through the running-sum windows directly, so they are shuffled once and need no join. To avoid skew,
    ratings of hot keys skip that shuffle: they are pre-aggregated per period and look up the resulting effects.
    """
    fitted_cols = state_df.drop(term.key, *_INITIAL_UPDATE_STATS).columns
    passthrough_cols = [
        name for name in fitted_cols if name not in (term.count, term.effect)
    ]
    df = df.drop(*fitted_cols)
    salting = Salting.of(df, term.key)
    hot_df = salting.hot_rows(df)
    non_hot_df = salting.other_rows(df).selectExpr(
        "*", "1L AS n", "rating - pred AS total", "false AS is_sum"
    )
    hot_sums_df = hot_df.groupBy(term.key, "period").agg(
        expr("count(*) AS n"), expr("sum(rating - pred) AS total")
    )
    hot_sums_df = hot_sums_df.selectExpr(
        "*", "0D AS frozen_pred", "0D AS pred", "true AS is_sum"
    )
    running_df = _compute_running_sums(
        term,
        lam,
        state_df,
        non_hot_df.unionByName(hot_sums_df, allowMissingColumns=True),
    )
    new_state = when(col("is_latest"), struct(*state_df.columns)).alias("learned")
    stored_df = checkpoint(
        _add_effects(running_df, term).select(
            *df.columns, *passthrough_cols, "is_sum", new_state
        )
    )

    scored_df = stored_df.where("NOT is_sum").drop("is_sum", "learned")
    if salting.hot_keys is not None:
        hot_effects_df = stored_df.where("is_sum").selectExpr(
            term.key,
            "period",
            *passthrough_cols,
            f"frozen_pred AS {term.effect}",
            "pred AS effect",
        )
        hot_scored_df = _add_effects(
            lookup(hot_df, LookupTable.store(hot_effects_df, term.key, "period")), term
        )
        scored_df = scored_df.union(
            checkpoint(hot_scored_df.select(*scored_df.columns))
        )
    return scored_df, stored_df.where("learned IS NOT NULL").select("learned.*")


def _add_effects(df: DataFrame, term: Term) -> DataFrame:
    return df.withColumns(
        {
            "frozen_pred": col("frozen_pred") + col(term.effect),
            "pred": expr("pred + effect"),
        }
    )


def _compute_running_sums(
    term: Term, lam: float, state_df: DataFrame, residuals_df: DataFrame
) -> DataFrame:
    """Add to each residual row its key's ``effect`` at the start of the period and its state columns at the end."""
    fitted_cols = state_df.drop(term.key, *_INITIAL_UPDATE_STATS).columns
    # Statistics from before a key's latest period get a null period, so they sort first.
    unpivot_expr = "stack(2, period, n, total, NULL, earlier_n, earlier_total) AS (period, n, total)"
    residuals_df = residuals_df.unionByName(
        state_df.selectExpr(term.key, *fitted_cols, unpivot_expr),
        allowMissingColumns=True,
    )
    key_window = Window.partitionBy(term.key)
    preceding_window = key_window.orderBy("period").rangeBetween(
        Window.unboundedPreceding, -1
    )
    period_window = key_window.orderBy("period").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    running_df = (
        residuals_df.withColumn(
            "is_latest",
            lead(lit(False), default=True).over(key_window.orderBy("period", "is_sum")),
        )
        .withColumns(
            {
                **{
                    f"earlier_{name}": F.sum(name).over(preceding_window)
                    for name in ("n", "total")
                },
                **{name: F.sum(name).over(period_window) for name in ("n", "total")},
                **{name: F.max(name).over(preceding_window) for name in fitted_cols},
            }
        )
        .where("is_sum IS NOT NULL")
        .fillna(0, ["earlier_n", "earlier_total", term.count, term.effect])
    )
    weight_expr = f"({term.count} + {double(lam)})"
    effect_expr = f"coalesce(try_divide({term.effect} * {weight_expr} + earlier_total, {weight_expr} + earlier_n), 0)"
    return running_df.withColumn("effect", expr(effect_expr))
