"""Model error diagnostics beyond a single overall RMSE.

Unless noted otherwise, only holdout rows whose user and item were both seen in training are scored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shrinkfit import settings
from shrinkfit.functions.metrics import clip_to_scale, comparable, rmse
from shrinkfit.functions.sql_text import double, inline_rows
from shrinkfit.functions.times import utc_year
from shrinkfit.models.effects import ITEM_USER, ITEM_USER_GENRES, Candidate, fit_family
from shrinkfit.operators.lookup import BLOCK_COLUMN, LookupTable, repartitioned_lookup
from shrinkfit.settings import ITEM_LAMBDA, SHARED_LAMBDA

# Lower bounds of the bands used to break down errors, in ratings per item and per user.
ITEM_BANDS = (1, settings.SPARSE_ITEM_THRESHOLD, settings.HIGH_ACTIVITY_THRESHOLD)
USER_BANDS = (
    1,
    settings.SPARSE_USER_THRESHOLD,
    settings.MODERATE_USER_THRESHOLD,
    settings.HIGH_ACTIVITY_THRESHOLD,
)

# The six methods with their default lambdas, keyed by step, and the baseline step each is compared against.
STEP_CANDIDATES = {
    1: (),
    2: (0,),
    3: (0, 0),
    4: (ITEM_LAMBDA,),
    5: (SHARED_LAMBDA,) * 2,
    6: (SHARED_LAMBDA,) * 3,
}
BASE_STEPS = {2: 1, 3: 2, 4: 2, 5: 3, 6: 5}


def error_by_support(
    train: DataFrame, holdout: DataFrame, lam: float = SHARED_LAMBDA
) -> DataFrame:
    """Compute unregularized and regularized RMSE, grouped by the item's and user's number of training ratings."""
    unregularized, regularized = (0, 0), (lam, lam)
    family = fit_family(train, ITEM_USER, [unregularized, regularized])

    def assign_band(count_col: str, edges: Sequence[int]):
        return expr(
            "CASE "
            + " ".join(
                f"WHEN {count_col} >= {edge} THEN {edge}" for edge in reversed(edges)
            )
            + " END"
        )

    return (
        family.attach_known(holdout)
        .groupBy(
            assign_band("n_i", ITEM_BANDS).alias("item_band"),
            assign_band("n_u", USER_BANDS).alias("user_band"),
        )
        .agg(
            count("*").alias("n"),
            rmse(expr(family.prediction_sql(unregularized))).alias("rmse_plain"),
            rmse(expr(family.prediction_sql(regularized))).alias("rmse_shrunk"),
        )
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per half-star bin of ``pred``, with RMSE before and after clipping."""
    out_of_range = f"pred NOT BETWEEN {settings.MIN_RATING} AND {settings.MAX_RATING}"
    return (
        scored.withColumn("pred", comparable("pred"))
        .groupBy(expr("int(floor(2 * pred + 0.5D)) AS half_stars"))
        .agg(
            expr("count(*) AS n"),
            expr("avg(pred) AS avg_pred"),
            expr("avg(rating) AS avg_rating"),
            rmse(),
            expr(f"count_if({out_of_range}) AS n_outside"),
            rmse(clip_to_scale("pred")).alias("rmse_clipped"),
        )
    )


def paired_gains(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    candidates: Mapping[int, Candidate] = STEP_CANDIDATES,
    base_steps: Mapping[int, int] = BASE_STEPS,
) -> DataFrame:
    """Run a paired z-test of each step against its baseline, returning ``base_step, step, n, mean_gain, std_error, z``.

    A row's gain is the baseline's squared error minus the step's squared error.
    """
    family = fit_family(
        train, ITEM_USER_GENRES, candidates.values(), movies.select("item_id", "genres")
    )
    squared_errors = {
        step: family.squared_error_sql(candidate)
        for step, candidate in candidates.items()
    }
    gains = family.attach_known(holdout).selectExpr(
        *(
            f"{squared_errors[base]} - {squared_errors[step]} AS gain_{step}"
            for step, base in base_steps.items()
        )
    )
    comparisons = inline_rows(
        {
            "base_step": base,
            "step": step,
            "n": "count(*)",
            "mean_gain": f"avg(gain_{step})",
            "std_error": f"try_divide(stddev_samp(gain_{step}), sqrt(count(*)))",
        }
        for step, base in base_steps.items()
    )
    return gains.selectExpr(comparisons).selectExpr(
        "*", "try_divide(mean_gain, std_error) AS z"
    )


def yearly_backtest(ratings: DataFrame, lam: float = SHARED_LAMBDA) -> DataFrame:
    """Evaluate each calendar year after the first with an item and user model trained on all previous years.

    Returns ``rating_year, n_train, n_test, n_cold, rmse_mean, rmse_model``. Every row of a test year
    is scored, with missing effects treated as 0. Regardless of the number of years, this takes one
    pass for the means, one for the items and one for the users.
    """
    ratings_with_year = ratings.withColumn("own_year", utc_year())
    # Safe to collect: one row per calendar year, so at most a few hundred.
    yearly_totals = sorted(
        ratings_with_year.groupBy("own_year").agg(count("*"), F.sum("rating")).collect()
    )
    test_years = [year for year, _, _ in yearly_totals[1:]]
    if not test_years:
        schema = "rating_year INT, n_train BIGINT, n_test BIGINT, n_cold BIGINT, rmse_mean DOUBLE, rmse_model DOUBLE"
        return ratings.sparkSession.createDataFrame([], schema)
    train_totals = zip(
        accumulate(n for _, n, _ in yearly_totals),
        accumulate(total for _, _, total in yearly_totals),
    )
    means = {
        year: double(total / n) for year, (n, total) in zip(test_years, train_totals)
    }

    item_years = ratings_with_year.groupBy("item_id", "own_year").agg(
        expr("count(*) AS n"), expr("sum(rating) AS stars")
    )
    effects_sql = ", ".join(
        f"sum(stars - n * {mu}) FILTER (WHERE own_year < {year})"
        f" / (sum(n) FILTER (WHERE own_year < {year}) + {double(lam)})"
        for year, mu in means.items()
    )
    # Repartition before aggregating, to shuffle each item's few yearly rows instead of two partial sums per fold.
    per_item = item_years.repartition("item_id").groupBy("item_id")
    items = LookupTable.store(
        per_item.agg(expr(f"array({effects_sql}) AS effects")), "item_id"
    )

    folds_sql = inline_rows(
        {"rating_year": year, "slot": slot, "mu": means[year]}
        for slot, year in enumerate(test_years)
    )
    fold_residuals = (
        repartitioned_lookup(
            ratings_with_year, "user_id", sum(n for _, n, _ in yearly_totals), items
        )
        .selectExpr("*", folds_sql)
        .where("own_year <= rating_year")
        .selectExpr(
            BLOCK_COLUMN,
            "user_id",
            "rating_year",
            "own_year = rating_year AS tested",
            "effects[slot] IS NULL AS new_item",
            "rating - mu AS centred",
            "rating - mu - coalesce(effects[slot], 0) AS residual",
        )
    )
    # The sum and sum of squares of a user's test residuals determine the error for any b_u, so the
    # user effects never have to be joined back to the ratings.
    per_user = fold_residuals.groupBy(BLOCK_COLUMN, "user_id", "rating_year").agg(
        expr("count_if(NOT tested) AS n_train"),
        expr("count_if(tested) AS n_test"),
        expr("count_if(tested AND new_item) AS n_new_item"),
        expr(
            f"coalesce(try_divide(sum(IF(tested, 0, residual)), count_if(NOT tested) + {double(lam)}), 0) AS b_u"
        ),
        expr("sum(IF(tested, centred * centred, 0)) AS centred_squares"),
        expr("sum(IF(tested, residual, 0)) AS residuals"),
        expr("sum(IF(tested, residual * residual, 0)) AS squares"),
    )
    return per_user.groupBy("rating_year").agg(
        expr("sum(n_train) AS n_train"),
        expr("sum(n_test) AS n_test"),
        expr("sum(IF(n_train = 0, n_test, n_new_item)) AS n_cold"),
        expr("sqrt(sum(centred_squares) / sum(n_test)) AS rmse_mean"),
        expr(
            "sqrt(greatest(sum(squares + b_u * (n_test * b_u - 2 * residuals)), 0) / sum(n_test)) AS rmse_model"
        ),
    )


def bootstrap_rmse(
    scored: DataFrame,
    row_id: str,
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return one row with ``n``, the exact ``rmse`` of ``residual``, and its confidence interval ``lo`` to ``hi``.

    Uses a Poisson bootstrap: when resampling with replacement, the number of times a row is drawn is
    approximately Poisson(1). Deriving that weight from a hash of the row ID lets each task weight its
    own rows for all resamples at once, deterministically and without shuffling them.
    """
    # The Poisson(1) CDF, scaled to the range of a signed 64-bit hash.
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    thresholds = [int(probability * 2**64) - 2**63 for probability in cdf]
    weight_cases = " ".join(
        f"WHEN draw < {threshold}L THEN {k}" for k, threshold in enumerate(thresholds)
    )
    resample_errors = (
        scored.selectExpr(
            f"xxhash64({seed}, {row_id}) AS ticket", "residual * residual AS square"
        )
        .selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
        .selectExpr("*", "xxhash64(ticket, resample) AS draw")
        # Resample 0 is the original, unweighted data.
        .selectExpr(
            "*",
            f"CASE WHEN resample = 0 THEN 1 {weight_cases} ELSE {len(thresholds)} END AS weight",
        )
        .groupBy("resample")
        .agg(
            expr("count(*) AS n"),
            expr("sqrt(try_divide(sum(weight * square), sum(weight))) AS error"),
        )
    )
    return resample_errors.selectExpr(
        "coalesce(max(n), 0) AS n",
        "max(error) FILTER (WHERE resample = 0) AS rmse",
        f"percentile(error, {double((1 - confidence) / 2)}) FILTER (WHERE resample > 0) AS lo",
        f"percentile(error, {double((1 + confidence) / 2)}) FILTER (WHERE resample > 0) AS hi",
    )
