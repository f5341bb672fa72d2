"""Alternatives to a single grid search on one holdout set for tuning the item + user model's shrinkage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shrinkfit.functions.sql_text import double, inline_rows
from shrinkfit.models.effects import ITEM_USER, fit_family
from shrinkfit.models.tuning import REGULARIZED_ITEM, REGULARIZED_ITEM_USER
from shrinkfit.operators.lookup import BLOCK_COLUMN, LookupTable, repartitioned_lookup
from shrinkfit.operators.profiles import aggregate_rating_totals
from shrinkfit.operators.ranking import flag_best

# Number of Chebyshev nodes used to interpolate the error curve.
CURVE_NODES = 17


def cross_validate(
    ratings: DataFrame,
    grid: Sequence[float] = REGULARIZED_ITEM_USER.grid,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate each lambda and return ``grid_point, lam, n_scored, mean_rmse, sd_rmse, is_best``.

    Folds are assigned by ``ts`` modulo ``n_folds``, so duplicate rows land in the same fold. Each fold is scored
    on the rows whose user and item appear in the training folds. All folds and lambdas share one pass for the
    items and one for the users. The error for any user effect follows from the sum and sum of squares of the
    user's held-out residuals, so user effects never have to be joined back to the ratings.
    """
    ratings_with_fold = ratings.withColumn("own_fold", F.expr(f"pmod(ts, {n_folds})"))
    items, explode_folds_sql = _fit_items_per_fold(ratings_with_fold, n_folds)
    by_user = repartitioned_lookup(
        ratings_with_fold, "user_id", n_folds * items.totals["n_ratings"], items
    )
    explode_roles_sql = "explode(IF(fold = own_fold, array('tested', 'squared'), array('trained'))) AS role"
    exploded = (
        by_user.selectExpr(BLOCK_COLUMN, "user_id", "own_fold", explode_folds_sql)
        .where("n_i > 0")
        .selectExpr("*", explode_roles_sql)
    )
    exploded = exploded.selectExpr("*", "role = 'squared' AS is_squared")
    residuals = [f"(centred - s_i / (n_i + {double(lam)}))" for lam in grid]
    role_totals = exploded.groupBy(BLOCK_COLUMN, "user_id", "fold", "role").agg(
        count("*").alias("n"),
        _sum_array(
            [f"{residual} * IF(is_squared, {residual}, 1D)" for residual in residuals],
            "sums",
        ),
    )
    pivot_spec = {"n_u": ("trained", "n"), "n": ("tested", "n")}
    pivot_spec |= {role: (role, "sums") for role in ("trained", "tested", "squared")}
    user_totals = role_totals.groupBy(BLOCK_COLUMN, "user_id", "fold").agg(
        *(
            F.expr(f"first({column}) FILTER (WHERE role = '{role}') AS {name}")
            for name, (role, column) in pivot_spec.items()
        )
    )
    user_effects = [
        f"trained[{index}] / (n_u + {double(lam)})" for index, lam in enumerate(grid)
    ]
    squared_errors = [
        f"squared[{index}] + {b_u} * (n * {b_u} - 2 * tested[{index}])"
        for index, b_u in enumerate(user_effects)
    ]
    errors = (
        user_totals.where("n_u > 0 AND n > 0")
        .groupBy("fold")
        .agg(F.sum("n").alias("n"), _sum_array(squared_errors, "squares"))
        .selectExpr("n", "posexplode(squares) AS (slot, total)")
        .selectExpr(
            "n", "slot + 1 AS grid_point", "sqrt(greatest(total, 0) / n) AS rmse"
        )
        .groupBy("grid_point")
        .agg(
            F.expr("sum(n) AS n_scored"),
            F.expr("avg(rmse) AS mean_rmse"),
            F.expr("stddev_samp(rmse) AS sd_rmse"),
        )
    )
    grid_sql = inline_rows(
        {"grid_point": point, "lam": double(lam)}
        for point, lam in enumerate(grid, start=1)
    )
    curve = ratings.sparkSession.sql(f"SELECT {grid_sql}").join(
        errors, "grid_point", "left"
    )
    return flag_best(curve.fillna({"n_scored": 0}), "mean_rmse", ties=["lam"])


def _sum_array(exprs: Sequence[str], name: str) -> Column:
    return F.expr("array(" + ", ".join(f"sum({expr})" for expr in exprs) + ")").alias(
        name
    )


def _fit_items_per_fold(ratings: DataFrame, n_folds: int) -> tuple[LookupTable, str]:
    """Return out-of-fold item totals and a SQL generator expression for the ratings joined to them.

    The generator emits one row per rating and ``fold``, with the ``centred`` rating and the item's ``n_i``
    and ``s_i``, all based on the fit that excludes that fold.
    """
    folds = range(n_folds)
    items = LookupTable.store(
        ratings.groupBy("item_id").agg(
            F.expr("count(*) AS n"),
            *(F.expr(f"count_if(own_fold != {fold}) AS n_{fold}") for fold in folds),
            *(
                F.expr(f"sum(IF(own_fold != {fold}, rating, 0)) AS stars_{fold}")
                for fold in folds
            ),
        ),
        "item_id",
        n_ratings="coalesce(sum(n), 0)",
        **{
            f"mu_{fold}": f"try_divide(sum(stars_{fold}), sum(n_{fold}))"
            for fold in folds
        },
    )
    means = [double(items.totals[f"mu_{fold}"]) for fold in folds]
    explode_folds_sql = inline_rows(
        {
            "fold": fold,
            "centred": f"rating - {mu}",
            "n_i": f"n_{fold}",
            "s_i": f"stars_{fold} - n_{fold} * {mu}",
        }
        for fold, mu in zip(folds, means)
    )
    return items, explode_folds_sql


def sweep_separate_lambdas(
    train: DataFrame,
    holdout: DataFrame,
    item_grid: Sequence[float],
    user_grid: Sequence[float],
) -> DataFrame:
    """Grid-search all pairs of item and user lambdas and return ``lam_item, lam_user, n, rmse, is_best``.

    Only holdout rows with a known user and item are scored. The user grid adds no fitting cost.
    """
    candidates = list(product(item_grid, user_grid))
    family = fit_family(train, ITEM_USER, candidates)
    points = [
        (pair, {"lam_item": double(pair[0]), "lam_user": double(pair[1])})
        for pair in candidates
    ]
    return flag_best(
        family.errors(family.attach_known(holdout), points),
        "rmse",
        ties=["lam_item", "lam_user"],
    )


def optimize_lambda(
    train: DataFrame, holdout: DataFrame, min_lam: float = 0.0, max_lam: float = 20.0
) -> DataFrame:
    """Return the optimal lambda in a continuous range as one row of ``lam, n, rmse``.

    ``lam`` and ``rmse`` are null if no rows can be scored.

    The error is a smooth function of log(1 + lam), because an effect's only pole is at lam = -(row count).
    One sweep over Chebyshev nodes therefore approximates the whole curve to high precision, including every
    local minimum. The reported error is evaluated on the holdout set at the interpolant's minimum, not interpolated.
    """
    if not 0 <= min_lam < max_lam:
        raise ValueError("the range must run upward from a lam that is not negative")
    domain = np.log1p([min_lam, max_lam])
    nodes = np.interp(np.polynomial.chebyshev.chebpts1(CURVE_NODES), [-1, 1], domain)
    node_errors = compute_error_curve(train, holdout, np.expm1(nodes)).collect()
    if not node_errors[0].n:
        return train.sparkSession.sql(
            f"SELECT {double(None)} AS lam, 0L AS n, {double(None)} AS rmse"
        )
    curve = np.polynomial.Chebyshev.fit(
        np.log1p([point.lam for point in node_errors]),
        [point.rmse**2 for point in node_errors],
        CURVE_NODES - 1,
        domain,
    )
    critical_points = np.clip(curve.deriv().roots().real, *domain)
    best_log_lam = min([*domain, *critical_points], key=curve)
    return compute_error_curve(
        train, holdout, [np.clip(np.expm1(best_log_lam), min_lam, max_lam)]
    )


def compute_error_curve(
    train: DataFrame, holdout: DataFrame, lams: Sequence[float]
) -> DataFrame:
    """Return ``lam, n, rmse`` for each shared lambda, scored on holdout rows with a known user and item."""
    family = fit_family(train, ITEM_USER, [(lam, lam) for lam in lams])
    return family.errors(
        family.attach_known(holdout),
        [((lam, lam), {"lam": double(lam)}) for lam in lams],
    )


def compute_shrinkage_strength(
    ratings: DataFrame,
    key: str = "item_id",
    grid: Sequence[float] = REGULARIZED_ITEM.grid,
) -> DataFrame:
    """Return, per ``lam``, the mean shrinkage factor n / (n + lam) and the number of keys where it is at most 0.5."""
    counts_by_lam = aggregate_rating_totals(ratings, key).selectExpr(
        "n", inline_rows({"lam": double(lam)} for lam in grid)
    )
    return counts_by_lam.groupBy("lam").agg(
        F.expr("avg(n / (n + lam)) AS avg_kept"),
        F.expr("count_if(n <= lam) AS n_halved"),
    )
