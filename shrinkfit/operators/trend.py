"""Least-squares trend lines with confidence bands."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shrinkfit.functions.sql_text import double
from shrinkfit.functions.student_t import critical_value
from shrinkfit.sources.scratch import checkpoint_with_totals


def with_linear_trend(
    points: DataFrame, x: str, y: str, confidence_level: float = 0.95
) -> DataFrame:
    """Fit an unweighted linear regression of ``y`` on ``x`` and add the results to every row.

    Adds ``slope``, ``intercept``, ``fit``, the standard error of the fitted mean ``se_fit``, and its
    Student-t confidence bounds ``band_lo`` and ``band_hi``. All six are null if ``x`` is constant, and
    the last three are null if there are fewer than three points.
    """
    stat_names = ("count", "avgx", "avgy", "sxx", "sxy", "syy")
    # Check min < max explicitly: merging partial aggregates can give a constant x a slightly nonzero sum of squares.
    points, stats = checkpoint_with_totals(
        points,
        x_varies=f"min({x}) < max({x})",
        **{name: f"regr_{name}({y}, {x})" for name in stat_names},
    )
    n, mean_x, mean_y, sxx, sxy, syy = (stats[name] for name in stat_names)
    slope = intercept = variance = t_critical = None
    if stats["x_varies"] and sxx:
        slope = sxy / sxx
        intercept = mean_y - slope * mean_x
        if n > 2:
            variance = max(syy - slope * sxy, 0.0) / (n - 2)
            t_critical = critical_value(confidence_level, n - 2)
    leverage = f"try_divide(1, {n}) + try_divide(pow({x} - {double(mean_x)}, 2), {double(sxx)})"
    return points.selectExpr(
        "*",
        f"{double(slope)} AS slope",
        f"{double(intercept)} AS intercept",
        f"{double(intercept)} + {double(slope)} * {x} AS fit",
        f"sqrt({double(variance)} * ({leverage})) AS se_fit",
    ).selectExpr(
        "*",
        f"fit - {double(t_critical)} * se_fit AS band_lo",
        f"fit + {double(t_critical)} * se_fit AS band_hi",
    )
