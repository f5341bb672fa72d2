"""Error metrics and numeric helpers shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

from shrinkfit.settings import (
    COMPARISON_DECIMALS,
    MAX_RATING,
    MIN_RATING,
    DISPLAY_DECIMALS,
)


def rmse(predicted: Column | str = "pred", actual: Column | str = "rating") -> Column:
    """Compute the root mean squared error as an aggregate.

    Returns null if any row has a null value. Skipping those rows would favour a model that can't predict them.
    """
    squared_error = F.pow(try_subtract(actual, predicted), 2)
    return when(count(squared_error) == count("*"), sqrt(avg(squared_error))).alias(
        "rmse"
    )


def shrunken_mean(residual: Column | str, lam: float) -> Column:
    """Compute a regularized mean as an aggregate, shrunk toward zero as if there were ``lam`` extra zero rows."""
    return F.sum(residual) / (count("*") + lam)


def clip_to_scale(predicted: Column | str) -> Column:
    """Clip a prediction to the rating scale, preserving nulls."""
    clipped = greatest(lit(MIN_RATING), least(lit(MAX_RATING), predicted))
    return when(isnotnull(predicted), clipped)


def comparable(score: Column | str) -> Column:
    """Round a score for comparison, removing floating-point noise that depends on Spark's summation order."""
    # Spark's built-in rounding would convert every value through a decimal string.
    scale = lit(10.0**COMPARISON_DECIMALS)
    return try_divide(rint(try_multiply(score, scale)), scale)


def shown(error: Column | str) -> Column:
    """Round an error metric for display in reports, using half-even rounding."""
    return bround(error, DISPLAY_DECIMALS)
