"""A rating predictor that blends the item and user effects with genre, user-genre affinity and movie age effects.

An affinity estimated from only a few ratings overfits them and generalizes poorly, so the
blend weights are learned on a holdout set that the effects were not fitted on. The effects are then
refitted on all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shrinkfit.functions.metrics import clip_to_scale
from shrinkfit.functions.sql_text import double
from shrinkfit.models.extras import ExtraEffects, fit_extras
from shrinkfit.session import run_in_parallel
from shrinkfit.settings import SHARED_LAMBDA

EXTRAS = ("single_genres", "user_genres", "release_age")
FEATURES = ("b_i", "b_u", *(f"b_{extra}" for extra in EXTRAS))
# One of this many folds is held out to fit the weights. Repeated ratings of a user-item pair fall in the same fold.
BLEND_FOLDS = 5


@dataclass(frozen=True)
class BlendedModel:
    """Predicts the mean rating plus a weighted sum of ``FEATURES``, clipped to the rating scale."""

    features: ExtraEffects
    weights: dict[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred`` and the base item and user model's ``baseline_pred``, even for cold-start users and movies."""
        base = self.features.base
        terms = (f"{double(weight)} * {name}" for name, weight in self.weights.items())
        blend_sql = " + ".join([double(base.mu), *terms])
        return _with_features(self.features, df).withColumns(
            {
                "baseline_pred": expr(base.prediction_sql(fallback=True)),
                "pred": clip_to_scale(expr(blend_sql)),
            }
        )


def fit_blend(
    ratings: DataFrame, movies: DataFrame, lam: float = SHARED_LAMBDA
) -> BlendedModel:
    """Fit the effects on all ``ratings``, and the blend weights on a holdout set."""
    features, weights = run_in_parallel(
        ratings.sparkSession,
        lambda: fit_extras(ratings, movies, EXTRAS, lam),
        lambda: _fit_weights(ratings, movies, lam),
    )
    return BlendedModel(features, weights)


def _with_features(features: ExtraEffects, df: DataFrame) -> DataFrame:
    return features.attach(df).fillna(0.0, list(FEATURES))


def _fit_weights(ratings: DataFrame, movies: DataFrame, lam: float) -> dict[str, float]:
    """Fit the weights by ridge regression, shrinking toward 1 (an unweighted sum). An empty holdout gives all 1s."""
    is_holdout = expr(f"pmod(xxhash64(user_id, item_id), {BLEND_FOLDS}) = 0")
    features = fit_extras(ratings.where(~is_holdout), movies, EXTRAS, lam)
    residual_sql = f"(rating - {double(features.base.mu)} - {' - '.join(FEATURES)})"
    moment_exprs = [
        f"coalesce(sum({left} * {right}), 0)"
        for left in FEATURES
        for right in (*FEATURES, residual_sql)
    ]
    sums = (
        _with_features(features, ratings.where(is_holdout))
        .selectExpr(*moment_exprs)
        .collect()[0]
    )
    moments = np.reshape(tuple(sums), (len(FEATURES), -1))
    corrections = np.linalg.lstsq(
        moments[:, :-1] + lam * np.eye(len(FEATURES)), moments[:, -1]
    )[0]
    return dict(zip(FEATURES, (1 + corrections).tolist()))
