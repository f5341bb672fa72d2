"""Batch scoring from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shrinkfit.models.storage import load_model
from shrinkfit.sources.saved import save_table


def score_requests(
    requests: DataFrame, movies: DataFrame | None, model_path: str, output_path: str
) -> DataFrame:
    """Predict a rating for every request with a saved item and user model, and save the predictions.

    ``pred`` is null unless both ``known_user`` and ``known_item`` are true. ``pred_fallback`` treats
    missing effects as 0, so an unrated movie still gets its genre effect. If ``movies`` is None,
    the genres saved with the model are used.
    """
    model = load_model(requests.sparkSession, model_path, movies)
    predictions = model.predict(requests).selectExpr(
        "request_id",
        "n_u IS NOT NULL AS known_user",
        "n_i IS NOT NULL AS known_item",
        "pred",
        f"{model.prediction_sql(fallback=True)} AS pred_fallback",
    )
    return save_table(predictions, output_path)
