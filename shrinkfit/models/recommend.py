"""Top-k recommendations of unrated movies for each user, and ranking metrics to evaluate them."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shrinkfit.functions.genres import main_genre
from shrinkfit.functions.sql_text import double
from shrinkfit.models.effects import GENRES, ITEM, USER, EffectsModel, fit
from shrinkfit.operators.frames import union_with_label
from shrinkfit.operators.lookup import LookupTable, lookup, semi_join
from shrinkfit.operators.ranking import (
    descending_score_order,
    get_top_k_per_group,
    with_global_rank,
)
from shrinkfit.operators.unseen import get_top_k_unseen
from shrinkfit.session import run_in_parallel
from shrinkfit.settings import ITEM_LAMBDA, RELEVANCE_THRESHOLD, DEFAULT_TOP_K
from shrinkfit.sources.scratch import checkpoint

# Maps each ranker under comparison to its score column in the item table.
RANKERS = {"effect": "b_i", "popularity": "n_i"}


def get_top_items_per_genre(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
    lam: float = ITEM_LAMBDA,
) -> DataFrame:
    """Return each main genre's top ``k`` movies by regularized effect: ``main_genre, place, item_id, title, b_i, n``."""
    effects = fit(ratings, [ITEM], lam).table(ITEM).rows
    items = effects.join(
        movies.select("item_id", "title", main_genre()), "item_id", "left"
    )
    top_items = get_top_k_per_group(
        items, ["main_genre"], descending_score_order("b_i"), k
    )
    return top_items.selectExpr(
        "main_genre", "place", "item_id", "title", "b_i", "n_i AS n"
    )


def recommend(
    model: EffectsModel, ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend each user's top ``k`` unrated catalogue movies, as predicted by an item, user and genre model.

    Returns ``user_id, place, item_id, pred``. The user effect shifts all of a user's predictions equally,
    so all users share one global ranking and differ only in which already-rated items are excluded.
    """
    items = model.table(ITEM)
    users = model.table(USER)
    candidates = (
        items.select("b_i")
        .rows.where("b_i IS NOT NULL")
        .join(movies.select("item_id", "genres"), "item_id")
    )
    item_scores = lookup(candidates, model.table(GENRES)).selectExpr(
        "item_id", "b_i + b_g AS appeal"
    )
    ranking = with_global_rank(
        item_scores, descending_score_order("appeal"), items.n_rows
    )
    recommendations = get_top_k_unseen(users.rows, ratings, ranking, k)
    return recommendations.selectExpr(
        "user_id", "place", "item_id", f"{double(model.mu)} + b_u + appeal AS pred"
    )


def evaluate_rankers(
    train: DataFrame,
    holdout: DataFrame,
    k: int = DEFAULT_TOP_K,
    lam: float = ITEM_LAMBDA,
    rankers: Mapping[str, str] = RANKERS,
) -> DataFrame:
    """Compute ``n_users`` and mean precision, recall and NDCG at ``k`` for each ``ranker``.

    An item is relevant to a user if it is a candidate (rated in ``train``, but not by that user) and they rated it at
    least ``RELEVANCE_THRESHOLD`` in ``holdout``. Only users in ``train`` with at least one relevant item are evaluated.
    """
    items = fit(train, [ITEM], lam).table(ITEM)
    positives = lookup(holdout.where(f"rating >= {RELEVANCE_THRESHOLD}"), items).where(
        "n_i IS NOT NULL"
    )
    positives = LookupTable.store(
        positives.selectExpr("user_id", "item_id", "true AS liked").distinct(),
        "user_id",
        "item_id",
    )
    already_rated = (
        lookup(train, positives).where("liked").select(*positives.key).distinct()
    )
    relevant = checkpoint(
        semi_join(
            positives.rows.join(already_rated, list(positives.key), "left_anti"),
            train,
            "user_id",
        )
    )
    users = relevant.select("user_id").distinct()

    def evaluate(score_col: str) -> DataFrame:
        ranking = with_global_rank(
            items.rows, descending_score_order(score_col), items.n_rows
        ).select("item_id", "place")
        return _compute_ranking_metrics(
            relevant.join(
                get_top_k_unseen(users, train, ranking, k), list(positives.key), "left"
            ),
            k,
        )

    results = run_in_parallel(
        train.sparkSession,
        *(partial(evaluate, score_col) for score_col in rankers.values()),
    )
    return union_with_label("ranker", dict(zip(rankers, results)))


def _compute_ranking_metrics(relevant: DataFrame, k: int) -> DataFrame:
    """Compute mean metrics from one row per relevant user-item pair. ``place`` is null outside the user's top ``k``."""
    ideal_dcg = ", ".join(
        map(double, accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    per_user = relevant.groupBy("user_id").agg(
        expr("count(*) AS n_relevant"),
        expr("count(place) AS hits"),
        expr("sum(1 / log2(place + 1)) AS gain"),
    )
    return per_user.selectExpr(
        "count(*) AS n_users",
        f"avg(hits / {k}) AS precision_at_{k}",
        f"avg(hits / n_relevant) AS recall_at_{k}",
        f"avg(coalesce(gain, 0) / element_at(array({ideal_dcg}), int(least(n_relevant, {k})))) AS ndcg_at_{k}",
    )
