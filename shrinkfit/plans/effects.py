"""Queries for fitted item, user, genre and release-age effects, and their intermediate results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.functions.genres import single_genres
from shrinkfit.functions.sql_text import double
from shrinkfit.functions.times import release_year
from shrinkfit.models import extras, joint
from shrinkfit.models.effects import (
    GENRES,
    ITEM,
    ITEM_USER,
    USER,
    fit,
    fit_family,
    fit_with_genres,
)
from shrinkfit.models.tree import fit_category_tree
from shrinkfit.operators import profiles
from shrinkfit.plans import sql_parts as sql
from shrinkfit.settings import ITEM_LAMBDA, SHARED_LAMBDA
from shrinkfit.sources.tables import read_rating_history, movies


def mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and the global mean, which is the baseline of every model."""
    return read_rating_history(spark, data_dir).selectExpr(
        "count(*) AS n", "avg(rating) AS mu"
    )


MEAN_RATING_SQL = sql.build_statement(
    sql.RATED_CTES, "SELECT count(*) AS n, avg(rating) AS mu FROM history"
)


def centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the global mean and its residual from that mean."""
    ratings_df = read_rating_history(spark, data_dir)
    return (
        fit(ratings_df, terms=()).residuals(ratings_df).withColumnRenamed("pred", "mu")
    )


CENTRED_RATINGS_SQL = sql.build_statement(
    sql.RATED_CTES,
    "SELECT user_id, item_id, rating, ts, avg(rating) OVER () AS mu, rating - mu AS residual FROM history",
)


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's residual sum around the global mean and its unregularized and regularized effects."""
    zero_lambdas, reg_lambdas = (0,), (ITEM_LAMBDA,)
    model_family = fit_family(
        read_rating_history(spark, data_dir), [ITEM], [zero_lambdas, reg_lambdas]
    )
    return model_family.table(ITEM).rows.selectExpr(
        "item_id",
        "n_i",
        f"{ITEM.sums} AS s",
        f"{model_family.effect_sql(zero_lambdas)} AS b_i",
        f"{model_family.effect_sql(reg_lambdas)} AS b_i_reg",
    )


ITEM_EFFECTS_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(lams="[1.6]"),
    "SELECT item_id, n_i, s, s / n_i AS b_i, fit_items.b_i AS b_i_reg FROM fit_items",
)


def item_residual_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and residual sum, which determine its effect for any lambda."""
    return item_effects(spark, data_dir).select("item_id", "s", "n_i")


ITEM_RESIDUAL_SUMS_SQL = f"SELECT item_id, s, n_i FROM ({ITEM_EFFECTS_SQL})"


def shrunk_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect table of the regularized item model."""
    return (
        fit(read_rating_history(spark, data_dir), [ITEM], ITEM_LAMBDA).table(ITEM).rows
    )


SHRUNK_ITEM_EFFECTS_SQL = (
    f"SELECT item_id, n_i, b_i_reg AS b_i FROM ({ITEM_EFFECTS_SQL})"
)


def expected_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's rating for anonymous users with the regularized item model."""
    model = fit(read_rating_history(spark, data_dir), [ITEM], ITEM_LAMBDA)
    return model.table(ITEM).rows.selectExpr(
        "item_id", "b_i", f"{double(model.mu)} + b_i AS pred"
    )


EXPECTED_ITEM_RATINGS_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(lams="[1.6]"),
    "SELECT item_id, b_i, mu + b_i AS pred FROM fit_items",
)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's unregularized and regularized effects after removing item effects."""
    # An infinite item lambda zeroes the item effects, so the unregularized user effect is the user's mean minus mu.
    user_only_lambdas = (math.inf, 0)
    zero_lambdas = (0, 0)
    reg_lambdas = (SHARED_LAMBDA, SHARED_LAMBDA)
    model_family = fit_family(
        read_rating_history(spark, data_dir),
        ITEM_USER,
        [user_only_lambdas, zero_lambdas, reg_lambdas],
    )
    return model_family.table(USER).rows.selectExpr(
        "user_id",
        "n_u",
        f"{double(model_family.mu)} + {model_family.effect_sql(user_only_lambdas)} AS avg_rating",
        f"{model_family.effect_sql(zero_lambdas)} AS b_u",
        f"{model_family.effect_sql(reg_lambdas)} AS b_u_reg",
    )


USER_EFFECTS_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(lams="[0, 4.6]"),
    """
    SELECT user_id, n_u, avg_rating, max(b_u) FILTER (lam = 0) AS b_u, max(b_u) FILTER (lam > 0) AS b_u_reg
    FROM fit_users JOIN (SELECT user_id, avg(rating) AS avg_rating FROM history GROUP BY ALL) USING (user_id)
    GROUP BY ALL""",
)


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each genre combination after removing regularized item and user effects."""
    return (
        fit_with_genres(read_rating_history(spark, data_dir), movies(spark, data_dir))
        .table(GENRES)
        .rows
    )


GENRE_EFFECTS_SQL = sql.build_statement(
    sql.RATED_CTES, sql.model(), "SELECT genres, n_g, b_g FROM fit_genres"
)

# CTEs for the extra effects, each fitted on the item + user model's residuals over the history.
EXTRA_EFFECT_TABLES = f"""{sql.RATED_CTES}, {sql.model()}, {sql.scoring_ctes("history")},
in_genres AS (SELECT *, unnest(singles) AS genre, 1 / len(singles) AS w FROM scored_history),
by_single_genre AS (
    SELECT genre, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating,
        sum(w) AS weight, sum(w * e2) / (sum(w) + 4.6) AS effect
    FROM in_genres GROUP BY genre),
by_user_genre AS (
    SELECT user_id, genre, count(*) AS n, sum(e2) / (count(*) + 4.6) AS effect FROM in_genres GROUP BY ALL),
by_main_genre AS (SELECT main_genre, sum(e2) / (count(*) + 4.6) AS effect FROM scored_history GROUP BY ALL),
by_age AS (
    SELECT age_years, count(*) AS n, avg(rating) AS avg_rating, sum(e2) / (count(*) + 4.6) AS effect
    FROM scored_history GROUP BY ALL)"""


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each individual genre, splitting each rating's weight evenly across the movie's genres."""
    ratings_df = read_rating_history(spark, data_dir)
    return extras.single_genre_effects(
        extras.film_totals(
            fit(ratings_df).residuals(ratings_df), movies(spark, data_dir)
        )
    )


SINGLE_GENRE_EFFECTS_SQL = sql.build_statement(
    EXTRA_EFFECT_TABLES, "SELECT * FROM by_single_genre"
)


def user_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-genre interaction effects after removing item and user effects."""
    ratings_df = read_rating_history(spark, data_dir)
    model = fit(
        ratings_df, catalogue=movies(spark, data_dir).select("item_id", single_genres())
    )
    return extras.user_genre_effects(extras.residuals_by_user(model, ratings_df))


USER_GENRE_EFFECTS_SQL = sql.build_statement(
    EXTRA_EFFECT_TABLES, "SELECT * FROM by_user_genre"
)


def release_age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating effects by the number of years since a movie's release."""
    ratings_df = read_rating_history(spark, data_dir)
    model = fit(
        ratings_df, catalogue=movies(spark, data_dir).select("item_id", release_year())
    )
    return extras.release_age_effects(model.residuals(ratings_df))


RELEASE_AGE_EFFECTS_SQL = sql.build_statement(
    EXTRA_EFFECT_TABLES, "SELECT * FROM by_age"
)


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit item and user effects jointly, so the result does not depend on fitting order."""
    return joint.converged_effects(read_rating_history(spark, data_dir))


def genre_weight_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all individual genre weights jointly to control for genres that often co-occur."""
    return joint.genre_weights(
        read_rating_history(spark, data_dir), movies(spark, data_dir)
    )


def main_genre_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small regression tree on main genre and return its leaves, which group similarly rated genres."""
    item_totals_df = profiles.aggregate_rating_totals(
        read_rating_history(spark, data_dir), "item_id"
    )
    profile_df = profiles.main_genre_profile(item_totals_df, movies(spark, data_dir))
    return fit_category_tree(profile_df.select("main_genre", "n_ratings", "avg_rating"))
