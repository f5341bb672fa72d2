"""Queries that evaluate models trained on the rating history against later ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shrinkfit.functions.genres import main_genre
from shrinkfit.functions.metrics import rmse, shown
from shrinkfit.models import evaluation, tuning
from shrinkfit.models.effects import fit, fit_with_genres
from shrinkfit.models.extras import compare_extras
from shrinkfit.operators.sketches import approx_percentiles
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.effects import EXTRA_EFFECT_TABLES
from shrinkfit.sources.tables import read_rating_feed, read_rating_history, movies

ERROR_PERCENTS = (50, 90, 99)


def feed_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item + user model's RMSE on the feed ratings it can score."""
    return (
        fit(read_rating_history(spark, data_dir))
        .score(read_rating_feed(spark, data_dir))
        .agg(count("*").alias("n"), rmse())
    )


FEED_RMSE_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(),
    sql.scoring_ctes("feed"),
    f"SELECT count(*) AS n, {sql.rmse_expr('e2')} AS rmse FROM scored_feed",
)


def shown_feed_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed RMSE along with the rounded value displayed in reports."""
    return feed_rmse(spark, data_dir).select("rmse", shown("rmse").alias("rmse_shown"))


SHOWN_FEED_RMSE_SQL = (
    f"SELECT rmse, round_even(rmse, 5) AS rmse_shown FROM ({FEED_RMSE_SQL})"
)


def feed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline RMSE on the feed by always predicting the history's mean rating."""
    return tuning.evaluate(
        read_rating_history(spark, data_dir),
        read_rating_feed(spark, data_dir),
        {tuning.MEAN: 0},
    ).select("method", "rmse")


FEED_BASELINE_SQL = sql.build_statement(
    sql.RATED_CTES,
    f"""
    SELECT 'Just the average' AS method, {sql.rmse_expr("rating - (SELECT avg(rating) FROM history)")} AS rmse
    FROM feed""",
)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the item + user model, scoring each year with a model trained on all prior years."""
    return evaluation.yearly_backtest(read_rating_history(spark, data_dir))


YEARLY_BACKTEST_SQL = sql.build_statement(
    sql.RATED_CTES,
    f"""
    dated AS (SELECT user_id, item_id, rating, CAST(year({sql.RATING_DAY}) AS INTEGER) AS rating_year FROM history),
    past AS (
        SELECT user_id, item_id, rating, years.rating_year, avg(rating) OVER (PARTITION BY years.rating_year) AS mu
        FROM dated JOIN (SELECT DISTINCT rating_year FROM dated) years ON dated.rating_year < years.rating_year),
    means AS (SELECT rating_year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY ALL),
    items AS (SELECT rating_year, item_id, sum(rating - mu) / (count(*) + 4.6) AS b_i FROM past GROUP BY ALL),
    users AS (
        SELECT rating_year, user_id, sum(rating - mu - b_i) / (count(*) + 4.6) AS b_u
        FROM past JOIN items USING (rating_year, item_id) GROUP BY ALL)""",
    f"""
    SELECT rating_year, n_train, count(*) AS n_test, count(*) - count(b_i + b_u) AS n_cold,
        {sql.rmse_expr("rating - mu")} AS rmse_mean,
        {sql.rmse_expr("rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)")} AS rmse_model
    FROM dated JOIN means USING (rating_year)
    LEFT JOIN items USING (rating_year, item_id) LEFT JOIN users USING (rating_year, user_id) GROUP BY ALL""",
)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unregularized and regularized RMSE, bucketed by the movie's and user's training rating counts."""
    return evaluation.error_by_support(
        read_rating_history(spark, data_dir), read_rating_feed(spark, data_dir)
    )


ERROR_BY_SUPPORT_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(lams="[0, 4.6]"),
    sql.scoring_ctes("feed"),
    """
    SELECT list_max([edge FOR edge IN [1, 5, 250] IF edge <= n_i]) AS item_band,
        list_max([edge FOR edge IN [1, 20, 30, 250] IF edge <= n_u]) AS user_band, count(*) FILTER (lam = 0) AS n,
        sqrt(avg(e2 * e2) FILTER (lam = 0)) AS rmse_plain, sqrt(avg(e2 * e2) FILTER (lam > 0)) AS rmse_shrunk
    FROM scored_feed GROUP BY 1, 2""",
)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per half-star bucket, with RMSE before and after clipping."""
    model = fit_with_genres(
        read_rating_history(spark, data_dir), movies(spark, data_dir)
    )
    return evaluation.calibration(model.score(read_rating_feed(spark, data_dir)))


PREDICTION_CALIBRATION_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(),
    sql.scoring_ctes("feed"),
    f"""
    SELECT CAST(floor(2 * pred + 0.5) AS INTEGER) AS half_stars, count(*) AS n, avg(pred) AS avg_pred,
        avg(rating) AS avg_rating, {sql.rmse_expr("rating - pred")} AS rmse,
        count(*) FILTER (pred < 0.5 OR pred > 5) AS n_outside,
        {sql.rmse_expr("rating - least(5, greatest(0.5, pred))")} AS rmse_clipped
    FROM (SELECT rating, round(mu + b_i + b_u + b_g, 9) AS pred FROM scored_feed) GROUP BY 1""",
)


def model_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of gains between the six methods using paired comparisons on the same feed ratings."""
    return evaluation.paired_gains(
        read_rating_history(spark, data_dir),
        read_rating_feed(spark, data_dir),
        movies(spark, data_dir),
    )


MODEL_GAIN_SIGNIFICANCE_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(lams="[0, 1.6, 4.6]"),
    sql.scoring_ctes("feed"),
    """
    errors AS (
        SELECT [plain.e0, plain.e1, plain.e2, mild.e1, firm.e2, firm.e3] AS e
        FROM scored_feed plain JOIN scored_feed mild USING (feed_id) JOIN scored_feed firm USING (feed_id)
        WHERE plain.lam = 0 AND mild.lam = 1.6 AND firm.lam = 4.6)""",
    " UNION ALL ".join(
        f"""
        SELECT {base_step} AS base_step, {step} AS step, count(*) AS n, avg(gain) AS mean_gain,
            stddev_samp(gain) / sqrt(count(*)) AS std_error, mean_gain / nullif(std_error, 0) AS z
        FROM (SELECT pow(e[{base_step}], 2) - pow(e[{step}], 2) AS gain FROM errors)"""
        for base_step, step in [(1, 2), (2, 3), (2, 4), (3, 5), (5, 6)]
    ),
)


def extra_effect_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE across third effects: genre combination, main genre, individual genre, user-genre and release age."""
    return compare_extras(
        read_rating_history(spark, data_dir),
        read_rating_feed(spark, data_dir),
        movies(spark, data_dir),
    )


_EXTRA_TERMS = {
    "none": "0",
    "genres": "b_g",
    "main_genre": "(SELECT effect FROM by_main_genre x WHERE x.main_genre IS NOT DISTINCT FROM f.main_genre)",
    "single_genres": "(SELECT sum(effect) FROM by_single_genre x WHERE list_contains(singles, x.genre)) / len(singles)",
    "user_genres": """(
        SELECT sum(effect) FROM by_user_genre x WHERE x.user_id = f.user_id AND list_contains(singles, x.genre)
    ) / len(singles)""",
    "release_age": "(SELECT effect FROM by_age x WHERE x.age_years IS NOT DISTINCT FROM f.age_years)",
}
EXTRA_EFFECT_COMPARISON_SQL = sql.build_statement(
    EXTRA_EFFECT_TABLES,
    sql.scoring_ctes("feed"),
    " UNION ALL ".join(
        f"""
        SELECT '{effect_name}' AS extra, count(*) AS n, {sql.rmse_expr("e2 - term")} AS rmse
        FROM (SELECT e2, coalesce({term_sql}, 0) AS term FROM scored_feed f)"""
        for effect_name, term_sql in _EXTRA_TERMS.items()
    ),
)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of absolute error per main genre, which an overall RMSE does not show."""
    model = fit(
        read_rating_history(spark, data_dir),
        catalogue=movies(spark, data_dir).select("item_id", main_genre()),
    )
    scored_df = model.score(read_rating_feed(spark, data_dir))
    return approx_percentiles(
        scored_df, "main_genre", "abs(residual)", ERROR_PERCENTS, "approx_error"
    )


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the item + user model's feed RMSE from 200 bootstrap resamples."""
    return evaluation.bootstrap_rmse(
        fit(read_rating_history(spark, data_dir)).score(
            read_rating_feed(spark, data_dir)
        ),
        "feed_id",
    )
