"""Lambda tuning queries: cross-validation, and searches that train on the history and evaluate on the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shrinkfit.models import search
from shrinkfit.models.learning_curve import compute_learning_curve
from shrinkfit.models.tuning import REGULARIZED_ITEM_USER
from shrinkfit.operators.ranking import flag_best
from shrinkfit.operators.splits import outer_sets
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.folders import load_or_split_sets
from shrinkfit.sources.tables import read_rating_feed, read_rating_history

_GRID = "[tenths / 10 FOR tenths IN range(30, 71)]"
_GRID_TABLE = f"grid AS (SELECT CAST(generate_subscripts({_GRID}, 1) AS INTEGER) AS grid_point, unnest({_GRID}) AS lam)"


def cross_validate_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item and user model's RMSE curve using five-fold cross-validation instead of a single holdout."""
    return search.cross_validate(read_rating_history(spark, data_dir))


CROSS_VALIDATE_LAMBDA_SQL = sql.build_statement(
    sql.RATED_CTES,
    _GRID_TABLE,
    *(
        f"""
        rest{fold} AS (SELECT * FROM history WHERE ts % 5 <> {fold}),
        fold{fold} AS (SELECT * FROM history WHERE ts % 5 = {fold}),
        {sql.model(f"rest{fold}", _GRID, f"fit{fold}")}, {sql.scoring_ctes(f"fold{fold}", f"fit{fold}")}"""
        for fold in range(5)
    ),
    "errors AS ({})".format(
        " UNION ALL ".join(
            f"SELECT lam, count(*) AS n, {sql.rmse_expr('e2')} AS rmse FROM scored_fold{fold} GROUP BY lam"
            for fold in range(5)
        )
    ),
    f"""
    SELECT *, {sql.is_best("mean_rmse")} AS is_best FROM (
        SELECT grid_point, lam, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_scored, avg(rmse) AS mean_rmse,
            stddev_samp(rmse) AS sd_rmse
        FROM grid LEFT JOIN errors USING (lam) GROUP BY ALL)""",
)


def tune_separate_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search separate integer lambdas for items (0 to 5) and users (3 to 7)."""
    errors = search.sweep_separate_lambdas(
        read_rating_history(spark, data_dir),
        read_rating_feed(spark, data_dir),
        range(0, 6),
        range(3, 8),
    )
    return errors.withColumns(
        {col_name: expr(f"int({col_name})") for col_name in ("lam_item", "lam_user")}
    )


TUNE_SEPARATE_LAMBDAS_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(lams="range(0, 6)"),
    sql.scoring_ctes("feed"),
    "item_grid AS (SELECT unnest([0, 1, 2, 3, 4, 5]) AS lam_item)",
    "grid AS (SELECT lam_item, unnest([3, 4, 5, 6, 7]) AS lam_user FROM item_grid)",
    f"""
    SELECT *, {sql.is_best("rmse", "lam_item, lam_user")} AS is_best FROM (
        SELECT lam_item, lam_user, count(rating) AS n,
            {sql.rmse_expr("e1 - b_u * (n_u + lam) / (n_u + lam_user)")} AS rmse
        FROM grid LEFT JOIN scored_feed ON lam = lam_item GROUP BY ALL)""",
)


def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal lambda in [0, 20], since it may lie between or beyond the points of a fixed grid."""
    return search.optimize_lambda(
        read_rating_history(spark, data_dir), read_rating_feed(spark, data_dir)
    )


def feed_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item and user model's RMSE on the feed for each lambda in its default grid."""
    return search.compute_error_curve(
        read_rating_history(spark, data_dir),
        read_rating_feed(spark, data_dir),
        REGULARIZED_ITEM_USER.grid,
    )


FEED_ERROR_CURVE_SQL = sql.build_statement(
    sql.RATED_CTES,
    _GRID_TABLE,
    sql.model(lams=_GRID),
    sql.scoring_ctes("feed"),
    f"""
    SELECT lam, count(rating) AS n, {sql.rmse_expr("e2")} AS rmse
    FROM grid LEFT JOIN scored_feed USING (lam) GROUP BY lam""",
)


def best_feed_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid lambda with the lowest RMSE on the feed, or no rows if no feed rating can be scored."""
    return (
        flag_best(feed_error_curve(spark, data_dir), "rmse", ties=["lam"])
        .where("is_best")
        .select("lam", "rmse")
    )


BEST_FEED_LAMBDA_SQL = (
    f"SELECT lam, rmse FROM ({FEED_ERROR_CURVE_SQL}) QUALIFY {sql.is_best('rmse')}"
)


def feed_error_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum RMSE over the grid. Their difference bounds the gain from tuning."""
    return feed_error_curve(spark, data_dir).selectExpr(
        "min(rmse) AS min_rmse", "max(rmse) AS max_rmse"
    )


FEED_ERROR_RANGE_SQL = (
    f"SELECT min(rmse) AS min_rmse, max(rmse) AS max_rmse FROM ({FEED_ERROR_CURVE_SQL})"
)


def item_grid_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each lambda shrinks the item effects, to check that the item grid covers a useful range."""
    return search.compute_shrinkage_strength(read_rating_history(spark, data_dir))


ITEM_GRID_STRENGTH_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.model(lams="[tenths / 10 FOR tenths IN range(0, 51)]"),
    """
    SELECT lam, avg(n_i / (n_i + lam)) AS avg_kept, count(*) FILTER (n_i <= lam) AS n_halved
    FROM fit_items GROUP BY lam""",
)


def shrinkage_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation RMSE with and without shrinkage after training on 1% to 100% of the dev set."""
    datasets = load_or_split_sets(spark, data_dir, outer_sets)
    return compute_learning_curve(datasets["dev"], datasets["validation"])


SHRINKAGE_LEARNING_CURVE_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.split_ctes(),
    """
    percents AS (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS pct),
    fits AS (SELECT pct, unnest(CAST([0, 4.6] AS DOUBLE[])) AS lam FROM percents),
    queue AS (
        SELECT *, count(*) OVER () AS n_dev, row_number() OVER (
            ORDER BY md5(concat_ws('|', 3, user_id, item_id, ts, CAST(2 * rating AS INTEGER)))) AS place
        FROM dev),
    samples AS (
        SELECT *, avg(rating) OVER (PARTITION BY pct) AS mu FROM queue, fits WHERE place <= (pct * n_dev + 99) // 100),
    items AS (
        SELECT pct, lam, item_id, count(*) AS n_i, sum(rating - mu) / (n_i + lam) AS b_i
        FROM samples GROUP BY 1, 2, 3),
    users AS (
        SELECT pct, lam, user_id, count(*) AS n_u, sum(rating - mu - b_i) / (n_u + lam) AS b_u
        FROM samples JOIN items USING (pct, lam, item_id) GROUP BY 1, 2, 3),
    errors AS (
        SELECT pct, lam, n_i + n_u IS NULL AS cold, rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0) AS error
        FROM (SELECT * FROM validation, fits) LEFT JOIN (SELECT DISTINCT pct, mu FROM samples) USING (pct)
        LEFT JOIN items USING (pct, lam, item_id) LEFT JOIN users USING (pct, lam, user_id))""",
    f"""
    SELECT pct, (SELECT count(*) FROM samples WHERE pct = percents.pct AND lam = 0) AS n_train,
        (SELECT avg(CAST(n_i < 5 AS INTEGER)) FROM items WHERE pct = percents.pct) AS sparse_item_share,
        (SELECT avg(CAST(n_u < 20 AS INTEGER)) FROM users WHERE pct = percents.pct) AS sparse_user_share,
        (SELECT count(*) FROM validation) AS n,
        (SELECT count(*) FROM errors WHERE pct = percents.pct AND lam = 0 AND cold) AS n_cold,
        (SELECT {sql.rmse_expr("error")} FROM errors WHERE pct = percents.pct AND lam = 0) AS rmse_plain,
        (SELECT {sql.rmse_expr("error")} FROM errors WHERE pct = percents.pct AND lam > 0) AS rmse_shrunk
    FROM percents""",
)
