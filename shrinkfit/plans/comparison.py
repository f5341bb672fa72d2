"""Queries that tune the six methods on train and test, fit them on dev, and compare them on validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.functions.metrics import shown
from shrinkfit.jobs import prepare, publish, study
from shrinkfit.jobs.results import ResultsTable
from shrinkfit.models import tuning
from shrinkfit.operators.splits import RatingSets, make_sets, outer_sets
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.folders import (
    load_catalogue_if_missing,
    resolve_output_folder,
    load_or_split_sets,
    load_or_create_sets,
    unpack_archive,
)

_METHOD_TABLE = """
methods(step, method, depth, usual_lam, grid) AS (VALUES
    (1, 'Just the average', 0, 0.0, NULL),
    (2, 'Movie Effect Model', 1, 0.0, NULL),
    (3, 'Movie + User Effect Model', 2, 0.0, NULL),
    (4, 'Regularized Movie Effect Model', 1, 1.6, [tenths / 10 FOR tenths IN range(0, 51)]),
    (5, 'Regularized Movie + Regularized User Model', 2, 4.6, [tenths / 10 FOR tenths IN range(30, 71)]),
    (6, 'Regularized Movie + Regularized User Effect Model + Reg. Genre', 3, 4.6, [k / 4 FOR k IN range(0, 25)]))"""
_METHOD_ERROR = sql.rmse_expr("[e0, e1, e2, e3][depth + 1]")


def _tuning_ctes(steps: str, source: str = "history") -> str:
    """Build the ``curves`` and ``comparison`` CTEs for the methods listed in ``steps``."""
    return f"""{sql.split_ctes(source)}, {_METHOD_TABLE},
points AS (
    SELECT step, depth, CAST(generate_subscripts(grid, 1) AS INTEGER) AS grid_point, unnest(grid) AS lam
    FROM methods WHERE step IN ({steps})),
{sql.model("train", "(SELECT list(DISTINCT lam) FROM points)", "trial")}, {sql.scoring_ctes("test", "trial")},
curves AS (
    SELECT *, {sql.is_best("rmse", per="PARTITION BY step")} AS is_best
    FROM (
        SELECT step, grid_point, lam, {_METHOD_ERROR} AS rmse
        FROM points LEFT JOIN scored_test USING (lam) GROUP BY ALL)),
chosen AS (
    SELECT methods.step, method, depth, IF(grid IS NULL, 0, lam) AS lam, rmse AS test_rmse
    FROM methods LEFT JOIN curves ON methods.step = curves.step AND is_best WHERE methods.step IN ({steps})),
{sql.model("dev", "(SELECT list(DISTINCT lam) FROM chosen)")}, {sql.scoring_ctes("validation")},
comparison AS (
    SELECT step, method, lam, test_rmse, (SELECT avg(rating) FROM dev) AS mu, (SELECT count(*) FROM validation) AS n,
        {_METHOD_ERROR} AS rmse
    FROM chosen LEFT JOIN scored_validation USING (lam) GROUP BY step, method, lam, test_rmse)"""


def _curve_sql(step: int) -> str:
    return sql.build_statement(
        sql.RATED_CTES, _tuning_ctes(str(step)), "SELECT * EXCLUDE (step) FROM curves"
    )


def _tuned_sql(step: int) -> str:
    return sql.build_statement(
        sql.RATED_CTES,
        _tuning_ctes(str(step)),
        "SELECT * EXCLUDE (step, method) FROM comparison",
    )


def _default_lambda_sql(steps: str) -> str:
    return sql.build_statement(
        sql.RATED_CTES,
        sql.split_ctes(),
        _METHOD_TABLE,
        sql.model("dev", "[0, 1.6, 4.6]"),
        sql.scoring_ctes("validation"),
        f"""
        SELECT step, method, CAST(usual_lam AS DOUBLE) AS lam, count(rating) AS n, {_METHOD_ERROR} AS rmse
        FROM methods LEFT JOIN scored_validation ON lam = usual_lam WHERE step IN ({steps})
        GROUP BY step, method, usual_lam""",
    )


def _compute_tuning_curve(
    spark: SparkSession, data_dir: str, method: tuning.Method
) -> DataFrame:
    sets = load_or_split_sets(spark, data_dir, make_sets)
    return tuning.sweep(
        sets["train"],
        sets["test"],
        [method],
        _load_catalogue_if_needed(sets, data_dir, [method]),
    ).drop("step")


def _compare_tuned(
    spark: SparkSession,
    data_dir: str,
    *methods: tuning.Method,
    output_dir: str | None = None,
) -> DataFrame:
    sets = load_or_split_sets(spark, data_dir, make_sets, output_dir)
    return tuning.compare(
        sets, methods, _load_catalogue_if_needed(sets, data_dir, methods)
    )


def _compare_untuned(
    spark: SparkSession, data_dir: str, *methods: tuning.Method
) -> DataFrame:
    return _evaluate_default_lambdas(
        load_or_split_sets(spark, data_dir, outer_sets), data_dir, methods
    )


def _evaluate_default_lambdas(
    sets: RatingSets,
    data_dir: str,
    methods: Sequence[tuning.Method],
    n_scorings: int = 1,
) -> DataFrame:
    default_lambdas = {method: method.usual_lam for method in methods}
    catalogue = _load_catalogue_if_needed(sets, data_dir, methods)
    return tuning.evaluate(
        sets["dev"], sets["validation"], default_lambdas, catalogue, n_scorings
    ).drop("mu")


def _load_catalogue_if_needed(
    sets: RatingSets, data_dir: str, methods: Sequence[tuning.Method]
) -> DataFrame | None:
    return (
        load_catalogue_if_missing(sets, data_dir)
        if tuning.REGULARIZED_ITEM_USER_GENRES in methods
        else None
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation RMSE of unregularized item and user effects against the global-mean baseline."""
    return _compare_untuned(spark, data_dir, *tuning.PLAIN_METHODS).drop("lam")


BASELINE_COMPARISON_SQL = (
    f"SELECT * EXCLUDE (lam) FROM ({_default_lambda_sql('1, 2, 3')})"
)


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE of the global-mean baseline."""
    return _compare_untuned(spark, data_dir, tuning.MEAN)


MEAN_MODEL_SQL = _default_lambda_sql("1")


def item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE with unregularized item effects."""
    return _compare_untuned(spark, data_dir, tuning.PLAIN_ITEM)


ITEM_MODEL_SQL = _default_lambda_sql("2")


def item_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE with unregularized item and user effects."""
    return _compare_untuned(spark, data_dir, tuning.PLAIN_ITEM_USER)


ITEM_USER_MODEL_SQL = _default_lambda_sql("3")


def shrunk_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE with regularized item effects at the default lambda, without tuning."""
    return _compare_untuned(spark, data_dir, tuning.REGULARIZED_ITEM)


SHRUNK_ITEM_MODEL_SQL = _default_lambda_sql("4")


def shrunk_item_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE with regularized item and user effects at the default lambda, without tuning."""
    return _compare_untuned(spark, data_dir, tuning.REGULARIZED_ITEM_USER)


SHRUNK_ITEM_USER_MODEL_SQL = _default_lambda_sql("5")


def shrunk_item_user_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE with regularized item, user and genre effects at the default lambda, without tuning."""
    return _compare_untuned(spark, data_dir, tuning.REGULARIZED_ITEM_USER_GENRES)


SHRUNK_ITEM_USER_GENRE_MODEL_SQL = _default_lambda_sql("6")


def tune_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item model's test RMSE for each lambda in its grid."""
    return _compute_tuning_curve(spark, data_dir, tuning.REGULARIZED_ITEM)


TUNE_ITEM_SQL = _curve_sql(4)


def tune_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item and user model's test RMSE for each lambda in its grid."""
    return _compute_tuning_curve(spark, data_dir, tuning.REGULARIZED_ITEM_USER)


TUNE_ITEM_USER_SQL = _curve_sql(5)


def tune_item_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item, user and genre model's test RMSE for each lambda in its grid."""
    return _compute_tuning_curve(spark, data_dir, tuning.REGULARIZED_ITEM_USER_GENRES)


TUNE_ITEM_USER_GENRE_SQL = _curve_sql(6)


def tuned_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item model's best lambda and its validation RMSE after refitting on dev."""
    return _compare_tuned(spark, data_dir, tuning.REGULARIZED_ITEM).drop(
        "step", "method"
    )


TUNED_ITEM_MODEL_SQL = _tuned_sql(4)


def tuned_item_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item and user model's best lambda and its validation RMSE after refitting on dev."""
    return _compare_tuned(spark, data_dir, tuning.REGULARIZED_ITEM_USER).drop(
        "step", "method"
    )


TUNED_ITEM_USER_MODEL_SQL = _tuned_sql(5)


def tuned_item_user_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item, user and genre model's best lambda and its validation RMSE after refitting on dev."""
    return _compare_tuned(spark, data_dir, tuning.REGULARIZED_ITEM_USER_GENRES).drop(
        "step", "method"
    )


TUNED_ITEM_USER_GENRE_MODEL_SQL = _tuned_sql(6)


def tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test and validation RMSE of the three tuned models, to reveal any overfitting to the test set."""
    return _compare_tuned(spark, data_dir, *tuning.REGULARIZED_METHODS)


TUNED_MODELS_SQL = sql.build_statement(
    sql.RATED_CTES, _tuning_ctes("4, 5, 6"), "SELECT * FROM comparison"
)


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all six methods by validation RMSE, and save the comparison to the results table."""
    results = ResultsTable(spark, resolve_output_folder(spark, output_dir))
    results.record(
        _compare_tuned(spark, data_dir, *tuning.ALL_METHODS, output_dir=output_dir)
    )
    return results.load().select(
        "step", "method", "lam", "rmse", shown("rmse").alias("rmse_shown")
    )


MODEL_LEADERBOARD_SQL = sql.build_statement(
    sql.RATED_CTES,
    _tuning_ctes("1, 2, 3, 4, 5, 6"),
    "SELECT step, method, lam, rmse, round_even(rmse, 5) AS rmse_shown FROM comparison ORDER BY step",
)


def compare_from_saved_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split once, then tune and compare all six methods on the saved sets, recording every trial."""
    folder = resolve_output_folder(spark, output_dir)
    return publish.save_comparison(load_or_create_sets(spark, data_dir, folder), folder)


COMPARE_FROM_SAVED_SETS_SQL = sql.build_statement(
    sql.RATED_CTES,
    _tuning_ctes("1, 2, 3, 4, 5, 6"),
    f"""
    plain AS (
        SELECT step, 1 AS grid_point, CAST(usual_lam AS DOUBLE) AS lam, {_METHOD_ERROR} AS rmse, true AS is_best
        FROM methods LEFT JOIN scored_test ON scored_test.lam = usual_lam WHERE step < 4 GROUP BY step, usual_lam)""",
    """
    SELECT step, grid_point, method, trials.lam, trials.rmse AS test_rmse, is_best AS chosen,
        IF(is_best, comparison.rmse, NULL) AS validation_rmse
    FROM (SELECT * FROM curves UNION ALL BY NAME SELECT * FROM plain) trials JOIN comparison USING (step)""",
)


def publish_tuned_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and save the item, user and genre model, and return its effects with per-effect validation metrics."""
    folder = resolve_output_folder(spark, output_dir)
    return publish.publish_model(load_or_create_sets(spark, data_dir, folder), folder)


PUBLISH_TUNED_MODEL_SQL = sql.build_statement(
    sql.RATED_CTES,
    _tuning_ctes("6"),
    """
    parts AS (
        SELECT 'mean' AS kind, NULL AS entity_id, NULL AS genres, lam, mu AS value, (SELECT count(*) FROM dev) AS n_dev
        FROM comparison
        UNION ALL SELECT 'item', item_id, NULL, lam, b_i, n_i FROM fit_items
        UNION ALL SELECT 'user', user_id, NULL, lam, b_u, n_u FROM fit_users
        UNION ALL SELECT 'genres', NULL, genres, lam, b_g, n_g FROM fit_genres),
    outcomes AS (
        SELECT unnest(['mean', 'item', 'user', 'genres']) AS kind, unnest([NULL, item_id, user_id, NULL]) AS entity_id,
            unnest([NULL, NULL, NULL, genres]) AS genres, rating, e3
        FROM scored_validation)""",
    f"""
    SELECT parts.*, count(rating) AS n_validation, avg(rating - e3) AS avg_pred, {sql.rmse_expr("e3")} AS rmse
    FROM parts LEFT JOIN outcomes ON parts.kind = outcomes.kind
        AND parts.entity_id IS NOT DISTINCT FROM outcomes.entity_id
        AND parts.genres IS NOT DISTINCT FROM outcomes.genres
    WHERE lam IS NOT NULL GROUP BY ALL""",
)


def untuned_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a quick leaderboard at the default lambdas, saving unregularized methods first, then regularized ones."""
    sets = load_or_split_sets(spark, data_dir, outer_sets, output_dir)
    results = ResultsTable(spark, resolve_output_folder(spark, output_dir))
    method_groups = tuning.PLAIN_METHODS, tuning.REGULARIZED_METHODS
    for methods in method_groups:
        results.record(
            _evaluate_default_lambdas(sets, data_dir, methods, len(method_groups))
        )
    return results.load()


UNTUNED_RESULTS_SQL = _default_lambda_sql("1, 2, 3, 4, 5, 6")


def run_full_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study on the text archive, producing saved sets, tuning curves, report tables and the comparison."""
    folder = resolve_output_folder(spark, output_dir)
    sets = prepare.find_sets(spark, folder) or prepare.prepare_archive(
        spark, *unpack_archive(spark, data_dir), folder
    )
    return study.run_analysis(sets, folder)


RUN_FULL_ANALYSIS_SQL = sql.build_statement(
    sql.ARCHIVE_CTES,
    _tuning_ctes("1, 2, 3, 4, 5, 6", "archive"),
    "SELECT step, method, lam, n, rmse FROM comparison ORDER BY step",
)
