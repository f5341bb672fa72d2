"""Queries for holdout splits and the saved train, test and validation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.jobs import prepare
from shrinkfit.models.leakage import leakage_report
from shrinkfit.operators import core, splits
from shrinkfit.operators.frames import union_with_label
from shrinkfit.operators.lookup import anti_join
from shrinkfit.operators.report import SetTotals, describe_sets
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.folders import (
    resolve_output_folder,
    load_or_split_sets,
    load_or_create_sets,
    unpack_archive,
)
from shrinkfit.sources.tables import (
    RATING_COLUMNS,
    read_rating_feed,
    read_rating_history,
)

_COLUMNS = "user_id, item_id, rating, ts"
_IS_KNOWN = "(user_id IN (SELECT user_id FROM history) AND item_id IN (SELECT item_id FROM history))"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% of the history as holdout, using exact sampling within each rating stratum."""
    return splits.stratified_split(read_rating_history(spark, data_dir))


STRATIFIED_SPLIT_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.stratified_sample_ctes("history", 1),
    f"SELECT {_COLUMNS}, stratum, drawn AS holdout FROM history_drawn",
)


def sample_and_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row of the stratified split as 'sample' or 'rest', before cold-start repair."""
    split_df = stratified_split(spark, data_dir)
    parts = {"sample": split_df.where("holdout"), "rest": split_df.where("NOT holdout")}
    return union_with_label("part", parts).drop("stratum", "holdout")


SAMPLE_AND_REST_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.stratified_sample_ctes("history", 1),
    f"SELECT IF(drawn, 'sample', 'rest') AS part, {_COLUMNS} FROM history_drawn",
)


def cold_start_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the history for training and the feed as holdout, moving rows with an unseen user or movie to training."""
    train_df = read_rating_history(spark, data_dir).selectExpr("*", "false AS holdout")
    holdout_df = read_rating_feed(spark, data_dir).selectExpr(
        *RATING_COLUMNS, "true AS holdout"
    )
    repaired_df = splits.repair_cold_starts(train_df.unionByName(holdout_df))
    return repaired_df.selectExpr(
        *RATING_COLUMNS, "IF(holdout, 'holdout', 'train') AS split", "moved"
    )


COLD_START_REPAIR_SQL = sql.build_statement(
    sql.RATED_CTES,
    f"""
    SELECT {_COLUMNS}, 'train' AS split, false AS moved FROM history
    UNION ALL SELECT {_COLUMNS}, IF({_IS_KNOWN}, 'holdout', 'train'), NOT {_IS_KNOWN} FROM feed""",
)


def predictable_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed ratings whose user and movie both appear in the history."""
    return splits.filter_known_entities(
        read_rating_feed(spark, data_dir).select(*RATING_COLUMNS),
        read_rating_history(spark, data_dir),
    )


PREDICTABLE_FEED_SQL = sql.build_statement(
    sql.RATED_CTES, f"SELECT {_COLUMNS} FROM feed WHERE {_IS_KNOWN}"
)


def cold_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start feed ratings, whose user or movie does not appear in the history."""
    return anti_join(
        read_rating_feed(spark, data_dir).select(*RATING_COLUMNS),
        predictable_feed(spark, data_dir),
        *RATING_COLUMNS,
    )


COLD_FEED_SQL = sql.build_statement(
    sql.RATED_CTES, f"SELECT {_COLUMNS} FROM feed WHERE NOT {_IS_KNOWN}"
)


def training_with_cold_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history plus the cold-start feed rows, as a training set for scoring the rest of the feed."""
    return (
        cold_start_repair(spark, data_dir)
        .where("split = 'train'")
        .select(*RATING_COLUMNS)
    )


TRAINING_WITH_COLD_FEED_SQL = sql.build_statement(
    sql.RATED_CTES,
    f"SELECT {_COLUMNS} FROM history UNION ALL SELECT {_COLUMNS} FROM feed WHERE NOT {_IS_KNOWN}",
)


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to train, test or validation (about 81/9/10), with no cold-start rows in either holdout."""
    return splits.nested_split(read_rating_history(spark, data_dir))


NESTED_SPLIT_SQL = sql.build_statement(
    sql.RATED_CTES, sql.split_ctes(), f"SELECT {_COLUMNS}, split FROM labelled"
)


def prepare_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and save the datasets from the text archive, and return their rows labelled by split."""
    return prepare.prepare_archive(
        spark,
        *unpack_archive(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    ).labelled


PREPARE_DATASETS_SQL = sql.build_statement(
    sql.ARCHIVE_CTES,
    sql.split_ctes("archive"),
    f"SELECT {_COLUMNS}, title, genres, split FROM labelled",
)


def reload_saved_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the five datasets saved from the history, creating them first if no complete copy exists."""
    return describe_sets(
        SetTotals(
            load_or_create_sets(
                spark, data_dir, resolve_output_folder(spark, output_dir)
            )
        )
    )


_SET_TABLES = {
    "full": "history",
    "dev": "dev",
    "validation": "validation",
    "train": "train",
    "test": "test",
}
RELOAD_SAVED_SETS_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.split_ctes(),
    " UNION ALL ".join(f"""
        SELECT '{name}' AS set_name, count(*) AS n_rows, 6 AS n_cols, count(DISTINCT user_id) AS n_users,
            count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating,
            count(*) / (SELECT nullif(count(*), 0) FROM history) AS share
        FROM {table}""" for name, table in _SET_TABLES.items()),
)


def saved_test_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the saved test set without scanning the other splits' files."""
    return load_or_create_sets(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )["test"]


SAVED_TEST_SET_SQL = sql.build_statement(
    sql.RATED_CTES, sql.split_ctes(), f"SELECT {_COLUMNS}, title, genres FROM test"
)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and share of the train, test and validation sets, without saving them."""
    summary_df = describe_sets(
        SetTotals(splits.make_sets(read_rating_history(spark, data_dir)))
    )
    split_summary_df = summary_df.where("set_name NOT IN ('full', 'dev')")
    return split_summary_df.selectExpr("set_name AS split", "n_rows", "n_cols", "share")


SPLIT_SIZES_SQL = f"""
    SELECT set_name AS split, n_rows, 4 AS n_cols, share FROM ({RELOAD_SAVED_SETS_SQL})
    WHERE set_name IN ('train', 'test', 'validation')"""


def audit_holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout ratings whose user-item pair also appears in training, and measure how the leakage biases RMSE."""
    return leakage_report(load_or_split_sets(spark, data_dir, splits.make_sets))


def _leakage_ctes(holdout: str, train: str) -> str:
    def holdout_rmse_expr(model_name: str, source: str) -> str:
        return sql.rmse_expr(
            f"""rating - (SELECT avg(rating) FROM {source})
            - coalesce((SELECT b_i FROM {model_name}_items WHERE item_id = held.item_id), 0)
            - coalesce((SELECT b_u FROM {model_name}_users WHERE user_id = held.user_id), 0)"""
        )

    return f"""
    {train}_purged AS (SELECT * FROM {train} ANTI JOIN {holdout} USING (user_id, item_id)),
    {sql.model(train, name=f"{train}_fit")}, {sql.model(f"{train}_purged", name=f"{train}_refit")},
    {holdout}_errors AS (
        SELECT overlap, count(*) AS n, {holdout_rmse_expr(f"{train}_fit", train)} AS rmse,
            {holdout_rmse_expr(f"{train}_refit", f"{train}_purged")} AS rmse_purged
        FROM (SELECT *, 'same_pair' AS overlap FROM {holdout} SEMI JOIN {train} USING (user_id, item_id)
            UNION ALL SELECT *, 'none' FROM {holdout} ANTI JOIN {train} USING (user_id, item_id)
            UNION ALL SELECT *, 'all' FROM {holdout}) held
        GROUP BY overlap),
    {holdout}_report AS (
        SELECT '{holdout}' AS holdout, overlap, coalesce(n, 0) AS n,
            coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM {holdout}) AS share, rmse, rmse_purged
        FROM (SELECT unnest(['same_pair', 'none', 'all']) AS overlap) LEFT JOIN {holdout}_errors USING (overlap))"""


AUDIT_HOLDOUT_LEAKAGE_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.split_ctes(),
    _leakage_ctes("test", "train"),
    _leakage_ctes("validation", "dev"),
    "SELECT * FROM test_report UNION ALL SELECT * FROM validation_report",
)


def active_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history to its k-core, where every user has at least 20 movies and every movie at least 5 users."""
    return core.filter_k_core(read_rating_history(spark, data_dir))
