"""Queries for rating distributions by movie and user: counts, means, histograms and sparsity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, log10

from shrinkfit import settings
from shrinkfit.jobs.explore import PROFILES, compute_profiles
from shrinkfit.operators import profiles, report
from shrinkfit.operators.frames import union_with_label
from shrinkfit.operators.ranking import get_top_k
from shrinkfit.operators.sketches import approx_percentiles
from shrinkfit.operators.splits import outer_sets
from shrinkfit.plans import sql_parts as sql
from shrinkfit.plans.folders import (
    load_catalogue_if_missing,
    resolve_output_folder,
    load_or_split_sets,
    load_or_create_sets,
)
from shrinkfit.sources.saved import save_table
from shrinkfit.sources.tables import RATING_COLUMNS, read_rating_history, movies

ACTIVITY_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
KINDS = ("user", "item")

_DEVIATION = "avg(rating) - (SELECT avg(rating) FROM history)"
_ORDINARY = "HAVING count(*) < 250"


def _histogram_sql(
    value_expr: str, key: str, bins: int = 30, having: str = "", source: str = "history"
) -> str:
    return sql.histogram_query(
        f"SELECT CAST({value_expr} AS DOUBLE) AS x FROM {source} GROUP BY {key} {having}",
        bins,
    )


def _labelled_union_sql(label_col: str, **queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_col}, * FROM ({query})"
        for name, query in queries.items()
    )


def _low_activity_share_sql(
    source: str, key: str, threshold: int, base_key: str
) -> str:
    return f"""
    SELECT {threshold} AS threshold, count(*) AS n_groups, count(*) FILTER (n < {threshold}) AS n_low,
        (SELECT count(DISTINCT {base_key}) FROM {source}) AS n_base,
        n_low / (SELECT nullif(count(DISTINCT {base_key}), 0) FROM {source}) AS share
    FROM (SELECT count(*) AS n FROM {source} GROUP BY {key})"""


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.aggregate_rating_totals(
        read_rating_history(spark, data_dir), "item_id"
    )


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.aggregate_rating_totals(
        read_rating_history(spark, data_dir), "user_id"
    )


def first_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the history: the first ten rows by user, movie, rating and timestamp."""
    return get_top_k(
        read_rating_history(spark, data_dir), RATING_COLUMNS, settings.DEFAULT_TOP_K
    )


FIRST_RATINGS_SQL = f"""
    SELECT *, CAST(row_number() OVER (ORDER BY user_id, item_id, rating, ts) AS INTEGER) AS place
    FROM ratings WHERE {sql.COMPLETE_PREDICATE} QUALIFY place <= 10"""


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as (user, item, rating) triples, the input format of other recommender tools."""
    return read_rating_history(spark, data_dir).select("user_id", "item_id", "rating")


RATING_TRIPLES_SQL = (
    f"SELECT user_id, item_id, rating FROM ratings WHERE {sql.COMPLETE_PREDICATE}"
)


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users and rated movies."""
    return profiles.count_distinct_users_and_items(read_rating_history(spark, data_dir))


POPULATION_SQL = sql.build_statement(
    sql.RATED_CTES,
    "SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM history",
)


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per movie."""
    return _items(spark, data_dir).select("item_id", "n")


ITEM_COUNTS_SQL = sql.build_statement(
    sql.RATED_CTES, "SELECT item_id, count(*) AS n FROM history GROUP BY ALL"
)


def item_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and its base-10 logarithm, for plotting popularity."""
    return item_counts(spark, data_dir).withColumn("log_n", log10("n"))


ITEM_LOG_COUNTS_SQL = f"SELECT *, log10(n) AS log_n FROM ({ITEM_COUNTS_SQL})"


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated movies, as an indicator of data skew."""
    return get_top_k(
        item_counts(spark, data_dir), [desc("n"), "item_id"], settings.DEFAULT_TOP_K
    )


MOST_RATED_ITEMS_SQL = f"""
    SELECT *, CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS place
    FROM ({ITEM_COUNTS_SQL}) QUALIFY place <= 10"""


def users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per user, sorted by ascending count."""
    return _users(spark, data_dir).select("user_id", "n").orderBy("n", "user_id")


USERS_BY_ACTIVITY_SQL = sql.build_statement(
    sql.RATED_CTES,
    "SELECT user_id, count(*) AS n FROM history GROUP BY ALL ORDER BY n, user_id",
)


def light_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with fewer than 20 ratings, whose effect estimates are the least reliable."""
    return (
        _users(spark, data_dir)
        .select("user_id", "n")
        .where(f"n < {settings.SPARSE_USER_THRESHOLD}")
    )


LIGHT_RATERS_SQL = f"SELECT * FROM ({USERS_BY_ACTIVITY_SQL}) WHERE n < 20"


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's unadjusted mean rating."""
    return _users(spark, data_dir).selectExpr("user_id", "n", "stars / n AS avg_rating")


USER_MEANS_SQL = sql.build_statement(
    sql.RATED_CTES,
    "SELECT user_id, count(*) AS n, avg(rating) AS avg_rating FROM history GROUP BY ALL",
)


def user_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean deviation from the global mean, without adjusting for item effects."""
    return profiles.with_deviation(_users(spark, data_dir)).select(
        "user_id", "deviation"
    )


USER_DEVIATIONS_SQL = sql.build_statement(
    sql.RATED_CTES, f"SELECT user_id, {_DEVIATION} AS deviation FROM history GROUP BY 1"
)


def item_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's title, unregularized effect and rating count."""
    effects_df = profiles.with_deviation(_items(spark, data_dir))
    items_df = effects_df.join(movies(spark, data_dir), "item_id", "left")
    return items_df.selectExpr("item_id", "title", "deviation AS b_i", "n")


ITEM_OVERVIEW_SQL = sql.build_statement(
    sql.RATED_CTES,
    f"SELECT item_id, title, {_DEVIATION} AS b_i, count(*) AS n FROM history GROUP BY item_id, title",
)


def top_items_by_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the highest unregularized effect, along with their rating counts."""
    return report.top_items(_items(spark, data_dir), movies(spark, data_dir))


TOP_ITEMS_BY_EFFECT_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id) AS INTEGER) AS place, *
    FROM ({ITEM_OVERVIEW_SQL}) QUALIFY place <= 10"""


def rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and title of every movie with at least one rating."""
    rated_items_df = read_rating_history(spark, data_dir).select("item_id").distinct()
    return rated_items_df.join(
        movies(spark, data_dir).select("item_id", "title"), "item_id", "left"
    )


RATED_TITLES_SQL = sql.build_statement(
    sql.RATED_CTES, "SELECT DISTINCT item_id, title FROM history"
)


def title_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and movies per title, to identify sparse and duplicate titles."""
    titles_df = profiles.category_profile(
        _items(spark, data_dir), movies(spark, data_dir), "title"
    )
    return titles_df.selectExpr(
        "title",
        "n_ratings",
        "n_items",
        f"n_ratings < {settings.SPARSE_ITEM_THRESHOLD} AS is_sparse",
    )


TITLE_RATING_COUNTS_SQL = sql.build_statement(
    sql.RATED_CTES,
    """
    SELECT title, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, count(*) < 5 AS is_sparse
    FROM history GROUP BY title""",
)


def titles_by_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sparse titles (fewer than five ratings) and non-sparse titles."""
    return (
        title_rating_counts(spark, data_dir)
        .groupBy("is_sparse")
        .agg(count("*").alias("n_titles"))
    )


TITLES_BY_SPARSITY_SQL = f"SELECT is_sparse, count(*) AS n_titles FROM ({TITLE_RATING_COUNTS_SQL}) GROUP BY ALL"


def sparsity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of titles, users and movies with few ratings, to assess whether regularization can help."""
    rating_sets = load_or_split_sets(spark, data_dir, outer_sets)
    return report.compute_sparsity(
        report.SetTotals(rating_sets),
        load_catalogue_if_missing(rating_sets, data_dir) or rating_sets.catalogue(),
    )


SPARSITY_REPORT_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.split_ctes(),
    _labelled_union_sql(
        "measure",
        dev_titles=_low_activity_share_sql("dev", "title", 5, "item_id"),
        dev_users=_low_activity_share_sql("dev", "user_id", 20, "user_id"),
        full_users=_low_activity_share_sql("history", "user_id", 30, "user_id"),
        full_items=_low_activity_share_sql("history", "item_id", 5, "item_id"),
    ),
)


def sparse_title_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of titles with fewer than five ratings to rated movies over the full history."""
    return profiles.sparse_title_share(
        _items(spark, data_dir), movies(spark, data_dir), settings.SPARSE_ITEM_THRESHOLD
    )


SPARSE_TITLE_SHARE_SQL = sql.build_statement(
    sql.RATED_CTES, _low_activity_share_sql("history", "title", 5, "item_id")
)


def sparse_item_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rated movies with fewer than five ratings."""
    return profiles.low_activity_share(
        item_counts(spark, data_dir), settings.SPARSE_ITEM_THRESHOLD
    )


SPARSE_ITEM_SHARE_SQL = sql.build_statement(
    sql.RATED_CTES, _low_activity_share_sql("history", "item_id", 5, "item_id")
)


def light_rater_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of users with fewer than 20 ratings."""
    return profiles.low_activity_share(
        _users(spark, data_dir), settings.SPARSE_USER_THRESHOLD
    )


LIGHT_RATER_SHARE_SQL = sql.build_statement(
    sql.RATED_CTES, _low_activity_share_sql("history", "user_id", 20, "user_id")
)


def modest_rater_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of users with fewer than 30 ratings."""
    return profiles.low_activity_share(
        _users(spark, data_dir), settings.MODERATE_USER_THRESHOLD
    )


MODEST_RATER_SHARE_SQL = sql.build_statement(
    sql.RATED_CTES, _low_activity_share_sql("history", "user_id", 30, "user_id")
)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ratings per user and per movie, to choose sparsity thresholds and detect skew."""
    counts_df = union_with_label(
        "kind",
        {
            "user": _users(spark, data_dir).select("n"),
            "item": _items(spark, data_dir).select("n"),
        },
    )
    return approx_percentiles(counts_df, "kind", "n", ACTIVITY_PERCENTS, "approx_count")


def item_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-bin histogram of per-movie deviations from the global mean."""
    return report.deviation_histogram(_items(spark, data_dir), settings.COARSE_BINS)


ITEM_EFFECT_HISTOGRAM_SQL = sql.build_statement(
    sql.RATED_CTES, _histogram_sql(_DEVIATION, "item_id", 10)
)


def user_deviation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of per-user deviations from the global mean."""
    return report.deviation_histogram(_users(spark, data_dir))


USER_DEVIATION_HISTOGRAM_SQL = sql.build_statement(
    sql.RATED_CTES, _histogram_sql(_DEVIATION, "user_id")
)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of per-user mean ratings."""
    return report.mean_histogram(_users(spark, data_dir))


USER_MEAN_HISTOGRAM_SQL = sql.build_statement(
    sql.RATED_CTES, _histogram_sql("avg(rating)", "user_id")
)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per user, excluding users with 250 or more."""
    return report.activity_histogram(_users(spark, data_dir), settings.FINE_BINS)


USER_ACTIVITY_HISTOGRAM_SQL = sql.build_statement(
    sql.RATED_CTES, _histogram_sql("count(*)", "user_id", 50, _ORDINARY)
)


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per movie, excluding movies with 250 or more."""
    return report.activity_histogram(_items(spark, data_dir))


ITEM_ACTIVITY_HISTOGRAM_SQL = sql.build_statement(
    sql.RATED_CTES, _histogram_sql("count(*)", "item_id", 30, _ORDINARY)
)


def log_activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log-scale histograms of ratings per user and per movie, with no upper cutoff."""
    totals_by_kind = {"user": _users(spark, data_dir), "item": _items(spark, data_dir)}
    return union_with_label(
        "kind",
        {kind: report.log_activity_histogram(totals_by_kind[kind]) for kind in KINDS},
    )


LOG_ACTIVITY_HISTOGRAMS_SQL = sql.build_statement(
    sql.RATED_CTES,
    _labelled_union_sql(
        "kind",
        **{kind: _histogram_sql("log10(count(*))", f"{kind}_id") for kind in KINDS},
    ),
)


def distribution_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the data for the report's five variability and activity histograms."""
    histograms_df = report.compute_distributions(
        _items(spark, data_dir), _users(spark, data_dir)
    )
    return save_table(histograms_df, resolve_output_folder(spark, output_dir), "chart")


DISTRIBUTION_REPORT_SQL = sql.build_statement(
    sql.RATED_CTES,
    _labelled_union_sql(
        "chart",
        item_effect=_histogram_sql(_DEVIATION, "item_id"),
        user_deviation=_histogram_sql(_DEVIATION, "user_id"),
        item_log_count=_histogram_sql("log10(count(*))", "item_id"),
        user_log_count=_histogram_sql("log10(count(*))", "user_id"),
        item_count=_histogram_sql("count(*)", "item_id", 30, _ORDINARY),
    ),
)


def profile_saved_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_name: str = "dev",
    wanted: Sequence[str] = tuple(PROFILES),
) -> DataFrame:
    """Compute selected histograms, top movies and genre profiles for one saved set, without running the full study."""
    return compute_profiles(
        load_or_create_sets(spark, data_dir, resolve_output_folder(spark, output_dir))[
            set_name
        ],
        wanted,
    )


_DEV_DEVIATION = "avg(rating) - (SELECT avg(rating) FROM dev)"
_DEV_HISTOGRAMS = _labelled_union_sql(
    "profile",
    item_effect_histogram=_histogram_sql(_DEV_DEVIATION, "item_id", 10, source="dev"),
    user_mean_histogram=_histogram_sql("avg(rating)", "user_id", source="dev"),
    user_activity_histogram=_histogram_sql(
        "count(*)", "user_id", 50, _ORDINARY, source="dev"
    ),
)
PROFILE_SAVED_SET_SQL = sql.build_statement(
    sql.RATED_CTES,
    sql.split_ctes(),
    f"""
    SELECT profile, bin AS position, label, item_id, lo, hi, n, n_items, n / n_items AS rate, value FROM (
        ({_DEV_HISTOGRAMS})
        UNION ALL BY NAME (
            SELECT 'top_items_by_effect' AS profile, item_id, title AS label, count(*) AS n, {_DEV_DEVIATION} AS value,
                row_number() OVER (ORDER BY round({_DEV_DEVIATION}, 9) DESC, item_id) AS bin
            FROM dev GROUP BY item_id, title QUALIFY bin <= 10)
        UNION ALL BY NAME (
            SELECT 'genre_combination_counts' AS profile, genres AS label, count(*) AS n,
                row_number() OVER (ORDER BY count(*), genres NULLS FIRST) AS bin
            FROM dev GROUP BY genres)
        UNION ALL BY NAME (
            SELECT 'main_genre_profile' AS profile, main_genre AS label, count(*) AS n, avg(rating) AS value,
                count(DISTINCT item_id) AS n_items,
                row_number() OVER (ORDER BY round(avg(rating), 9), main_genre NULLS FIRST) AS bin
            FROM dev GROUP BY main_genre))""",
)
