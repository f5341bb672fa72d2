"""Tables for the study's report: set sizes, distributions, sparsity and genre trends.

All derive from ``profiles.aggregate_rating_totals`` per item or per user, so the report scans the ratings only twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, log10

from shrinkfit import settings
from shrinkfit.functions.metrics import comparable
from shrinkfit.functions.sql_text import double, inline_rows, string
from shrinkfit.operators import profiles
from shrinkfit.operators.frames import union_with_label
from shrinkfit.operators.histogram import compute_histogram, compute_histograms
from shrinkfit.operators.ranking import (
    descending_score_order,
    get_top_k,
    with_global_rank,
)
from shrinkfit.operators.splits import ENTITY_KEYS, SET_LABELS, RatingSets, in_set_sql
from shrinkfit.operators.trend import with_linear_trend
from shrinkfit.session import run_in_parallel
from shrinkfit.sources.scratch import checkpoint

_NON_HEAVY_COUNT_SQL = f"IF(n < {settings.HIGH_ACTIVITY_THRESHOLD}, n, NULL)"


class SetTotals:
    """Per-user and per-item rating totals for the train, test and validation splits, which roll up to any set."""

    def __init__(self, rating_sets: RatingSets):
        jobs = (
            partial(
                checkpoint,
                profiles.aggregate_rating_totals(rating_sets.labelled, key, "split"),
            )
            for key in ENTITY_KEYS
        )
        self.by_split = dict(
            zip(ENTITY_KEYS, run_in_parallel(rating_sets.labelled.sparkSession, *jobs))
        )
        self.n_columns = len(rating_sets["full"].columns)

    def per(self, key: str, set_name: str) -> DataFrame:
        """Return the rating totals of one set, grouped by 'user_id' or 'item_id'."""
        return profiles.roll_up_totals(
            self.by_split[key].where(in_set_sql(set_name)), key
        )


def describe_sets(totals: SetTotals) -> DataFrame:
    """Return one summary row per set: ``set_name, n_rows, n_cols, n_users, n_items, avg_rating, share``."""
    membership_sql = inline_rows(
        {"set_name": string(name), "inside": in_set_sql(name)} for name in SET_LABELS
    )

    def roll_up_by_set(key: str) -> DataFrame:
        return profiles.roll_up_totals(
            totals.by_split[key].selectExpr("*", membership_sql).where("inside"),
            "set_name",
            key,
        )

    n_total_ratings = totals.by_split["item_id"].agg(F.sum("n")).collect()[0][0]
    user_counts_df = (
        roll_up_by_set("user_id").groupBy("set_name").agg(expr("count(*) AS n_users"))
    )
    items_by_set = roll_up_by_set("item_id").groupBy("set_name")
    sizes_df = items_by_set.agg(
        expr("count(*) AS n_items"),
        expr("sum(n) AS n_rows"),
        expr("sum(stars) AS stars"),
    )
    set_names_df = sizes_df.sparkSession.sql(
        f"SELECT {inline_rows({'set_name': string(name)} for name in SET_LABELS)}"
    )
    summary_df = set_names_df.join(sizes_df, "set_name", "left").join(
        user_counts_df, "set_name", "left"
    )
    return summary_df.fillna(0).selectExpr(
        "set_name",
        "n_rows",
        f"{totals.n_columns} AS n_cols",
        "n_users",
        "n_items",
        "try_divide(stars, n_rows) AS avg_rating",
        f"n_rows / {double(n_total_ratings)} AS share",
    )


def compute_sparsity(totals: SetTotals, movies: DataFrame) -> DataFrame:
    """Compute, per ``measure``, the share of titles, users or items with few ratings, which shrinkage affects most."""
    measures = {
        "dev_titles": profiles.sparse_title_share(
            totals.per("item_id", "dev"), movies, settings.SPARSE_ITEM_THRESHOLD
        ),
        "dev_users": profiles.low_activity_share(
            totals.per("user_id", "dev"), settings.SPARSE_USER_THRESHOLD
        ),
        "full_users": profiles.low_activity_share(
            totals.per("user_id", "full"), settings.MODERATE_USER_THRESHOLD
        ),
        "full_items": profiles.low_activity_share(
            totals.per("item_id", "full"), settings.SPARSE_ITEM_THRESHOLD
        ),
    }
    return union_with_label("measure", measures)


def deviation_histogram(
    totals: DataFrame, bins: int = settings.DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram of how far item or user mean ratings deviate from the global mean."""
    return compute_histogram(profiles.with_deviation(totals), "deviation", bins)


def mean_histogram(totals: DataFrame, bins: int = settings.DEFAULT_BINS) -> DataFrame:
    """Compute a histogram of raw mean ratings per item or user."""
    return compute_histogram(totals, expr("stars / n"), bins)


def activity_histogram(
    totals: DataFrame, bins: int = settings.DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram of rating counts per item or user, excluding high-activity ones from range and counts."""
    return compute_histogram(totals, expr(_NON_HEAVY_COUNT_SQL), bins)


def log_activity_histogram(
    totals: DataFrame, bins: int = settings.DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram of rating counts for all items or users, with bins and edges on a log10 scale."""
    return compute_histogram(totals, log10("n"), bins)


def compute_distributions(
    item_totals: DataFrame, user_totals: DataFrame, bins: int = settings.DEFAULT_BINS
) -> DataFrame:
    """Compute the five variability and activity histograms, labelled by ``chart``."""
    item_charts = {
        "item_effect": ("deviation", bins),
        "item_log_count": (log10("n"), bins),
        "item_count": (expr(_NON_HEAVY_COUNT_SQL), bins),
    }
    user_charts = {
        "user_deviation": ("deviation", bins),
        "user_log_count": (log10("n"), bins),
    }
    item_histograms_df, user_histograms_df = run_in_parallel(
        item_totals.sparkSession,
        lambda: compute_histograms(profiles.with_deviation(item_totals), item_charts),
        lambda: compute_histograms(profiles.with_deviation(user_totals), user_charts),
    )
    return item_histograms_df.unionByName(user_histograms_df)


def genre_trends(profile_df: DataFrame) -> DataFrame:
    """Fit linear trends to a ``main_genre_profile``: mean rating against ``rate``, and against ``time_span``."""
    profile_df = checkpoint(profile_df)
    charts = {
        chart: with_linear_trend(
            profile_df.selectExpr("main_genre", f"{x_col} AS x", "avg_rating"),
            "x",
            "avg_rating",
        )
        for chart, x_col in (("rate", "rate"), ("time_span", "avg_time_span"))
    }
    return union_with_label("chart", charts)


def top_items(
    item_totals: DataFrame, movies: DataFrame, k: int = settings.DEFAULT_TOP_K
) -> DataFrame:
    """Return the top movies by unregularized effect: ``place, item_id, title, b_i, n``. ``movies`` is not shuffled."""
    top_k_df = get_top_k(
        profiles.with_deviation(item_totals), descending_score_order("deviation"), k
    )
    # Both broadcasts have at most k rows.
    titles_df = movies.join(broadcast(top_k_df), "item_id", "left_semi")
    joined_df = top_k_df.join(broadcast(titles_df), "item_id", "left")
    return joined_df.selectExpr(
        "place", "item_id", "title", "deviation AS b_i", "n"
    ).orderBy("place")


def genre_combinations(item_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings per genre combination, ranked by ascending count: ``genres, n, place``."""
    combinations_df = profiles.category_profile(item_totals, movies, "genres")
    return with_global_rank(
        combinations_df.selectExpr("genres", "n_ratings AS n"), ["n", "genres"]
    )


def ranked_main_genres(item_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``main_genre_profile`` without time spans, with ``place`` ranking it by ascending mean rating."""
    profile_df = profiles.main_genre_profile(item_totals, movies).drop("avg_time_span")
    return with_global_rank(
        profile_df, [comparable("avg_rating"), "main_genre"]
    ).withColumn("place", expr("int(place)"))
