"""Data quality checks on the ratings and the movie catalogue, to run before modelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import inline_rows, string
from shrinkfit.functions.times import release_year, utc_year
from shrinkfit.sources.tables import RATING_COLUMNS, filter_complete_ratings


def run_quality_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Run twelve checks and return one row of ``check_name``, ``n`` (failing rows) and ``n_checked`` for each.

    A row can fail several checks. Null checks cover all ratings; the other rating checks cover only complete ones.
    """
    complete_ratings = filter_complete_ratings(ratings)
    results = [
        _check_missing_values(ratings),
        _repeats(complete_ratings),
        _check_ratings_against_catalogue(complete_ratings, movies),
        _check_catalogue(complete_ratings, movies),
    ]
    return reduce(DataFrame.unionByName, results)


def _aggregate_checks(groups: DataFrame, size: str, **failure_exprs: str) -> DataFrame:
    """Sum each check's failure count over ``groups``, where each group represents ``size`` input rows."""
    totals = groups.selectExpr(
        *(
            f"coalesce(sum({expr}), 0) AS {name}"
            for name, expr in {**failure_exprs, "n_checked": size}.items()
        )
    )
    return totals.selectExpr(
        inline_rows({"check_name": string(name), "n": name} for name in failure_exprs),
        "n_checked",
    )


def _check_missing_values(ratings: DataFrame) -> DataFrame:
    checks = {
        f"null_{column.removesuffix('_id')}": f"int({column} IS NULL)"
        for column in RATING_COLUMNS
    }
    return _aggregate_checks(ratings, "1", **checks)


def _repeats(ratings: DataFrame) -> DataFrame:
    row_counts = ratings.groupBy(*RATING_COLUMNS).count()
    pair_counts = row_counts.groupBy("user_id", "item_id").agg(
        F.expr("sum(count) AS n"), F.expr("count(*) AS n_distinct")
    )
    return _aggregate_checks(
        pair_counts, "n", repeated_row="n - n_distinct", repeated_pair="n - 1"
    )


def _check_ratings_against_catalogue(
    ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    catalogue = movies.select(
        "item_id", F.expr("coalesce(genres, '') = '' AS lacks_genres"), release_year()
    )
    item_year_counts = ratings.groupBy(
        "item_id", utc_year().alias("rating_year")
    ).count()
    return _aggregate_checks(
        item_year_counts.join(catalogue, "item_id", "left"),
        "count",
        unlisted_item="IF(lacks_genres IS NULL, count, 0)",
        no_genres="IF(lacks_genres, count, 0)",
        before_release="IF(rating_year < release_year, count, 0)",
    )


def _check_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    rated_items = ratings.selectExpr("item_id", "true AS rated").distinct()
    title_counts = (
        movies.join(rated_items, "item_id", "left")
        .groupBy("title")
        .agg(F.expr("count(*) AS n"), F.expr("count(rated) AS n_rated"))
    )
    return _aggregate_checks(
        title_counts.select("*", release_year()),
        "n",
        unrated_movie="n - n_rated",
        shared_title="IF(title IS NOT NULL AND n > 1, n, 0)",
        no_year="IF(release_year IS NULL, n, 0)",
    )
