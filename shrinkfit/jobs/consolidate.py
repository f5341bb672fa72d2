"""Deduplicate movies listed under multiple ids, in both the catalogue and the ratings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, try_divide
from pyspark.sql.types import StructType

from shrinkfit.functions.times import release_year
from shrinkfit.functions.titles import normalize_title
from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.session import run_in_parallel
from shrinkfit.sources.saved import VersionStore, read_with_schema_check
from shrinkfit.sources.scratch import materialize
from shrinkfit.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA, table_path

_SCHEMAS = {
    "id_map": (
        "item_id BIGINT, title STRING, n_ratings BIGINT,"
        " canonical_id BIGINT, n_ids BIGINT, n_merged BIGINT, avg_rating DOUBLE"
    ),
    "movies": MOVIE_SCHEMA,
    "ratings": RATING_SCHEMA,
}


@dataclass(frozen=True)
class ConsolidationResult:
    """The consolidated tables. ``folder`` has the same layout as an input directory, so named queries can run on it."""

    folder: str
    id_map: DataFrame
    movies: DataFrame
    ratings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConsolidationResult:
        """Load the latest complete version that ``consolidate_movies`` wrote to ``path``."""
        folder = VersionStore(spark, path).newest()
        return cls(
            folder,
            *(
                read_with_schema_check(spark, table_path(folder, name), schema)
                for name, schema in _SCHEMAS.items()
            ),
        )


def group_duplicate_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each movie's ``n_ratings`` and its group's ``canonical_id``, ``n_ids``, ``n_merged`` and ``avg_rating``.

    Movies are duplicates if their normalized titles match and end in a release year, since a title alone could belong
    to a remake. Every other movie forms its own group. The most-rated id is canonical; ties go to the lowest id.
    """
    rating_totals = ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("stars")
    )
    movie_stats = materialize(
        movies.select("*", normalize_title())
        .join(rating_totals, "item_id", "left")
        .fillna({"n_ratings": 0})
    )
    by_title = movie_stats.where(release_year("clean_title").isNotNull()).groupBy(
        "clean_title"
    )
    groups = by_title.agg(
        expr("min_by(item_id, struct(-n_ratings, item_id)) AS canonical_id"),
        expr("count(*) AS n_ids"),
        expr("sum(n_ratings) AS n_merged"),
        expr("sum(stars) AS merged_stars"),
    )
    singleton_defaults = {
        "canonical_id": "item_id",
        "n_ids": "1",
        "n_merged": "n_ratings",
        "merged_stars": "stars",
    }
    joined = lookup(
        movie_stats, LookupTable.store(groups.where("n_ids > 1"), "clean_title")
    )
    with_defaults = joined.withColumns(
        {
            name: expr(f"coalesce({name}, {default})")
            for name, default in singleton_defaults.items()
        }
    )
    with_avg_rating = with_defaults.withColumn(
        "avg_rating", try_divide("merged_stars", "n_merged")
    )
    return with_avg_rating.drop("clean_title", "stars", "merged_stars")


def consolidate_movies(
    movies: DataFrame, ratings: DataFrame, path: str
) -> ConsolidationResult:
    """Write the ``group_duplicate_movies`` id map, the canonical movies, and all ratings remapped to canonical ids.

    Expects complete ratings. Movies missing from the catalogue keep their ids. The three tables are published as one
    version, so they are always consistent, and consolidation is idempotent. Only changed ids are joined to the ratings.
    """
    spark = movies.sparkSession
    groups = materialize(group_duplicate_movies(movies, ratings))
    changed_ids = LookupTable.measure(
        groups.where("item_id != canonical_id").select("item_id", "canonical_id"),
        "item_id",
    )
    remapped_ratings = lookup(ratings, changed_ids).withColumn(
        "item_id", coalesce("canonical_id", "item_id")
    )
    tables = {
        "id_map": groups,
        "movies": groups.where("item_id = canonical_id"),
        "ratings": remapped_ratings,
    }
    with VersionStore(spark, path).publish() as folder:
        run_in_parallel(
            spark,
            *(
                partial(_write_table, rows, folder, name)
                for name, rows in tables.items()
            ),
        )
    return ConsolidationResult.load(spark, path)


def _write_table(rows: DataFrame, folder: str, name: str) -> None:
    rows.select(StructType.fromDDL(_SCHEMAS[name]).names).write.parquet(
        table_path(folder, name)
    )
