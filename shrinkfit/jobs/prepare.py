"""Split the ratings, join titles and genres, and save the resulting sets for downstream jobs.

The five sets are stored as one table partitioned by ``split``. Each row is stored once, and loading
a set reads only that set's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shrinkfit.jobs.ingest import ingest_movies, ingest_ratings
from shrinkfit.operators.lookup import with_movies
from shrinkfit.operators.splits import RatingSets, nested_split, explode_by_entity
from shrinkfit.session import run_in_parallel
from shrinkfit.sources.saved import VersionStore, read_with_schema_check
from shrinkfit.sources.scratch import COMPACT_WRITE_OPTIONS, write_unsorted
from shrinkfit.sources.tables import JOINED_SCHEMA, RATING_COLUMNS

SETS_SCHEMA = f"{JOINED_SCHEMA}, split STRING"


def sets_path(output_dir: str) -> str:
    """Return the path of the sets table under ``output_dir``."""
    return f"{output_dir}/sets"


def prepare_archive(
    spark: SparkSession, ratings_source: str, movies_source: str, output_dir: str
) -> RatingSets:
    """Ingest the archive's two text files and save the sets, along with the typed tables and quarantined lines."""
    ratings, movies = run_in_parallel(
        spark,
        lambda: ingest_ratings(spark, ratings_source, f"{output_dir}/ratings"),
        lambda: ingest_movies(spark, movies_source, f"{output_dir}/movies"),
    )
    return prepare_sets(ratings.accepted, movies.accepted, output_dir)


def prepare_sets(ratings: DataFrame, movies: DataFrame, output_dir: str) -> RatingSets:
    """Save the ``nested_split`` of complete ratings. The version is published only if ``validate_sets`` passes."""
    spark = ratings.sparkSession
    joined = with_movies(
        nested_split(ratings.select(*RATING_COLUMNS)),
        movies.select("item_id", "title", "genres"),
    )
    with VersionStore(spark, sets_path(output_dir)).publish() as version_dir:
        write_unsorted(joined, version_dir, "split", **COMPACT_WRITE_OPTIONS)
        sets = RatingSets(spark.read.schema(SETS_SCHEMA).parquet(version_dir))
        validate_sets(sets, ratings.count())
    return sets


def load_sets(spark: SparkSession, output_dir: str) -> RatingSets:
    """Load the latest complete version of the sets and validate its schema."""
    return RatingSets(
        read_with_schema_check(
            spark, VersionStore(spark, sets_path(output_dir)).newest(), SETS_SCHEMA
        )
    )


def find_sets(spark: SparkSession, *output_dirs: str | None) -> RatingSets | None:
    """Load the sets from the first of ``output_dirs`` that has a complete version, or return None."""
    complete_dirs = (
        output_dir
        for output_dir in output_dirs
        if output_dir and VersionStore(spark, sets_path(output_dir)).latest()
    )
    return next((load_sets(spark, output_dir) for output_dir in complete_dirs), None)


def validate_sets(sets: RatingSets, n_ratings: int) -> None:
    """Raise ValueError unless the sets contain ``n_ratings`` rows and every held-out user and item appears in train."""
    by_entity = explode_by_entity(sets.labelled, "split").groupBy("kind", "id")
    counts = by_entity.agg(
        expr("count(*) AS n"), expr("any(split = 'train') AS trained")
    )
    n_saved, n_unseen = counts.selectExpr(
        "coalesce(sum(IF(kind = 0, n, 0)), 0)", "count_if(NOT trained)"
    ).collect()[0]
    if n_saved != n_ratings:
        raise ValueError(
            f"the sets hold {n_saved} rows, but {n_ratings} ratings were accepted"
        )
    if n_unseen:
        raise ValueError(
            f"{n_unseen} held-out users or items are missing from their training side"
        )
