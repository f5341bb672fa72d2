"""Helpers that resolve input and output locations for named queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.jobs import prepare
from shrinkfit.operators.splits import RatingSets
from shrinkfit.session import run_in_parallel
from shrinkfit.sources.saved import SnapshotTable
from shrinkfit.sources.scratch import create_scratch_folder
from shrinkfit.sources.tables import read_rating_history, movies, read_table, table_path
from shrinkfit.sources.text import write_lines


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a scratch folder that lasts for the application's lifetime."""
    return output_dir or create_scratch_folder(spark, "output")


def resolve_append_only_path(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> str:
    """Return the path of an append-only table whose files are read incrementally across runs.

    Each file is read only once, so raise ``ValueError`` if a file's size has changed since the last run
    rather than silently losing rows.
    """
    path = table_path(data_dir, table_name)
    files_df = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    ).select("path", "length")
    file_snapshot = SnapshotTable(
        spark, f"{output_dir}/source_files", "path STRING, length_then BIGINT"
    )
    if file_snapshot.exists() and (
        changed_file := files_df.join(file_snapshot.load(), "path")
        .where("length != length_then")
        .first()
    ):
        raise ValueError(
            f"{changed_file.path} has changed since it was read; deliver new rows as new files in a folder"
        )
    file_snapshot.replace(
        files_df.withColumnRenamed("length", "length_then").hint("rebalance")
    )
    return path


def load_or_create_sets(
    spark: SparkSession, data_dir: str, output_dir: str
) -> RatingSets:
    """Load saved sets from either folder, or split the history and save it to ``output_dir`` if none exist."""
    return prepare.find_sets(spark, output_dir, data_dir) or prepare.prepare_sets(
        read_rating_history(spark, data_dir), movies(spark, data_dir), output_dir
    )


def load_or_split_sets(
    spark: SparkSession,
    data_dir: str,
    split_fn: Callable[[DataFrame], RatingSets],
    output_dir: str | None = None,
) -> RatingSets:
    """Load saved sets from either folder, or apply ``split_fn`` to the history without saving if none exist."""
    return prepare.find_sets(spark, output_dir, data_dir) or split_fn(
        read_rating_history(spark, data_dir)
    )


def load_catalogue_if_missing(
    rating_sets: RatingSets, data_dir: str
) -> DataFrame | None:
    """Load the catalogue from ``data_dir``, or return ``None`` if the sets already include titles and genres."""
    return (
        None
        if "genres" in rating_sets.labelled.columns
        else movies(rating_sets.labelled.sparkSession, data_dir)
    )


def unpack_ratings(spark: SparkSession, data_dir: str) -> str:
    """Extract the lines of the archived ratings file into a folder of text files."""
    return _unpack_table(spark, data_dir, "rating_lines", keep_order=False)


def unpack_movies(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived movies file, preserving line order because deduplication keeps each movie's last line."""
    return _unpack_table(spark, data_dir, "movie_lines", keep_order=True)


def unpack_archive(spark: SparkSession, data_dir: str) -> list[str]:
    """Extract both files in parallel and return the ratings folder and the movies folder."""
    return run_in_parallel(
        spark,
        partial(unpack_ratings, spark, data_dir),
        partial(unpack_movies, spark, data_dir),
    )


def _unpack_table(
    spark: SparkSession, data_dir: str, table_name: str, keep_order: bool
) -> str:
    folder = f"{create_scratch_folder(spark, 'archive')}/{table_name}"
    write_lines(read_table(spark, data_dir, table_name), folder, keep_order)
    return folder
