"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on executors, so losing one costs only its running tasks.
"""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shrinkfit.session import overriding
from shrinkfit.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its rows by partition.
MAX_OPEN_FILES = 4
# IDs and titles repeat, but a large catalogue overflows Parquet's default 1 MB dictionary page.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 * 2**20),
}
# Parquet v2 stores integers with bit-packed delta encoding.
_NUMERIC_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. ``spark.checkpoint.dir`` is required except in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        f"{files.qualify_path(spark, configured_dir)}/"
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            files.TemporaryFolder(
                spark, Path(tempfile.gettempdir()).as_uri(), "shrinkfit"
            ).path
        )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    return files.TemporaryFolder(spark, get_scratch_root(spark), label).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. Faster than ``materialize`` for tables with one row per key."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_totals(
    rows: DataFrame, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the named SQL aggregates over them in the same pass."""
    observation = Observation()
    stored_df = checkpoint(
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in totals.items())
        )
    )
    return stored_df, observation.get


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each write in the block finishes, instead of waiting for garbage collection."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def write_unsorted(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> None:
    """Write Parquet with a few partitions, using concurrent writers to avoid Spark's sort by partition columns."""
    with overriding(
        rows.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        rows.write.options(**options).partitionBy(*partition_by).parquet(path)


def materialize_ratings(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but tuned for ID, timestamp and rating columns in a few partitions."""
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    no_dict_opts = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "bigint"
    }
    write_unsorted(rows, path, *partition_by, **_NUMERIC_WRITE_OPTIONS, **no_dict_opts)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Preferred over ``checkpoint`` for tables with one row
    per rating, because later scans benefit from column and partition pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df
