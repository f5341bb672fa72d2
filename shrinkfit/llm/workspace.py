"""Intermediate tables for a single operator run, stored in the shared checkpoint directory."""

from __future__ import annotations

from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.session import overriding
from shrinkfit.sources import files, scratch

# Shuffle files are never reused once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """Context manager that writes temporary tables to truncate lineage and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = files.TemporaryFolder(
            spark, scratch.get_scratch_root(spark), "work"
        )
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. The result is readable until the ``with`` block exits."""
        return write_table(rows, f"{self._folder.path}/{next(self._numbers)}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and read them back."""
    with overriding(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` into a table that lasts for the lifetime of the application."""
    with overriding(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.materialize(rows)


def totals(rows: DataFrame, *aggregates: str) -> list[Any]:
    """Evaluate SQL aggregates over all rows. Null results, such as on an empty table, become 0."""
    return [value or 0 for value in rows.selectExpr(*aggregates).collect()[0]]
