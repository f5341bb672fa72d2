"""Model persistence, so that one job can train a model and later jobs can apply it.

A model consists of a table and its settings. Each save creates a version that is committed only once both are written.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.sources.saved import VersionStore


def save_model(rows: DataFrame, path: str, **settings: Any) -> None:
    """Save a new version of the model at ``path``. The settings are written as JSON."""
    with VersionStore(rows.sparkSession, path).publish(note=settings) as folder:
        rows.write.parquet(folder)


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, Any]]:
    """Load the table and settings of the latest committed version. Raises ``FileNotFoundError`` if there is none."""
    versions = VersionStore(spark, path)
    next_version = versions.next_number()
    return spark.read.parquet(versions.newest(next_version)), versions.note(
        next_version
    )
