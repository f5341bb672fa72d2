"""Storage for the method comparison results, one row per step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.sources.saved import SnapshotTable
from shrinkfit.sources.scratch import checkpoint

RESULT_SCHEMA = "step INT, method STRING, lam DOUBLE, n BIGINT, rmse DOUBLE"


class ResultsTable:
    """A results table that accepts one or several methods per write. It is created on the first write."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = SnapshotTable(spark, f"{output_dir}/results", RESULT_SCHEMA)

    def record(self, comparison: DataFrame) -> None:
        """Upsert rows from ``tuning.compare``, keyed on ``step``."""
        results_df = comparison.select(*self.table.schema.names)
        if self.table.exists():
            results_df = checkpoint(results_df)
            results_df = (
                self.table.load()
                .join(results_df, "step", "left_anti")
                .unionByName(results_df)
            )
        self.table.replace(results_df)

    def load(self, first: int | None = None) -> DataFrame:
        """Return the results ordered by step, optionally limited to ``first`` rows."""
        sorted_df = self.table.load().orderBy("step")
        return sorted_df if first is None else sorted_df.limit(first)
