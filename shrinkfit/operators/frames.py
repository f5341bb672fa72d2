"""General DataFrame helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shrinkfit.functions.sql_text import string

# Spark's default partitioning is adequate for larger inputs.
SMALL_INPUT_BYTES = 64 * 2**20


def is_estimated_small(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is small. Accurate enough to choose a plan, and triggers no job."""
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= SMALL_INPUT_BYTES
    )


def repartition_if_small(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition a small input that would leave most cores idle. Larger inputs pass through without a shuffle."""
    if not is_estimated_small(rows):
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *by)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def union_with_label(
    label: str, tables: dict[str, DataFrame], schema: str | None = None
) -> DataFrame:
    """Union tables with the same schema, prepending a column named ``label`` that identifies the source table.

    If ``schema`` is given, the inputs may differ: each is conformed to it, with nulls for missing columns.
    """
    labelled = [
        table.selectExpr(f"{string(name)} AS {label}", "*")
        for name, table in tables.items()
    ]
    if schema:
        labelled = [table.to(StructType.fromDDL(schema)) for table in labelled]
    return reduce(DataFrame.unionByName, labelled)
