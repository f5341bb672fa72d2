"""Ranking, running sums and top-k queries that never sort an unbounded table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shrinkfit.functions.metrics import comparable
from shrinkfit.sources.scratch import checkpoint, checkpoint_with_totals

# Tables known to have at most this many rows are ranked in a single task.
MAX_SINGLE_TASK_ROWS = 200_000
# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the upper bits.
_INDEX_BITS = 33


def with_global_rank(
    df: DataFrame, order: Sequence[Column | str], n_rows: int | None = None
) -> DataFrame:
    """Add ``place``, the 1-based global row number by ``order``, which must have no ties.

    Range partitions are sorted in parallel, and each is offset by the row count of the preceding ones.
    Small tables skip range partitioning, so the rows are counted first unless ``n_rows`` gives an upper bound.
    """
    if n_rows is None:
        df, totals = checkpoint_with_totals(df, n_rows="count(*)")
        n_rows = totals["n_rows"]
    if n_rows <= MAX_SINGLE_TASK_ROWS:
        return _rank_in_single_partition(df, order, "bigint")
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = checkpoint(
        sorted_df.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_slot, {_INDEX_BITS}))"
    partition_sizes = dict(indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return indexed_df.withColumn(
        "place", expr(f"{offset_sql} + _slot % {1 << _INDEX_BITS}")
    ).drop("_slot")


def with_running_sums(
    df: DataFrame, order: Sequence[Column | str], **sum_exprs: str
) -> DataFrame:
    """Add a cumulative sum of each named SQL expression over all rows by ``order``, which must have no ties.

    Range partitions are summed in parallel, and each is offset by the totals of the preceding ones.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(expr(sql)).alias(name) for name, sql in sum_exprs.items())
    )
    partition_totals = sorted(totals_df.collect())
    offset_index = (
        array_position(
            lit([row["_range"] for row in partition_totals]).cast("array<int>"),
            col("_range"),
        )
        - 1
    )
    running_window = Window.partitionBy("_range").orderBy(*order)
    for name, sql in sum_exprs.items():
        offsets = lit(
            list(accumulate((row[name] for row in partition_totals), initial=0))
        )
        partitioned_df = partitioned_df.withColumn(
            name, offsets[offset_index] + F.sum(expr(sql)).over(running_window)
        )
    return partitioned_df.drop("_range")


def get_top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a 1-based ``place``. Each task emits only its local top ``k``."""
    return _rank_in_single_partition(df.orderBy(*order).limit(k), order, "int")


def _rank_in_single_partition(
    small_df: DataFrame, order: Sequence[Column | str], rank_type: str
) -> DataFrame:
    sorted_df = small_df.repartition(1).sortWithinPartitions(*order)
    return sorted_df.withColumn(
        "place", expr(f"{rank_type}(monotonically_increasing_id() + 1)")
    )


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``place``.

    Spark applies the limit in every task before the shuffle, so even a very large group shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).where(f"place <= {k}")


def descending_score_order(
    score: Column | str, tie_breaker: str = "item_id"
) -> list[Column | str]:
    """Return sort keys for descending score. Near-equal scores tie and are ordered by ascending ``tie_breaker``."""
    return [comparable(score).desc(), tie_breaker]


def flag_best(
    curves_df: DataFrame, error_col: str, ties: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best``, true for the lowest error of each tuning curve, breaking ties by ascending ``ties``.

    A null error is never best. A curve's size depends on its parameter grid, not on the number of ratings.
    """
    rank = row_number().over(
        Window.partitionBy(*per, isnull(error_col)).orderBy(
            comparable(error_col), *ties
        )
    )
    return curves_df.withColumn("is_best", isnotnull(error_col) & (rank == 1))
