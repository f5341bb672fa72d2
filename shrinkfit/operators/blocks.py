"""Block nested-loop cross join: every block of one table is paired with every block of another.

A shuffle would replicate a block for each task that needs it. Instead, blocks are written once, and each task reads
its own block and then streams a strip (a subset) of the other table's blocks. Each table is thus stored only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, product

from pyspark.sql import DataFrame

from shrinkfit.operators.kernels import as_pieces, from_pieces
from shrinkfit.session import overriding
from shrinkfit.sources.scratch import materialize

# Maximum blocks in a task's strip, and maximum tasks per job to keep the query plan small.
# A job exceeds the task limit only if a single block needs more tasks.
BLOCKS_PER_STRIP = 16
TASKS_PER_JOB = 240

_READER_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "64"}


@dataclass(frozen=True)
class BlockStore:
    """Materialized blocks of named NumPy arrays, with IDs from 0 to ``n - 1``. Empty blocks may be absent."""

    pieces: DataFrame
    n: int

    @classmethod
    def store(
        cls, first: DataFrame, second: DataFrame, by: str, n: int, pack: Callable
    ) -> BlockStore:
        """Hash-partition two tables into ``n`` blocks on ``by`` and materialize the output of ``pack`` for each."""
        block_sql = f"int(pmod(xxhash64({by}), {n})) AS block"
        left, right = (
            df.selectExpr(*df.columns, block_sql)
            .repartitionById(n, "block")
            .groupBy("block")
            for df in (first, second.toDF(*second.columns))
        )
        pieces = left.cogroup(right).applyInArrow(
            lambda key, left_table, right_table: as_pieces(
                key[0].as_py(), pack(left_table, right_table)
            ),
            "block BIGINT, number BIGINT, n_pieces BIGINT, piece BINARY",
        )
        return cls(materialize(pieces, "block"), n)

    def meet(
        self,
        other: BlockStore,
        kernel: Callable,
        schema: str,
        merge: Callable = lambda df: df,
    ) -> DataFrame:
        """Apply ``kernel(block, strip)`` to each block in this store and each strip of ``other``, and union the results.

        Only the output of ``merge`` is materialized. It receives the results for all strips of a block in one DataFrame.
        """
        n_strips = count_strips(other.n)

        def build_task_input(block_id: int, strip_id: int) -> DataFrame:
            block_df = self.pieces.where(f"block = {block_id}").selectExpr(
                "*", "true AS is_own"
            )
            strip_df = other.pieces.where(
                f"block % {n_strips} = {strip_id}"
            ).selectExpr("*", "false AS is_own")
            return block_df.union(strip_df).coalesce(1)

        def process_partition(batches):
            block, strip = from_pieces(batches)
            if block is not None:
                for table in kernel(block, strip):
                    yield from table.to_batches(max_chunksize=100_000)

        # Add an empty DataFrame to the union: Spark would run a union of only single-partition inputs as one task.
        results = []
        empty_df = self.pieces.where("block < 0").selectExpr("*", "false AS is_own")
        with overriding(self.pieces.sparkSession, _READER_SETTINGS):
            for job in batched(
                product(range(self.n), range(n_strips)),
                max(TASKS_PER_JOB // n_strips, 1) * n_strips,
            ):
                task_inputs = _balanced_union(
                    [*(build_task_input(*task) for task in job), empty_df]
                )
                results.append(
                    materialize(
                        merge(task_inputs.mapInArrow(process_partition, schema))
                    )
                )
        return _balanced_union(results)


def count_strips(n_blocks: int) -> int:
    """Return the number of strips, one task each, used to pair one block with ``n_blocks`` others."""
    return min(max(math.ceil(n_blocks / BLOCKS_PER_STRIP), 3), n_blocks)


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced binary tree, which Spark analyses much faster than a linear chain."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )
