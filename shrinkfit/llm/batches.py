"""Helpers for applying NumPy functions to DataFrames, one bounded Arrow batch or group at a time."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shrinkfit.llm.arrays import run_offsets
from shrinkfit.llm.texts import SLICE_BYTES, ROW_BYTES, TextArray

Columns = Sequence[np.ndarray | pa.Array]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batch_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config that caps Arrow batches sent to Python at 2 MB, unless the session sets its own limit.

    Each batch is buffered off-heap several times in transit, and both the JVM and the workers retain that memory.
    A row larger than the limit is still sent whole.
    """
    return {_BATCH_BYTES_SETTING: spark.conf.get(_BATCH_BYTES_SETTING, None) or "2m"}


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches up to ``max_bytes``, preserving row order. Oversized batches pass through."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            merged = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
        if batch.nbytes > max_bytes:
            yield batch
        else:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and libc would otherwise retain it for the lifetime of the worker."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def estimate_row_bytes() -> Column:
    """Estimate a document's size for partitioning: its text bytes plus a fixed per-row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, replacing existing columns with the same names.

    ``func`` receives a batch of ``input_col`` and yields the new columns for consecutive slices of it.
    No other column leaves the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), names=schema.names).cast(
                    arrow_schema
                ).to_struct_array()

    temp_col = "_" * max(map(len, df.columns)) + "_fields"
    # The UDF is deterministic, but marking it otherwise stops Catalyst re-evaluating it for each filter on its result.
    struct_df = df.withColumn(temp_col, compute_columns.asNondeterministic()(input_col))
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def annotate(
    docs: DataFrame,
    func: Callable[[TextArray], Columns],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from each document's ``text`` alone. Null text is treated as empty."""
    return with_arrow_columns(
        docs,
        col("text"),
        lambda batch: map(func, TextArray.of(batch).portions(slice_bytes)),
        output_ddl,
    )


def apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(pa.Table.from_batches(batches)):
            yield from conform_to_schema(result, arrow_schema).to_batches()

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_sorted_groups(
    df: DataFrame,
    order: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of small, complete groups. Rows are sorted by ``order`` and grouped by ``order[0]``."""
    key = order[0]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, key):
            yield from conform_to_schema(func(groups), arrow_schema).to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(*order)
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = run_offsets(table[key].to_numpy())[-2]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def conform_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with nulls."""
    columns = [
        table[name] if name in table.column_names else pa.nulls(len(table))
        for name in schema.names
    ]
    return pa.table(columns, names=schema.names).cast(schema)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from the segments of a flat array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the segments of a flat array into a binary column, which avoids per-element serialization in Spark."""
    return TextArray(
        np.ascontiguousarray(values).view(np.uint8), offsets * values.itemsize
    ).to_arrow()


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column built by ``packed`` into a flat array."""
    return np.require(TextArray.of(column).data.view(dtype), requirements="A")


def pack_by_destination(
    destination_col: str, destinations: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Return one row per distinct value of the sorted ``destinations``, with its slice of each array ``packed``."""
    offsets = run_offsets(destinations)
    return pa.table(
        {destination_col: destinations[offsets[:-1]]}
        | {name: packed(array, offsets) for name, array in arrays.items()}
    )
