"""Partition documents into blocks of a few megabytes that support corpus-wide lookups on 64-bit keys.

Each block sends its distinct keys to the shards that own them and receives one value per key. This limits
skew: even a hot key that makes up a third of the corpus reaches its shard only once per block. The texts
are shuffled only once, regardless of how many passes read them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shrinkfit.llm.arrays import hash_to_bucket
from shrinkfit.llm.batches import (
    Columns,
    conform_to_schema,
    packed,
    pack_by_destination,
    estimate_row_bytes,
    unpack_column,
)
from shrinkfit.llm.texts import SLICE_BYTES, TextArray
from shrinkfit.llm.workspace import keep, totals
from shrinkfit.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20
REPLY_SCHEMA = "block INT, shard INT, values BINARY"


def shard_count(n_bytes: int, min_shards: int = 16) -> int:
    """Return a shard count that bounds shard size and is at least ``min_shards``, unless the corpus is tiny."""
    return max(
        1, math.ceil(n_bytes / BLOCK_BYTES), min(min_shards, n_bytes // SLICE_BYTES)
    )


def block_count(rows: DataFrame, n_bytes: int) -> int:
    """Like ``shard_count``, but scaled to the session's shuffle partitions, so results must not depend on it."""
    return shard_count(n_bytes, 2 * get_shuffle_partitions(rows))


@dataclass(frozen=True)
class Block:
    """The documents of one block, sorted by id (nulls last) and then by the CRC-32 of their text.

    ``rows`` holds the id, the text, and then the passthrough columns in their original order.
    """

    number: int
    doc_ids: np.ndarray
    checksums: np.ndarray
    texts: TextArray
    rows: pa.Table

    def requests(
        self,
        keys: np.ndarray,
        n_shards: int,
        key_type: type = np.uint64,
        **arrays: np.ndarray,
    ) -> pa.Table:
        """Build the request rows that route sorted ``keys`` and their payload ``arrays`` to shards.

        A key's high bits determine its shard, and only the low bits that fit in ``key_type`` are sent.
        """
        table = pack_by_destination(
            "shard",
            hash_to_bucket(keys, n_shards),
            keys=keys.astype(key_type, copy=False),
            **arrays,
        )
        return table.append_column("block", pa.repeat(self.number, len(table)))


def build_responses(
    requests: pa.Table, values: np.ndarray, key_type: type = np.uint64
) -> pa.Table:
    """Build the response rows that return one value per requested key to the requesting blocks."""
    offsets = TextArray.of(requests["keys"]).offsets // np.dtype(key_type).itemsize
    return requests.select(["block", "shard"]).append_column(
        "values", packed(values, offsets)
    )


def unpack_responses(responses: pa.Table, dtype: type) -> np.ndarray:
    """Unpack a block's response values, in the order of its requested keys."""
    return unpack_column(responses.sort_by("shard")["values"], dtype)


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents hash-partitioned by content into ``count`` blocks, which are stable across passes and retries."""

    docs: DataFrame
    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> BlockedCorpus:
        """Estimate the corpus size and assign each document to a block."""
        passthrough_cols = [
            col(f"`{name.replace('`', '``')}`") for name in _passthrough_columns(docs)
        ]
        df = docs.select(
            "doc_id",
            "text",
            *(column.alias(f"other_{i}") for i, column in enumerate(passthrough_cols)),
        )
        content_hash = xxhash64("doc_id", "text")
        sizes_df = df.groupBy(content_hash).agg(
            F.sum(estimate_row_bytes()).alias("bytes"), F.count("*").alias("copies")
        )
        n_bytes, max_duplicate_bytes = totals(
            sizes_df, "sum(bytes)", "max(if(copies > 1, bytes, 0))"
        )
        n_blocks = block_count(df, n_bytes)
        if max_duplicate_bytes <= BLOCK_BYTES:
            return cls(
                docs,
                df.withColumn("block", pmod(content_hash, n_blocks).cast("int")),
                n_blocks,
            )
        # Duplicate rows differ only by position, which is nondeterministic, so the assignment must be materialized.
        position_hash = xxhash64(monotonically_increasing_id())
        return cls(
            docs,
            keep(df.withColumn("block", pmod(position_hash, n_blocks).cast("int"))),
            n_blocks,
        )

    def send(self, work: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``work`` to each block and return the resulting rows."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(rows: pa.Table) -> pa.Table:
            return conform_to_schema(work(_block(_sort_block_rows(rows))), arrow_schema)

        return self._grouped().applyInArrow(process_block, schema)

    def receive(
        self,
        messages: DataFrame,
        work: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` on ``block``, apply ``work`` to each pair and return the resulting rows."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            return conform_to_schema(
                work(_block(_sort_block_rows(rows)), block_messages), arrow_schema
            )

        return (
            self._grouped()
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def annotate(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        output_ddl: str,
    ) -> DataFrame:
        """Add the columns computed by ``func`` to the documents, replacing existing columns with the same names."""
        added_schema = StructType.fromDDL(output_ddl)
        input_schema = self.rows.drop("block").schema.toNullable()
        arrow_schema = to_arrow_schema(added_schema)

        def process_block(rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            rows = _sort_block_rows(rows)
            added = pa.table(
                list(func(_block(rows), block_messages)), names=added_schema.names
            ).cast(arrow_schema)
            return pa.table(
                rows.select(input_schema.names).columns + added.columns,
                names=input_schema.names + added_schema.names,
            )

        schema = StructType(input_schema.fields + added_schema.fields)
        result = (
            self._grouped()
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )
        aliases = {
            name: f"other_{i}" for i, name in enumerate(_passthrough_columns(self.docs))
        }
        retained_cols = self.docs.drop(*added_schema.names).columns
        return result.select(
            *(col(aliases.get(name, name)).alias(name) for name in retained_cols),
            *added_schema.names,
        )

    def _grouped(self) -> GroupedData:
        return self.rows.withColumn(
            "checksum", coalesce(crc32("text"), lit(0))
        ).groupBy("block")


def _passthrough_columns(docs: DataFrame) -> list[str]:
    return docs.drop("doc_id", "text").columns


def _sort_block_rows(rows: pa.Table) -> pa.Table:
    return rows.sort_by(
        [("doc_id", "ascending"), ("checksum", "ascending"), ("text", "ascending")]
    )


def _block(rows: pa.Table) -> Block:
    doc_ids = (
        rows["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    )
    checksums = rows["checksum"].to_numpy().astype(np.uint32)
    doc_rows = rows.drop_columns(["block", "checksum"])
    return Block(
        rows["block"][0].as_py(),
        doc_ids,
        checksums,
        TextArray.of(rows["text"]),
        doc_rows,
    )
