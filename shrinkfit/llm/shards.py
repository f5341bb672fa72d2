"""Lookups in models that grow with the corpus: arrays sharded by key range, broadcast if small and cogrouped if not."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shrinkfit.llm.arrays import lengths_to_offsets, hash_to_bucket, count_by_key
from shrinkfit.llm.batches import annotate, conform_to_schema, unpack_column
from shrinkfit.llm.blocks import (
    REPLY_SCHEMA,
    Block,
    BlockedCorpus,
    unpack_responses,
    build_responses,
)
from shrinkfit.llm.texts import TextArray
from shrinkfit.llm.workspace import totals

# Keys are deduplicated within each slice, so larger slices need fewer lookups.
_SLICE_BYTES = 2**20
_REQUEST_SCHEMA = "shard INT, block INT, keys BINARY"

Arrays = Sequence[np.ndarray]
PrepareFn = Callable[[TextArray], tuple[np.ndarray, Callable[[np.ndarray], Arrays]]]
Reader = Callable[[TextArray], Arrays]


@dataclass(frozen=True)
class ModelLookup:
    """A lookup in a sharded model. Each row of ``shards`` holds a ``shard`` ID and packed 64-bit arrays.

    ``prepare(texts)`` returns the lookup keys for the texts, and a function that converts the looked-up values
    into the columns in ``fields``. ``answer(arrays, starts, sizes, keys)`` returns the values, of type
    ``dtype``; ``starts`` and ``sizes`` locate each key's shard in the named ``arrays``. Keys are
    truncated to the low bits that fit ``key_type`` before they are passed to ``answer``.
    """

    shards: DataFrame
    n_shards: int
    prepare: PrepareFn
    answer: Callable[
        [dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray], np.ndarray
    ]
    dtype: type
    fields: str = ""
    key_type: type = np.uint64
    max_broadcast_bytes: int | None = None

    @property
    def names(self) -> list[str]:
        """The names of the array columns."""
        return self.shards.drop("shard").columns

    def fits_broadcast(self) -> bool:
        """Return whether broadcasting is enabled and the model's measured size is within the threshold."""
        if self.max_broadcast_bytes is None:
            return False
        return (
            sum(totals(self.shards, *(f"sum(length({name}))" for name in self.names)))
            <= self.max_broadcast_bytes
        )


def with_model_columns(docs: DataFrame, *models: ModelLookup) -> DataFrame:
    """Add the output columns of all models to ``docs`` in a single Python pass.

    Models within their broadcast threshold are broadcast. For the rest, the documents' keys are shuffled to the model
    shards, and all such models share one shuffle of the texts. Both strategies give the same result.
    """
    broadcast_models, shuffle_models = [], []
    for model in models:
        (broadcast_models if model.fits_broadcast() else shuffle_models).append(model)
    readers = [_make_broadcast_reader(model) for model in broadcast_models]
    fields = ", ".join(model.fields for model in broadcast_models + shuffle_models)
    if not shuffle_models:
        return annotate(docs, partial(_read_all, readers), fields, _SLICE_BYTES)

    blocks = BlockedCorpus.of(docs)
    reader_specs = [(model.prepare, model.dtype) for model in shuffle_models]
    response_dfs = (
        _lookup_in_shards(blocks, model).withColumn("probe", lit(index))
        for index, model in enumerate(shuffle_models)
    )

    def compute_columns(block: Block, responses: pa.Table) -> Arrays:
        response_readers = [
            _make_response_reader(
                prepare,
                block,
                unpack_responses(
                    responses.filter(pc.equal(responses["probe"], index)), dtype
                ),
            )
            for index, (prepare, dtype) in enumerate(reader_specs)
        ]
        slice_results = (
            _read_all(readers + response_readers, texts)
            for texts in block.texts.portions(_SLICE_BYTES)
        )
        return [np.concatenate(column) for column in zip(*slice_results)]

    return blocks.annotate(
        reduce(DataFrame.unionByName, response_dfs), compute_columns, fields
    )


def map_with_model(
    docs: DataFrame,
    model: ModelLookup,
    map_fn: Callable[[pa.Table, Reader], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Like ``with_model_columns``, but return the rows produced by ``map_fn`` instead of the documents.

    ``map_fn`` receives a batch of documents and a reader that returns the model's output for any of their texts.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    prepare = model.prepare
    dtype = model.dtype
    column_names = ["doc_id", "text", *docs.drop("doc_id", "text").columns]

    def map_batches(
        batches: Iterator[pa.RecordBatch], reader: Reader
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for result in map_fn(pa.table(batch), reader):
                yield from conform_to_schema(result, arrow_schema).to_batches()

    def map_block(block: Block, responses: pa.Table) -> pa.Table:
        reader = _make_response_reader(
            prepare, block, unpack_responses(responses, dtype)
        )
        return pa.concat_tables(map_fn(block.rows.rename_columns(column_names), reader))

    if model.fits_broadcast():
        return docs.mapInArrow(
            partial(map_batches, reader=_make_broadcast_reader(model)), schema
        )
    blocks = BlockedCorpus.of(docs)
    return blocks.receive(_lookup_in_shards(blocks, model), map_block, schema)


def _read_all(readers: Sequence[Reader], texts: TextArray) -> Arrays:
    return [column for reader in readers for column in reader(texts)]


def _make_reader(
    prepare: PrepareFn, lookup_values: Callable[[np.ndarray], np.ndarray]
) -> Reader:
    def read(texts: TextArray) -> Arrays:
        keys, build_columns = prepare(texts)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        return build_columns(lookup_values(distinct_keys)[inverse])

    return read


def _make_broadcast_reader(model: ModelLookup) -> Reader:
    n_shards = model.n_shards
    lookup_fn = model.answer
    key_type = model.key_type
    sizes = np.zeros(n_shards, np.int64)
    for shard, size in model.shards.selectExpr(
        "shard", f"length({model.names[0]}) div 8"
    ).collect():
        sizes[shard] = size
    starts = lengths_to_offsets(sizes)
    arrays = {name: np.empty(starts[-1], np.uint64) for name in model.names}
    for row in model.shards.toLocalIterator(prefetchPartitions=True):
        for name, array in arrays.items():
            array[starts[row.shard] : starts[row.shard + 1]] = np.frombuffer(
                row[name], np.uint64
            )
    broadcast_arrays = model.shards.sparkSession.sparkContext.broadcast(arrays)

    def lookup_values(keys: np.ndarray) -> np.ndarray:
        shard = hash_to_bucket(keys, n_shards)
        return lookup_fn(
            broadcast_arrays.value, starts[shard], sizes[shard], keys.astype(key_type)
        )

    return _make_reader(model.prepare, lookup_values)


def _make_response_reader(
    prepare: PrepareFn, block: Block, values: np.ndarray
) -> Reader:
    requested_keys = _distinct_keys(prepare, block)
    return _make_reader(
        prepare, lambda keys: values[np.searchsorted(requested_keys, keys)]
    )


def _distinct_keys(prepare: PrepareFn, block: Block) -> np.ndarray:
    return count_by_key(
        np.concatenate([prepare(texts)[0] for texts in block.texts.portions()])
    )[0]


def _lookup_in_shards(blocks: BlockedCorpus, model: ModelLookup) -> DataFrame:
    n_shards = model.n_shards
    array_names = model.names
    prepare = model.prepare
    lookup_fn = model.answer
    key_type, dtype = model.key_type, model.dtype

    def build_requests(block: Block) -> pa.Table:
        return block.requests(_distinct_keys(prepare, block), n_shards, key_type)

    def handle_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys = unpack_column(requests["keys"], key_type)
        arrays = {name: unpack_column(shard[name], np.uint64) for name in array_names}
        sizes = np.full(len(keys), len(arrays[array_names[0]]))
        return build_responses(
            requests,
            lookup_fn(arrays, np.zeros_like(sizes), sizes, keys).astype(dtype),
            key_type,
        )

    requests = blocks.send(build_requests, _REQUEST_SCHEMA)
    return (
        requests.groupBy("shard")
        .cogroup(model.shards.groupBy("shard"))
        .applyInArrow(handle_requests, REPLY_SCHEMA)
    )
