"""Exact prefix filtering for set similarity joins: similar sets must share a rare shingle (Xiao et al., 2008).

Sort all shingles in one global order, rarest first. The overlap of two sets cannot exceed the number of shingles that
either has from their first shared shingle onward. At threshold t, that shingle must therefore be among the first
n - ceil(t n) + 1 of a set of size n, and the later its position, the smaller the other set must be. Boilerplate shared
by many documents sorts last, so it generates no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shrinkfit.llm.arrays import lengths_to_offsets, segment_ids, count_by_key
from shrinkfit.llm.batches import apply_per_group, unpack_column
from shrinkfit.llm.blocks import (
    REPLY_SCHEMA,
    Block,
    BlockedCorpus,
    unpack_responses,
    build_responses,
)
from shrinkfit.llm.minhash import SimilarityConfig
from shrinkfit.llm.texts import HashSequences, shingle_sets
from shrinkfit.llm.workspace import Workspace
from shrinkfit.operators.lookup import LookupTable, lookup

# Shingles are counted by shard and truncated hash. Collisions are safe: any order works as long as all sets use it.
_SHINGLE_KEY_DTYPE = np.uint32
_ENTRY_SCHEMA = "bucket BIGINT, doc_id BIGINT, version BIGINT, component BIGINT, n_shingles BIGINT, reach BIGINT"


def rare_shingle_buckets(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Assign ``doc_id, version, component, text`` rows to buckets, one per shingle that can produce a matching pair.

    Returns ``bucket, doc_id, version, component, n_shingles``. Any two rows from different components that meet the
    similarity threshold are guaranteed to share a bucket.
    """
    blocks = BlockedCorpus.of(docs.select("doc_id", "text", "version", "component"))
    build_requests = partial(
        _request_frequencies, similarity=similarity, n_shards=blocks.count
    )
    requests = blocks.send(
        build_requests, "shard INT, block INT, keys BINARY, counts BINARY"
    )
    frequencies = apply_per_group(requests, "shard", _sum_frequencies, REPLY_SCHEMA)
    entries = workspace.store(
        blocks.receive(
            frequencies,
            partial(_select_rarest_shingles, similarity=similarity),
            _ENTRY_SCHEMA,
        )
    )
    # In a matching pair, the ``reach`` (maximum partner size) of both sets is at least the size of the smaller set.
    buckets = entries.groupBy("bucket").agg(
        expr("min(if(reach >= n_shingles, n_shingles, null)) AS smallest"),
        expr("min(component) < max(component) AS is_mixed"),
    )
    candidate_buckets = workspace.store(
        buckets.where("is_mixed AND smallest IS NOT NULL").drop("is_mixed")
    )
    return (
        lookup(entries, LookupTable.measure(candidate_buckets, "bucket"))
        .where("reach >= smallest")
        .drop("reach", "smallest")
    )


def _sets(block: Block, similarity: SimilarityConfig) -> HashSequences:
    parts = [
        shingle_sets(texts, similarity.shingle_words)
        for texts in block.texts.portions()
    ]
    values, lengths = map(
        np.concatenate, zip(*((part.values, part.lengths) for part in parts))
    )
    return HashSequences(values, lengths_to_offsets(lengths))


def _request_frequencies(
    block: Block, similarity: SimilarityConfig, n_shards: int
) -> pa.Table:
    shingles, counts = count_by_key(_sets(block, similarity).values)
    return block.requests(
        shingles, n_shards, _SHINGLE_KEY_DTYPE, counts=counts.astype(np.uint32)
    )


def _sum_frequencies(requests: pa.Table) -> Iterator[pa.Table]:
    _, key_idx = np.unique(
        unpack_column(requests["keys"], _SHINGLE_KEY_DTYPE), return_inverse=True
    )
    frequencies = np.bincount(
        key_idx, unpack_column(requests["counts"], np.uint32)
    ).astype(np.float32)
    yield build_responses(requests, frequencies[key_idx], _SHINGLE_KEY_DTYPE)


def _select_rarest_shingles(
    block: Block, replies: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return each set's prefix shingles that also occur elsewhere, with the maximum partner size (``reach``) of each."""
    sets = _sets(block, similarity)
    _, shingle_idx = np.unique(sets.values, return_inverse=True)
    frequencies = unpack_responses(replies, np.float32)[shingle_idx]
    row_idx = segment_ids(sets.offsets)
    order = np.lexsort((sets.values, frequencies, row_idx))
    set_sizes = sets.lengths[row_idx]
    n_remaining = sets.offsets[row_idx + 1] - np.arange(len(row_idx))
    prefix_idx = np.flatnonzero(
        similarity.reaches(n_remaining, set_sizes) & (frequencies[order] > 1)
    )
    doc_id, version, component = (
        block.rows.drop_columns("text").take(row_idx[prefix_idx]).columns
    )
    return pa.table(
        {
            "bucket": sets.values[order[prefix_idx]].view(np.int64),
            "doc_id": doc_id,
            "version": version,
            "component": component,
            "n_shingles": set_sizes[prefix_idx],
            "reach": similarity.largest_partner(
                set_sizes[prefix_idx], n_remaining[prefix_idx]
            ),
        }
    )
