"""Best-fit packing of documents into training sequences, separating duplicates and mixing sources.

A document is split only if it exceeds the sequence length (Ding et al., 2024). The pieces are hash-partitioned into
shards of bounded size, which distributes every source and duplicate cluster evenly. Each shard is packed by best-fit
decreasing: pieces are placed longest first, each into the fullest bin that has capacity and no conflict with it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from shrinkfit.llm.arrays import (
    mix64,
    lengths_to_offsets,
    reduce_segments,
    portions,
    concat_ranges,
    run_offsets,
    hash_to_bucket,
)
from shrinkfit.llm.batches import coalesce_batches, apply_per_group, estimate_row_bytes
from shrinkfit.llm.bpe import ByteLevelBpe
from shrinkfit.llm.pieces import TokenSplitter, WordSplitter
from shrinkfit.llm.texts import TextArray, shingles
from shrinkfit.llm.workspace import totals
from shrinkfit.operators.skew import get_shuffle_partitions

# Only the last few bins of a shard are underfilled, so the waste is negligible with thousands of documents per shard.
SHARD_DOCUMENTS = 2_048
SHARD_BYTES = 8 * 2**20
_CLUSTER_SHINGLE_WORDS = 5
_CUT_AT_ONCE_BYTES = 8 * 2**20
_SENT_AT_ONCE_BYTES = 2**20

_PIECE_FIELDS = "doc_id BIGINT, piece INT, n_tokens INT, source STRING, cluster BIGINT"

Splitter = WordSplitter | TokenSplitter


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    per_source: int = 4,
    cluster: Column | None = None,
    tokenizer: ByteLevelBpe | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return one row per packed piece: ``bin_id, offset, doc_id, piece, n_tokens, source, cluster, text`` and ``labels``.

    Tokens are words delimited by ASCII whitespace or, if ``tokenizer`` is given, its token ids, which are returned in
    ``token_ids`` as little-endian 32-bit integers. A bin holds at most ``capacity`` tokens, at most ``per_source``
    pieces from one ``source``, and at most one piece from each duplicate cluster. ``cluster`` optionally supplies
    numeric cluster ids, such as near-duplicate component ids. It defaults to the text's minimum shingle hash, which
    identical texts always share and near duplicates share with probability equal to their similarity. ``labels`` names
    additional columns to copy from each document to its pieces, cast to strings.

    Concatenating a document's pieces in order reproduces its text and token ids. A null source or cluster never
    conflicts. A text that is null or has no tokens yields one piece with a null bin and offset. Rows are packed
    independently, even if they share an id; ties in piece length are broken by the smaller id. Other columns are
    ignored. Empty input returns no rows.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("capacity and per_source must be positive")
    cutter = (
        TokenSplitter(docs.sparkSession, tokenizer) if tokenizer else WordSplitter()
    )
    text_col = make_valid_utf8("text").alias("text") if tokenizer else col("text")
    label_by_alias = {f"label_{i}": name for i, name in enumerate(labels)}
    extra_cols = [
        col(name).cast("string").alias(alias) for alias, name in label_by_alias.items()
    ]
    extra_cols += [] if cluster is None else [cluster.cast("bigint").alias("cluster")]
    input_df = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        text_col,
        *extra_cols,
    )

    n_rows, n_bytes = totals(
        docs.select(estimate_row_bytes().alias("bytes")), "count(*)", "sum(bytes)"
    )
    n_shards = max(
        1, math.ceil(n_rows / SHARD_DOCUMENTS), math.ceil(n_bytes / SHARD_BYTES)
    )
    label_fields = "".join(f", {alias} STRING" for alias in label_by_alias)
    split_fn = partial(
        _split_batches,
        cutter=cutter,
        capacity=capacity,
        n_shards=n_shards,
        labels=list(label_by_alias),
    )
    pieces = input_df.mapInArrow(
        split_fn, f"shard INT, {_PIECE_FIELDS}, content BINARY{label_fields}"
    )
    # Shards are evenly sized, so partition by id. Hash partitioning would give some tasks several and others none.
    partitioned_df = pieces.repartitionById(
        min(n_shards, get_shuffle_partitions(docs)), "shard"
    )
    pack_fn = partial(
        _pack_shard, cutter=cutter, capacity=capacity, per_source=per_source
    )
    schema = (
        f"bin_id BIGINT, offset INT, {_PIECE_FIELDS}, {cutter.fields}{label_fields}"
    )
    return (
        apply_per_group(partitioned_df, "shard", pack_fn, schema)
        .withColumn("text", text_col)
        .withColumnsRenamed(label_by_alias)
    )


@dataclass(slots=True)
class Bin:
    """A training sequence being filled.

    ``sources[n]`` is a bitmask of the sources with more than n pieces in the bin; ``clusters`` is a bitmask of its clusters.
    """

    number: int
    room: int
    sources: list[int]
    clusters: int = 0


class BestFitPacker:
    """Best-fit bin packer that indexes the open bins by remaining capacity."""

    def __init__(self, capacity: int, per_source: int) -> None:
        self._capacity = capacity
        self._per_source = per_source
        self._n_bins = 0
        self._by_room: defaultdict[int, list[Bin]] = defaultdict(list)
        # Bit r is set if some bin has r tokens free, so the tightest fit for a size is the next set bit at or above it.
        self._rooms = 0

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a piece and return its bin number and offset. ``source`` and ``cluster`` are single-bit masks or 0."""
        target_bin = self._take_tightest(size, source, cluster) or self._open()
        offset = self._capacity - target_bin.room
        target_bin.room -= size
        target_bin.clusters |= cluster
        target_bin.sources[
            sum(bool(mask & source) for mask in target_bin.sources)
        ] |= source
        if target_bin.room:
            self._by_room[target_bin.room].append(target_bin)
            self._rooms |= 1 << target_bin.room
        return target_bin.number, offset

    def _take_tightest(self, size: int, source: int, cluster: int) -> Bin | None:
        capacity_mask = self._rooms >> size << size
        while capacity_mask:
            lowest_bit = capacity_mask & -capacity_mask
            bins = self._by_room[lowest_bit.bit_length() - 1]
            for index, candidate in enumerate(bins):
                if not (candidate.sources[-1] & source or candidate.clusters & cluster):
                    if len(bins) == 1:
                        self._rooms ^= lowest_bit
                    return bins.pop(index)
            capacity_mask ^= lowest_bit
        return None

    def _open(self) -> Bin:
        self._n_bins += 1
        return Bin(self._n_bins - 1, self._capacity, [0] * self._per_source)


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    cutter: Splitter,
    capacity: int,
    n_shards: int,
    labels: list[str],
) -> Iterator[pa.RecordBatch]:
    hashed_batches = (
        batch.append_column("hash", pa.array(_row_hashes(batch["doc_id"])))
        for batch in batches
    )
    # The tokenizer encodes each distinct word only once per call, so coalesce small batches before splitting.
    for batch in coalesce_batches(hashed_batches, _CUT_AT_ONCE_BYTES):
        for span in portions(TextArray.of(batch["text"]).lengths, _CUT_AT_ONCE_BYTES):
            yield from _split_documents(batch[span], cutter, capacity, n_shards, labels)
    cutter.finish()


def _split_documents(
    docs: pa.RecordBatch,
    cutter: Splitter,
    capacity: int,
    n_shards: int,
    labels: list[str],
) -> Iterator[pa.RecordBatch]:
    texts = TextArray.of(docs["text"])
    n_pieces, n_tokens, content = zip(*cutter.cut(texts, capacity))
    content = pa.concat_arrays(content)
    doc_index = np.repeat(np.arange(len(docs)), np.concatenate(n_pieces))
    piece_index = concat_ranges(0, np.concatenate(n_pieces))
    clusters = (
        docs["cluster"]
        if "cluster" in docs.column_names
        else _min_shingle_hashes(texts)
    )
    if docs["text"].null_count:
        content = pc.if_else(docs["text"].is_valid().take(doc_index), content, None)
    pieces = pa.record_batch(
        {
            "shard": hash_to_bucket(
                mix64(docs["hash"].to_numpy()[doc_index] + piece_index.view(np.uint64)),
                n_shards,
            ).astype(np.int32),
            "doc_id": docs["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "n_tokens": np.concatenate(n_tokens).astype(np.int32),
            "source": docs["source"].take(doc_index),
            "cluster": clusters.take(doc_index),
            "content": content,
            **{name: docs[name].take(doc_index) for name in labels},
        }
    )
    for span in portions(TextArray.of(content).lengths + 1, _SENT_AT_ONCE_BYTES):
        yield pieces[span]


def _min_shingle_hashes(texts: TextArray) -> pa.Array:
    chunks = []
    for text_batch in texts.portions():
        shingle_hashes = shingles(text_batch, _CLUSTER_SHINGLE_WORDS)
        min_hashes = reduce_segments(
            np.minimum, shingle_hashes.values, shingle_hashes.offsets
        )
        chunks.append(
            pa.array(min_hashes.view(np.int64), mask=shingle_hashes.lengths == 0)
        )
    return pa.concat_arrays(chunks)


def _row_hashes(doc_ids: pa.Array) -> np.ndarray:
    """Hash each id. Ids repeated within the batch are salted by occurrence and partition to avoid shard skew."""
    ids = doc_ids.fill_null(0).to_numpy().view(np.uint64)
    order = np.argsort(ids, kind="stable")
    salts = np.empty(len(ids), np.uint64)
    salts[order] = concat_ranges(0, np.diff(run_offsets(ids[order])))
    salts[salts > 0] += TaskContext.get().partitionId() << 32
    return mix64(ids + mix64(salts))


def _pack_shard(
    pieces: pa.Table, cutter: Splitter, capacity: int, per_source: int
) -> Iterator[pa.Table]:
    tiebreakers = [
        (name, "ascending")
        for name in ("doc_id", "piece", "source", "cluster", "content")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    for name, column in cutter.columns(pieces["content"].combine_chunks()).items():
        pieces = pieces.append_column(
            name, pc.if_else(pieces["content"].is_valid(), column, None)
        )
    n_nonempty = np.count_nonzero(pieces["n_tokens"])
    yield pieces[n_nonempty:]
    pieces = pieces[:n_nonempty]
    packer = BestFitPacker(capacity, per_source)
    placements = map(
        packer.place,
        pieces["n_tokens"].to_pylist(),
        _conflict_bitmasks(pieces["source"]),
        _conflict_bitmasks(pieces["cluster"]),
    )
    bin_numbers, offsets = np.array(list(placements), np.int64).reshape(-1, 2).T
    bin_ids = (pieces["shard"].to_numpy().astype(np.int64) << 32) + bin_numbers
    yield pieces.append_column("bin_id", pa.array(bin_ids)).append_column(
        "offset", pa.array(offsets)
    )


def _conflict_bitmasks(values: pa.ChunkedArray) -> Iterator[int]:
    """Assign a distinct bit to each value that repeats in the shard. Unique and null values can't conflict and get 0."""
    codes = (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    repeated = np.bincount(codes, minlength=1) > 1
    repeated[0] = False
    return (
        is_repeated << bit
        for is_repeated, bit in zip(
            repeated[codes].tolist(), lengths_to_offsets(repeated)[codes].tolist()
        )
    )
