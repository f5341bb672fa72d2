"""Exact substring deduplication using longest previous factors over a partitioned suffix array.

A byte is removed if it is covered by a window of ``min_bytes`` that also occurs earlier in the corpus. Building a
single suffix array would shuffle the corpus hundreds of times. However, suffixes that start with the same window
share its anchor (see ``suffixes``), so the array can be partitioned by anchor:

1. Each block of documents looks up the frequencies of its anchors. Text whose anchors occur only once is skipped.
2. Each block sorts its own suffixes first and resolves those that have a previous factor within the block.
3. The rest are shuffled, as runs of text, to their anchor's shard and sorted with that anchor's other suffixes.
4. Skewed anchors with too many suffixes, such as those in boilerplate, are salted in step 3. Their remaining
   unmatched suffixes are shuffled once more, keyed by the hash of the whole window.

Hashes are used only for partitioning. Every removal is confirmed by a byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, when

from shrinkfit.llm.arrays import (
    interval_mask,
    mix64,
    lengths_to_offsets,
    reduce_segments,
    portions,
    concat_ranges,
    run_offsets,
    hash_to_bucket,
    count_by_key,
)
from shrinkfit.llm.batches import (
    Columns,
    lists,
    pack_by_destination,
    apply_per_group,
    unpack_column,
)
from shrinkfit.llm.blocks import (
    REPLY_SCHEMA,
    Block,
    BlockedCorpus,
    unpack_responses,
    build_responses,
)
from shrinkfit.llm.suffixes import MAX_WIDTH, find_anchored_runs, classify_runs
from shrinkfit.llm.texts import TextArray, hash_spans

# Anchors are salted so that at most about this many suffixes of one anchor are sorted together.
SUFFIXES_PER_SALT = 200_000
_SHIPPED_AT_ONCE = 8 * 2**20

# Shuffle record for a run. The first four fields define corpus order; ``start`` is the offset in the block's text.
# Runs in the same ``group`` are sorted together. A ``salted`` run is compared with only some of its anchor's runs.
_RUN = np.dtype(
    [
        ("doc_id", np.int64),
        ("checksum", np.uint32),
        ("block", np.int32),
        ("start", np.int64),
        ("count", np.int32),
        ("group", np.uint16),
        ("salted", np.bool_),
    ]
)
# Within a task, a run also has ``at``, its offset in the task's text, and ``route``, its partition key.
_HELD_RUN = np.dtype([*_RUN.descr, ("at", np.int64), ("route", np.uint64)], align=True)
# Rows with text hold runs for a shard. Rows with null text hold the repeated runs of the block numbered ``shard``.
_RUNS_SCHEMA = (
    f"shard INT, {', '.join(f'`{name}` BINARY' for name in _RUN.names)}, text BINARY"
)
_FIELDS = "n_bytes BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def find_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed`` (maximal duplicate byte spans) and ``kept`` (the remaining bytes).

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same row. Matches may overlap,
    never cross documents, and are evaluated against the original input. Null text is treated as empty, and null ids
    sort last. Rows that share an id are ordered by the CRC-32 of their text; among identical rows, one counts as the
    first. Texts are never truncated. Other columns are preserved unless they share a name with an added column.
    Empty input returns no rows.
    """
    blocks, repeated = _find_repeated_runs(docs, min_bytes)
    return blocks.annotate(
        repeated, partial(_summarize_repeats, width=min_bytes), _FIELDS
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans identified by ``find_repeats`` from each document's ``text``.

    A multi-byte character is kept intact if only some of its bytes are duplicated. Documents whose text is
    removed entirely are dropped. Null and empty texts are unchanged, as are all other columns.
    """
    blocks, repeated = _find_repeated_runs(docs, min_bytes)
    remaining_col = "left" + "_" * max(map(len, docs.columns))
    deduplicated = blocks.annotate(
        repeated,
        partial(_remove_repeated_characters, width=min_bytes),
        f"{remaining_col} BINARY",
    )
    text = when(col("text").isNotNull(), col(remaining_col).cast("string"))
    is_fully_removed = (length(remaining_col) == 0) & (
        coalesce(octet_length("text"), lit(0)) > 0
    )
    return (
        deduplicated.where(~is_fully_removed)
        .withColumn("text", text)
        .drop(remaining_col)
    )


def _find_repeated_runs(docs: DataFrame, width: int) -> tuple[BlockedCorpus, DataFrame]:
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WIDTH}")
    blocks = BlockedCorpus.of(docs)
    stage_kwargs = {"width": width, "n_shards": blocks.count}
    anchor_requests = blocks.send(
        partial(_request_anchor_salts, **stage_kwargs),
        "shard INT, block INT, keys BINARY, windows BINARY, recurs BINARY",
    )
    salt_counts = apply_per_group(
        anchor_requests,
        "shard",
        partial(_count_salts, per_salt=SUFFIXES_PER_SALT),
        REPLY_SCHEMA,
    )
    by_anchor = blocks.receive(
        salt_counts, partial(_match_in_block, **stage_kwargs), _RUNS_SCHEMA
    )
    by_window = apply_per_group(
        by_anchor, "shard", partial(_match_in_shard, **stage_kwargs), _RUNS_SCHEMA
    )
    repeated = apply_per_group(
        by_window, "shard", partial(_match_in_shard, **stage_kwargs), _RUNS_SCHEMA
    )
    return blocks, repeated.select(col("shard").alias("block"), "start", "count")


def _request_anchor_salts(block: Block, width: int, n_shards: int) -> pa.Table:
    runs = find_anchored_runs(block.texts, width)
    anchors, window_counts = count_by_key(runs.anchor, runs.count)
    recurs = count_by_key(runs.anchor, runs.occurrences)[1] > 1
    return block.requests(
        anchors, n_shards, windows=window_counts.astype(np.uint32), recurs=recurs
    )


def _count_salts(requests: pa.Table, per_salt: int) -> Iterator[pa.Table]:
    """Respond with the number of salt buckets for each anchor, or 0 if the anchor occurs only once."""
    _, anchor_idx = np.unique(
        unpack_column(requests["keys"], np.uint64), return_inverse=True
    )
    recurs = (
        np.bincount(anchor_idx, 1 + unpack_column(requests["recurs"], np.bool_)) > 1
    )
    salt_counts = (
        np.ceil(
            np.bincount(anchor_idx, unpack_column(requests["windows"], np.uint32))
            / per_salt
        )
        * recurs
    )
    yield build_responses(requests, salt_counts.astype(np.uint32)[anchor_idx])


def _match_in_block(
    block: Block, replies: pa.Table, width: int, n_shards: int
) -> pa.Table:
    anchored = find_anchored_runs(block.texts, width)
    anchors, anchor_idx = np.unique(anchored.anchor, return_inverse=True)
    salt_counts = unpack_responses(replies, np.uint32)
    recurs_in_block = (np.bincount(anchor_idx, anchored.occurrences) > 1)[anchor_idx]

    runs = np.zeros(len(anchor_idx), _HELD_RUN)
    text_idx = np.searchsorted(block.texts.offsets, anchored.start, "right") - 1
    runs["doc_id"], runs["checksum"], runs["block"] = (
        block.doc_ids[text_idx],
        block.checksums[text_idx],
        block.number,
    )
    runs["start"], runs["at"], runs["count"], runs["route"] = (
        anchored.start,
        anchored.start,
        anchored.count,
        anchored.anchor,
    )

    local_runs = runs[recurs_in_block]
    local_runs = local_runs[np.argsort(local_runs["route"], kind="stable")]
    # Any match missed here is found in the shard, so it is safe to split an anchor's runs across several sorts.
    repeated, unmatched = _classify_runs(
        block.texts.data, local_runs, np.arange(len(local_runs) + 1), width
    )

    outgoing = np.concatenate(
        [unmatched, runs[(salt_counts[anchor_idx] > 0) & ~recurs_in_block]],
        dtype=_HELD_RUN,
    )
    n_salts = salt_counts[np.searchsorted(anchors, outgoing["route"])]
    run_ids = (block.number << 32) + np.arange(len(outgoing), dtype=np.uint64)
    outgoing["route"], outgoing["salted"] = (
        mix64(outgoing["route"] + mix64(run_ids) % n_salts),
        n_salts > 1,
    )
    rows = [
        _route_to_blocks(repeated),
        *_route_to_shards(block.texts.data, outgoing, width, n_shards),
    ]
    return pa.concat_tables(rows, promote_options="permissive")


def _match_in_shard(rows: pa.Table, width: int, n_shards: int) -> Iterator[pa.Table]:
    yield rows.filter(rows["text"].is_null())
    rows = rows.filter(rows["text"].is_valid())
    if not len(rows):
        return
    data = np.frombuffer(
        b"".join(
            map(zstandard.ZstdDecompressor().decompress, TextArray.of(rows["text"]))
        ),
        np.uint8,
    )
    runs = np.zeros(len(unpack_column(rows["count"], _RUN["count"])), _HELD_RUN)
    for name in _RUN.names:
        runs[name] = unpack_column(rows[name], _RUN[name])
    runs["at"] = lengths_to_offsets(runs["count"] + width - 1)[:-1]
    runs = runs[np.argsort(runs["group"], kind="stable")]

    repeated, unmatched = _classify_runs(data, runs, run_offsets(runs["group"]), width)
    yield _route_to_blocks(repeated)
    unresolved = unmatched[unmatched["salted"]]
    for run_slice in portions(
        unresolved["count"].astype(np.int64) * width, _SHIPPED_AT_ONCE
    ):
        counts = unresolved["count"][run_slice]
        windows = _slice_runs(
            np.repeat(unresolved[run_slice], counts), concat_ranges(0, counts), 1
        )
        windows["route"], windows["salted"] = (
            hash_spans(data, windows["at"], np.full(len(windows), width)),
            False,
        )
        yield from _route_to_shards(data, windows, width, n_shards)


def _classify_runs(
    data: np.ndarray, runs: np.ndarray, groups: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into (repeated, unmatched) segments, by whether they have a previous factor among these runs."""
    corpus_ranks = np.empty(len(runs), np.int64)
    corpus_ranks[
        np.lexsort([runs[name] for name in ("start", "block", "checksum", "doc_id")])
    ] = np.arange(len(runs))
    classified = classify_runs(
        data, runs["at"], runs["count"], corpus_ranks, groups, width
    )
    segments = _slice_runs(runs[classified.run], classified.skipped, classified.count)
    return segments[classified.repeated], segments[~classified.repeated]


def _slice_runs(
    copies: np.ndarray, offsets: np.ndarray, count: np.ndarray | int
) -> np.ndarray:
    copies["start"] += offsets
    copies["at"] += offsets
    copies["count"] = count
    return copies


def _route_to_blocks(runs: np.ndarray) -> pa.Table:
    runs = runs[np.lexsort([runs["start"], runs["block"]])]
    merged_offsets = run_offsets(
        runs["block"], runs["start"] - lengths_to_offsets(runs["count"])[:-1]
    )
    first_runs = runs[merged_offsets[:-1]]
    return pack_by_destination(
        "shard",
        first_runs["block"],
        start=first_runs["start"],
        count=reduce_segments(np.add, runs["count"], merged_offsets),
    )


def _route_to_shards(
    data: np.ndarray, runs: np.ndarray, width: int, n_shards: int
) -> Iterator[pa.Table]:
    runs = runs[np.lexsort([runs["at"], hash_to_bucket(runs["route"], n_shards)])]
    runs["group"] = runs["route"].astype(_RUN["group"])
    compress = zstandard.ZstdCompressor(level=1).compress
    for run_slice in portions(runs["count"] + width - 1, _SHIPPED_AT_ONCE // 8):
        shards = hash_to_bucket(runs["route"][run_slice], n_shards)
        lengths = runs["count"][run_slice] + width - 1
        texts = TextArray(
            data[concat_ranges(runs["at"][run_slice], lengths)],
            lengths_to_offsets(lengths)[run_offsets(shards)],
        )
        rows = pack_by_destination(
            "shard", shards, **{name: runs[name][run_slice] for name in _RUN.names}
        )
        yield rows.append_column("text", pa.array(map(compress, texts), pa.binary()))


def _repeated_spans(
    texts: TextArray, repeated: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's repeated windows into maximal spans that never cross a document boundary."""
    starts = unpack_column(repeated["start"], _RUN["start"])
    order = np.argsort(starts)
    starts, ends = (
        starts[order],
        (starts + unpack_column(repeated["count"], _RUN["count"]) + width - 1)[order],
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | np.isin(starts[1:], texts.offsets)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(texts: TextArray, starts: np.ndarray, ends: np.ndarray) -> TextArray:
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return TextArray(
        texts.data[~interval_mask(starts, ends, len(texts.data))],
        texts.offsets - removed_before,
    )


def _summarize_repeats(block: Block, repeated: pa.Table, width: int) -> Columns:
    texts = block.texts
    starts, ends = _repeated_spans(texts, repeated, width)
    remaining = _remove_spans(texts, starts, ends)
    span_offsets = np.searchsorted(starts, texts.offsets)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return (
        texts.lengths,
        texts.lengths - remaining.lengths,
        lists(spans, span_offsets),
        remaining.to_arrow(),
    )


def _remove_repeated_characters(
    block: Block, repeated: pa.Table, width: int
) -> Columns:
    starts, ends = _repeated_spans(block.texts, repeated, width)
    is_continuation_byte = np.append(block.texts.data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts + is_continuation_byte[starts]
        ends = ends - is_continuation_byte[ends]
    return [
        _remove_spans(
            block.texts, starts[starts < ends], ends[starts < ends]
        ).to_arrow()
    ]
