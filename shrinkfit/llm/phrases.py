"""Exact counts of a corpus's frequent phrases, computed in two passes that avoid shuffling the text of rare phrases.

1. Hash every n-gram. Tasks pre-aggregate their hashes and shuffle them to the owning hash partition, which merges
   them into a Misra-Gries summary. The summary has more counters than the partition's total count divided by the
   threshold, so it retains every frequent n-gram. These candidates go into a Bloom filter with the same partitioning.
2. Recount the n-grams that pass the filter, keyed by language and actual words rather than by hash. These counts are
   also packed for the shuffle, with one row per text slice and hash partition.

Hash collisions, false positives and summing across languages only add candidates to the second pass, so the result is
exact for any partitioning. Even a phrase that makes up a third of the corpus is shuffled only once per text slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shrinkfit.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    reduce_segments,
    portions,
    run_offsets,
    hash_to_bucket,
    count_by_key,
)
from shrinkfit.llm.batches import (
    Columns,
    packed,
    pack_by_destination,
    estimate_row_bytes,
    unpack_column,
)
from shrinkfit.llm.blocks import block_count
from shrinkfit.llm.bloom import LogFrequencyFilter
from shrinkfit.llm.language_id import UNDETERMINED
from shrinkfit.llm.misra_gries import MisraGriesSummary, required_capacity
from shrinkfit.llm.shards import ModelLookup, Reader, map_with_model
from shrinkfit.llm.texts import (
    ROW_BYTES,
    TextArray,
    hash_spans,
    is_non_whitespace,
    word_spans,
)
from shrinkfit.llm.workspace import Workspace, keep, totals

# Delimiter bytes that a phrase never spans.
BREAKS = b".,;:!?\n\v\f\r"
# Every Python worker holds its own copy of a broadcast. A filter of this size fits 64 million candidates.
MAX_FILTER_BROADCAST_BYTES = 128 * 2**20
# Bytes of text whose n-grams are pre-aggregated before the shuffle.
_COMBINED_BYTES = 8 * 2**20
_PORTION_BYTES = 2**20
_SENT_AT_ONCE = 2**18
# The high 32 bits of a hash select the partition, so only the low 32 bits are shuffled.
_KEY = np.uint32
_FILTER = LogFrequencyFilter(bits_per_entry=16)
_AS_LINES = bytes.maketrans(BREAKS, b"\n" * len(BREAKS))

_SUMMARY_SCHEMA = "shard INT, keys BINARY, counts BINARY, mass BIGINT"
# Each entry in ``names`` is a composite key: the phrase and its language, separated by a line feed.
_PARCEL_SCHEMA = "shard INT, names BINARY, lengths BINARY, counts BINARY"
_COUNT_SCHEMA = "lang STRING, phrase STRING, n_words INT, count BIGINT"


def frequent_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang, phrase, n_words, count``. Words are delimited by spaces, tabs and ``BREAKS``, and ASCII letters are
    lowercased. A phrase is its words joined by spaces, and its occurrences may overlap. Each language also gets a row
    for the empty phrase, which holds its total word count.

    Null text is treated as empty and a null ``lang`` as 'und'. Texts are never truncated. Every row is counted,
    including duplicates, regardless of its id. Other columns are ignored. Empty input returns no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    rows = docs.select(
        "doc_id",
        "text",
        coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang"),
    )
    (n_bytes,) = totals(rows.select(estimate_row_bytes().alias("bytes")), "sum(bytes)")
    n_shards = block_count(rows, n_bytes)
    with Workspace(docs.sparkSession) as workspace:
        candidate_lookup = ModelLookup(
            workspace.store(
                _build_candidate_filters(rows, n_shards, min_count, max_words)
            ),
            n_shards,
            partial(_prepare_candidate_ngrams, max_words=max_words),
            lambda arrays, starts, sizes, keys: _FILTER.read(
                arrays["bits"], starts, sizes, keys
            )
            > 0,
            np.bool_,
            key_type=_KEY,
            max_broadcast_bytes=MAX_FILTER_BROADCAST_BYTES,
        )
        partial_counts = map_with_model(
            rows,
            candidate_lookup,
            partial(_count_candidates, n_shards=n_shards),
            _PARCEL_SCHEMA,
        )
        return keep(_aggregate_counts(partial_counts, min_count))


class _SegmentedWords:
    """Texts split into words, tracking which words follow the previous one with no phrase delimiter in between."""

    def __init__(self, texts: TextArray) -> None:
        self._data = np.frombuffer(
            texts.data.tobytes().lower().translate(_AS_LINES), np.uint8
        )
        self._starts, self._ends = word_spans(TextArray(self._data, texts.offsets))
        word_offsets = np.searchsorted(self._starts, texts.offsets)
        is_segment_start = np.zeros(len(self._starts) + 1, bool)
        is_segment_start[word_offsets] = True
        is_segment_start[
            np.searchsorted(self._starts, np.flatnonzero(self._data == ord("\n")))
        ] = True
        self._goes_on = ~is_segment_start
        self.words_per_text = np.diff(word_offsets)

    def words(self) -> pa.Array:
        """Return the bytes of each word."""
        return TextArray(
            self._data[is_non_whitespace(self._data)],
            lengths_to_offsets(self._ends - self._starts),
        ).to_arrow()

    def ngrams(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starting word positions and hashes of the n-grams, for each n from 1 to ``max_words``."""
        word_hashes = hash_spans(self._data, self._starts, self._ends - self._starts)
        positions = np.arange(len(word_hashes))
        hashes = word_hashes
        yield positions, hashes
        for n in range(1, max_words):
            can_extend = self._goes_on[positions + n]
            positions = positions[can_extend]
            hashes = mix64(
                hashes[can_extend] * GOLDEN_RATIO_64 + word_hashes[positions + n]
            )
            yield positions, hashes


def _build_candidate_filters(
    rows: DataFrame, n_shards: int, min_count: int, max_words: int
) -> DataFrame:
    """Build a Bloom filter of candidate n-grams for each hash partition, returned as ``shard, bits``."""
    summaries = rows.select("text").mapInArrow(
        partial(_summarize_ngrams, n_shards=n_shards, max_words=max_words),
        _SUMMARY_SCHEMA,
    )
    with_shard_totals = summaries.withColumn(
        "mass", F.sum("mass").over(Window.partitionBy("shard"))
    )

    def build_shard_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = MisraGriesSummary(np.zeros(0, _KEY), np.zeros(0, np.int64))
        for batch in batches:
            shard = batch["shard"][:1]
            capacity = required_capacity(batch["mass"][0].as_py(), min_count)
            for row_slice in portions(
                TextArray.of(batch["keys"]).lengths,
                2 * capacity * np.dtype(_KEY).itemsize,
            ):
                incoming = MisraGriesSummary(
                    unpack_column(batch["keys"][row_slice], _KEY),
                    unpack_column(batch["counts"][row_slice], np.uint32),
                )
                summary = summary.merged(incoming, capacity)
        keys = summary.survivors(min_count)
        yield pa.record_batch(
            {
                "shard": shard,
                "bits": [_FILTER.build(keys, np.ones(len(keys))).tobytes()],
            }
        )

    return with_shard_totals.groupBy("shard").applyInArrow(
        build_shard_filter, "shard INT, bits BINARY"
    )


def _summarize_ngrams(
    batches: Iterator[pa.RecordBatch], n_shards: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield an unpruned summary of n-gram hash counts for each text slice and hash partition."""
    for batch in batches:
        for texts in TextArray.of(batch["text"]).portions(_COMBINED_BYTES):
            segmented_slices = map(_SegmentedWords, texts.portions())
            hashes = np.concatenate(
                [
                    ngram_hashes
                    for segmented in segmented_slices
                    for _, ngram_hashes in segmented.ngrams(max_words)
                ]
            )
            hashes.sort()
            for start in range(0, len(hashes), _SENT_AT_ONCE):
                keys, counts = count_by_key(hashes[start : start + _SENT_AT_ONCE])
                shards = hash_to_bucket(keys, n_shards).astype(np.int32)
                rows = pack_by_destination(
                    "shard",
                    shards,
                    keys=keys.astype(_KEY),
                    counts=counts.astype(np.uint32),
                )
                shard_totals = reduce_segments(np.add, counts, run_offsets(shards))
                yield from rows.append_column(
                    "mass", pa.array(shard_totals)
                ).to_batches()


def _prepare_candidate_ngrams(
    texts: TextArray, max_words: int
) -> tuple[np.ndarray, Callable[[np.ndarray], Columns]]:
    """Return the hashes of all n-grams and a callback that takes a mask of those that passed the filter.

    The callback returns the word count per text, the words, and the length of the longest candidate at each word.
    """
    segmented = _SegmentedWords(texts)
    starts, hashes = zip(*segmented.ngrams(max_words))

    def select_candidates(is_candidate: np.ndarray) -> Columns:
        longest = np.zeros(len(starts[0]) + 1, np.int32)
        for n, (positions, passed_filter) in enumerate(
            zip(starts, np.split(is_candidate, np.cumsum(list(map(len, starts)))))
        ):
            # An n-gram is frequent only if its prefix and suffix are. This prunes most of the filter's false positives.
            positions = positions[passed_filter]
            longest[
                positions[(longest[positions] == n) & (longest[positions + 1] == n)]
            ] += 1
        return segmented.words_per_text, segmented.words(), longest[:-1]

    return np.concatenate(hashes), select_candidates


def _count_candidates(
    rows: pa.Table, read: Reader, n_shards: int
) -> Iterator[pa.Table]:
    for row_slice in portions(
        TextArray.of(rows["text"]).lengths + ROW_BYTES, _COMBINED_BYTES
    ):
        words_per_text, words, longest = zip(
            *map(read, TextArray.of(rows["text"][row_slice]).portions(_PORTION_BYTES))
        )
        langs = (
            rows["lang"][row_slice]
            .cast(pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        word_langs = langs.take(
            np.repeat(np.arange(len(langs)), np.concatenate(words_per_text))
        )
        names, counts = zip(
            *_count_phrases_by_length(
                word_langs,
                pa.concat_arrays(words).dictionary_encode(),
                np.concatenate(longest),
            )
        )
        yield _partition_counts(
            pa.concat_arrays(names), np.concatenate(counts), n_shards
        )


def _count_phrases_by_length(
    word_langs: pa.DictionaryArray, words: pa.DictionaryArray, longest: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield phrase keys and counts for each length. A phrase's id is derived from its prefix id and last word id."""
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    positions = np.arange(len(words))
    phrase_ids = word_langs.indices.to_numpy().astype(np.int64)
    langs = word_langs.dictionary
    phrases = pa.repeat(b"", len(word_langs.dictionary))
    yield pc.binary_join_element_wise(phrases, langs, b"\n"), np.bincount(
        phrase_ids, minlength=len(langs)
    )
    for n in range(longest.max(initial=0)):
        can_extend = longest[positions] > n
        positions = positions[can_extend]
        pair_keys = phrase_ids[can_extend] * len(vocabulary) + word_ids[positions + n]
        pair_keys, phrase_ids, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        prefix_ids, last_word_ids = np.divmod(pair_keys, len(vocabulary))
        langs = langs.take(prefix_ids)
        phrases = pc.binary_join_element_wise(
            phrases.take(prefix_ids), vocabulary.take(last_word_ids), b" " if n else b""
        )
        yield pc.binary_join_element_wise(phrases, langs, b"\n"), counts


def _partition_counts(names: pa.Array, counts: np.ndarray, n_shards: int) -> pa.Table:
    unsorted_names = TextArray.of(names)
    shards = hash_to_bucket(
        hash_spans(
            unsorted_names.data, unsorted_names.offsets[:-1], unsorted_names.lengths
        ),
        n_shards,
    )
    order = np.argsort(shards, kind="stable")
    shards = shards[order]
    sorted_names = TextArray.of(names.take(order))
    rows = pack_by_destination(
        "shard",
        shards,
        lengths=sorted_names.lengths.astype(np.uint32),
        counts=counts[order].astype(np.uint32),
    )
    return rows.append_column(
        "names", packed(sorted_names.data, sorted_names.offsets[run_offsets(shards)])
    )


def _aggregate_counts(partial_counts: DataFrame, min_count: int) -> DataFrame:
    def sum_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = pa.array([], pa.binary()), np.zeros(0, np.int64)
        for batch in batches:
            batch_names = TextArray(
                TextArray.of(batch["names"]).data,
                lengths_to_offsets(unpack_column(batch["lengths"], np.uint32)),
            )
            encoded_names = pa.concat_arrays(
                [names, batch_names.to_arrow()]
            ).dictionary_encode()
            _, counts = count_by_key(
                encoded_names.indices.to_numpy(),
                np.append(counts, unpack_column(batch["counts"], np.uint32)),
            )
            names = encoded_names.dictionary
        phrases, langs = (
            pc.list_element(pc.split_pattern(names, "\n", max_splits=1), n)
            for n in range(2)
        )
        n_words = pc.count_substring(phrases, " ").to_numpy() + (
            TextArray.of(phrases).lengths > 0
        )
        columns = [langs.view(pa.string()), phrases.view(pa.string()), n_words, counts]
        phrase_counts = pa.record_batch(
            columns, names=["lang", "phrase", "n_words", "count"]
        )
        yield phrase_counts.filter((counts >= min_count) | (n_words == 0))

    return partial_counts.groupBy("shard").applyInArrow(sum_shard_counts, _COUNT_SCHEMA)
