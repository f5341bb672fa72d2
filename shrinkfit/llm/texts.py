"""Text batches stored as a single byte array, with 64-bit hashing of their words, n-grams and shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shrinkfit.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    reduce_segments,
    portions,
    lag_in_segments,
    concat_ranges,
)

# Text is processed in slices of about this size, so that the derived arrays stay in the CPU cache.
SLICE_BYTES = 256 * 2**10
# Per-row overhead added to the text size, which bounds the number of empty texts in a slice or block.
ROW_BYTES = 64

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TextArray:
    """A batch of texts, where text ``i`` is the UTF-8 bytes ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextArray:
        """Build a ``TextArray`` from a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[memoryview]:
        return (
            self.data.data[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def portions(self, n_bytes: int = SLICE_BYTES) -> Iterator[TextArray]:
        """Yield consecutive slices of about ``n_bytes`` each, without splitting any text."""
        for row_range in portions(self.lengths + ROW_BYTES, n_bytes):
            offsets = self.offsets[row_range.start : row_range.stop + 1]
            yield TextArray(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class HashSequences:
    """A sequence of 64-bit hashes per text."""

    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.offsets)

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Hash the n-gram ending at each token, for n from 1 to ``order``. Texts are left-padded."""
        ngram_hashes = [self.values]
        while len(ngram_hashes) < order:
            ngram_hashes.append(
                mix64(
                    lag_in_segments(ngram_hashes[-1], self.offsets, len(ngram_hashes))
                    * GOLDEN_RATIO_64
                    + self.values
                )
            )
        return ngram_hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, independent of its position in ``data``."""
    chunks = sliding_uint64(data)
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += reduce_segments(
        np.add,
        mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64)),
        lengths_to_offsets(n_tail_chunks),
    )
    return mix64(hashes)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def word_spans(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of all words. Words are delimited by ASCII whitespace."""
    is_word_byte = is_non_whitespace(texts.data)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def words(texts: TextArray) -> HashSequences:
    """Hash the words of each text, lowercasing ASCII letters first."""
    starts, ends = word_spans(texts)
    data = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    return HashSequences(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, texts.offsets)
    )


def shingles(texts: TextArray, n_words: int) -> HashSequences:
    """Hash each shingle of ``n_words`` lowercased words. A shorter text has one shingle, or none if it has no words."""
    tokens = words(texts)
    counts = np.minimum(tokens.lengths, np.maximum(tokens.lengths - n_words + 1, 1))
    return HashSequences(
        tokens.ngrams(n_words)[-1][concat_ranges(tokens.offsets[1:] - counts, counts)],
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: TextArray, n_words: int) -> HashSequences:
    """Return the sorted, deduplicated shingle hashes of each text."""
    hashes = shingles(texts, n_words)
    for text in range(len(texts)):
        hashes[text].sort()
    is_first = np.ones(len(hashes.values) + 1, bool)
    is_first[1:-1] = hashes.values[1:] != hashes.values[:-1]
    is_first[hashes.offsets] = True
    unique_indexes = np.flatnonzero(is_first[:-1])
    return HashSequences(
        hashes.values[unique_indexes], np.searchsorted(unique_indexes, hashes.offsets)
    )
