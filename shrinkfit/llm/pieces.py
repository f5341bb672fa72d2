"""Split texts into pieces that fit a training sequence, measured in words or token ids."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shrinkfit.llm.arrays import lengths_to_offsets, concat_ranges
from shrinkfit.llm.batches import packed, release_memory, unpack_column
from shrinkfit.llm.bpe import (
    ID_TYPE,
    ByteLevelBpe,
    Encoder,
    decode_ids,
    find_safe_split_points,
)
from shrinkfit.llm.texts import TextArray, word_spans


class PieceSizes(NamedTuple):
    """The piece count per text (at least 1), and the token count and binary content of each piece."""

    per_text: np.ndarray
    n_tokens: np.ndarray
    content: pa.Array


class WordSplitter:
    """Splitter whose tokens are words delimited by ASCII whitespace. A piece's content is its text."""

    fields = "text STRING"

    def cut(self, batch: TextArray, capacity: int) -> Iterator[PieceSizes]:
        """Yield the pieces for each slice of the batch. Every piece but a text's last has ``capacity`` tokens."""
        for texts in batch.portions():
            word_starts, _ = word_spans(texts)
            word_offsets = np.searchsorted(word_starts, texts.offsets)
            n_pieces = np.maximum(-(-np.diff(word_offsets) // capacity), 1)
            text_idx = np.repeat(np.arange(len(texts)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            first_word = word_offsets[text_idx] + piece_idx * capacity
            starts = texts.offsets[text_idx]
            starts[piece_idx > 0] = word_starts[first_word[piece_idx > 0]]
            content = TextArray(
                texts.data, np.append(starts, len(texts.data))
            ).to_arrow()
            yield PieceSizes(
                n_pieces,
                np.minimum(word_offsets[text_idx + 1] - first_word, capacity),
                content,
            )

    def columns(self, content: pa.Array) -> dict[str, pa.Array]:
        """Convert piece content to the output columns declared in ``fields``."""
        return {"text": content.view(pa.string())}

    def finish(self) -> None:
        """Do nothing, as this splitter has no resources to release at the end of a task."""


class TokenSplitter:
    """Splitter that uses a tokenizer. A piece's content is only its token ids, from which the text is decoded."""

    fields = "text STRING, token_ids BINARY"

    def __init__(self, spark: SparkSession, tokenizer: ByteLevelBpe) -> None:
        self._shared = spark.sparkContext.broadcast(
            (tokenizer.definition, tokenizer.token_bytes)
        )
        self._encoder: Encoder | None = None

    def cut(self, batch: TextArray, capacity: int) -> Iterator[PieceSizes]:
        """Yield the pieces for each slice of the batch. Every piece has at most ``capacity`` tokens."""
        definition, token_bytes = self._shared.value
        token_lengths = TextArray.of(token_bytes).lengths
        if self._encoder is None:
            self._encoder = Encoder(definition, token_lengths)
            # Parsing the definition takes several times as much memory as the tokenizer itself.
            release_memory()
        for texts, (encoded,) in zip(
            batch.portions(), self._encoder.encode(batch, False, packed)
        ):
            ids = unpack_column(encoded, ID_TYPE)
            token_offsets = TextArray.of(encoded).offsets // ID_TYPE.itemsize
            n_pieces = np.ones(len(texts), np.int64)
            split_points = []
            for row in np.flatnonzero(np.diff(token_offsets) > capacity):
                text, token_slice = texts.data[
                    texts.offsets[row] : texts.offsets[row + 1]
                ], slice(*token_offsets[row : row + 2])
                row_splits = list(
                    _find_split_points(
                        text,
                        lengths_to_offsets(token_lengths[ids[token_slice]])[:-1],
                        capacity,
                    )
                )
                n_pieces[row] += len(row_splits)
                split_points += [token_slice.start + split for split in row_splits]
            offsets = np.sort([*token_offsets, *split_points])
            yield PieceSizes(n_pieces, np.diff(offsets), packed(ids, offsets))

    def columns(self, content: pa.Array) -> dict[str, pa.Array]:
        """Convert piece content to the output columns declared in ``fields``."""
        texts = [
            decoded.view(pa.string())
            for (decoded,) in decode_ids(content, self._shared.value[1])
        ]
        return {"text": pa.chunked_array(texts, pa.string()), "token_ids": content}

    def finish(self) -> None:
        """Release the tokenizer at the end of a task, before the worker is reused."""
        self._encoder = None
        release_memory()


def _find_split_points(
    text: np.ndarray, token_starts: np.ndarray, capacity: int
) -> Iterator[int]:
    """Yield the starting token index of each piece after the first.

    Prefer the last safe tokenizer boundary that fits, so that re-encoding the piece on its own gives the same ids.
    Fall back to a character boundary, and then to any token boundary.
    """
    is_char_boundary = text[token_starts] & 0xC0 != 0x80
    split_priority = (
        np.isin(
            token_starts,
            find_safe_split_points(TextArray(text, np.array([0, len(text)]))),
        ).astype(np.int8)
        + is_char_boundary
    )
    start = 0
    while start + capacity < len(split_priority):
        start += capacity - split_priority[start + capacity : start : -1].argmax()
        yield start
