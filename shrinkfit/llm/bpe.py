"""Byte-level BPE encoding and decoding with the tokenizers library, from a file of merge ranks.

The library operates on characters, so each byte is mapped to a printable character and mapped back on decoding.
Most words repeat many times within a batch, so each batch is split at boundaries that the split pattern is
guaranteed to produce and dictionary-encoded with Arrow. Only the distinct chunks are tokenised.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from shrinkfit.llm.arrays import lengths_to_offsets, portions, concat_ranges
from shrinkfit.llm.batches import (
    Columns,
    lists,
    packed,
    unpack_column,
    with_arrow_columns,
)
from shrinkfit.llm.texts import TextArray

# Pre-tokenizer regex. BPE merges never cross the boundaries of its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Chunks are deduplicated within _SLICE_BYTES of text, then tokenised _ENCODE_BATCH_SIZE bytes at a time.
_SLICE_BYTES = 16 * 2**20
_ENCODE_BATCH_SIZE = 2**14
_DECODE_BATCH_SIZE = 2**18
ID_TYPE = np.dtype("<i4")


def byte_to_unicode_table() -> str:
    """Map each byte to a character: itself if printable in Latin-1, else the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    )


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer, stored in the JSON format of the tokenizers library."""

    definition: str

    @classmethod
    def from_rank_file(cls, path: str) -> ByteLevelBpe:
        """Load a file with one base64 token and its rank per line. The file only needs to exist on the driver."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> ByteLevelBpe:
        """Build a tokenizer using ranks as token ids and merge order. Pre-tokens in the vocabulary skip merging."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must have a rank")
        byte_to_char = byte_to_unicode_table()
        vocabulary = {
            token.decode("latin-1").translate(byte_to_char): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split in range(1, len(token))
            if token[:split] in vocabulary and token[split:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table from token id to raw bytes. The last entry is the placeholder for unknown ids."""
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        char_to_byte = {
            ord(character): byte
            for byte, character in enumerate(byte_to_unicode_table())
        }
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
        return pa.array(tokens)

    def encode(
        self, docs: DataFrame, with_offsets: bool = False, as_bytes: bool = False
    ) -> DataFrame:
        """Tokenise the full ``text`` into ``token_ids``, without special tokens. Null text produces no tokens.

        ``as_bytes`` returns the ids as packed little-endian 32-bit integers, which data loaders can memory-map, instead
        of an array. ``with_offsets`` adds ``token_starts`` and ``token_ends``, in code points; if a character is split
        across tokens, each token's span includes it. Invalid UTF-8 is read as U+FFFD. Rows are encoded independently.
        Existing columns are preserved unless they share a name with an output column. Empty input returns no rows.
        """
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.definition, TextArray.of(self.token_bytes).lengths)
        )
        output_ddl = f"token_ids {'BINARY' if as_bytes else 'ARRAY<INT>'}"
        if with_offsets:
            output_ddl += ", token_starts ARRAY<INT>, token_ends ARRAY<INT>"

        def encode_batch(batch: pa.Array) -> Iterator[Columns]:
            encoder = Encoder(*tokenizer_broadcast.value)
            for texts in TextArray.of(batch).portions(_SLICE_BYTES):
                yield from encoder.encode(
                    texts, with_offsets, packed if as_bytes else lists
                )

        return with_arrow_columns(
            docs, make_valid_utf8("text"), encode_batch, output_ddl
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` (array or binary) into ``decoded`` bytes and ``decoded_text``, replacing those columns.

        Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. Truncated
        characters and null or unknown ids become U+FFFD. A null list is treated as empty.
        """
        vocab_broadcast = df.sparkSession.sparkContext.broadcast(self.token_bytes)
        decoded_df = with_arrow_columns(
            df,
            col("token_ids"),
            lambda batch: decode_ids(batch, vocab_broadcast.value),
            "decoded BINARY",
        )
        return decoded_df.withColumn(
            "decoded_text", make_valid_utf8(col("decoded").cast("string"))
        )


class Encoder:
    """Executor-side wrapper around the tokenizer."""

    def __init__(self, definition: str, token_lengths: np.ndarray) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._token_lengths = token_lengths

    def encode(
        self,
        batch: TextArray,
        with_offsets: bool,
        build_column: Callable[..., pa.Array],
    ) -> Iterator[Columns]:
        """For each slice of the batch, yield a token id column made by ``build_column`` and, optionally, the offsets."""
        text_slices = list(batch.portions())
        chunks = [
            TextArray(texts.data, find_safe_split_points(texts)).to_arrow()
            for texts in text_slices
        ]
        slice_offsets = lengths_to_offsets(list(map(len, chunks)))
        chunks = pa.chunked_array(chunks).dictionary_encode()
        # Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        ids, id_offsets = self._tokenise(
            TextArray.of(chunks[:1].combine_chunks().dictionary)
        )
        for texts, (start, end) in zip(text_slices, pairwise(slice_offsets)):
            indices = chunks[start:end].combine_chunks().indices.to_numpy()
            token_ids = ids[
                concat_ranges(
                    id_offsets[indices], id_offsets[indices + 1] - id_offsets[indices]
                )
            ]
            byte_offsets = lengths_to_offsets(self._token_lengths[token_ids])
            row_offsets = np.searchsorted(byte_offsets, texts.offsets)
            spans = (
                _character_spans(texts, byte_offsets, row_offsets)
                if with_offsets
                else ()
            )
            yield [build_column(token_ids, row_offsets), *spans]

    def _tokenise(self, chunks: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all chunks as a flat array, with per-chunk offsets into it."""
        id_arrays = [np.zeros(0, ID_TYPE)]
        for chunk_batch in chunks.portions(_ENCODE_BATCH_SIZE):
            strings = [str(chunk, "utf-8") for chunk in chunk_batch]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(id_arrays)
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]), chunks.offsets
        )


def decode_ids(batch: pa.Array, token_bytes: pa.Array) -> Iterator[Columns]:
    """Decode each row's token ids to bytes, yielding one slice of rows at a time."""
    as_bytes = not pa.types.is_list(batch.type)
    unknown_id = len(token_bytes) - 1
    lengths = (
        TextArray.of(batch).lengths // 4
        if as_bytes
        else pc.list_value_length(batch).fill_null(0).to_numpy()
    )
    for row_slice in portions(lengths + 1, _DECODE_BATCH_SIZE):
        ids = (
            unpack_column(batch[row_slice], ID_TYPE)
            if as_bytes
            else batch[row_slice].flatten().fill_null(unknown_id).to_numpy()
        )
        tokens = TextArray.of(
            token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        yield [
            TextArray(
                tokens.data, tokens.offsets[lengths_to_offsets(lengths[row_slice])]
            ).to_arrow()
        ]


def _character_spans(
    texts: TextArray, byte_offsets: np.ndarray, row_offsets: np.ndarray
) -> Columns:
    """Return each token's start and end offsets within its text, in code points."""
    cumulative_chars = lengths_to_offsets(texts.data & 0xC0 != 0x80)
    text_starts = np.repeat(cumulative_chars[texts.offsets[:-1]], np.diff(row_offsets))
    starts = cumulative_chars[byte_offsets[:-1] + 1] - 1
    ends = cumulative_chars[byte_offsets[1:]]
    return lists(starts - text_starts, row_offsets), lists(
        ends - text_starts, row_offsets
    )


def find_safe_split_points(texts: TextArray) -> np.ndarray:
    """Return the byte offsets of text boundaries, ASCII word endings, and spaces followed by non-whitespace.

    No match of the split pattern crosses these offsets or depends on the text beyond them.
    """
    is_split = np.zeros(len(texts.data) + 1, bool)
    current_bytes = texts.data[:-1]
    next_bytes = texts.data[1:]
    maybe_multibyte_space = np.isin(
        next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES, kind="sort"
    )
    is_split[: len(current_bytes)] = (
        (current_bytes == ord(" ")) & (next_bytes > ord(" ")) & ~maybe_multibyte_space
    )
    is_split[texts.offsets - 1] = False
    is_letter = ((texts.data | 0x20) >= ord("a")) & ((texts.data | 0x20) <= ord("z"))
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)
