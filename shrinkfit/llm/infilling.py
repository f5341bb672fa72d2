"""Fill-in-the-middle (FIM) transform: move a span of each text to its end so that a model learns infilling.

The formats follow Bavarian et al. (2022). Texts are split at *unit* boundaries, where a unit is a word with its leading
ASCII whitespace, or the trailing whitespace of a text. Units are counted per content-defined chunk, and each task
caches the counts of chunks it has already seen. Prefix sums of the counts locate the chunks that contain a text's two
split points, and only those chunks are rescanned. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from shrinkfit.llm.arrays import (
    lengths_to_offsets,
    reduce_segments,
    portions,
    lag_in_segments,
)
from shrinkfit.llm.batches import Columns, with_arrow_columns
from shrinkfit.llm.chunks import ChunkCache, split_into_chunks
from shrinkfit.llm.texts import SLICE_BYTES, ROW_BYTES, TextArray, is_non_whitespace

# A unit ends where whitespace follows a word. Each chunk's first and last bytes identify unit ends between chunks.
_CHUNK_SUMMARY_DTYPE = np.dtype(
    [
        ("n_chars", np.int64),
        ("n_ends", np.int64),
        ("opens_blank", bool),
        ("closes_solid", bool),
    ]
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the three parts. To parse unambiguously, none may contain or overlap another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_overlap = any(
            b.startswith(a[n:])
            for a, b in product(tokens, tokens)
            for n in range(1, len(a))
        )
        if has_overlap or any(a in b for a, b in permutations(tokens, 2)):
            raise ValueError("sentinels must not hold or overlap each other")


def fill_in_middle(
    docs: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``n_units``, ``prefix_chars``, ``middle_chars``, ``form`` and ``output`` (the training text).

    About ``percent`` percent of the texts are transformed. Of those, ``spm_percent`` percent use the 'spm' format
    (suffix, prefix, middle) and the others use 'psm'. The remaining texts stay 'plain' with null lengths, as do empty
    texts and texts that contain a sentinel. Both split points can fall anywhere from before the first unit to after
    the last; if they are equal, the middle is empty.

    All random values derive from the SHA-256 of the seed and the id, so reruns and duplicate rows produce the same
    output. A null id is hashed as an empty string, and a null text is treated as empty. Texts are never truncated.
    Other columns are preserved unless they share a name with an output column. Empty input returns no rows.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("percent and spm_percent must be from 0 to 100")
    text = coalesce(col("text"), lit(""))
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    draws = [
        conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)
    ]
    split_df = with_arrow_columns(
        docs,
        struct(text, *draws[:2]),
        partial(_split_batch, cache=ChunkCache(_summarize, _CHUNK_SUMMARY_DTYPE)),
        "n_units BIGINT, prefix_chars BIGINT, middle_chars BIGINT",
    )

    is_plain = (draws[2] % 100 >= percent) | (text == "")
    for sentinel in astuple(sentinels):
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, "plain")
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    length_cols = {
        name: when(col("form") != "plain", col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    return split_df.withColumn("form", form).withColumns(
        {"output": _format_infilling(text, sentinels), **length_cols}
    )


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the output of ``fill_in_middle``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        head = substring_index(output, sentinels.middle, 1)
        return substring_index(substring_index(head, start_token, -1), end_token, 1)

    prefix = extract_between(sentinels.prefix, sentinels.suffix)
    suffix = extract_between(sentinels.suffix, sentinels.prefix)
    middle = substring_index(output, sentinels.middle, -1)
    return when(form == "plain", output).otherwise(concat(prefix, middle, suffix))


def _format_infilling(text: Column, sentinels: Sentinels) -> Column:
    n_prefix = col("prefix_chars").cast("int")
    n_middle = col("middle_chars").cast("int")
    form = col("form")
    prefix = concat(lit(sentinels.prefix), left(text, n_prefix))
    middle = concat(lit(sentinels.middle), substr(text, n_prefix + 1, n_middle))
    suffix = concat(lit(sentinels.suffix), substr(text, n_prefix + n_middle + 1))
    psm = concat(prefix, suffix, middle)
    spm = concat(suffix, prefix, middle)
    return when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


def _split_batch(batch: pa.StructArray, cache: ChunkCache) -> Iterator[Columns]:
    texts, *draws = batch.flatten()
    for rows in portions(TextArray.of(texts).lengths + ROW_BYTES, SLICE_BYTES):
        units = _UnitIndex(TextArray.of(texts[rows]), cache)
        start, end = np.sort(
            [
                units.chars_in_first(draw[rows].to_numpy() % (units.counts + 1))
                for draw in draws
            ],
            0,
        )
        yield units.counts, start, end - start


class _UnitIndex:
    """Index of the unit boundaries in a batch of texts, built from chunk summaries."""

    def __init__(self, texts: TextArray, cache: ChunkCache) -> None:
        self._chunks = split_into_chunks(texts)
        self._per_text = np.searchsorted(self._chunks.offsets, texts.offsets)
        summaries = cache.summaries(self._chunks)
        self._ends_at_start = summaries["opens_blank"] & lag_in_segments(
            summaries["closes_solid"], self._per_text, False
        )
        self._ends_before = lengths_to_offsets(
            summaries["n_ends"] + self._ends_at_start
        )
        self._chars_before = lengths_to_offsets(summaries["n_chars"])
        # Add one for the last unit, which ends at the end of the text.
        self.counts = np.diff(self._ends_before[self._per_text]) + (texts.lengths > 0)

    def chars_in_first(self, n_units: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``n_units`` units of each text."""
        text_offsets = self._chars_before[self._per_text]
        split_offsets = np.where(n_units > 0, text_offsets[1:], text_offsets[:-1])
        is_interior = (n_units > 0) & (n_units < self.counts)
        global_end = (self._ends_before[self._per_text[:-1]] + n_units)[is_interior]
        chunk_idx = np.searchsorted(self._ends_before, global_end) - 1
        split_chunks = TextArray.of(self._chunks.to_arrow().take(chunk_idx))
        local_end = (
            global_end - self._ends_before[chunk_idx] - self._ends_at_start[chunk_idx]
        )
        split_offsets[is_interior] = self._chars_before[chunk_idx] + _chars_before_end(
            split_chunks, local_end
        )
        return split_offsets - text_offsets[:-1]


def _summarize(chunks: TextArray) -> np.ndarray:
    summaries = np.empty(len(chunks), _CHUNK_SUMMARY_DTYPE)
    summaries["n_chars"] = reduce_segments(
        np.add, _is_character_start(chunks), chunks.offsets, np.int64
    )
    summaries["n_ends"] = np.diff(
        np.searchsorted(_inner_unit_ends(chunks), chunks.offsets)
    )
    summaries["opens_blank"] = ~is_non_whitespace(chunks.data[chunks.offsets[:-1]])
    summaries["closes_solid"] = is_non_whitespace(chunks.data[chunks.offsets[1:] - 1])
    return summaries


def _chars_before_end(chunks: TextArray, nth: np.ndarray) -> np.ndarray:
    """Return the number of code points before each chunk's ``nth`` interior unit end, or 0 where ``nth`` is 0."""
    starts = chunks.offsets[:-1]
    boundaries = np.union1d(starts, _inner_unit_ends(chunks))
    char_offsets = lengths_to_offsets(_is_character_start(chunks))
    return (
        char_offsets[boundaries[np.searchsorted(boundaries, starts) + nth]]
        - char_offsets[starts]
    )


def _inner_unit_ends(chunks: TextArray) -> np.ndarray:
    is_word_byte = is_non_whitespace(chunks.data)
    return np.flatnonzero(
        lag_in_segments(is_word_byte, chunks.offsets, False) & ~is_word_byte
    )


def _is_character_start(chunks: TextArray) -> np.ndarray:
    return chunks.data & 0xC0 != 0x80
