"""Content-defined chunking and a cache of per-chunk summaries.

A chunk ends where a rolling hash of the last 16 bytes falls below a threshold (the Gear hash of Xia et al., 2016).
Boundaries therefore depend on content rather than offset, so texts that share a passage also share its chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shrinkfit.llm.arrays import mix64, concat_ranges
from shrinkfit.llm.texts import TextArray

MIN_CHUNK_BYTES = 32
MEAN_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 2048
# Approximate size limit for each of the two cache generations, including per-entry overhead.
GENERATION_BYTES = 16 * 2**20
_ENTRY_BYTES = 200

_GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def split_into_chunks(texts: TextArray) -> TextArray:
    """Split texts into content-defined chunks. Chunks are never empty and never cross a text boundary."""
    rolling_hash = _GEAR[texts.data]
    # For each byte, shift the hash by one bit and add its Gear value. Doubling the lag vectorizes this over all positions.
    for lag in (1, 2, 4, 8):
        rolling_hash[lag:] += rolling_hash[:-lag] << lag
    cut_points = np.flatnonzero(rolling_hash < 2**16 // MEAN_CHUNK_BYTES) + 1
    boundaries = np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= MIN_CHUNK_BYTES], texts.offsets
    )
    n_subchunks = -(-np.diff(boundaries) // MAX_CHUNK_BYTES)
    starts = (
        np.repeat(boundaries[:-1], n_subchunks)
        + concat_ranges(0, n_subchunks) * MAX_CHUNK_BYTES
    )
    return TextArray(texts.data, np.append(starts, boundaries[-1]))


class ChunkCache:
    """Two-generation cache of the ``dtype`` record that ``summarize`` computes for each chunk.

    Entries are keyed by the chunk's bytes, so hash collisions cannot cause false hits. When the recent generation is
    full it replaces the older one, which bounds memory while retaining frequently used chunks.
    """

    def __init__(
        self, summarize: Callable[[TextArray], np.ndarray], dtype: np.dtype
    ) -> None:
        self._summarize, self._dtype = summarize, dtype
        self._recent: dict[bytes, tuple] = {}
        self._older: dict[bytes, tuple] = {}
        self._recent_bytes = 0

    def summaries(self, chunks: TextArray) -> np.ndarray:
        """Return the summary of each chunk, computing it only once per distinct cache miss."""
        data = chunks.data.tobytes()
        keys = [data[start:end] for start, end in pairwise(chunks.offsets.tolist())]
        new_entries = {
            chunk: self._older.get(chunk) for chunk in keys if chunk not in self._recent
        }
        if misses := [
            chunk for chunk, summary in new_entries.items() if summary is None
        ]:
            new_entries.update(
                zip(misses, self._summarize(TextArray.of(pa.array(misses))).tolist())
            )
        self._recent.update(new_entries)
        self._recent_bytes += sum(map(len, new_entries)) + _ENTRY_BYTES * len(
            new_entries
        )
        result = np.array([self._recent[chunk] for chunk in keys], self._dtype)
        if self._recent_bytes > GENERATION_BYTES:
            self._older, self._recent, self._recent_bytes = self._recent, {}, 0
        return result
