"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

Letters are lowercased, and each run of non-letters collapses to a single word boundary. A profile lists the most
frequent n-grams in rank order, with ties broken by n-gram hash. The out-of-place distance from a document to a language
is the sum of the rank differences of the document profile's n-grams. An n-gram missing from the language profile
incurs a penalty equal to the language profile size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from shrinkfit.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    lengths_to_offsets,
    segment_ids,
    reduce_segments,
    concat_ranges,
    count_by_key,
)
from shrinkfit.llm.batches import Columns, annotate
from shrinkfit.llm.storage import load_model, save_model
from shrinkfit.llm.texts import TextArray, word_spans
from shrinkfit.operators.ranking import get_top_k_per_group

UNDETERMINED = "und"
# Profiles are collected to the driver and broadcast, so their number is capped. Exceeding the cap raises an error.
MAX_LANGUAGES = 2_000

_PORTION_BYTES = 2**16
_PIECE_WORDS = 2**13
# Rank n-grams within salted groups first, so the final task for a language gets at most this many partial profiles.
_RANKING_SALTS = 16
# A sort key packs the n-gram hash into the low bits and the text index into the high bits.
_GRAM_BITS = 48
_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class ProfileShape:
    """Maximum n-gram length, and the number of n-grams in each document profile and language profile."""

    longest: int = 4
    per_document: int = 300
    per_language: int = 1_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.per_document <= self.per_language:
            raise ValueError(
                "sizes must be positive, and a language's profile no shorter than a document's"
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashes of each language's most frequent n-grams, in rank order."""

    ngrams: dict[str, np.ndarray]
    shape: ProfileShape

    @classmethod
    def train(
        cls, docs: DataFrame, shape: ProfileShape = ProfileShape()
    ) -> LanguageProfiles:
        """Build profiles by counting the n-grams of ``text`` per ``lang``.

        Rows with a null in either column, or with no letters, are ignored. Duplicate rows are counted each time, and
        frequency ties are broken by hash. The profiles are broadcast, so more than ``MAX_LANGUAGES`` languages raise
        ``ValueError``.
        """
        labeled_df = docs.where("lang IS NOT NULL").select("lang", "text")
        counts_df = labeled_df.mapInArrow(
            partial(_count_language_ngrams, longest=shape.longest),
            "lang STRING, gram BIGINT, n BIGINT",
        )
        counts_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        ranked_df = counts_df.withColumn("salt", col("gram") % _RANKING_SALTS)
        for group_cols in (["lang", "salt"], ["lang"]):
            ranked_df = get_top_k_per_group(
                ranked_df, group_cols, [desc("n"), "gram"], shape.per_language
            )
        profiles_df = ranked_df.groupBy("lang").agg(
            sort_array(collect_list(struct("place", "gram")))["gram"]
        )
        rows = profiles_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        return cls({lang: np.array(ngrams, np.uint64) for lang, ngrams in rows}, shape)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the profiles to ``path`` so that other applications can apply them to unlabeled corpora."""
        rows = [(lang, ngrams.tolist()) for lang, ngrams in self.ngrams.items()]
        save_model(
            spark.createDataFrame(rows, "lang STRING, grams ARRAY<BIGINT>"),
            path,
            **asdict(self.shape),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageProfiles:
        """Load the profiles most recently saved at ``path``."""
        profiles_df, shape = load_model(spark, path)
        return cls(
            {
                lang: np.array(ngrams, np.uint64)
                for lang, ngrams in sorted(profiles_df.collect())
            },
            ProfileShape(**shape),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the nearest language, and ``score``, which decreases from 1 to 0 with its distance.

        The prediction uses the full text and no other column. Ties are broken by language name. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages. Other columns are
        preserved unless they share a name with an output column. Duplicate rows are kept; empty input returns no rows.
        """
        broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
            [(np.sort(ngrams), np.argsort(ngrams)) for ngrams in self.ngrams.values()]
        )
        labels = [*self.ngrams, UNDETERMINED]
        shape = self.shape

        def predict_language(texts: TextArray) -> Columns:
            ngrams, offsets = document_profiles(texts, shape)
            distances = _out_of_place_distances(
                ngrams, offsets, broadcast_profiles.value, shape.per_language
            )
            max_distance = np.diff(offsets) * shape.per_language
            distances = np.vstack([*distances, max_distance])
            label_idx = np.where(
                max_distance > 0, distances.argmin(axis=0), len(labels) - 1
            )
            return pa.array(labels).take(label_idx), (
                max_distance - distances.min(axis=0)
            ) / np.maximum(max_distance, 1)

        return annotate(
            docs, predict_language, "lang_pred STRING, score DOUBLE", _PORTION_BYTES
        )


def document_profiles(
    texts: TextArray, shape: ProfileShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most frequent n-grams in rank order, as a flat array with per-text offsets."""
    keys, counts = _ngram_counts(texts, shape.longest)
    text_ids = (keys >> _GRAM_BITS).view(np.int64)
    max_count = counts.max(initial=0)
    # Order by text, descending count and hash in a single sort, with each key's index packed into the low bits.
    index_bits = len(keys).bit_length()
    ranked = np.sort(
        (text_ids * max_count + max_count - counts) << index_bits | np.arange(len(keys))
    )
    starts = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    lengths = np.minimum(np.diff(starts), shape.per_document)
    top_indices = ranked[concat_ranges(starts[:-1], lengths)] & (1 << index_bits) - 1
    return keys[top_indices] & (1 << _GRAM_BITS) - 1, lengths_to_offsets(lengths)


def _out_of_place_distances(
    ngrams: np.ndarray,
    offsets: np.ndarray,
    profiles: list[tuple[np.ndarray, np.ndarray]],
    penalty: int,
) -> Iterator[np.ndarray]:
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    doc_ranks = concat_ranges(0, np.diff(offsets))
    for profile_ngrams, ranks in profiles:
        indices = find(profile_ngrams, unique_ngrams)
        lang_ranks = np.where(indices >= 0, ranks[indices], 2 * penalty)[inverse]
        yield reduce_segments(
            np.add, np.minimum(np.abs(lang_ranks - doc_ranks), penalty), offsets
        )


def _extract_letters(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with a single boundary on each side of a word, and each character's text index."""
    padded = [f" {str(text, 'utf-8', 'replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(code_points).astype(np.uint64)
    for code in np.flatnonzero(char_map).tolist():
        char_map[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else _BOUNDARY
    letters = char_map[code_points]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    keep_mask = letters != _BOUNDARY
    keep_mask[1:] |= letters[:-1] != _BOUNDARY
    keep_mask[offsets[:-1]] = True
    return letters[keep_mask], segment_ids(offsets)[keep_mask]


def _ngram_keys(texts: TextArray, longest: int) -> np.ndarray:
    """Return a packed (text index, hash) key per n-gram. Only an n-gram's first and last characters may be boundaries."""
    letters, text_ids = _extract_letters(texts)
    is_letter = letters != _BOUNDARY
    prefix = text_ids.view(np.uint64) << _GRAM_BITS
    hashes = np.zeros(len(letters) + 1, np.uint64)
    keys = []
    inside_word = np.ones(len(letters), bool)
    for n in range(1, min(longest, len(letters)) + 1):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 32 ^ letters[n - 1 :]) * GOLDEN_RATIO_64
        if n > 2:
            inside_word = inside_word[: len(hashes)] & is_letter[n - 2 : -1]
        valid = inside_word if n > 2 else is_letter[: len(hashes)] | is_letter[n - 1 :]
        keys.append((prefix[: len(hashes)] | hashes >> 64 - _GRAM_BITS)[valid])
    return np.concatenate(keys)


def _ngram_counts(
    texts: TextArray, longest: int, per_text: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys from ``_ngram_keys`` (only the hashes if ``per_text`` is false) and their counts.

    N-grams never span a space, so when the text index is not needed, the text is counted in bounded-size slices.
    """
    if per_text and len(texts) > 1:
        return count_by_key(_ngram_keys(texts, longest))
    segments = TextArray(
        texts.data,
        np.sort(np.concatenate([texts.offsets, word_spans(texts)[0][::_PIECE_WORDS]])),
    )
    partial_counts = [
        count_by_key(_ngram_keys(text_slice, longest) & (1 << _GRAM_BITS) - 1)
        for text_slice in segments.portions()
    ]
    return count_by_key(*map(np.concatenate, zip(*partial_counts)))


def _count_language_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = TextArray.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            partial_counts = [
                _ngram_counts(text_slice, longest, per_text=False)
                for text_slice in texts.portions()
            ]
            ngrams, counts = count_by_key(*map(np.concatenate, zip(*partial_counts)))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "n": counts,
                }
            )
