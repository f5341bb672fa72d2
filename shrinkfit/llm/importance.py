"""Data selection with importance resampling (DSIR; Xie et al., 2023).

The target text and the raw corpus are each modelled as a bag of hashed unigrams and bigrams of words and word shapes.
A document's importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.

Texts are split into folds, and each fold is scored with counts from the other folds (cross-fitting). Otherwise target
documents would be favoured for their own rare words, and unlabelled documents would score too low.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from shrinkfit.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    reduce_segments,
    lag_in_segments,
    hash_to_bucket,
)
from shrinkfit.llm.batches import Columns, annotate
from shrinkfit.llm.texts import HashSequences, TextArray, hash_spans, word_spans
from shrinkfit.llm.workspace import Workspace
from shrinkfit.operators.ranking import with_global_rank

FEATURE_BUCKETS = 2**16
FOLDS = 8
# Labelled ids are broadcast, so cap their number. Above the cap, the ids with the lowest hashes are used.
MAX_LABELLED = 1_000_000
# Log ratios are summed in fixed point at this resolution, so weights don't depend on summation order.
_RESOLUTION = 2.0**-20
# Histogram bins per unit of asinh(sample_key), which gives a few thousand bins in total.
_QUANTIZATION_STEPS = 64
_REPEATED_WORD_HASH = GOLDEN_RATIO_64
# A word's shape is the set of byte classes it contains. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASS_PATTERNS = [
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:'\"()-]",
    rb"[!?]",
    rb"[^\w\s\x80-\xff.,;:'\"()!?-]",
]
_BYTE_CLASS_BITS = np.array(
    [
        sum(
            bool(re.match(pattern, bytes([byte]))) << bit
            for bit, pattern in enumerate(_BYTE_CLASS_PATTERNS)
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw probability for each fold and feature bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, n_buckets: int = FEATURE_BUCKETS, prior: float = 4.0
    ) -> ImportanceModel:
        """Fit the raw model on every ``text`` and the target model on the rows where ``is_target`` is true.

        The target model is smoothed toward the raw model with ``prior`` pseudo-counts per bucket. Buckets too rare to
        be expected in the target therefore carry no signal, and all weights are equal if there are no target rows.
        """
        names = [
            f"{model}_{fold}" for model in ("raw", "target") for fold in range(FOLDS)
        ]
        schema = ", ".join(f"{name} BIGINT" for name in ("bucket", *names))
        count_fn = partial(_count_features, n_buckets=n_buckets, names=names)
        partial_counts_df = docs.select("text", "is_target").mapInArrow(
            count_fn, schema
        )
        buckets, *totals = (
            column.to_numpy()
            for column in partial_counts_df.groupBy("bucket")
            .sum(*names)
            .toArrow()
            .columns
        )
        counts = np.zeros((2, FOLDS, n_buckets))
        counts.reshape(len(names), -1)[:, buckets] = totals
        raw, target = counts.sum(axis=1, keepdims=True) - counts
        expected = (
            raw
            * target.sum(axis=1, keepdims=True)
            / np.maximum(raw.sum(axis=1, keepdims=True), 1)
        )
        return cls(np.log((target + prior) / (expected + prior)))

    def weigh(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``log_weight``, the sum of the log ratios of a text's features, and ``sample_key``.

        The sample key is the log weight plus Gumbel noise derived from a hash of the seed, id and text.
        """
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
            np.rint(self.log_ratios / _RESOLUTION).astype(np.int32)
        )

        def compute_log_weights(texts: TextArray) -> Columns:
            features, offsets = _extract_features(
                texts, broadcast_ratios.value.shape[1]
            )
            return [
                reduce_segments(
                    np.add,
                    broadcast_ratios.value.take(features).sum(axis=0),
                    offsets,
                    np.int64,
                )
                * _RESOLUTION
            ]

        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
        ) / 2.0**52
        weighted_df = annotate(docs, compute_log_weights, "log_weight DOUBLE")
        return weighted_df.withColumn(
            "sample_key", col("log_weight") - log(-log(uniform))
        )


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` and ``selected``, which flags the rows with the top ``k`` sample keys.

    The target model is fitted on documents whose ``quality`` in ``labels`` is 1, and the raw model on all documents.
    ``k`` defaults to the sample size that best agrees with the labels, so a clean corpus is kept in full. Unless both
    positive and negative labelled documents exist, the default selects every document.

    Labels with a null id or quality are ignored, and duplicate labels resolve to the lowest quality. Null or blank text
    has log weight 0. Rows with the same id and text share a key, and ties with the k-th key are also selected. Texts are
    never truncated. Other columns are preserved unless they clash with an output column. Empty input returns no rows.
    """
    labels_df = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    labels_df = labels_df.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    with Workspace(docs.sparkSession) as workspace:
        labels_df = broadcast(
            workspace.store(labels_df.orderBy(xxhash64("doc_id")).limit(max_labelled))
        )
        joined_df = docs.select("doc_id", "text").join(labels_df, "doc_id", "left")
        model = ImportanceModel.fit(
            joined_df.selectExpr("text", "good <=> true AS is_target")
        )
        keys_df = workspace.store(
            model.weigh(joined_df, seed).select("sample_key", "good")
        )
        is_selected = _is_in_top_k(
            keys_df, _best_sample_size(keys_df) if k is None else k
        )
    # Recomputing the weights is cheaper than shuffling the texts to join them with the stored keys.
    return model.weigh(docs, seed).withColumn("selected", is_selected)


def _extract_features(
    texts: TextArray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fold-specific bucket indices of the n-grams ending at each word, and each text's word offsets.

    Case and punctuation are preserved because they are quality signals. A word that repeats the previous one is
    replaced by a sentinel word and shape, so repetition produces the same features in any text.
    """
    starts, ends = word_spans(texts)
    offsets = np.searchsorted(starts, texts.offsets)
    word_hashes = hash_spans(texts.data, starts, ends - starts)
    shape_hashes = mix64(
        np.bitwise_or.reduceat(_BYTE_CLASS_BITS.take(texts.data), starts).astype(
            np.uint64
        )
    )
    is_repeat = word_hashes == lag_in_segments(word_hashes, offsets, 0)
    ngrams = [
        HashSequences(np.where(is_repeat, _REPEATED_WORD_HASH, tokens), offsets).ngrams(
            2
        )
        for tokens in (word_hashes, shape_hashes)
    ]
    folds = np.repeat([zlib.crc32(text) % FOLDS for text in texts], np.diff(offsets))
    return (
        folds * n_buckets + hash_to_bucket(np.concatenate(ngrams), n_buckets),
        offsets,
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], n_buckets: int, names: list[str]
) -> Iterator[pa.RecordBatch]:
    non_target_counts, target_counts = np.zeros((2, FOLDS * n_buckets), np.int64)
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        for counts, mask in (
            (non_target_counts, ~is_target),
            (target_counts, is_target),
        ):
            for texts in TextArray.of(batch["text"].filter(mask)).portions():
                np.add.at(counts, _extract_features(texts, n_buckets)[0].ravel(), 1)
    counts = np.concatenate([non_target_counts + target_counts, target_counts]).reshape(
        len(names), n_buckets
    )
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonzero_buckets, *counts.take(nonzero_buckets, axis=1)],
        names=["bucket", *names],
    )


def _best_sample_size(keys_df: DataFrame) -> int:
    """Count the keys above the maximum-margin threshold that misclassifies the fewest labelled documents."""
    histogram = keys_df.groupBy(
        floor(asinh("sample_key") * _QUANTIZATION_STEPS).alias("step")
    )
    histogram = histogram.agg(count("*"), count_if("good"), count_if(~col("good")))
    bins, n_total, n_positive, n_negative = (
        np.array(sorted(histogram.collect(), reverse=True), np.int64).reshape(-1, 4).T
    )
    if not (n_positive.any() and n_negative.any()):
        return int(n_total.sum())
    cutoff_bin = bins[np.cumsum(n_positive - n_negative).argmax()]
    lower_negative_bins = bins[(bins < cutoff_bin) & (n_negative > 0)]
    return int(
        n_total[2 * bins > cutoff_bin + lower_negative_bins[0]].sum()
        if len(lower_negative_bins)
        else n_total.sum()
    )


def _is_in_top_k(keys_df: DataFrame, k: int) -> Column:
    n_rows = keys_df.count()
    if k <= 0 or k >= n_rows:
        return lit(k > 0)
    ranked_df = with_global_rank(
        keys_df.select("sample_key"), [desc("sample_key")], n_rows
    )
    return (
        col("sample_key") >= ranked_df.where(col("place") == k).collect()[0].sample_key
    )
