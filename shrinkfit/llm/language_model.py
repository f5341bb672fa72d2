"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized into words with ASCII letters lowercased, followed by an end token. A null or empty text consists
of the end token only. Each row is counted and scored independently, regardless of its id or any duplicates. Texts are
never truncated, and other columns are preserved. Empty input returns no rows, and a model trained on empty input scores
every text as 0. Exact counts are keyed by a 64-bit token hash, and the filter identifies an n-gram by its shard and 32
hash bits. Scores do not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shrinkfit.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    reduce_segments,
    lag_in_segments,
    hash_to_bucket,
    count_by_key,
)
from shrinkfit.llm.batches import (
    Columns,
    pack_by_destination,
    apply_per_group,
    estimate_row_bytes,
    unpack_column,
)
from shrinkfit.llm.blocks import shard_count
from shrinkfit.llm.bloom import LogFrequencyFilter
from shrinkfit.llm.shards import ModelLookup, with_model_columns
from shrinkfit.llm.storage import load_model, save_model
from shrinkfit.llm.texts import ROW_BYTES, HashSequences, TextArray, words
from shrinkfit.llm.workspace import keep, totals
from shrinkfit.session import overriding

# Cap the broadcast size, since every Python worker holds its own copy.
MAX_FILTER_BROADCAST_BYTES = 192 * 2**20
# Bytes of text whose n-gram counts are combined map-side before the shuffle.
_COMBINED_BYTES = 16 * 2**20
# Each Arrow batch is buffered off-heap several times during transfer to Python, and the workers retain that memory.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
_END_TOKEN = GOLDEN_RATIO_64
# The high 32 bits of a hash select the shard, and the low 32 bits are the filter key. In a shard of a million n-grams,
# one in 4,000 collides with another. A collision inflates the count like a false positive does, but is far rarer.
_FILTER_KEY = np.uint32

_COUNTS_SCHEMA = "shard INT, n INT, keys BINARY, counts BINARY"
_MODEL_SCHEMA = "shard INT, bits BINARY, tokens BINARY, counts BINARY, n_tokens BIGINT, n_types BIGINT, n_texts BIGINT"


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: unigrams get the pseudocount ``added``; each higher order is interpolated with the one below.

    For a history seen c times, the higher-order relative frequency has weight ``weight * c / (c + doubt)``. Its count
    is capped so that false positives contribute at most that weight to the sum over all next words.
    """

    added: float = 0.1
    weight: float = 0.3
    doubt: float = 1.0


@dataclass(frozen=True)
class CorpusTotals:
    """Number of tokens, distinct tokens and texts in the training corpus."""

    n_tokens: int
    n_types: int
    n_texts: int

    def token_probabilities(self, counts: np.ndarray, added: float) -> np.ndarray:
        """Apply additive smoothing over the vocabulary plus an unknown token (probability 1 for an empty corpus)."""
        return (counts + added) / (self.n_tokens + added * (self.n_types + 1))


@dataclass(frozen=True)
class NgramModel:
    """A Bloom filter of all n-grams up to ``order``, plus exact unigram counts, sharded by key range."""

    shards: DataFrame
    n_shards: int
    order: int
    bloom: LogFrequencyFilter
    corpus: CorpusTotals

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 2,
        bloom: LogFrequencyFilter = LogFrequencyFilter(),
    ) -> NgramModel:
        """Train a model by counting all n-grams in ``docs``. Nothing is pruned, so the model grows with the corpus."""
        if order < 1:
            raise ValueError("order must be at least 1")
        (n_bytes,) = totals(
            docs.select(estimate_row_bytes().alias("bytes")), "sum(bytes)"
        )
        # Sharding determines which probes are false positives, so the shard count must depend only on the input texts.
        n_shards = shard_count(n_bytes)
        counts_df = docs.select("text").mapInArrow(
            partial(_count_ngrams, order=order, n_shards=n_shards), _COUNTS_SCHEMA
        )
        with overriding(docs.sparkSession, _SMALL_BATCHES):
            shards = keep(
                apply_per_group(
                    counts_df,
                    "shard",
                    partial(_build_shard, bloom=bloom),
                    _MODEL_SCHEMA,
                )
            )
        corpus = CorpusTotals(
            *totals(shards, "sum(n_tokens)", "sum(n_types)", "sum(n_texts)")
        )
        return cls(shards, n_shards, order, bloom, corpus)

    def save(self, path: str) -> None:
        """Save the model to ``path`` so that other applications can score texts with it."""
        settings = {"bloom": asdict(self.bloom), "corpus": asdict(self.corpus)}
        save_model(
            self.shards, path, n_shards=self.n_shards, order=self.order, **settings
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load the model most recently saved at ``path``."""
        shards, settings = load_model(spark, path)
        bloom = LogFrequencyFilter(**settings["bloom"])
        corpus = CorpusTotals(**settings["corpus"])
        return cls(shards, settings["n_shards"], settings["order"], bloom, corpus)

    def score(
        self,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        with_base: bool = False,
    ) -> DataFrame:
        """Add or replace ``n_tokens``, ``score`` (the text's log10 probability) and ``perplexity``.

        ``with_base`` adds a baseline from the exact unigram counts: ``n_known``, the number of in-vocabulary tokens,
        and ``base_score``, the log10 probability under the unigram model. The exact counts take 16 bytes per token,
        so they stay sharded, and looking them up requires one shuffle of the texts.
        """
        bloom = self.bloom
        ngram_lookup = ModelLookup(
            self.shards.select("shard", "bits"),
            self.n_shards,
            partial(
                _ngram_scorer,
                order=self.order,
                bloom=bloom,
                corpus=self.corpus,
                smoothing=smoothing,
            ),
            lambda arrays, starts, sizes, keys: bloom.read(
                arrays["bits"], starts, sizes, keys
            ),
            np.uint8,
            "n_tokens BIGINT, score DOUBLE, perplexity DOUBLE",
            key_type=_FILTER_KEY,
            max_broadcast_bytes=MAX_FILTER_BROADCAST_BYTES,
        )
        unigram_lookup = ModelLookup(
            self.shards.select("shard", "tokens", "counts"),
            self.n_shards,
            partial(_unigram_scorer, corpus=self.corpus, added=smoothing.added),
            _lookup_exact_counts,
            np.int64,
            "n_known BIGINT, base_score DOUBLE",
        )
        return (
            with_model_columns(docs, ngram_lookup, unigram_lookup)
            if with_base
            else with_model_columns(docs, ngram_lookup)
        )


def _hash_tokens(texts: TextArray) -> HashSequences:
    hashes = words(texts)
    return HashSequences(
        np.insert(hashes.values, hashes.offsets[1:], _END_TOKEN),
        hashes.offsets + np.arange(len(texts) + 1),
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for buffer in _buffer_ngrams(batches, order):
        for n, ngrams in enumerate(zip(*buffer), 1):
            keys, counts = count_by_key(np.concatenate(ngrams))
            shard_ids = hash_to_bucket(keys, n_shards).astype(np.int32)
            output_keys = keys if n == 1 else keys.astype(_FILTER_KEY)
            rows = pack_by_destination(
                "shard", shard_ids, keys=output_keys, counts=counts.astype(np.uint32)
            )
            yield from rows.add_column(
                1, "n", pa.repeat(np.int32(n), len(rows))
            ).to_batches()


def _buffer_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[list[list[np.ndarray]]]:
    """Buffer each slice's n-grams, flushing after ``_COMBINED_BYTES`` of text. The yielded list is reused."""
    buffer, n_bytes = [], 0
    for batch in batches:
        for texts in TextArray.of(batch["text"]).portions():
            buffer.append(_hash_tokens(texts).ngrams(order))
            n_bytes += len(texts.data) + ROW_BYTES * len(texts)
            if n_bytes >= _COMBINED_BYTES:
                yield buffer
                buffer.clear()
                n_bytes = 0
    yield buffer


def _build_shard(parts: pa.Table, bloom: LogFrequencyFilter) -> Iterator[pa.Table]:
    def merge_counts(rows: pa.Table, key_type: type) -> tuple[np.ndarray, np.ndarray]:
        return count_by_key(
            unpack_column(rows["keys"], key_type),
            unpack_column(rows["counts"], np.uint32),
        )

    is_unigram = parts["n"].to_numpy() == 1
    tokens, counts = merge_counts(parts.filter(is_unigram), np.uint64)
    ngram_keys, ngram_counts = merge_counts(parts.filter(~is_unigram), _FILTER_KEY)
    bits = bloom.build(
        np.concatenate([tokens.astype(_FILTER_KEY), ngram_keys]),
        np.concatenate([counts, ngram_counts]),
    )
    shard = {
        "shard": parts["shard"][0].as_py(),
        "bits": bits.tobytes(),
        "tokens": tokens.tobytes(),
        "counts": counts.tobytes(),
        "n_tokens": counts.sum(),
        "n_types": len(tokens),
        "n_texts": counts[tokens == _END_TOKEN].sum(),
    }
    yield pa.Table.from_pylist([shard])


def _ngram_scorer(
    texts: TextArray,
    order: int,
    bloom: LogFrequencyFilter,
    corpus: CorpusTotals,
    smoothing: Smoothing,
) -> tuple[np.ndarray, Callable[[np.ndarray], Columns]]:
    tokens = _hash_tokens(texts)

    def compute_scores(probe_results: np.ndarray) -> Columns:
        levels, *higher_order_levels = probe_results.reshape(order, -1)
        probability = corpus.token_probabilities(
            np.minimum(bloom.estimate(levels), corpus.n_tokens), smoothing.added
        )
        for probed_levels in higher_order_levels:
            history_levels = lag_in_segments(
                levels, tokens.offsets, bloom.quantise(corpus.n_texts)
            )
            # An n-gram cannot be more frequent than its prefix or suffix. This bound removes many false positives.
            levels = np.minimum(probed_levels, np.minimum(history_levels, levels))
            history_counts = bloom.estimate(history_levels)
            weight_per_count = smoothing.weight / np.maximum(
                history_counts + smoothing.doubt, 1
            )
            # Any next word can be a false positive. Uncapped, these would dominate the true counts of a rare history.
            counts = np.minimum(
                bloom.estimate(levels),
                bloom.credible(probed_levels, history_counts * probability),
            )
            probability = (
                weight_per_count * counts
                + (1 - weight_per_count * history_counts) * probability
            )
        score = reduce_segments(np.add, np.log10(probability), tokens.offsets)
        return tokens.lengths, score, 10 ** (-score / tokens.lengths)

    return np.concatenate(tokens.ngrams(order)), compute_scores


def _unigram_scorer(
    texts: TextArray, corpus: CorpusTotals, added: float
) -> tuple[np.ndarray, Callable[[np.ndarray], Columns]]:
    tokens = _hash_tokens(texts)

    def compute_scores(counts: np.ndarray) -> Columns:
        n_known = reduce_segments(np.add, counts > 0, tokens.offsets, np.int64)
        log_probs = np.log10(corpus.token_probabilities(counts, added))
        return n_known, reduce_segments(np.add, log_probs, tokens.offsets)

    return tokens.values, compute_scores


def _lookup_exact_counts(
    arrays: dict[str, np.ndarray],
    _starts: np.ndarray,
    _sizes: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Return each key's exact count, or 0 if absent. Shards are range-partitioned, so tokens are globally sorted."""
    indices = find(arrays["tokens"], keys)
    counts = np.zeros(len(keys), np.int64)
    counts[indices >= 0] = arrays["counts"][indices[indices >= 0]]
    return counts
