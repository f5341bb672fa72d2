import math
import zlib
from collections import Counter

import numpy as np
import pytest

from shrinkfit.llm import blocks, language_model, queries
from shrinkfit.llm.bloom import LogFrequencyFilter
from shrinkfit.llm.language_model import NgramModel, Smoothing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    plain_words,
    generate_text,
    read_table_rows,
    create_texts_df,
)
from tests.support import assert_rows, to_sorted_rows

TRAINING_ROWS = [(n, generate_text(n % 25, 60)) for n in range(40)] + EDGE_CASE_ROWS
SCORING_ROWS = [
    *TRAINING_ROWS,
    (1000, generate_text("unseen", 50)),
    (1001, generate_text(3, 30) + " neverseen words"),
]
# Enough bits per entry to make the false positive rate negligible in these tests.
OVERSIZED_FILTER = LogFrequencyFilter(bits_per_entry=2000)


def tokenize(text):
    return [*plain_words(text), None]


def reference_unigram_scores(training_counts, text):
    n_tokens = training_counts.total()
    vocab_size = len(training_counts)
    counts = [training_counts[token] for token in tokenize(text)]
    score = sum(
        math.log10((count + 0.1) / (n_tokens + 0.1 * (vocab_size + 1)))
        for count in counts
    )
    return len(counts), sum(count > 0 for count in counts), score


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "BLOCK_BYTES", 100_000)
        yield NgramModel.train(create_texts_df(spark, TRAINING_ROWS))


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    bloom = LogFrequencyFilter()
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(rng.zipf(1.7, 20_000), np.zeros(20_000, int))
    words = bloom.build(keys, counts)
    error = bloom.read(
        words, np.zeros(40_000, int), np.full(40_000, len(words)), keys
    ) - bloom.quantise(counts)
    assert error.min() == 0 and (error > 0).mean() < 0.03 and (error > 1).mean() < 0.002
    assert (error > 0).mean() == pytest.approx(bloom.false_positive_rate, rel=0.15)
    counts = np.array([1, 2, 3, 7, 1000, 10**15])
    assert np.all(
        np.abs(np.log(bloom.estimate(bloom.quantise(counts)) / counts))
        < math.log(bloom.base)
    )


def test_base_scores_use_exact_counts(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    expected = [
        (doc_id, *reference_unigram_scores(counts, text))
        for doc_id, text in SCORING_ROWS
    ]
    scored = model.score(create_texts_df(spark, SCORING_ROWS), with_base=True)
    assert_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"), expected, 1e-6
    )


def test_scores_match_interpolation_over_quantised_counts(spark):
    rows = TRAINING_ROWS[:45]
    order = 3
    smoothing = Smoothing()
    counts = Counter()
    for _, text in rows:
        padded = ["start"] * (order - 1) + tokenize(text)
        counts.update(
            tuple(padded[end - n : end])
            for end in range(order, len(padded) + 1)
            for n in (1, 2, 3)
        )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    counts["start",] = counts["start", "start"] = len(rows)

    def estimate_count(gram):
        return OVERSIZED_FILTER.estimate(OVERSIZED_FILTER.quantise(counts[gram]))

    def probability(gram):
        if len(gram) == 1:
            return (estimate_count(gram) + smoothing.added) / (
                sum(unigram_counts) + smoothing.added * (len(unigram_counts) + 1)
            )
        context_count = estimate_count(gram[:-1])
        weight = smoothing.weight * context_count / (context_count + smoothing.doubt)
        return weight * estimate_count(gram) / max(context_count, 1) + (
            1 - weight
        ) * probability(gram[1:])

    def score(text):
        padded = ["start"] * (order - 1) + tokenize(text)
        return sum(
            math.log10(probability(tuple(padded[end - order : end])))
            for end in range(order, len(padded) + 1)
        )

    scored = NgramModel.train(
        create_texts_df(spark, rows), order, OVERSIZED_FILTER
    ).score(create_texts_df(spark, rows + SCORING_ROWS[-2:]))
    assert_rows(
        scored.select("doc_id", "score"),
        [(doc_id, score(text)) for doc_id, text in rows + SCORING_ROWS[-2:]],
        1e-6,
    )


def test_shuffle_fallback_matches_broadcast_scores(spark, model, monkeypatch):
    docs = create_texts_df(
        spark, SCORING_ROWS, **{"score": "clash", "block": 1, "a.b": 2}
    )
    broadcast_scores = model.score(docs, with_base=True)
    monkeypatch.setattr(language_model, "MAX_FILTER_BROADCAST_BYTES", 0)
    shuffle_scores = model.score(docs, with_base=True)
    assert model.score(docs.limit(0)).count() == 0
    assert sorted(broadcast_scores.columns) == sorted(shuffle_scores.columns)
    columns = [
        "doc_id",
        "block",
        "`a.b`",
        "n_tokens",
        "score",
        "perplexity",
        "base_score",
    ]
    assert_rows(
        shuffle_scores.select(columns), to_sorted_rows(broadcast_scores.select(columns))
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_scores_are_independent_of_partition_count(spark, monkeypatch, broadcast):
    monkeypatch.setattr(language_model, "MAX_FILTER_BROADCAST_BYTES", broadcast * 2**30)
    rows = [(n, generate_text(n, 1000)) for n in range(300)]
    scores = []
    for n_partitions in (2, 8, 211):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        docs = create_texts_df(session, rows).repartition(n_partitions % 5)
        scores.append(
            to_sorted_rows(
                NgramModel.train(docs.where("doc_id >= 30"))
                .score(docs)
                .select("doc_id", "score")
            )
        )
    assert scores[0] == scores[1] == scores[2]


def test_shuffle_writes_under_six_bytes_per_bigram(spark, event_log, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_FILTER_BROADCAST_BYTES", 0)
    words = np.random.default_rng(0).integers(1000, size=(100, 1000))
    texts = [" ".join(map(str, row)) for row in words]
    docs = create_texts_df(spark, enumerate(texts))
    with event_log.measured(spark) as training_metrics:
        model = NgramModel.train(docs)
    with event_log.measured(spark) as scoring_metrics:
        assert len(model.score(docs).collect()) == len(texts)
    assert training_metrics["shuffle.write.bytesWritten"] < 6 * words.size
    assert scoring_metrics["shuffle.write.bytesWritten"] < 6 * words.size + sum(
        map(len, texts)
    )


def test_next_word_probabilities_sum_to_approximately_one(spark):
    words = np.random.default_rng(0).zipf(1.1, (300, 200))
    counts = Counter(words.ravel().tolist())
    ranked_words = [word for word, _ in counts.most_common()]
    contexts = [ranked_words[rank] for rank in (0, 30, 1000, -2, -1)]
    model = NgramModel.train(
        create_texts_df(spark, enumerate(" ".join(map(str, row)) for row in words))
    )
    # A word that follows an out-of-vocabulary (OOV) token has no context, giving a baseline for its conditional probability.
    texts = [
        f"? {context} {gap}{word}"
        for context in contexts
        for gap in ("", "? ")
        for word in ranked_words
    ]
    scores = np.array(
        to_sorted_rows(
            model.score(create_texts_df(spark, enumerate(texts))).select(
                "doc_id", "score"
            )
        )
    )[:, 1]
    context_scores, baseline_scores = scores.reshape(len(contexts), 2, -1).transpose(
        1, 0, 2
    )
    smoothing = Smoothing()
    context_counts = np.array([counts[context] for context in contexts])
    *unigram_probs, oov_prob = model.corpus.token_probabilities(
        np.array([*map(counts.get, ranked_words), 0]), smoothing.added
    )
    conditional_oov_probs = oov_prob * (
        1 - smoothing.weight * context_counts / (context_counts + smoothing.doubt)
    )
    assert 10 ** (
        context_scores - baseline_scores
    ) @ unigram_probs * conditional_oov_probs == pytest.approx(1, abs=smoothing.weight)


def test_word_order_affects_score(spark, model):
    text = TRAINING_ROWS[0][1]
    scored = model.score(
        create_texts_df(spark, [(0, text), (1, " ".join(sorted(text.split())))])
    )
    (_, original_score), (_, reordered_score) = to_sorted_rows(
        scored.select("doc_id", "score")
    )
    assert original_score > reordered_score + 30


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = NgramModel.train(create_texts_df(spark, []))
    docs = create_texts_df(spark, [(1, "a b")])
    assert_rows(
        model.score(docs, with_base=True).select("n_known", "base_score", "score"),
        [(0, 0.0, 0.0)],
    )
    assert model.score(docs.limit(0)).count() == 0


def test_query_holds_out_ten_percent_of_documents(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    docs = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 10 == 0, text)
        for doc_id, text in texts.items()
    ]
    counts = Counter(
        token for _, held_out, text in docs if not held_out for token in tokenize(text)
    )
    result = queries.language_model_scores(spark, data_dir)
    expected = [
        (doc_id, held_out, counts.total(), *reference_unigram_scores(counts, text))
        for doc_id, held_out, text in docs
    ]
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    ]
    assert_rows(result.select(columns), expected, 1e-6)


def test_model_is_independent_of_aggregation_batch_size(spark, monkeypatch):
    def train_shards(session):
        texts = session.range(0, 300, 1, 1).selectExpr(
            "concat_ws(' ', id % 7, id % 11, id % 13) AS text"
        )
        return sorted(NgramModel.train(texts).shards.collect())

    single_batch_shards = train_shards(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr("shrinkfit.llm.language_model._COMBINED_BYTES", 1_000)
    assert train_shards(session) == single_batch_shards
