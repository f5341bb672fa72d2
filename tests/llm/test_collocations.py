import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shrinkfit.llm import blocks, phrases
from shrinkfit.llm.collocations import find_collocations, rank_collocations
from shrinkfit.llm.misra_gries import MisraGriesSummary
from shrinkfit.llm.phrases import frequent_phrases
from tests.llm.corpus import EDGE_CASE_ROWS, TEXT_SCHEMA
from tests.support import assert_rows, create_df, to_sorted_rows

SCHEMA = f"{TEXT_SCHEMA}, lang STRING"
# Synthetic fragments: single words, nested and overlapping phrases, and every type of delimiter.
PARTS = [
    *"abcdefgÉé😀",
    "New York",
    "new\tyork city",
    "as a matter of fact really",
    "ha ha ha",
    *".,;:!?\n\v\f\r-",
]
ROWS = [
    *(
        (
            n,
            " ".join(random.Random(n).choices(PARTS, k=n)),
            ("aa", "bb", "und", None)[n % 4],
        )
        for n in range(200)
    ),
    *((*row, "aa") for row in EDGE_CASE_ROWS),
]


def reference_ngram_counts(rows, min_count):
    counts = Counter()
    for _, text, lang in rows:
        counts[lang or "und", ()] += 0
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = [word.decode() for word in re.findall(rb"[^ \t]+", segment)]
            ngrams = (
                words[start : start + n]
                for start in range(len(words))
                for n in range(min(5, len(words) - start) + 1)
            )
            counts.update((lang or "und", tuple(ngram)) for ngram in ngrams)
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_collocation_scores(counts, nested_percent):
    max_enclosing_counts = Counter()
    for (lang, words), count in counts.items():
        for subphrase in {
            words[start : start + n]
            for start in range(len(words))
            for n in range(len(words))
        }:
            max_enclosing_counts[lang, subphrase] = max(
                max_enclosing_counts[lang, subphrase], count
            )
    for (lang, words), phrase_count in counts.items():
        if (
            len(words) > 1
            and 100 * max_enclosing_counts[lang, words] < nested_percent * phrase_count
        ):
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            n = counts[lang, ()]
            score, split_idx, left, right = min(
                (1000 * phrase_count * n // (left * right), k, left, right)
                for k, left, right in splits
            )
            yield lang, " ".join(words), phrase_count, left, right, n, score, split_idx


def counts_to_rows(counts):
    return [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
    ]


@given(
    st.lists(st.lists(st.integers(0, 30).map(lambda n: n * n // 30)), min_size=1),
    st.integers(1, 20),
)
def test_merged_summaries_retain_all_frequent_keys(streams, threshold):
    exact_counts = Counter(key for stream in streams for key in stream)
    capacity = exact_counts.total() // threshold + 1
    empty_summary = MisraGriesSummary(np.zeros(0, int), np.zeros(0, int))
    partial_summaries = [
        empty_summary.merged(
            MisraGriesSummary(np.array(stream, int), np.ones(len(stream), int)),
            capacity,
        )
        for stream in streams
    ]
    summary = reduce(lambda a, b: a.merged(b, capacity), partial_summaries)
    counters = dict(zip(summary.keys, summary.counts))
    assert len(counters) <= capacity
    assert all(
        0 <= count - counters.get(key, 0) <= summary.error
        for key, count in exact_counts.items()
    )
    assert {key for key, count in exact_counts.items() if count >= threshold} <= set(
        summary.survivors(threshold)
    )


def test_summary_raises_when_error_bound_reaches_threshold():
    with pytest.raises(ValueError, match="too few counters"):
        MisraGriesSummary(np.arange(3), np.ones(3), error=5).survivors(5)


@pytest.mark.parametrize("broadcast", [True, False])
def test_counts_are_exact(spark, monkeypatch, broadcast):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(phrases, "_COMBINED_BYTES", 5_000)
    monkeypatch.setattr(phrases, "MAX_FILTER_BROADCAST_BYTES", broadcast * 2**20)
    docs_df = create_df(spark, ROWS, SCHEMA).selectExpr(
        "*", "1 AS phrase", "2 AS shard", "3 AS count"
    )
    assert_rows(
        frequent_phrases(docs_df, min_count=4),
        counts_to_rows(reference_ngram_counts(ROWS, 4)),
    )


def test_rare_phrases_are_not_shuffled_as_rows(spark, event_log):
    texts = [
        " ".join(map(str, words))
        for words in np.random.default_rng(0).integers(10**6, size=(100, 500))
    ]
    with event_log.measured(spark) as metrics:
        phrases_df = frequent_phrases(
            create_df(spark, [(0, f"{text} a b", "aa") for text in texts], SCHEMA)
        )
    assert to_sorted_rows(phrases_df.select("phrase", "count")) == [
        ("", 50_200),
        ("a", 100),
        ("a b", 100),
        ("b", 100),
    ]
    assert (
        metrics["shuffle.write.recordsWritten"] < 500
        and metrics["data sent to Python workers"]
    )


@pytest.mark.parametrize("nested_percent", [100, 60])
def test_scores_and_ranks_match_reference(spark, nested_percent):
    expected = sorted(
        reference_collocation_scores(reference_ngram_counts(ROWS, 6), nested_percent),
        key=lambda r: (-r[6], -r[2], r[1]),
    )
    collocations_df = find_collocations(
        create_df(spark, ROWS, SCHEMA), min_count=6, nested_percent=nested_percent
    )
    assert_rows(collocations_df, expected)
    top_per_lang = [
        [row for row in expected if row[0] == lang][:50] for lang in ("aa", "bb", "und")
    ]
    assert_rows(
        rank_collocations(collocations_df, 50),
        [
            (row[0], rank, *row[1:])
            for rows in top_per_lang
            for rank, row in enumerate(rows, 1)
        ],
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, " . ", "aa")]], ids=len)
def test_input_without_words_returns_no_collocations(spark, rows):
    assert (
        rank_collocations(find_collocations(create_df(spark, rows, SCHEMA))).collect()
        == []
    )
