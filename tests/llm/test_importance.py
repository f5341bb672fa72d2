import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from shrinkfit.llm import queries
from shrinkfit.llm.importance import (
    FEATURE_BUCKETS,
    FOLDS,
    ImportanceModel,
    importance_resample,
)
from tests.llm.corpus import (
    GOLDEN_GAMMA,
    EDGE_CASE_ROWS,
    plain_hash,
    reference_mix64,
    generate_text,
    read_table_rows,
    create_texts_df,
)
from tests.support import assert_rows, create_df, to_sorted_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_junk_text(n: int) -> str:
    """Generate synthetic low-quality text: all caps, a pipe-delimited menu, or repeated words."""
    words = generate_text(n, 150).split()
    return (
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(np.repeat(words[:10], 15)),
    )[n % 3]


ROWS = [
    (n, generate_junk_text(n) if n % 5 == 0 else generate_text(n, 150))
    for n in range(300)
]
LABELS = [(n, int(n % 5 != 0)) for n in range(100)]


def selected_ids(sampled_df):
    return [
        doc_id
        for (doc_id,) in to_sorted_rows(sampled_df.where("selected").select("doc_id"))
    ]


def word_shape(word):
    char_classes = [
        rb"[a-z\x80-\xff]",
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:'\"()-]",
        rb"[!?]",
    ]
    matches = [
        *(re.search(char_class, word) for char_class in char_classes),
        re.sub(b"|".join([*char_classes, b"_"]), b"", word),
    ]
    return sum(2**bit for bit, match in enumerate(matches) if match)


def reference_feature_buckets(text):
    words = (text or "").encode().split()
    for hash_fn in (plain_hash, lambda word: reference_mix64(word_shape(word))):
        tokens = [
            GOLDEN_GAMMA if word == prev_word else hash_fn(word)
            for prev_word, word in zip([None, *words], words)
        ]
        bigrams = [
            reference_mix64(prev_token * GOLDEN_GAMMA + token)
            for prev_token, token in zip([1, *tokens], tokens)
        ]
        yield from (
            ngram_hash * FEATURE_BUCKETS >> 64 for ngram_hash in tokens + bigrams
        )


def reference_log_ratios(rows, target_ids, prior=4):
    """Return each text's log-likelihood ratio of the target model to the raw model, both fitted out-of-fold."""
    docs = [
        (
            zlib.crc32((text or "").encode()) % FOLDS,
            doc_id in target_ids,
            Counter(reference_feature_buckets(text)),
        )
        for doc_id, text in rows
    ]
    raw_counts, target_counts = ([Counter() for _ in range(FOLDS)] for _ in range(2))
    for doc_fold, is_target, feature_counts in docs:
        for fold in set(range(FOLDS)) - {doc_fold}:
            raw_counts[fold].update(feature_counts)
            target_counts[fold].update(feature_counts if is_target else {})
    target_fractions = [
        target_counts[fold].total() / raw_counts[fold].total() for fold in range(FOLDS)
    ]
    return [
        sum(
            n
            * math.log(
                (target_counts[fold][b] + prior)
                / (raw_counts[fold][b] * target_fractions[fold] + prior)
            )
            for b, n in feature_counts.items()
        )
        for fold, _, feature_counts in docs
    ]


def test_weights_and_sample_match_reference_across_text_lengths(spark):
    rows = [
        *ROWS,
        *((1000 + n, generate_text(n, n)) for n in (1, 2, 5, 127, 128, 129, 3000)),
        *EDGE_CASE_ROWS,
    ]
    weights = reference_log_ratios(
        rows, {doc_id for doc_id, quality in LABELS if quality}
    )
    docs_df = create_texts_df(spark, rows)
    uniform_draws = [
        row_hash % 2**64 / 2**64
        for (row_hash,) in docs_df.select(xxhash64(lit(0), "doc_id", "text")).collect()
    ]
    sample_keys = [
        weight - math.log(-math.log(draw))
        for weight, draw in zip(weights, uniform_draws)
    ]
    expected = [
        (*row, weight, key, key >= sorted(sample_keys)[-100])
        for row, weight, key in zip(rows, weights, sample_keys)
    ]
    sampled_df = importance_resample(
        docs_df, create_df(spark, LABELS, LABEL_SCHEMA), k=100
    )
    # Each feature's log ratio is rounded to 1e-6. The error accumulates, so the longest text needs a larger tolerance.
    assert_rows(
        sampled_df.where("doc_id = 905"),
        [row for row in expected if row[0] == 905],
        0.12,
    )
    assert_rows(
        sampled_df.where("NOT doc_id <=> 905"),
        [row for row in expected if row[0] != 905],
        0.006,
    )


def test_excludes_unlabelled_junk_and_selects_clean_text(spark):
    sampled_df = importance_resample(
        create_texts_df(spark, ROWS), create_df(spark, LABELS, LABEL_SCHEMA)
    )
    assert selected_ids(sampled_df) == [n for n in range(300) if n % 5]


def test_sample_is_top_k_regardless_of_partitioning(spark):
    docs_df = create_texts_df(spark, ROWS)
    labels_df = create_df(spark, LABELS, LABEL_SCHEMA)
    sampled_df = importance_resample(docs_df, labels_df, k=37, max_labelled=60)
    top_k_ids = sorted(
        row.doc_id for row in sampled_df.orderBy(-sampled_df.sample_key).take(37)
    )
    assert selected_ids(sampled_df) == top_k_ids
    assert (
        selected_ids(
            importance_resample(
                docs_df.repartition(5), labels_df, k=37, max_labelled=60
            )
        )
        == top_k_ids
    )


def test_sampling_probability_is_proportional_to_weight(spark):
    # Each word contributes four features, so a two-word text has three times the weight of a one-word text.
    model = ImportanceModel(np.full((FOLDS, 16), np.log(3) / 4))
    docs_df = create_texts_df(
        spark, [(n, "a b" if n % 2 else "a") for n in range(8000)]
    )
    sample_keys = np.array(
        [
            key
            for _, key in to_sorted_rows(
                model.weigh(docs_df).select("doc_id", "sample_key")
            )
        ]
    )
    assert (sample_keys[1::2] > sample_keys[::2]).mean() == pytest.approx(
        0.75, abs=0.025
    )


def test_handles_edge_case_rows_and_labels(spark):
    labels_df = create_df(
        spark,
        [*LABELS, (None, 1), (1, None), (5, 1), (2, 1), (900, 1), (5000, 0)],
        LABEL_SCHEMA,
    )
    rows = importance_resample(
        create_texts_df(spark, ROWS + EDGE_CASE_ROWS, selected="clash", good="kept"),
        labels_df,
    ).collect()
    assert len(rows) == len(ROWS + EDGE_CASE_ROWS) and {row.good for row in rows} == {
        "kept"
    }
    assert {row.log_weight for row in rows if not (row.text or "").strip()} == {0}
    assert len({row.sample_key for row in rows if row.doc_id == 907}) == 1
    assert [row.selected for row in rows if row.doc_id in (1, 5)] == [True, False]


def test_selects_all_documents_without_negative_labels(spark):
    assert len(
        selected_ids(
            importance_resample(
                create_texts_df(spark, ROWS), create_df(spark, [(1, 1)], LABEL_SCHEMA)
            )
        )
    ) == len(ROWS)
    assert (
        importance_resample(
            create_texts_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
        ).count()
        == 0
    )


def test_selection_agrees_with_holdout_labels(spark, data_dir):
    train_labels_df = queries.read(spark, data_dir, "labels").where("doc_id % 3 > 0")
    sampled_ids = set(
        selected_ids(
            importance_resample(
                queries.read(spark, data_dir, "documents"), train_labels_df
            )
        )
    )
    holdout_rows = [
        row for row in read_table_rows(data_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    assert (
        np.mean(
            [(row["doc_id"] in sampled_ids) == row["quality"] for row in holdout_rows]
        )
        >= 0.9
    )
