import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shrinkfit.llm import near_duplicates as module
from shrinkfit.llm import queries
from shrinkfit.llm.components import connected_components
from shrinkfit.llm.minhash import BATCH_HASHES, SimilarityConfig, posteriors
from shrinkfit.llm.near_duplicates import drop_near_duplicates, near_duplicates
from shrinkfit.llm.rare_shingles import rare_shingle_buckets
from shrinkfit.llm.texts import TextArray, shingle_sets
from shrinkfit.llm.workspace import Workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    plain_words,
    generate_text,
    replace_random_words,
    read_table_rows,
    create_texts_df,
)
from tests.support import assert_rows, create_df, to_sorted_rows

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def reference_connected_components(edges):
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return find_root


def brute_force_near_duplicates(rows):
    doc_shingles = []
    for doc_id, text in rows:
        words = plain_words(text)
        doc_shingles.append(
            (
                doc_id,
                {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()},
            )
        )
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    find_root = reference_connected_components(
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 185 * len(x & y) >= 85 * (len(x) + len(y))
    )
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**25 * (1 - grid) ** 7
    assert posteriors(32, 0.8)[25] == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), abs=1e-4
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99, 1.0])
def test_banding_and_pruning_stay_within_miss_probability(threshold):
    similarity = SimilarityConfig(threshold=threshold)
    false_negative_rate = (1 - threshold**similarity.band_rows) ** similarity.n_bands
    for batch, min_matches in enumerate(similarity.matches_needed, 1):
        n = batch * BATCH_HASHES
        false_negative_rate += sum(
            math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
            for m in range(min_matches)
        )
    assert false_negative_rate <= similarity.miss_probability


def test_pruning_keeps_only_similar_pairs():
    texts = [generate_text(n, 400) for n in range(200)]
    texts += [
        replace_random_words(text, 10 if n < 100 else 70, n)
        for n, text in enumerate(texts)
    ]
    signatures = TRIGRAM_SIMILARITY.signatures(
        shingle_sets(TextArray.of(pa.array(texts)), 3)
    )
    assert TRIGRAM_SIMILARITY.plausible(
        signatures, np.arange(200), np.arange(200, 400)
    )[0].tolist() == list(range(100))


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 40)
    edges = [
        *zip(nodes, nodes[1:]),
        *((5000, n) for n in range(2000, 2050)),
        (7000, 7000),
    ]
    find_root = reference_connected_components(edges)
    with Workspace(spark) as workspace:
        result = connected_components(
            create_df(spark, edges, "a BIGINT, b BIGINT"), workspace
        )
        assert_rows(
            result,
            {
                (node, find_root(node))
                for edge in edges
                for node in edge
                if find_root(node) != node
            },
        )


def test_groups_match_brute_force(spark):
    chain = [generate_text("chain", 200)]
    for step in range(5):
        chain.append(replace_random_words(chain[-1], 4, step))
    words = [f"w{n}" for n in range(22)]
    # The second text shares 17 of the first text's 20 shingles (exactly the threshold); the third shares only 16.
    boundary_texts = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    rows = [
        *enumerate(
            [
                *chain[::-1],
                *boundary_texts,
                "A b",
                "a\tB",
                "a b c",
                generate_text("second version", 40).upper(),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    result = near_duplicates(
        create_texts_df(spark, rows, version=1, kept="clash"), TRIGRAM_SIMILARITY
    )
    assert_rows(result, brute_force_near_duplicates(rows))
    assert [row[2] for row in to_sorted_rows(result)[1:10]] == [0] * 6 + [6, 6, 8]


@pytest.mark.parametrize(
    "copies_per_set", [0, math.inf], ids=["by rare shingles", "by tiles alone"]
)
def test_large_buckets_match_brute_force(spark, monkeypatch, copies_per_set):
    monkeypatch.setattr(module, "COPIES_PER_SET", copies_per_set)
    monkeypatch.setattr(module, "CHUNK_DOCUMENTS", 12)
    monkeypatch.setattr(module, "OUTSIDER_CHUNKS", 1)
    base = generate_text("family", 150)
    variant = replace_random_words(base, 7, "cousin")
    texts = [
        replace_random_words(text, 1, n) for text in (base, variant) for n in range(40)
    ]
    texts += [replace_random_words(base, 4 + n % 3, f"outsider {n}") for n in range(40)]
    rows = list(
        enumerate(
            [
                *texts,
                *(replace_random_words(text, 2, text) for text in texts[-20:]),
                *[base] * 30,
            ][::-1]
        )
    )
    assert_rows(
        near_duplicates(create_texts_df(spark, rows), TRIGRAM_SIMILARITY),
        brute_force_near_duplicates(rows),
    )


def generate_templated_documents(n_documents):
    """Generate documents sharing 80 of their 100 words (below the similarity threshold), plus a near-duplicate of every 100th."""
    texts = [
        f"{generate_text('template', 80)} {generate_text(n, 20)}"
        for n in range(n_documents)
    ]
    return [
        *enumerate(
            texts
            + [replace_random_words(text, 1, n) for n, text in enumerate(texts[::100])]
        )
    ]


def test_cost_scales_linearly_for_templated_documents(spark, event_log):
    run_metrics = []
    for n_documents in (3_000, 12_000):
        with event_log.measured(spark) as metrics:
            result = near_duplicates(
                create_texts_df(spark, generate_templated_documents(n_documents)),
                TRIGRAM_SIMILARITY,
            )
        expected_duplicates = [
            (n_documents + n, 100 * n) for n in range(n_documents // 100)
        ]
        assert (
            to_sorted_rows(result.where("NOT kept").select("doc_id", "component_id"))
            == expected_duplicates
        )
        run_metrics.append(metrics)
    assert all(
        run_metrics[1][name] <= 5 * run_metrics[0][name]
        for name in ("shuffle.write.bytesWritten", "executorRunTime")
    )


def test_similar_pairs_share_a_rare_shingle_bucket(spark):
    rng = random.Random(1)
    unigram_similarity = SimilarityConfig(shingle_words=1, threshold=0.75)
    word_sets = [set(rng.sample(range(18), rng.randint(1, 16))) for _ in range(300)]
    docs = create_texts_df(
        spark, enumerate(" ".join(map(str, words)) for words in word_sets), version=0
    )
    buckets = defaultdict(set)
    with Workspace(spark) as workspace:
        for row in rare_shingle_buckets(
            docs.withColumn("component", docs.doc_id), unigram_similarity, workspace
        ).collect():
            buckets[row.doc_id].add(row.bucket)
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(word_sets), 2)
        if 4 * len(x & y) >= 3 * len(x | y)
    ]
    assert len(similar_pairs) > 500 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_single_duplicate_row_does_not_trigger_full_shuffle(spark, event_log):
    rows = [(n, generate_text(n, 500)) for n in (0, *range(200))]
    deduplicated_df = drop_near_duplicates(create_texts_df(spark, rows))
    with event_log.measured(spark) as metrics:
        assert to_sorted_rows(deduplicated_df) == rows[1:]
    assert metrics["shuffle.write.recordsWritten"] < 5


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 300)
    rows = [
        (3, text),
        *[(1, replace_random_words(text, 2, 0))] * 2,
        (2, generate_text(1, 300)),
        (4, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_texts_df(spark, rows, kept="no", count=5)
    )
    assert_rows(
        deduplicated_df.drop("text"), [(doc_id, "no", 5) for doc_id in (1, 2, 4, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(create_texts_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_near_duplicates(rows),
    )
