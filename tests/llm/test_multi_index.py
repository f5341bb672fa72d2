import numpy as np
import pytest

from shrinkfit.llm import multi_index, queries
from shrinkfit.llm.multi_index import CodebookGrid, MultiIndex
from tests.llm.corpus import read_table_rows
from tests.support import assert_rows, to_sorted_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def exact_neighbours(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        top_k = [n for n in np.lexsort([ids, -scores]) if ids[n] != query_id][:k]
        yield from (
            (query_id, rank, ids[n], scores[n]) for rank, n in enumerate(top_k, 1)
        )


def recall(actual, expected):
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected)


def generate_clustered_rows():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16))[
        rng.integers(60, size=4000)
    ] + 0.25 * rng.normal(size=(4000, 16))
    return list(enumerate(vectors.tolist()))


def test_traverse_yields_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    grid = CodebookGrid(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in grid.first for second in grid.second]
    )
    expected = np.argsort(
        np.linalg.norm(centroids - query / np.linalg.norm(query), axis=1)
    )
    assert (
        list(grid.traverse(query)) == expected.tolist()
        and grid.cells_of(query[None]) == expected[0]
    )


def test_clustered_vectors_reach_high_recall_at_low_search_depth(spark):
    rows = generate_clustered_rows()
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    index = MultiIndex.build(embeddings_df, training_vectors=1500)
    queries_df = embeddings_df.where("vec_id % 8 = 0")
    assert index.sizes.sum() == 4000 and index.depth_for(queries_df, 5, 0.97) < 200
    assert (
        recall(
            to_sorted_rows(index.search(queries_df, 5)),
            exact_neighbours(rows, range(0, 4000, 8), 5),
        )
        >= 0.93
    )


def test_entries_are_replicated_only_for_queries_that_probe_them(
    spark, event_log, monkeypatch
):
    monkeypatch.setattr(multi_index, "SLAB_ENTRIES", 100)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 10)
    embeddings_df = spark.createDataFrame(generate_clustered_rows(), SCHEMA)
    index = MultiIndex.build(embeddings_df)
    with event_log.measured(spark) as metrics:
        assert (
            index.search(embeddings_df.where("vec_id % 8 = 0"), 5, depth=60).count()
            == 500 * 5
        )
    full_replication_records = 4000 * 50
    assert metrics["shuffle.write.recordsWritten"] < full_replication_records / 4


def test_full_depth_search_is_exact_across_slabs_blocks_and_skewed_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "SLAB_ENTRIES", 20)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 8)
    vectors = np.random.default_rng(2).normal(size=(240, 7))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    result = MultiIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id % 10 = 0"), 5, depth=240
    )
    assert_rows(result, exact_neighbours(rows, range(0, 240, 10), 5))


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (1, [1e200, 1e200]),
        (2, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'clash' AS cell"
    )
    index = MultiIndex.build(embeddings_df)
    assert_rows(
        index.search(embeddings_df.where("vec_id NOT IN (1, 2)"), 5),
        [(0, 1, 1, 0.5**0.5), (0, 2, 2, -1.0)],
    )
    assert (
        index.search(embeddings_df.limit(0), 5).count()
        == MultiIndex.build(embeddings_df.limit(0)).search(embeddings_df, 5).count()
        == 0
    )


def test_query_recall_is_at_least_90_percent(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    expected = list(
        exact_neighbours(
            rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], len(rows)
        )
    )
    actual = to_sorted_rows(queries.nearest_neighbours(spark, data_dir))
    cosines = {row[::2]: row[3] for row in expected}
    assert recall(actual, [row for row in expected if row[1] <= 5]) >= 0.9
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[row[::2]] for row in actual], abs=1e-12
    )
