"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index (Babenko and Lempitsky, 2012).

Each unit vector is split into two subvectors, each quantised with its own codebook, and the pair of centroids
identifies the vector's cell. A query's squared distance to a cell is the sum of the two subvector distances, so a
heap yields the cells in order of distance. Entries in the probed cells are then reranked by exact cosine similarity.

The search depth (the number of entries a query must scan) depends on the data, so it is calibrated: a bounded sample
of the queries is answered by brute force over all rows, and the depth is set to reach the target recall on that sample.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, max_by, size, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from shrinkfit.llm.arrays import (
    lengths_to_offsets,
    portions,
    concat_ranges,
    run_offsets,
)
from shrinkfit.llm.batches import Columns, lists, with_arrow_columns
from shrinkfit.llm.storage import load_model, save_model
from shrinkfit.llm.workspace import keep
from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.operators.ranking import get_top_k_per_group
from shrinkfit.operators.skew import get_shuffle_partitions

# Maximum number of vectors used to train the codebooks, sampled by hash order. All vectors are still indexed.
TRAINING_VECTORS = 32_768
# Caps the array of cell sizes, which is broadcast to every task, at 8 MB.
MAX_CENTROIDS = 1_024
CALIBRATION_QUERIES = 256
# A task reranks one slab (a partition of the entries) for one block of queries. Within these bounds, slabs are sized
# to keep all tasks busy.
MIN_SLAB_ENTRIES = 512
SLAB_ENTRIES = 8_192
BLOCK_QUERIES = 2_048

_ENTRIES_PER_CELL = 4
_LLOYD_STEPS = 10
_DISTANCES_AT_ONCE = 2**21
_FOUND_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell BIGINT"


@dataclass(frozen=True)
class CodebookGrid:
    """The codebooks of the two subvectors. Cell ``i * len(second) + j`` corresponds to centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> CodebookGrid:
        """Train one codebook per subvector with k-means."""
        return cls(
            *(
                _k_means(subvectors, n_centroids)
                for subvectors in _split_subvectors(vectors)
            )
        )

    @property
    def n_cells(self) -> int:
        """The number of cells, including empty ones."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first_codes, second_codes = map(
            _nearest_centroids, _split_subvectors(vectors), (self.first, self.second)
        )
        return first_codes * len(self.second) + second_codes

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in order of increasing distance from ``query``.

        With each codebook sorted by distance, pair (i, j) is no nearer than (i, j - 1), and (i, 0) is no nearer than
        (i - 1, 0). A pair therefore only needs to be pushed onto the heap once its predecessor is popped.
        """
        distances = [
            _centroid_distances(subvector, codebook)[0]
            for subvector, codebook in zip(
                _split_subvectors(query[None]), (self.first, self.second)
            )
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` holds each valid vector and its ``cell``; ``sizes`` counts entries per cell."""

    entries: DataFrame
    grid: CodebookGrid
    sizes: np.ndarray
    dimension: int

    @classmethod
    def build(
        cls, vectors: DataFrame, training_vectors: int = TRAINING_VECTORS
    ) -> MultiIndex:
        """Build an index from ``vec_id, embedding`` rows. Other columns are ignored, and identical rows are deduplicated.

        A row is excluded if its id is null, or if its vector is null, is all zeros, has a null or non-finite
        component, or does not have the most common dimension.
        """
        valid_df = _filter_valid_vectors(vectors)
        dimension_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        dimension, n_rows = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.where(size("embedding") == dimension)
        sample = (
            valid_df.orderBy(xxhash64("vec_id", "embedding"))
            .limit(training_vectors)
            .toArrow()
        )
        sample = _to_scaled_matrix(sample["embedding"]) if n_rows else np.ones((1, 1))
        grid = CodebookGrid.fit(
            sample, min(MAX_CENTROIDS, math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1)
        )
        assigned_df = with_arrow_columns(
            valid_df,
            col("embedding"),
            lambda batch: [[grid.cells_of(_to_scaled_matrix(batch))]],
            "cell BIGINT",
        )
        return cls._counted(keep(assigned_df.distinct()), grid, dimension)

    def save(self, path: str) -> None:
        """Write the index to ``path`` so that later applications can load and search it."""
        codebooks = [self.grid.first.tolist(), self.grid.second.tolist()]
        save_model(self.entries, path, codebooks=codebooks, dimension=self.dimension)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MultiIndex:
        """Load the index most recently saved at ``path``."""
        entries, metadata = load_model(spark, path)
        return cls._counted(
            entries,
            CodebookGrid(*map(np.array, metadata["codebooks"])),
            metadata["dimension"],
        )

    @classmethod
    def _counted(
        cls, entries: DataFrame, grid: CodebookGrid, dimension: int
    ) -> MultiIndex:
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(grid.n_cells, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(entries, grid, cell_sizes, dimension)

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.97, depth: int | None = None
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each ``vec_id, embedding`` row as ``query_id, rank, vec_id, score``.

        A query probes whole cells until it has scanned ``depth`` entries; by default the depth is calibrated to reach
        ``recall``. Entries with the query's own id are skipped, the score is the cosine similarity in double precision,
        and ties are broken by the smaller id. Invalid queries produce no rows. With duplicate ids, each pair of ids is
        returned once, with its highest score. An empty index returns no rows.
        """
        queries = keep(
            _filter_valid_vectors(queries)
            .where(size("embedding") == self.dimension)
            .distinct()
        )
        depth = max(
            k + 1, self.depth_for(queries, k, recall) if depth is None else depth
        )
        broadcast_sizes = queries.sparkSession.sparkContext.broadcast(self.sizes)
        grid = self.grid
        n_tasks = get_shuffle_partitions(queries)
        slab_size = min(
            SLAB_ENTRIES, max(MIN_SLAB_ENTRIES, int(self.sizes.sum()) // n_tasks)
        )

        def get_slab_ranges(cells: pa.Array) -> Iterator[Columns]:
            first_slab, n_slabs = _assign_cell_partitions(
                broadcast_sizes.value, slab_size
            )
            yield first_slab[cells.to_numpy()], n_slabs[cells.to_numpy()]

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _generate_probes(
                batches, grid, broadcast_sizes.value, depth, slab_size
            )

        entries = with_arrow_columns(
            self.entries, col("cell"), get_slab_ranges, "first BIGINT, count BIGINT"
        ).selectExpr(
            "first + pmod(xxhash64(vec_id, embedding), count) AS slab",
            *self.entries.columns,
        )
        probe_schema = f"{queries.schema.toDDL()}, slab BIGINT, cells ARRAY<INT>"
        probes = keep(
            queries.repartition(n_tasks, "vec_id").mapInArrow(
                build_probes, probe_schema
            )
        )
        candidates = _cogroup_tiles(probes, entries).applyInArrow(
            lambda block, slab: _rerank(block, slab, k), _FOUND_SCHEMA
        )
        return _top_k_neighbours(candidates, k).selectExpr(
            "query_id", "place AS rank", "vec_id", "score"
        )

    def depth_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many entries a query must scan to reach ``recall``, using a sample of the queries."""
        sample = (
            queries.orderBy(xxhash64("vec_id", "embedding"))
            .limit(CALIBRATION_QUERIES)
            .toArrow()
        )
        if not len(sample):
            return 0
        ids = sample["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(sample["embedding"])
        candidates = self.entries.mapInArrow(
            partial(_brute_force_search, ids=ids, vectors=vectors, k=k), _FOUND_SCHEMA
        )
        ground_truth = _top_k_neighbours(candidates, k).toArrow()
        depths = [0]
        for query_id, query in dict(zip(ids, vectors)).items():
            row_dists, column_dists = map(
                _centroid_distances,
                _split_subvectors(query[None]),
                (self.grid.first, self.grid.second),
            )
            distances = (row_dists.T + column_dists).ravel()
            cells = ground_truth["cell"].to_numpy()[
                ground_truth["query_id"].to_numpy() == query_id
            ]
            depths += [
                self.sizes[distances <= distances[cell]].sum() - self.sizes[cell] + 1
                for cell in cells
            ]
        return int(np.quantile(depths, recall, method="higher"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors are stored and shuffled as is, and only upcast inside tasks.
    """
    ((_, input_type),) = vectors.select("embedding").dtypes
    storage_type = input_type if input_type == "array<float>" else "array<double>"
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS {storage_type}) AS embedding"
    )
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    return rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _cogroup_tiles(probes: DataFrame, entries: DataFrame) -> PandasCogroupedOps:
    """Cogroup each slab with each block of the queries that probe it.

    A slab is replicated once per block of its own probes. Slabs with no probes are not shuffled at all.
    """
    block_counts = probes.groupBy("slab").agg(
        ceil(count("*") / BLOCK_QUERIES).alias("n_blocks")
    )
    block_lookup = LookupTable.store(block_counts, "slab")
    salted_probes = lookup(probes, block_lookup).selectExpr(
        *probes.columns, "pmod(hash(vec_id, embedding), n_blocks) AS block"
    )
    replicated_entries = lookup(entries, block_lookup).selectExpr(
        *entries.columns, "explode(sequence(0L, n_blocks - 1)) AS block"
    )
    return salted_probes.groupBy("slab", "block").cogroup(
        replicated_entries.groupBy("slab", "block")
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.groupBy("query_id", "vec_id")
    best_scores = pairs.agg(
        F.max("score").alias("score"), max_by("cell", "score").alias("cell")
    )
    return get_top_k_per_group(best_scores, ["query_id"], [desc("score"), "vec_id"], k)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and prevents overflow and underflow when squaring.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors / _norms(vectors)[:, None], 2, axis=1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm, which is constant across them."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = portions(np.full(len(points), len(centroids)), _DISTANCES_AT_ONCE)
    return np.concatenate(
        [
            _centroid_distances(points[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm. Points are deduplicated first so that repeats don't bias the centroids."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[:k].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(points, centroids)
        order = np.argsort(assignments, kind="stable")
        offsets = run_offsets(assignments[order])
        centroids[assignments[order[offsets[:-1]]]] = (
            np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return centroids


def _assign_cell_partitions(
    cell_sizes: np.ndarray, slab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first slab and slab count. Small cells share a slab, and large cells span several."""
    return lengths_to_offsets(cell_sizes)[:-1] // slab_size, np.maximum(
        cell_sizes // slab_size, 1
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    grid: CodebookGrid,
    cell_sizes: np.ndarray,
    depth: int,
    slab_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and slab, listing the cells that the query probes in that slab."""
    (first_slab, n_slabs), size_by_cell = (
        _assign_cell_partitions(cell_sizes, slab_size),
        cell_sizes.tolist(),
    )
    for batch in batches:
        for row, query in enumerate(_to_scaled_matrix(batch["embedding"])):
            probed_cells, n_scanned = [], 0
            for cell in grid.traverse(query):
                if size_by_cell[cell]:
                    probed_cells.append(cell)
                    if (n_scanned := n_scanned + size_by_cell[cell]) >= depth:
                        break
            cells = np.array(probed_cells, np.int32)
            slabs = concat_ranges(first_slab[cells], n_slabs[cells])
            cells = np.repeat(cells, n_slabs[cells])
            order = np.lexsort([cells, slabs])
            offsets = run_offsets(slabs[order])
            probes = batch.take(np.full(len(offsets) - 1, row)).append_column(
                "slab", pa.array(slabs[order[offsets[:-1]]])
            )
            yield probes.append_column("cells", lists(cells[order], offsets))


class _CellEntries:
    """Index entries held in a task's memory, sorted by cell."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        rows = rows.sort_by("cell")
        self.ids = rows["vec_id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = _to_scaled_matrix(rows["embedding"])
        self.norms = _norms(self.vectors)
        self._repeats = len(self.ids) - len(np.unique(self.ids))

    def nearest(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the entries for the top ``k`` ids among the ``candidates`` indices.

        Dot products are summed row by row, so identical vectors get identical scores.
        """
        candidates = candidates[self.ids[candidates] != query_id]
        scores = np.einsum("ij,j->i", self.vectors[candidates], query) / (
            self.norms[candidates] * _norms(query)
        )
        if (limit := k + self._repeats) < len(candidates):
            is_top = scores >= np.partition(scores, -limit)[-limit]
            candidates = candidates[is_top]
            scores = scores[is_top]
        top = np.lexsort([self.ids[candidates], -scores])[:limit]
        neighbours = {
            "vec_id": self.ids[candidates[top]],
            "score": scores[top],
            "cell": self.cells[candidates[top]],
        }
        return pa.record_batch({"query_id": np.full(len(top), query_id), **neighbours})


def _rerank(probes: pa.Table, slab: pa.Table, k: int) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "cell": pa.int64(),
        }
    )
    if not len(probes) or not len(slab):
        return schema.empty_table()
    entries, results = _CellEntries(slab), []
    for query_id, query, cells in zip(
        probes["vec_id"].to_numpy(),
        _to_scaled_matrix(probes["embedding"]),
        probes["cells"],
    ):
        starts, ends = (
            np.searchsorted(entries.cells, cells.values.to_numpy(), side)
            for side in ("left", "right")
        )
        results.append(
            entries.nearest(query_id, query, concat_ranges(starts, ends - starts), k)
        )
    return pa.Table.from_batches(results, schema).combine_chunks()


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = _CellEntries(batch)
        yield pa.concat_batches(
            [
                entries.nearest(*query, np.arange(len(batch)), k)
                for query in zip(ids, vectors)
            ]
        )
