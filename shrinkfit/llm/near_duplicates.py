"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets are linked directly, and one of them represents the rest.
2. Sets whose signatures match in a band share a bucket. Buckets are split into *tiles*, work units of bounded size.
3. Within a tile, each pair's signatures are compared batch by batch, and the pair is pruned as soon as the
   posterior rules out the threshold. Pairs exist only there, as array indices, and are never shuffled as rows.
4. The remaining candidates are joined with their texts, and each edge is verified on the full shingle sets. Pairs
   that are already connected are skipped, so a tile emits fewer edges than it has documents.

A bucket larger than a tile is often a single cluster of near duplicates, so its members are first compared with one
of them, the *pivot*. Members left outside the bucket's largest component (``outsiders`` to its ``family``) are compared
with all other members, provided that this replicates each signature only a few times. Beyond that, the buckets are
skewed by templates or similar boilerplate. Their members are then rebucketed by their rarest shingles, which loses no
edges and leaves most of them in singleton buckets, and the new buckets go through the same pivot and tile steps.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, min_by, xxhash64

from shrinkfit.llm.arrays import (
    find,
    mix64,
    lengths_to_offsets,
    segment_ids,
    reduce_segments,
    portions,
    concat_ranges,
    run_offsets,
)
from shrinkfit.llm.batches import (
    Columns,
    annotate,
    lists,
    map_sorted_groups,
    packed,
    unpack_column,
)
from shrinkfit.llm.components import connected_components
from shrinkfit.llm.minhash import HASH_TYPE, SimilarityConfig
from shrinkfit.llm.rare_shingles import rare_shingle_buckets
from shrinkfit.llm.sieve import split_by_bloom_filter
from shrinkfit.llm.texts import TextArray, shingle_sets
from shrinkfit.llm.workspace import Workspace, keep, totals
from shrinkfit.operators.lookup import LookupTable, lookup

# Approximate number of documents per chunk. A tile compares one chunk with itself or with another chunk.
CHUNK_DOCUMENTS = 256
# All sizes are weighted: a document counts once more per this many shingles, which also bounds the text in a chunk.
SHINGLES_PER_DOCUMENT = 4096
_WEIGHT = f"least(1 + n_shingles div {SHINGLES_PER_DOCUMENT}, {CHUNK_DOCUMENTS // 4})"
# Each chunk of a bucket's outsiders replicates every member's signature. Above this many, another pivot is cheaper.
OUTSIDER_CHUNKS = 8
# Above this many signature replicas per distinct set, rebucketing by rare shingles is worth its extra passes.
COPIES_PER_SET = 4
_PAIRS_AT_ONCE = 2**16

# Within a tile, _BOTH documents are compared with each other, and _LEFT documents are compared with _RIGHT ones.
_BOTH, _LEFT, _RIGHT = range(3)
_ANY_BAND = -1
# Rows with the same id are distinguished by a hash of their text.
_VERSION = "xxhash64(text) AS version"


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    A text shorter than one shingle counts as a single shingle. A null or blank text has no shingles and matches
    nothing. Texts are never truncated, and shingles are identified by 64-bit hashes. Rows with the same id are treated
    as one document, which can match through any of its texts. A row with a null id is kept and has no component. Other
    columns are ignored. Empty input returns no rows.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", _VERSION, "text")
    sketch_schema = "n_shingles BIGINT, digest BINARY, signature BINARY"
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(
            annotate(
                texts,
                partial(_compute_signatures, similarity=similarity),
                sketch_schema,
            ).drop("text")
        )
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = workspace.store(
            valid_sketches.groupBy("digest", "n_shingles", "signature").agg(
                F.min("doc_id").alias("doc_id"),
                min_by("version", "doc_id").alias("version"),
                F.count("*").alias("n"),
            )
        )
        representatives = LookupTable.measure(
            distinct_sets.where("n > 1").selectExpr("digest", "doc_id AS b"), "digest"
        )
        exact_edges = lookup(
            valid_sketches.selectExpr("digest", "doc_id AS a"), representatives
        ).select("a", "b")
        edges = exact_edges.unionByName(
            _EdgeSearch(texts, distinct_sets, similarity, workspace).links()
        )
        components = LookupTable.measure(
            connected_components(edges, workspace), "doc_id"
        )
        labelled = lookup(sketches.select("doc_id", "n_shingles"), components)
        return keep(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "component_id IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns, deduplicated on id and text."""
    id_counts = near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    flagged_ids = keep(id_counts.where("NOT kept OR count > 1"))
    candidate_docs, unflagged_docs = split_by_bloom_filter(docs, flagged_ids, "doc_id")
    if flagged_ids.where("count > 1").count():
        candidate_docs = candidate_docs.dropDuplicates(["doc_id", "text"])
    dropped_ids = flagged_ids.where("NOT kept").select("doc_id")
    return unflagged_docs.unionByName(
        candidate_docs.join(dropped_ids.hint("merge"), "doc_id", "left_anti")
    )


class _EdgeSearch:
    """Finds enough edges between distinct shingle sets to give the same connected components as the full graph."""

    def __init__(
        self,
        texts: DataFrame,
        distinct_sets: DataFrame,
        similarity: SimilarityConfig,
        workspace: Workspace,
    ) -> None:
        self._texts = texts
        self._sets = distinct_sets
        self._similarity = similarity
        self._workspace = workspace
        self._known: DataFrame | None = None

    def links(self) -> DataFrame:
        members = self._in_shared_buckets(self._bands()).withColumn(
            "component", col("doc_id")
        )
        # Materialise the candidate texts so that the corpus is scanned only once for all later comparisons.
        self._texts = self._workspace.store(
            split_by_bloom_filter(self._texts, members, "doc_id")[0]
        )
        tiles = members.where(f"size <= {CHUNK_DOCUMENTS}").selectExpr(
            "bucket AS tile", "band", f"{_BOTH} AS side", "doc_id", "component"
        )
        large_buckets = members.where(f"size > {CHUNK_DOCUMENTS}")
        if large_buckets.count():
            large_buckets, bucket_stats = self._meet_pivots(
                large_buckets, large_buckets, xxhash64("doc_id")
            )
            is_mixed = col("outsiders") > CHUNK_DOCUMENTS
            (n_replicas,) = totals(
                bucket_stats.where(is_mixed),
                f"sum(double(size) * ceil(outsiders / {CHUNK_DOCUMENTS}))",
            )
            if n_replicas > COPIES_PER_SET * self._sets.count():
                tiles = tiles.unionByName(
                    self._rare_shingle_tiles(large_buckets.where(is_mixed))
                )
                large_buckets = large_buckets.where(~is_mixed)
            tiles = tiles.unionByName(_cross_component_tiles(large_buckets))
        return self._with_known(self._verified(tiles))

    def _with_known(self, edges: DataFrame) -> DataFrame:
        return edges if self._known is None else edges.union(self._known)

    def _bands(self) -> DataFrame:
        band_bytes = self._similarity.band_rows * HASH_TYPE.itemsize
        bands = self._sets.selectExpr(
            "*", f"explode(sequence(0, {self._similarity.n_bands - 1})) AS band"
        )
        return bands.selectExpr(
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
            "band",
            "doc_id",
            "version",
            "n_shingles",
        )

    def _in_shared_buckets(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``bucket`` has multiple members, with the bucket's ``size``.

        Buckets with identical members are deduplicated, keeping the one with the lowest band.
        """
        buckets = rows.groupBy("bucket", "band").agg(
            expr("count(*) > 1 AS is_shared"),
            expr(f"sum({_WEIGHT}) AS size"),
            expr("bit_xor(xxhash64(doc_id, version)) AS members"),
        )
        distinct_buckets = (
            buckets.where("is_shared")
            .groupBy("members", "size")
            .agg(min_by("bucket", "band").alias("bucket"))
        )
        shared_buckets = LookupTable.measure(
            self._workspace.store(distinct_buckets.drop("members")), "bucket"
        )
        candidates, _ = split_by_bloom_filter(
            rows.drop("version"), shared_buckets.rows, "bucket"
        )
        return self._workspace.store(
            lookup(candidates, shared_buckets).where("size IS NOT NULL")
        )

    def _rare_shingle_tiles(self, large_buckets: DataFrame) -> DataFrame:
        """Build tiles covering every near-duplicate pair in ``large_buckets`` that is not yet known to be connected."""
        doc_keys = self._sets.select("doc_id", "version").join(
            large_buckets.select("doc_id", "component").distinct(), "doc_id"
        )
        docs = self._workspace.store(self._with_texts(self._workspace.store(doc_keys)))
        buckets = rare_shingle_buckets(docs, self._similarity, self._workspace)
        members = self._in_shared_buckets(buckets.withColumn("band", lit(_ANY_BAND)))

        # Among sets sharing a template, the smallest matches every set that has any match, so it is the first pivot.
        candidates = members
        pivot_order = expr(
            "shiftleft(n_shingles, 32) + shiftrightunsigned(xxhash64(doc_id), 32)"
        )
        outsider_limit = OUTSIDER_CHUNKS * CHUNK_DOCUMENTS
        prev_n_pairs = math.inf
        for attempt in count():
            labelled, bucket_stats = self._meet_pivots(members, candidates, pivot_order)
            max_outsiders, n_pairs = totals(
                bucket_stats, "max(outsiders)", "sum(double(outsiders) * size)"
            )
            if max_outsiders <= outsider_limit or n_pairs > prev_n_pairs / 2:
                return _cross_component_tiles(labelled)
            candidates = labelled.where(f"outsiders > {outsider_limit}")
            pivot_order = xxhash64("doc_id", lit(attempt))
            prev_n_pairs = n_pairs

    def _meet_pivots(
        self, members: DataFrame, candidates: DataFrame, pivot_order: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Compare ``candidates``, a subset of ``members``, with their bucket's pivot (the first by ``pivot_order``).

        Returns the members with their updated ``component``, their bucket's largest component (``family``) and the
        weighted count of members outside it (``outsiders``), plus one row per bucket with those last two columns.
        """
        store = self._workspace.store
        edges = self._with_known(
            self._verified(self._pivot_tiles(candidates, pivot_order))
        )
        self._known = connected_components(edges, self._workspace)
        labelled = members.join(self._known, "doc_id", "left")
        labelled = store(
            labelled.withColumn("component", coalesce("component_id", "doc_id")).drop(
                "component_id"
            )
        )
        bucket_stats = store(
            labelled.groupBy("bucket", "size", "component")
            .agg(expr(f"sum({_WEIGHT}) AS part"))
            .groupBy("bucket", "size")
            .agg(
                max_by("component", "part").alias("family"),
                expr("size - max(part) AS outsiders"),
            )
        )
        return (
            lookup(labelled, LookupTable.measure(bucket_stats.drop("size"), "bucket")),
            bucket_stats,
        )

    def _pivot_tiles(self, members: DataFrame, pivot_order: Column) -> DataFrame:
        """Build tiles that compare each member with its bucket's pivot.

        ``pivot_order`` depends only on the document, so the buckets of one cluster mostly choose the same pivot and
        each member is compared with only a few.
        """
        pivots = members.groupBy("bucket", "size").agg(
            min_by("doc_id", pivot_order).alias("pivot"),
            min_by("component", pivot_order).alias("pivot_component"),
        )
        pivots = pivots.withColumn(
            "most_met", F.sum("size").over(Window.partitionBy("pivot"))
        ).drop("size")
        pairs = (
            lookup(
                members, LookupTable.measure(self._workspace.store(pivots), "bucket")
            )
            .where("component != pivot_component")
            .withColumn("tile", expr(f"xxhash64(pivot, {_chunk_id_sql('most_met')})"))
        )
        sides_sql = f"stack(2, {_LEFT}, pivot, pivot_component, {_RIGHT}, doc_id, component) AS (side, doc_id, component)"
        return pairs.selectExpr("tile", f"{_ANY_BAND} AS band", sides_sql).distinct()

    def _verified(self, tiles: DataFrame) -> DataFrame:
        """Return the verified edges ``a, b`` within ``tiles``, given as ``tile, band, side, doc_id, component`` rows."""
        with_signatures = tiles.join(
            self._sets.select("doc_id", "version", "n_shingles", "signature").hint(
                "merge"
            ),
            "doc_id",
        )
        schema = "tile BIGINT, slot INT, doc_id BIGINT, version BIGINT, component BIGINT, partners ARRAY<INT>"
        candidates = self._workspace.store(
            map_sorted_groups(
                with_signatures,
                ["tile", "side"],
                partial(_prune_candidates, similarity=self._similarity),
                schema,
            )
        )
        if not candidates.count():
            return candidates.selectExpr("doc_id AS a", "doc_id AS b")
        verify = partial(_verify_candidates, similarity=self._similarity)
        return map_sorted_groups(
            self._with_texts(candidates), ["tile", "slot"], verify, "a BIGINT, b BIGINT"
        )

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        join_keys = ["doc_id", "version"]
        return rows.join(
            split_by_bloom_filter(self._texts, rows, "doc_id")[0]
            .dropDuplicates(join_keys)
            .hint("merge"),
            join_keys,
        )


def _chunk_id_sql(n_documents: str) -> str:
    return f"pmod(xxhash64(doc_id), ceil(({n_documents}) / {CHUNK_DOCUMENTS}))"


def _cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each member outside a bucket's largest component with every other member.

    Chunks of the largest component have negative ids.
    """
    chunked = members.where("outsiders > 0").selectExpr(
        "*",
        f"if(component = family, -1 - {_chunk_id_sql('size - outsiders')}, {_chunk_id_sql('outsiders')}) AS chunk",
        f"if(component = family, 0, -ceil((size - outsiders) / {CHUNK_DOCUMENTS})) AS first_met",
    )
    replicated = chunked.selectExpr(
        "*",
        f"explode(sequence(first_met, ceil(outsiders / {CHUNK_DOCUMENTS}) - 1)) AS other",
    )
    return replicated.selectExpr(
        "xxhash64(bucket, least(chunk, other), greatest(chunk, other)) AS tile",
        "band",
        f"CASE WHEN chunk = other THEN {_BOTH} WHEN chunk > other THEN {_LEFT} ELSE {_RIGHT} END AS side",
        "doc_id",
        "component",
    )


def _compute_signatures(texts: TextArray, similarity: SimilarityConfig) -> Columns:
    sets = shingle_sets(texts, similarity.shingle_words)
    digests = np.column_stack(
        [
            reduce_segments(np.add, values, sets.offsets)
            for values in (sets.values, mix64(sets.values))
        ]
    )
    row_offsets = np.arange(len(texts) + 1)
    signatures = packed(
        similarity.signatures(sets).ravel(), row_offsets * similarity.n_hashes
    )
    return sets.lengths, packed(digests.ravel(), row_offsets * 2), signatures


def _prune_candidates(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Prune candidate pairs by signature and return the documents in the remaining pairs.

    Each document gets a ``slot`` (its row index) and ``partners`` (the slots of the later rows it is paired with).
    """
    tile, band, side, component, n_shingles = (
        rows[name].to_numpy()
        for name in ("tile", "band", "side", "component", "n_shingles")
    )
    signatures = unpack_column(rows["signature"], HASH_TYPE).reshape(len(rows), -1)
    tile_offsets = run_offsets(tile)
    side_offsets = run_offsets(tile, side)
    first_partner = np.where(
        side == _BOTH,
        np.arange(1, len(rows) + 1),
        side_offsets[segment_ids(side_offsets) + 1],
    )
    n_partners = tile_offsets[segment_ids(tile_offsets) + 1] - first_partner

    pairs = []
    for span in portions(n_partners, _PAIRS_AT_ONCE):
        a = np.repeat(np.arange(span.start, span.stop), n_partners[span])
        b = concat_ranges(first_partner[span], n_partners[span])
        is_candidate = component[a] != component[b]
        is_candidate &= similarity.reaches(
            np.minimum(n_shingles[a], n_shingles[b]),
            np.maximum(n_shingles[a], n_shingles[b]),
        )
        a, b = similarity.plausible(signatures, a[is_candidate], b[is_candidate])
        # A pair can share many buckets, so verify it only in its first matching band.
        unique_rows, inverse = np.unique([a, b], return_inverse=True)
        first_band = similarity.first_shared_band(signatures[unique_rows], *inverse)
        should_verify = np.where(
            band[a] == _ANY_BAND, first_band < similarity.n_bands, first_band == band[a]
        )
        pairs.append((a[should_verify], b[should_verify]))

    a, b = map(np.concatenate, zip(*pairs))
    slots = np.union1d(a, b)
    partners = lists(b, np.append(np.searchsorted(a, slots), len(a)))
    return (
        rows.take(slots)
        .append_column("slot", pa.array(slots))
        .append_column("partners", partners)
    )


def _verify_candidates(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the candidate pairs whose exact Jaccard similarity meets the threshold."""
    sets = []
    for texts in TextArray.of(rows["text"]).portions():
        batch_sets = shingle_sets(texts, similarity.shingle_words)
        sets += [batch_sets[i] for i in range(len(texts))]
    set_sizes = np.array([len(shingles) for shingles in sets])
    slot = rows["slot"].to_numpy()
    doc_id = rows["doc_id"].to_numpy()
    tile_offsets = run_offsets(rows["tile"].to_numpy())
    component = rows["component"].to_numpy().copy()
    tile_index = segment_ids(tile_offsets)
    partners = rows["partners"].combine_chunks()
    partner_slots = partners.values.to_numpy()
    partner_offsets = partners.offsets.to_numpy()

    edges = []
    for row in np.flatnonzero(np.diff(partner_offsets)):
        tile = slice(tile_offsets[tile_index[row]], tile_offsets[tile_index[row] + 1])
        candidate_slots = partner_slots[partner_offsets[row] : partner_offsets[row + 1]]
        candidates = tile.start + np.searchsorted(slot[tile], candidate_slots)
        candidates = candidates[component[candidates] != component[row]]
        if not len(candidates):
            continue
        is_shared = (
            find(sets[row], np.concatenate([sets[other] for other in candidates])) >= 0
        )
        n_shared = reduce_segments(
            np.add, is_shared, lengths_to_offsets(set_sizes[candidates]), np.int64
        )
        for other in candidates[
            similarity.reaches(
                n_shared, set_sizes[row] + set_sizes[candidates] - n_shared
            )
        ]:
            if component[other] != component[row]:
                component[tile][component[tile] == component[other]] = component[row]
                edges.append((doc_id[row], doc_id[other]))
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
