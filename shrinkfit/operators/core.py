"""K-core filtering of the bipartite user-item graph, so that every user and item has a minimum degree.

Removing a user can push an item below its threshold and vice versa, so nodes are pruned iteratively until
convergence. Edges are bucketed by node, and each iteration reads only the buckets of the nodes being
removed and rewrites only the counts that have changed. Once the total number of rewritten rows reaches
the edge count, the edges of removed nodes are dropped and the degrees are recomputed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.settings import SPARSE_ITEM_THRESHOLD, SPARSE_USER_THRESHOLD
from shrinkfit.sources.scratch import materialize

BUCKET_LINKS = 250_000
# Beyond this count, buckets grow instead. They are sorted by id, so a small iteration still skips most of a bucket.
MAX_BUCKETS = 4_096

_MEMBER = ("is_user", "id")


def filter_k_core(
    ratings: DataFrame,
    min_items: int = SPARSE_USER_THRESHOLD,
    min_users: int = SPARSE_ITEM_THRESHOLD,
) -> DataFrame:
    """Filter ratings to the largest subgraph where each user has at least ``min_items`` and each item ``min_users``."""
    pairs = materialize(ratings.select("user_id", "item_id").distinct())
    while True:
        edges = pairs.selectExpr(
            "stack(2, true, user_id, item_id, false, item_id, user_id) AS (is_user, id, partner)"
        )
        degree_slack = expr(
            f"count(*) - IF(is_user, {min_items}, {min_users}) AS spare"
        )
        nodes = LookupTable.store(
            edges.groupBy(*_MEMBER).agg(degree_slack),
            *_MEMBER,
            n_users="count_if(is_user)",
        )
        removed_df, converged = _prune_below_min_degree(pairs, nodes, 2 * pairs.count())
        remaining_df = nodes.rows.join(removed_df, list(_MEMBER), "left_anti")
        remaining_nodes = LookupTable.store(
            remaining_df, *_MEMBER, n_users="count_if(is_user)"
        )
        if converged:
            return _filter_to_members(ratings, remaining_nodes)
        pairs = materialize(_filter_to_members(pairs, remaining_nodes))


def _prune_below_min_degree(
    pairs: DataFrame, nodes: LookupTable, n_edges: int
) -> tuple[DataFrame, bool]:
    """Prune until convergence or until the edges need compacting. Return the removed nodes and whether it converged.

    The ``spare`` column is a node's degree slack: the number of neighbours it can still lose.
    """
    bucket_sql = f"int(pmod(xxhash64(is_user, id), {min(math.ceil(n_edges / BUCKET_LINKS), MAX_BUCKETS)}))"

    def store_updates(df: DataFrame) -> LookupTable:
        return LookupTable.store(
            df,
            *_MEMBER,
            n_leaving="count_if(leaving)",
            buckets=f"concat_ws(',', collect_set(IF(leaving, string({bucket_sql}), NULL)))",
            lowest="min(IF(leaving, id, NULL))",
            highest="max(IF(leaving, id, NULL))",
        )

    updated_nodes = store_updates(
        nodes.rows.where("spare < 0").withColumn("leaving", lit(True))
    )
    if not updated_nodes.n_rows:
        return updated_nodes.rows, True
    # Denormalize each neighbour's initial slack onto the edge so that no iteration needs the full node table.
    edges_sql = "stack(2, true, user_id, item_id, _spare_item_id, false, item_id, user_id, _spare_user_id)"
    edges = _with_degree_slack(pairs, nodes).selectExpr(
        f"{edges_sql} AS (is_user, id, partner, spare)"
    )
    # Neighbours removed in the first iteration need no further degree updates.
    edges = edges.where("spare >= 0")
    bucketed_edges = edges.withColumn("bucket", expr(bucket_sql)).hint(
        "rebalance", "bucket"
    )
    stored_edges = materialize(
        bucketed_edges.sortWithinPartitions("bucket", "id"), "bucket"
    )

    n_rewritten = 0
    while updated_nodes.totals["n_leaving"] and n_rewritten < n_edges:
        frontier = updated_nodes.where(
            "leaving", n_rows=updated_nodes.totals["n_leaving"]
        ).select("leaving")
        candidate_edges = stored_edges.where(
            "bucket IN ({buckets}) AND id BETWEEN {lowest} AND {highest}".format(
                **updated_nodes.totals
            )
        )
        decrements = (
            lookup(candidate_edges, frontier)
            .where("leaving")
            .selectExpr("NOT is_user", "partner", "spare", "1L")
        )
        by_node = (
            updated_nodes.rows.selectExpr(*_MEMBER, "spare", "0L AS lost")
            .union(decrements)
            .groupBy(*_MEMBER)
        )
        is_newly_removed = expr("min(spare) >= 0 AND min(spare) < sum(lost) AS leaving")
        updated_nodes = store_updates(
            by_node.agg(expr("min(spare) - sum(lost) AS spare"), is_newly_removed)
        )
        n_rewritten += updated_nodes.n_rows
    return updated_nodes.rows.where("spare < 0"), not updated_nodes.totals["n_leaving"]


def _with_degree_slack(rows: DataFrame, nodes: LookupTable) -> DataFrame:
    n_users = nodes.totals["n_users"]
    nodes_by_key = {
        "user_id": nodes.where("is_user", n_rows=n_users),
        "item_id": nodes.where("NOT is_user", n_rows=nodes.n_rows - n_users),
    }
    tables = [
        table.keyed_by("id").select("spare").renamed(id=key, spare=f"_spare_{key}")
        for key, table in nodes_by_key.items()
    ]
    return lookup(rows, *tables)


def _filter_to_members(rows: DataFrame, nodes: LookupTable) -> DataFrame:
    matched_df = _with_degree_slack(rows, nodes).where(
        "_spare_user_id IS NOT NULL AND _spare_item_id IS NOT NULL"
    )
    return matched_df.select(*rows.columns)
