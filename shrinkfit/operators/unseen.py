"""Top-k items per user from a global ranking, excluding items the user has already rated.

A cross join of users and items would be too large. Instead, the ranking is split into pages of 64
items, and a user's seen items on each page are encoded as a 64-bit mask. Most users need only the
first page. A later page is evaluated only for users with too few unseen items on the preceding
page, so results are exact even for the most active users, without collecting any user's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from shrinkfit.operators.lookup import LookupTable, lookup, semi_join
from shrinkfit.operators.ranking import get_top_k_per_group
from shrinkfit.sources.scratch import checkpoint, checkpoint_with_totals

PAGE_SIZE = 64


def get_top_k_unseen(
    users: DataFrame, seen: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return up to ``k`` unseen items per user, with the ``users`` and ``ranking`` columns and a per-user ``place`` from 1.

    ``ranking`` has one row per ``item_id``, with consecutive ``place`` values from 1. ``seen`` has
    ``user_id`` and ``item_id``, and may contain duplicate pairs.
    """
    slots = LookupTable.store(
        ranking.withColumn("slot", expr("place - 1")).drop("place"), "item_id"
    )
    pages, n_pages = _find_required_pages(users, seen, slots, k)
    if users.columns != ["user_id"]:
        pages = pages.join(users, "user_id")
    # The first k unseen slots of a page are always within its first k + (seen count) slots.
    bit_positions = pages.selectExpr(
        "*",
        f"explode(sequence(0, least({k - 1} + bit_count(mask), {PAGE_SIZE - 1}))) AS bit",
    )
    unseen_slots = bit_positions.where("getbit(mask, bit) = 0").selectExpr(
        *users.columns,
        "int(free_before + 1 + bit - bit_count(mask & ~shiftleft(-1L, bit))) AS place",
        f"page * {PAGE_SIZE} + bit AS slot",
    )
    top_k = unseen_slots.where(f"place <= {k} AND slot < {slots.n_rows}")
    return lookup(top_k, _take_first_pages(slots, n_pages).keyed_by("slot")).drop(
        "slot"
    )


def _find_required_pages(
    users: DataFrame, seen: DataFrame, slots: LookupTable, k: int
) -> tuple[DataFrame, int]:
    """Return each user's required pages, with ``mask`` and unseen-slot offset ``free_before``, and the page count."""
    n_initial_pages = -(-k // PAGE_SIZE)
    n_unseen_sql = f"({PAGE_SIZE} - bit_count(mask))"
    initial_pages = users.selectExpr(
        "user_id", f"explode(sequence(0L, {n_initial_pages - 1}L)) AS page"
    )
    initial_pages, totals = checkpoint_with_totals(
        _open(
            initial_pages,
            _build_seen_masks(seen, _take_first_pages(slots, n_initial_pages)),
        ),
        any_crowded=f"any({n_unseen_sql} < {k})",
    )
    sufficient_pages = initial_pages.where(f"{n_unseen_sql} >= {k}").selectExpr(
        "*", "0L AS free_before"
    )
    if not totals["any_crowded"]:
        return sufficient_pages, n_initial_pages

    insufficient_pages = initial_pages.where(f"{n_unseen_sql} < {k}")
    item_masks = _build_seen_masks(
        semi_join(seen, insufficient_pages, "user_id"), slots
    )
    page_masks = checkpoint(
        item_masks.groupBy("user_id", "page").agg(bit_or("mask").alias("mask"))
    )
    next_pages = page_masks.where(f"{n_unseen_sql} < {k}").selectExpr(
        "user_id", f"explode(sequence(page + 1, page + {n_initial_pages})) AS page"
    )
    extra_pages, totals = checkpoint_with_totals(
        _open(next_pages.where(f"page >= {n_initial_pages}"), page_masks),
        n_pages=f"coalesce(max(page) + 1, {n_initial_pages})",
    )
    selected_pages = get_top_k_per_group(
        insufficient_pages.unionByName(extra_pages).where(f"{n_unseen_sql} > 0"),
        ["user_id"],
        ["page"],
        k,
    )
    offset_sql = f"sum({n_unseen_sql}) OVER (PARTITION BY user_id ORDER BY page) - {n_unseen_sql} AS free_before"
    return (
        sufficient_pages.unionByName(
            selected_pages.selectExpr(*initial_pages.columns, offset_sql)
        ),
        totals["n_pages"],
    )


def _take_first_pages(slots: LookupTable, n_pages: int) -> LookupTable:
    return slots.where(f"slot < {n_pages * PAGE_SIZE}", n_rows=n_pages * PAGE_SIZE)


def _build_seen_masks(seen: DataFrame, slots: LookupTable) -> DataFrame:
    """Return the page and a single-bit mask for each ``seen`` row whose item is in the ranking."""
    ranked = lookup(seen, slots.select("slot")).where("slot IS NOT NULL")
    return ranked.selectExpr(
        "user_id",
        f"slot DIV {PAGE_SIZE} AS page",
        f"shiftleft(1L, int(slot % {PAGE_SIZE})) AS mask",
    )


def _open(requested_pages: DataFrame, seen_masks: DataFrame) -> DataFrame:
    """Return the requested pages, each with the combined bitmask of the items its user has seen on it."""
    combined = requested_pages.selectExpr("*", "0L AS mask", "true AS wanted").union(
        seen_masks.selectExpr("*", "false")
    )
    pages = combined.groupBy("user_id", "page").agg(
        expr("bit_or(mask) AS mask"), expr("any(wanted) AS wanted")
    )
    return pages.where("wanted").drop("wanted")
