"""Deterministic, exact-size holdout splits, stratified by rating and free of cold-start users and items.

The ratings are hashed and materialized once. Most fall in hash buckets well above the sampling threshold.
These *safe* rows are partitioned separately and only counted; sampling runs on the remaining *candidate* rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shrinkfit.functions.sql_text import string
from shrinkfit.operators.draws import (
    NUM_BUCKETS,
    StratifiedSample,
    bucket_column,
    with_buckets,
)
from shrinkfit.operators.frames import union_with_label, repartition_if_small
from shrinkfit.operators.lookup import LookupTable, lookup, semi_join
from shrinkfit.session import run_in_parallel
from shrinkfit.settings import HOLDOUT_SHARE, TEST_SEED, VALIDATION_SEED
from shrinkfit.sources.scratch import checkpoint, materialize, materialize_ratings

ENTITY_KEYS = ("user_id", "item_id")
# The split labels that make up each set.
SET_LABELS = {
    "full": ("train", "test", "validation"),
    "dev": ("train", "test"),
    "validation": ("validation",),
    "train": ("train",),
    "test": ("test",),
}
# Rows are holdout candidates up to this multiple of the hash bucket range that a sample is expected to use.
_HOLDOUT_CANDIDATE_MARGIN = 1.25


@dataclass(frozen=True)
class RatingSets:
    """Ratings with a ``split`` column, exposed as five named sets."""

    labelled: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        """Return the rows of the 'full', 'dev', 'validation', 'train' or 'test' set."""
        return self.labelled.where(in_set_sql(name)).drop("split")

    def catalogue(self) -> DataFrame:
        """Return the distinct rated movies. Requires ``title`` and ``genres`` columns, which saved sets have."""
        return checkpoint(self.labelled.select("item_id", "title", "genres").distinct())


def in_set_sql(name: str) -> str:
    """Return a SQL predicate that matches the labelled rows of the named set."""
    return f"split IN ({', '.join(map(string, SET_LABELS[name]))})"


def explode_by_entity(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into a user row and an item row, so that both can be aggregated in one pass.

    ``kind`` is the index in ``ENTITY_KEYS``, and ``id`` is the user or item ID.
    """
    return df.selectExpr(
        f"posexplode(array({', '.join(ENTITY_KEYS)})) AS (kind, id)", *columns
    )


def stratified_split(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Add ``stratum`` and a ``holdout`` flag that is true for exactly ceil(n * share) of a stratum's n rows."""
    _validate_share(share)
    bucketed = materialize(
        with_buckets(repartition_if_small(ratings, "user_id"), [seed])
    )
    sample = StratifiedSample.plan(bucketed, share, seed)
    return bucketed.selectExpr(
        *ratings.columns,
        f"{sample.stratum_sql} AS stratum",
        f"{sample.drawn_sql(bucketed)} AS holdout",
    )


def repair_cold_starts(df: DataFrame) -> DataFrame:
    """Clear ``holdout`` on rows whose user or item is missing from training, and flag them as ``moved``.

    The check runs once: moving a row does not make its user or item count as known for other rows.
    """
    return _move_cold_starts_to_train(df, explode_by_entity(df, "holdout"))


def filter_known_entities(holdout: DataFrame, training: DataFrame) -> DataFrame:
    """Keep the holdout rows whose user and item both appear in training, not necessarily in the same row."""
    return semi_join(semi_join(holdout, training, "item_id"), training, "user_id")


def nested_split(
    ratings: DataFrame,
    share: float = HOLDOUT_SHARE,
    seeds: Sequence[int] = (VALIDATION_SEED, TEST_SEED),
) -> DataFrame:
    """Add ``split``: 'validation' is sampled from all rows, 'test' from the rest, and the remainder is 'train'.

    Each holdout is a ``stratified_split`` followed by ``repair_cold_starts``. With a single seed, no test
    set is sampled. The result is materialized, and a filter on ``split`` reads only that set's files.
    """
    _validate_share(share)
    first_safe_bucket = math.ceil(_HOLDOUT_CANDIDATE_MARGIN * share * NUM_BUCKETS)
    is_safe_sql = " AND ".join(
        f"{bucket_column(seed)} >= {first_safe_bucket}" for seed in seeds
    )
    bucketed = with_buckets(repartition_if_small(ratings, "user_id"), seeds)
    bucketed = materialize_ratings(
        bucketed.selectExpr("*", f"{is_safe_sql} AS _safe"), "_safe"
    )
    candidates = bucketed.where("NOT _safe")
    safe = bucketed.where("_safe")
    get_cached_entities = cache(_get_training_entities)
    sets = {}
    for label, seed in zip(("validation", "test"), seeds):
        sample = StratifiedSample.plan(candidates.unionByName(safe), share, seed)
        if sample.last_bucket >= first_safe_bucket:
            # A tiny stratum, or one that is mostly duplicates of one row, can need more buckets than expected.
            in_sample_range = col(bucket_column(seed)) <= sample.last_bucket
            candidates = candidates.unionByName(safe.where(in_sample_range))
            safe = safe.where(~in_sample_range)
        is_sampled_sql, safe_entities = run_in_parallel(
            ratings.sparkSession,
            partial(sample.drawn_sql, candidates),
            partial(get_cached_entities, safe),
        )
        flagged = candidates.selectExpr("*", f"{is_sampled_sql} AS holdout")
        repaired = _move_cold_starts_to_train(
            flagged, explode_by_entity(flagged, "holdout").union(safe_entities)
        )
        materialized = materialize_ratings(repaired.drop("moved"), "holdout")
        sets[label], candidates = (
            materialized.where(predicate).drop("holdout")
            for predicate in ("holdout", "NOT holdout")
        )
    return union_with_label(
        "split", {**sets, "train": candidates.unionByName(safe)}
    ).select(*ratings.columns, "split")


def make_sets(ratings: DataFrame) -> RatingSets:
    """Build the five rating sets using the default ``nested_split``."""
    return RatingSets(nested_split(ratings))


def outer_sets(ratings: DataFrame) -> RatingSets:
    """Build the same dev and validation sets as ``make_sets`` at half the cost by skipping the test split."""
    return RatingSets(nested_split(ratings, seeds=[VALIDATION_SEED]))


def _validate_share(share: float) -> None:
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")


def _get_training_entities(safe: DataFrame) -> DataFrame:
    """Return the distinct users and items of the safe rows, marked as occurring in training."""
    return checkpoint(
        explode_by_entity(safe).distinct().selectExpr("*", "false AS holdout")
    )


def _move_cold_starts_to_train(df: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Move rows back to training if their user or item appears in ``occurrences`` only as holdout."""
    holdout_only = (
        occurrences.groupBy("kind", "id")
        .agg(expr("every(holdout) AS cold"))
        .where("cold")
    )
    cold_entities = LookupTable.store(holdout_only, "kind", "id")
    lookup_tables = [
        cold_entities.where(f"kind = {kind}")
        .keyed_by("id")
        .select("cold")
        .renamed(id=key, cold=f"cold_{key}")
        for kind, key in enumerate(ENTITY_KEYS)
    ]
    if cold_entities.fits_broadcast:
        flagged = lookup(df, *lookup_tables)
    else:
        # These joins will shuffle, so join only the holdout rows; no other rows can match.
        flagged_holdout = lookup(df.where("holdout"), *lookup_tables)
        flagged = flagged_holdout.unionByName(
            df.where("NOT holdout"), allowMissingColumns=True
        )
    with_moved_flag = flagged.selectExpr(
        *df.columns, "coalesce(cold_user_id, cold_item_id, false) AS moved"
    )
    return with_moved_flag.withColumn("holdout", expr("holdout AND NOT moved"))
