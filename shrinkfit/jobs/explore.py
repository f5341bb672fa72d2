"""Compute selected exploratory profiles of a ratings dataset and union them into one table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from shrinkfit.operators import report
from shrinkfit.operators.frames import union_with_label
from shrinkfit.operators.profiles import aggregate_rating_totals
from shrinkfit.session import run_in_parallel
from shrinkfit.settings import COARSE_BINS, FINE_BINS
from shrinkfit.sources.scratch import checkpoint

PROFILE_SCHEMA = (
    "profile STRING, position BIGINT, label STRING, item_id BIGINT, lo DOUBLE, hi DOUBLE,"
    " n BIGINT, n_items BIGINT, rate DOUBLE, value DOUBLE"
)
_FILM = ("item_id", "title", "genres")
_USER = ("user_id",)


@dataclass(frozen=True)
class ProfileSpec:
    """A profile built from rating totals grouped by ``per``. ``names`` maps its columns to the shared schema."""

    per: tuple[str, ...]
    make: Callable[[DataFrame], DataFrame]
    names: dict[str, str] = field(default_factory=dict)


def _profile_with_catalogue(
    build_fn: Callable[[DataFrame, DataFrame], DataFrame], **names: str
) -> ProfileSpec:
    return ProfileSpec(
        _FILM,
        lambda totals: build_fn(totals.drop("title", "genres"), totals.select(*_FILM)),
        names,
    )


PROFILES = {
    "item_effect_histogram": ProfileSpec(
        _FILM, partial(report.deviation_histogram, bins=COARSE_BINS)
    ),
    "user_mean_histogram": ProfileSpec(_USER, report.mean_histogram),
    "user_activity_histogram": ProfileSpec(
        _USER, partial(report.activity_histogram, bins=FINE_BINS)
    ),
    "top_items_by_effect": _profile_with_catalogue(
        report.top_items, title="label", b_i="value"
    ),
    "genre_combination_counts": _profile_with_catalogue(
        report.genre_combinations, genres="label"
    ),
    "main_genre_profile": _profile_with_catalogue(
        report.ranked_main_genres, main_genre="label", n_ratings="n", avg_rating="value"
    ),
}


def compute_profiles(
    ratings: DataFrame, profile_names: Sequence[str] = tuple(PROFILES)
) -> DataFrame:
    """Compute the named profiles from ratings that include title and genres. ``position`` is a row's bin or rank.

    The ratings are scanned once for all movie profiles and once for all user profiles; unneeded scans are skipped.
    """
    if not profile_names or not set(profile_names) <= set(PROFILES):
        raise ValueError(f"choose one or more of {', '.join(PROFILES)}")
    specs = {name: PROFILES[name] for name in profile_names}
    totals = {
        key: checkpoint(aggregate_rating_totals(ratings, *key))
        for key in {spec.per for spec in specs.values()}
    }

    def build_profile(spec: ProfileSpec) -> DataFrame:
        column_mapping = {"bin": "position", "place": "position", **spec.names}
        return spec.make(totals[spec.per]).withColumnsRenamed(column_mapping)

    profiles = run_in_parallel(
        ratings.sparkSession, *(partial(build_profile, spec) for spec in specs.values())
    )
    return union_with_label("profile", dict(zip(specs, profiles)), PROFILE_SCHEMA)
