"""Additive rating models: the global mean plus one regularized effect per item, user, genre list, ...

Effects are fitted sequentially, once each, on the residuals of the previous effects::

    effect = sum(rating - mu - previous effects) / (count + lam)

Only the numerator needs a pass over the ratings, and it depends only on the *previous* effects'
lambdas. A ``ModelFamily`` therefore stores one residual sum per distinct prefix of lambdas, and
fits any number of candidate models in one pass per effect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from shrinkfit.functions.metrics import rmse
from shrinkfit.functions.sql_text import double, inline_rows
from shrinkfit.operators.lookup import (
    BLOCK_COLUMN,
    LookupTable,
    repartitioned_lookup,
    gathered_once,
    lookup,
)
from shrinkfit.operators.skew import should_repartition
from shrinkfit.settings import SHARED_LAMBDA
from shrinkfit.sources.scratch import checkpoint


@dataclass(frozen=True)
class Term:
    """A model term: the names of its grouping key, effect and row count columns."""

    key: str
    effect: str
    count: str

    @property
    def sums(self) -> str:
        """Name of the column that holds this term's residual sum, or an array of sums, in a model family."""
        return f"_sums_{self.effect}"


ITEM = Term("item_id", "b_i", "n_i")
USER = Term("user_id", "b_u", "n_u")
GENRES = Term("genres", "b_g", "n_g")
ITEM_USER = (ITEM, USER)
ITEM_USER_GENRES = (ITEM, USER, GENRES)

# A candidate model: one lambda for each leading term it uses. The empty tuple predicts the global mean.
Candidate = tuple[float, ...]
# A row with up to this many sums is no wider than a rating joined with its item's aggregates.
_MAX_NARROW_SUMS = 6


@dataclass(frozen=True)
class _FittedTerms:
    mu: float | None
    terms: tuple[Term, ...]
    tables: tuple[LookupTable, ...]

    def table(self, term: Term) -> LookupTable:
        """Return the fitted lookup table for a term."""
        return self.tables[self.terms.index(term)]

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the fitted tables to ``df``. Keys not seen in training get nulls."""
        return lookup(df, *self.tables)

    def attach_known(self, df: DataFrame) -> DataFrame:
        """Like ``attach``, but keep only rows whose keys were all seen in training."""
        return self.attach(df).where(self.known_sql)

    @property
    def known_sql(self) -> str:
        """SQL predicate that is true if all keys of a joined row were seen in training."""
        return (
            " AND ".join(f"{term.count} IS NOT NULL" for term in self.terms) or "true"
        )


@dataclass(frozen=True)
class EffectsModel(_FittedTerms):
    """A fitted model: the global mean ``mu`` and one table of key, row count and effect per term.

    ``mu`` is None if the training set was empty. Predictions are never clipped to the rating scale.
    """

    lam: float

    def narrowed_to(self, batch: DataFrame) -> EffectsModel:
        """Filter the model's tables to the keys in ``batch``. Use this for batches much smaller than the model."""
        return replace(
            self, tables=tuple(table.narrowed_to(batch) for table in self.tables)
        )

    def prediction_sql(self, fallback: bool = False) -> str:
        """Return SQL for a joined row's prediction. A missing effect yields null, or counts as 0 with ``fallback``."""
        effects = (
            f"coalesce({term.effect}, 0)" if fallback else term.effect
            for term in self.terms
        )
        return "(" + " + ".join([double(self.mu), *effects]) + ")"

    def predict(self, df: DataFrame, fallback: bool = False) -> DataFrame:
        """Add the effect columns and ``pred``."""
        return self.attach(df).withColumn("pred", expr(self.prediction_sql(fallback)))

    def residuals(self, ratings: DataFrame, fallback: bool = False) -> DataFrame:
        """Add the effect columns, ``pred`` and ``residual`` (``rating - pred``)."""
        return self.predict(ratings, fallback).withColumn(
            "residual", expr("rating - pred")
        )

    def score(self, ratings: DataFrame) -> DataFrame:
        """Return ``residuals`` for the ratings whose keys were all seen in training."""
        return self.residuals(ratings).where(self.known_sql)


@dataclass(frozen=True)
class ModelFamily(_FittedTerms):
    """Shared residual sums from which multiple candidate models can be derived."""

    slots: Mapping[Candidate, int]

    def effect_sql(self, candidate: Candidate) -> str:
        """Return SQL for a candidate's last effect, valid on a joined row or a row of that term's table."""
        return self._effect_sql(
            len(candidate) - 1, self.slots[candidate[:-1]], double(candidate[-1])
        )

    def prediction_sql(self, candidate: Candidate) -> str:
        """Return SQL for a candidate's prediction on a joined row."""
        effects = (
            self.effect_sql(candidate[: depth + 1]) for depth in range(len(candidate))
        )
        return "(" + " + ".join([double(self.mu), *effects]) + ")"

    def model(self, lam: float, n_terms: int) -> EffectsModel:
        """Build a standalone model from the candidate that uses ``lam`` for the first ``n_terms`` effects."""
        tables = tuple(
            table.select(
                term.count,
                expr(f"{self.effect_sql((lam,) * depth)} AS {term.effect}"),
                *(
                    column
                    for column in table.values
                    if column not in (term.count, term.sums)
                ),
            )
            for depth, (term, table) in enumerate(
                zip(self.terms[:n_terms], self.tables), start=1
            )
        )
        return EffectsModel(self.mu, self.terms[:n_terms], tables, lam)

    def squared_error_sql(self, candidate: Candidate) -> str:
        """Return SQL for a candidate's squared error on a joined row."""
        return f"pow(rating - {self.prediction_sql(candidate)}, 2)"

    def errors(
        self,
        joined_df: DataFrame,
        points: Sequence[tuple[Candidate | None, Mapping[str, object]]],
    ) -> DataFrame:
        """Evaluate multiple candidates in one pass. Each grid point pairs a candidate with SQL for its label columns.

        Returns one row per point with its labels, ``n`` and ``rmse``. The RMSE is null if the point
        has no candidate, or if any row has a key not seen in training.
        """
        grid = inline_rows(
            {"_point": index, **self._grid_row(point[0])}
            for index, point in enumerate(points)
        )
        effects = (
            f"IF(_slot_{depth} < 0, 0, {self._effect_sql(depth, f'_slot_{depth}', f'_lam_{depth}')})"
            for depth in range(len(self.terms))
        )
        prediction = expr(" + ".join(["_mu", *effects]))
        # Explode the grid after all joins and aggregate in the same task, so only partial aggregates are shuffled.
        metrics = (
            joined_df.selectExpr("*", grid)
            .groupBy("_point")
            .agg(F.count("*").alias("n"), rmse(prediction))
        )
        labels_sql = inline_rows(
            {"_point": index, **labels} for index, (_, labels) in enumerate(points)
        )
        all_points = joined_df.sparkSession.sql(f"SELECT {labels_sql}")
        return (
            all_points.join(metrics, "_point", "left").drop("_point").fillna({"n": 0})
        )

    def _effect_sql(self, depth: int, slot: int | str, lam: str) -> str:
        term = self.terms[depth]
        has_multiple_sums = sum(len(prefix) == depth for prefix in self.slots) > 1
        return f"{term.sums}{f'[{slot}]' if has_multiple_sums else ''} / ({term.count} + {lam})"

    def _grid_row(self, candidate: Candidate | None) -> dict[str, object]:
        """Encode a candidate as a grid row with each term's residual sum slot and lambda. Unused terms get slot -1."""
        row = {"_mu": double(None if candidate is None else self.mu)}
        for depth in range(len(self.terms)):
            is_used = depth < len(candidate or ())
            row[f"_slot_{depth}"] = self.slots[candidate[:depth]] if is_used else -1
            row[f"_lam_{depth}"] = double(candidate[depth] if is_used else 0)
        return row


def fit_family(
    ratings: DataFrame,
    terms: Sequence[Term],
    candidates: Iterable[Candidate],
    catalogue: DataFrame | None = None,
) -> ModelFamily:
    """Fit all ``candidates`` together, with one pass over ``ratings`` per term.

    If ``catalogue`` is given, the item term must come first. The catalogue columns are stored in the item
    table, so later terms and callers get them with the item effect and avoid a second join on the ratings.
    Catalogue items without ratings are included with a null count. Alternatively, ``ratings`` may have a
    denormalized ``genres`` column, which must be the same for all ratings of an item.
    """
    family, ratings, prefixes_by_term = _init_family(
        ratings, terms, candidates, catalogue
    )
    return _fit_later_terms(family, ratings, terms, prefixes_by_term)


def fit_and_score(
    ratings: DataFrame,
    holdout: DataFrame,
    terms: Sequence[Term],
    candidates: Iterable[Candidate],
    catalogue: DataFrame | None,
    score_fn: Callable[[ModelFamily, DataFrame], DataFrame],
    n_scorings: int = 1,
) -> DataFrame:
    """Fit a single-use family as in ``fit_family`` and apply ``score_fn`` to it and the joined ``holdout``.

    A wide array of sums per user is larger than the user's ratings. In that case, the holdout is partitioned into user
    blocks in the same shuffle as the ratings, and the sums are computed and used within each block. For narrower
    families, a job that makes ``n_scorings`` such calls shares a single broadcast budget among them.
    """
    family, ratings, prefixes = _init_family(ratings, terms, candidates, catalogue)
    has_user_term = tuple(terms) in (ITEM_USER, ITEM_USER_GENRES)
    if has_user_term and (
        len(prefixes[0]) > _MAX_NARROW_SUMS
        or _needs_shuffle(family.table(ITEM), len(prefixes[0]))
    ):
        return _score_in_user_blocks(family, ratings, holdout, score_fn, *prefixes)
    family = _fit_later_terms(family, ratings, terms, prefixes)
    return score_fn(
        family,
        lookup(holdout, *(table.shared_by(n_scorings) for table in family.tables)),
    )


def fit(
    ratings: DataFrame,
    terms: Sequence[Term] = ITEM_USER,
    lam: float = SHARED_LAMBDA,
    catalogue: DataFrame | None = None,
) -> EffectsModel:
    """Fit a single model that uses ``lam`` for all effects. See ``fit_family`` for ``catalogue``."""
    return fit_family(ratings, terms, [(lam,) * len(terms)], catalogue).model(
        lam, len(terms)
    )


def fit_with_genres(
    ratings: DataFrame, movies: DataFrame | None, lam: float = SHARED_LAMBDA
) -> EffectsModel:
    """Fit the item, user and genre model. Each distinct genre list is a key; items not in ``movies`` share a null key.

    If ``movies`` is None, ``ratings`` must have a ``genres`` column.
    """
    return fit(
        ratings, ITEM_USER_GENRES, lam, movies and movies.select("item_id", "genres")
    )


def _init_family(
    ratings: DataFrame,
    terms: Sequence[Term],
    candidates: Iterable[Candidate],
    catalogue: DataFrame | None,
) -> tuple[ModelFamily, DataFrame, list[list[Candidate]]]:
    """Fit the first term. Return the family, the ratings for later terms, and each later term's lambda prefixes."""
    candidates = list(candidates)
    if any(lam < 0 for candidate in candidates for lam in candidate):
        raise ValueError("lam must not be negative")
    if not terms:
        return (
            ModelFamily(ratings.agg(avg("rating")).collect()[0][0], (), (), {}),
            ratings,
            [],
        )
    if catalogue is not None:
        ratings = ratings.drop(*catalogue.drop(ITEM.key).columns)
    genre_cols = (
        [GENRES.key]
        if tuple(terms) == ITEM_USER_GENRES and GENRES.key in ratings.columns
        else []
    )
    prefixes_by_term = [
        list(
            dict.fromkeys(
                candidate[:depth] for candidate in candidates if len(candidate) > depth
            )
        )
        for depth in range(1, len(terms))
    ]
    return (
        _fit_first_term(ratings, terms[0], catalogue, genre_cols),
        ratings,
        prefixes_by_term,
    )


def _fit_later_terms(
    family: ModelFamily,
    ratings: DataFrame,
    terms: Sequence[Term],
    prefixes_by_term: list[list[Candidate]],
) -> ModelFamily:
    if tuple(terms) == ITEM_USER_GENRES and _needs_shuffle(
        family.table(ITEM), len(prefixes_by_term[0])
    ):
        return _fit_in_user_blocks(family, ratings, *prefixes_by_term)
    for term, prefixes in zip(terms[1:], prefixes_by_term):
        family = _fit_next_term(family, ratings, term, prefixes)
    return family


def _fit_first_term(
    ratings: DataFrame, term: Term, catalogue: DataFrame | None, extra_cols: list[str]
) -> ModelFamily:
    """Fit the first term and derive ``mu`` from its per-key counts and sums, avoiding a separate pass for the mean."""
    grouped = ratings.groupBy(term.key, *extra_cols)
    sums = grouped.agg(expr(f"count(*) AS {term.count}"), expr("sum(rating) AS _stars"))
    if catalogue is not None:
        sums = sums.join(catalogue, term.key, "full")
        extra_cols = extra_cols + catalogue.drop(term.key).columns
    count_sql = f"sum({term.count})"
    table = LookupTable.store(
        sums,
        term.key,
        mu=f"sum(_stars) / {count_sql}",
        n_ratings=f"coalesce({count_sql}, 0)",
    )
    mu = table.totals["mu"]
    centred = table.select(
        term.count,
        expr(f"_stars - {term.count} * {double(mu)} AS {term.sums}"),
        *extra_cols,
    )
    return ModelFamily(mu, (term,), (centred,), {(): 0})


def _needs_shuffle(items: LookupTable, n_sums: int) -> bool:
    """Return whether computing ``n_sums`` sums per user requires shuffling the ratings."""
    is_wide = n_sums > _MAX_NARROW_SUMS and should_repartition(
        items.totals["n_ratings"]
    )
    return is_wide or not items.select(ITEM.count, ITEM.sums).fits_broadcast


def _fit_in_user_blocks(
    family: ModelFamily,
    ratings: DataFrame,
    user_prefixes: list[Candidate],
    genre_prefixes: list[Candidate],
) -> ModelFamily:
    """Fit the user and genre terms after the item term, sharing one shuffle of the column-pruned ratings."""
    items = family.table(ITEM)
    pruned_ratings = ratings.select(USER.key, ITEM.key, "rating")
    with gathered_once(
        pruned_ratings, USER.key, items.totals["n_ratings"], ITEM.key
    ) as blocks:
        return _sum_in_blocks(family, blocks.join, user_prefixes, genre_prefixes)


def _score_in_user_blocks(
    family: ModelFamily,
    ratings: DataFrame,
    holdout: DataFrame,
    score_fn: Callable[[ModelFamily, DataFrame], DataFrame],
    user_prefixes: list[Candidate],
    genre_prefixes: list[Candidate] | None = None,
) -> DataFrame:
    """Fit the terms after the item term and score the holdout, sharing one shuffle of the column-pruned rows."""
    items = family.table(ITEM)
    columns = (USER.key, ITEM.key, "rating")
    combined = ratings.selectExpr(*columns, "false AS _held_out").union(
        holdout.selectExpr(*columns, "true")
    )
    with gathered_once(
        combined, USER.key, items.totals["n_ratings"] + holdout.count(), ITEM.key
    ) as blocks:

        def join_ratings(*tables: LookupTable) -> DataFrame:
            return blocks.join(*tables).where("NOT _held_out")

        family = _sum_in_blocks(
            family, join_ratings, user_prefixes, genre_prefixes, blocks.keep
        )
        joined_holdout = blocks.join(items, family.table(USER)).where("_held_out")
        return checkpoint(
            score_fn(family, lookup(joined_holdout, *family.tables[len(ITEM_USER) :]))
        )


def _sum_in_blocks(
    family: ModelFamily,
    join_ratings: Callable[..., DataFrame],
    user_prefixes: list[Candidate],
    genre_prefixes: list[Candidate] | None,
    store_users: Callable[[DataFrame], LookupTable] | None = None,
) -> ModelFamily:
    items = family.table(ITEM)
    joined = join_ratings(items.select(ITEM.count, ITEM.sums)).selectExpr(
        "*", "1L AS _n"
    )
    residual_exprs = [
        f"rating - {family.prediction_sql(prefix)}" for prefix in user_prefixes
    ]
    family = _add_term_sums(
        family, USER, user_prefixes, joined, residual_exprs, store_users
    )
    if genre_prefixes is None:
        return family
    user_offsets = join_ratings(
        _negated_user_effects(family, genre_prefixes), items.select(GENRES.key)
    )
    return _add_term_sums(
        family,
        GENRES,
        genre_prefixes,
        *_decompose_residuals(family, user_offsets, GENRES, genre_prefixes),
    )


def _fit_next_term(
    family: ModelFamily, ratings: DataFrame, term: Term, prefixes: list[Candidate]
) -> ModelFamily:
    is_item_attribute = (
        family.terms == ITEM_USER and term.key in family.table(ITEM).values
    )
    # Pre-aggregating by item adds a shuffle. It is only worthwhile for one sum, when a table is too large to broadcast.
    preaggregate = (
        is_item_attribute
        and len(prefixes) == 1
        and not all(table.fits_broadcast for table in family.tables)
    )
    decompose = preaggregate or (
        is_item_attribute
        and (term.key in ratings.columns or not family.table(USER).fits_broadcast)
    )
    if not decompose:
        return _add_term_sums(
            family, term, prefixes, *_residual_rows(family, ratings, term, prefixes)
        )
    if not preaggregate and term.key not in ratings.columns:
        ratings = lookup(ratings, family.table(ITEM).select(term.key))
    user_offsets = lookup(ratings, _negated_user_effects(family, prefixes))
    return _add_term_sums(
        family,
        term,
        prefixes,
        *_decompose_residuals(family, user_offsets, term, prefixes),
    )


def _add_term_sums(
    family: ModelFamily,
    term: Term,
    prefixes: list[Candidate],
    df: DataFrame,
    residual_exprs: list[str],
    store_fn: Callable[[DataFrame], LookupTable] | None = None,
) -> ModelFamily:
    """Return the family extended with ``term``, whose table holds each prefix's residual sum per key of ``df``."""
    slots = {prefix: slot for slot, prefix in enumerate(prefixes)}
    sum_exprs = [f"sum({residual})" for residual in residual_exprs] or ["0D"]
    sums_sql = f"array({', '.join(sum_exprs)})" if len(sum_exprs) > 1 else sum_exprs[0]
    aggs = [F.sum("_n").alias(term.count), expr(sums_sql).alias(term.sums)]
    per_key = df.groupBy(
        *(column for column in (BLOCK_COLUMN, term.key) if column in df.columns)
    ).agg(*aggs)
    table = (
        store_fn(per_key)
        if store_fn
        else LookupTable.store(per_key.drop(BLOCK_COLUMN), term.key)
    )
    return replace(
        family,
        terms=(*family.terms, term),
        tables=(*family.tables, table),
        slots={**family.slots, **slots},
    )


def _residual_rows(
    family: ModelFamily, ratings: DataFrame, term: Term, prefixes: list[Candidate]
) -> tuple[DataFrame, list[str]]:
    """Return rows that each represent ``_n`` ratings, and one SQL residual expression per prefix."""
    # Pruning unused catalogue columns can make a table small enough to broadcast and avoid a shuffle.
    pruned_tables = [
        table.select(
            *(
                column
                for column in table.values
                if column in (fitted_term.count, fitted_term.sums, term.key)
            )
        )
        for fitted_term, table in zip(family.terms, family.tables)
    ]
    is_wide = len(prefixes) > len(ratings.columns) + sum(
        len(table.values) for table in pruned_tables
    )
    if (
        term in ITEM_USER
        and is_wide
        and all(fitted_term.key in ratings.columns for fitted_term in family.terms)
    ):
        joined = repartitioned_lookup(
            ratings, term.key, family.tables[0].totals["n_ratings"], *pruned_tables
        )
    else:
        joined = lookup(ratings, *pruned_tables)
    return joined.selectExpr("*", "1L AS _n"), [
        f"rating - {family.prediction_sql(prefix)}" for prefix in prefixes
    ]


def _negated_user_effects(
    family: ModelFamily, prefixes: list[Candidate]
) -> LookupTable:
    """Return a user table with only the negated user effect for each prefix, in columns ``_0``, ``_1``, ..."""
    effects = (
        expr(f"-({family.effect_sql(prefix)}) AS _{i}")
        for i, prefix in enumerate(prefixes)
    )
    return family.table(USER).select(*effects)


def _decompose_residuals(
    family: ModelFamily, user_offsets: DataFrame, term: Term, prefixes: list[Candidate]
) -> tuple[DataFrame, list[str]]:
    """Return rows with the same sums as ``_residual_rows``, for a term whose key is an item attribute.

    The residual sums after the item effects come from the item table alone, so the ratings only need to be joined
    with the negated user effects, as in ``user_offsets``.
    """
    items = family.table(ITEM).rows.where(f"{ITEM.count} IS NOT NULL")
    columns = [f"_{i}" for i in range(len(prefixes))]
    item_residuals = (
        f"{ITEM.sums} - {ITEM.count} * ({family.effect_sql(prefix[:1])})"
        for prefix in prefixes
    )
    if term.key not in user_offsets.columns:
        per_item = user_offsets.groupBy(ITEM.key).agg(
            *(F.sum(column).alias(column) for column in columns)
        )
        user_offsets = per_item.join(items.select(ITEM.key, term.key), ITEM.key)
    return (
        user_offsets.selectExpr(term.key, "0L AS _n", *columns).union(
            items.selectExpr(term.key, ITEM.count, *item_residuals)
        ),
        columns,
    )
