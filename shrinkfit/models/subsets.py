"""Fit the same effects model on several overlapping subsets of the ratings, in one pass per effect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from shrinkfit.functions.sql_text import double
from shrinkfit.models.effects import (
    GENRES,
    ITEM,
    ITEM_USER_GENRES,
    USER,
    EffectsModel,
    Term,
)
from shrinkfit.operators.lookup import (
    BLOCK_COLUMN,
    LookupTable,
    repartitioned_lookup,
    lookup,
)
from shrinkfit.settings import SHARED_LAMBDA


@dataclass(frozen=True)
class SubsetModels:
    """One mean per subset and one lookup table per term, with count and effect columns suffixed by subset index."""

    means: tuple[float | None, ...]
    tables: tuple[LookupTable, ...]
    lam: float

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the effects of all subset models onto ``df``."""
        return lookup(df, *(table.shared_by(len(self.tables)) for table in self.tables))

    def prediction_sql(self, subset: int) -> str:
        """Return SQL for one model's prediction on the output of ``attach``. Missing effects default to 0."""
        effects = (
            f"coalesce({term.effect}{subset}, 0)"
            for term in ITEM_USER_GENRES[: len(self.tables)]
        )
        return "(" + " + ".join([double(self.means[subset]), *effects]) + ")"

    def model(self, subset: int) -> EffectsModel:
        """Extract a standalone model, equivalent to calling ``fit`` on that subset."""
        tables = []
        for term, table in zip(ITEM_USER_GENRES, self.tables):
            extra_columns = (
                ["genres"] if term == ITEM and "genres" in table.values else []
            )
            subset_table = table.where(
                f"{term.count}{subset} IS NOT NULL"
                + (" OR _listed" if extra_columns else "")
            )
            columns = (
                col(f"{name}{subset}").alias(name) for name in (term.count, term.effect)
            )
            tables.append(subset_table.select(*columns, *extra_columns))
        return EffectsModel(
            self.means[subset], ITEM_USER_GENRES[: len(tables)], tuple(tables), self.lam
        )


def fit_subsets(
    ratings: DataFrame,
    conditions: Sequence[Column],
    lam: float = SHARED_LAMBDA,
    movies: DataFrame | None = None,
) -> SubsetModels:
    """Fit item and user effects on the ratings matching each condition, plus genre effects if ``movies`` is given."""
    if lam < 0:
        raise ValueError("lam must not be negative")
    subsets = range(len(conditions))

    def sum_per_subset(name: str, values: Sequence[str]) -> list[Column]:
        return [
            F.sum(when(conditions[s], expr(values[s]))).alias(f"{name}{s}")
            for s in subsets
        ]

    def with_effects(
        table: LookupTable,
        term: Term,
        residual_sums: Sequence[str],
        *extra_columns: str,
    ) -> LookupTable:
        effects = (
            f"({residual_sums[s]}) / ({term.count}{s} + {double(lam)}) AS {term.effect}{s}"
            for s in subsets
        )
        return table.select(
            *suffix_per_subset(term.count), *map(expr, effects), *extra_columns
        )

    def suffix_per_subset(name: str) -> list[str]:
        return [f"{name}{s}" for s in subsets]

    ones = ["1"] * len(subsets)
    item_totals = ratings.groupBy("item_id").agg(
        count("*").alias("n"),
        *sum_per_subset("n_i", ones),
        *sum_per_subset("stars", ["rating"] * len(subsets)),
    )
    catalogue_columns = [] if movies is None else ["genres", "_listed"]
    if catalogue_columns:
        item_totals = item_totals.join(
            movies.selectExpr("item_id", "genres", "true AS _listed"), "item_id", "full"
        )
    mean_exprs = {f"mu{s}": f"sum(stars{s}) / sum(n_i{s})" for s in subsets}
    items = LookupTable.store(
        item_totals, "item_id", n_ratings="coalesce(sum(n), 0)", **mean_exprs
    )
    means = tuple(items.totals[name] for name in mean_exprs)
    items = with_effects(
        items,
        ITEM,
        [f"stars{s} - n_i{s} * {double(means[s])}" for s in subsets],
        *catalogue_columns,
    )

    by_user = repartitioned_lookup(
        ratings,
        "user_id",
        items.totals["n_ratings"],
        items.select(*suffix_per_subset("b_i")),
    )
    residuals = [f"rating - ({double(means[s])} + b_i{s})" for s in subsets]
    users = (
        by_user.groupBy(BLOCK_COLUMN, "user_id")
        .agg(*sum_per_subset("n_u", ones), *sum_per_subset("left", residuals))
        .drop(BLOCK_COLUMN)
    )
    users = with_effects(
        LookupTable.store(users, "user_id"), USER, suffix_per_subset("left")
    )
    if not catalogue_columns:
        return SubsetModels(means, (items, users), lam)

    # After subtracting b_i, an item's residuals sum to lam * b_i, so ratings only need their genres and user effect.
    by_genres = lookup(
        ratings, items.select("genres"), users.select(*suffix_per_subset("b_u"))
    ).groupBy("genres")
    user_contributions = by_genres.agg(
        *sum_per_subset("n_g", ones), *sum_per_subset("left", suffix_per_subset("-b_u"))
    )
    item_residuals = items.rows.selectExpr(
        "genres", *(f"{double(lam)} * b_i{s} AS left{s}" for s in subsets)
    )
    partial_sums = user_contributions.unionByName(
        item_residuals, allowMissingColumns=True
    ).groupBy("genres")
    genres = LookupTable.store(
        partial_sums.agg(
            *(F.sum(name).alias(name) for name in user_contributions.columns[1:])
        ),
        "genres",
    )
    return SubsetModels(
        means,
        (items, users, with_effects(genres, GENRES, suffix_per_subset("left"))),
        lam,
    )
