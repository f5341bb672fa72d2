"""Definitions, shrinkage tuning and comparison of the study's six methods.

Shrinkage is tuned by fitting on train and scoring on test. The best candidate is refitted on dev and
scored on validation, so validation rows never leak into model selection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from shrinkfit.functions.sql_text import double, string
from shrinkfit.models.effects import (
    GENRES,
    ITEM,
    ITEM_USER,
    ITEM_USER_GENRES,
    Candidate,
    EffectsModel,
    ModelFamily,
    Term,
    fit_and_score,
    fit_family,
)
from shrinkfit.operators.lookup import lookup
from shrinkfit.operators.ranking import flag_best
from shrinkfit.operators.splits import RatingSets
from shrinkfit.settings import ITEM_LAMBDA, SHARED_LAMBDA


def lambda_grid(first: float, last: float, step: float) -> tuple[float, ...]:
    """Return evenly spaced values, endpoints included, without accumulating floating-point error."""
    start, stop, stride = (Fraction(str(value)) for value in (first, last, step))
    if stride <= 0 or stop < start:
        raise ValueError(
            "a grid needs a positive step and must not end before it starts"
        )
    return tuple(
        float(start + index * stride) for index in range((stop - start) // stride + 1)
    )


@dataclass(frozen=True)
class Method:
    """A model specification: its effect terms, its tuning ``grid``, and the default lambda used when not tuned."""

    step: int
    label: str
    terms: tuple[Term, ...]
    grid: tuple[float, ...] = ()
    usual_lam: float = 0.0

    def candidate(self, lam: float) -> Candidate:
        """Return the candidate that applies ``lam`` to all of this method's terms."""
        return (lam,) * len(self.terms)


# The six methods, with the labels and shrinkage grids used in the published results.
MEAN = Method(1, "Just the average", ())
PLAIN_ITEM = Method(2, "Movie Effect Model", (ITEM,))
PLAIN_ITEM_USER = Method(3, "Movie + User Effect Model", ITEM_USER)
REGULARIZED_ITEM = Method(
    4, "Regularized Movie Effect Model", (ITEM,), lambda_grid(0, 5, 0.1), ITEM_LAMBDA
)
REGULARIZED_ITEM_USER = Method(
    5,
    "Regularized Movie + Regularized User Model",
    ITEM_USER,
    lambda_grid(3, 7, 0.1),
    SHARED_LAMBDA,
)
REGULARIZED_ITEM_USER_GENRES = Method(
    6,
    "Regularized Movie + Regularized User Effect Model + Reg. Genre",
    ITEM_USER_GENRES,
    lambda_grid(0, 6, 0.25),
    SHARED_LAMBDA,
)
PLAIN_METHODS = (MEAN, PLAIN_ITEM, PLAIN_ITEM_USER)
REGULARIZED_METHODS = (
    REGULARIZED_ITEM,
    REGULARIZED_ITEM_USER,
    REGULARIZED_ITEM_USER_GENRES,
)
ALL_METHODS = PLAIN_METHODS + REGULARIZED_METHODS


def sweep(
    train: DataFrame,
    test: DataFrame,
    methods: Sequence[Method] = REGULARIZED_METHODS,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Compute each method's test error over its grid and return ``step, grid_point, lam, rmse, is_best``.

    All methods and grid points share one pass over train per effect and one pass over test.
    A method without a grid is scored at its default lambda. ``movies`` supplies genres if the ratings lack them.
    """
    points = [
        (
            method.candidate(lam),
            {"step": method.step, "grid_point": point, "lam": double(lam)},
        )
        for method in methods
        for point, lam in enumerate(method.grid or [method.usual_lam], start=1)
    ]
    terms, catalogue = _resolve_fit_inputs(train, methods, movies)
    candidates = [candidate for candidate, _ in points]
    curves = fit_and_score(
        train,
        test,
        terms,
        candidates,
        catalogue,
        lambda family, df: family.errors(df, points),
    )
    return flag_best(curves.drop("n"), "rmse", ties=["lam"], per=["step"])


def get_best_grid_points(curves: DataFrame) -> dict[int, Row]:
    """Return the lowest-RMSE grid point per step from ``sweep`` output. Empty if there were no test rows."""
    return {point.step: point for point in curves.where("is_best").collect()}


def select_lambdas(
    methods: Sequence[Method], best_points: Mapping[int, Row]
) -> dict[Method, float | None]:
    """Select each method's lambda: from its best grid point if it has a grid, otherwise its default."""
    lams = {method: None if method.grid else method.usual_lam for method in methods}
    return lams | {
        method: best_points[method.step].lam
        for method in methods
        if method.step in best_points
    }


@dataclass(frozen=True)
class FittedMethods:
    """Methods fitted together, each with its own lambda. A method whose lambda is None has no model."""

    family: ModelFamily
    lams: Mapping[Method, float | None]

    def errors(self, holdout: DataFrame, n_scorings: int = 1) -> DataFrame:
        """Score all methods in one pass and return ``step, method, lam, mu, n, rmse``.

        ``n_scorings`` is the number of scoring passes in the job, which share a single broadcast budget.
        """
        return self.errors_of_attached(
            lookup(
                holdout, *(table.shared_by(n_scorings) for table in self.family.tables)
            )
        )

    def errors_of_attached(self, joined_df: DataFrame) -> DataFrame:
        """Like ``errors``, but for rows already joined to the fitted lookup tables."""
        points, mu = [], double(self.family.mu)
        for method, lam in self.lams.items():
            labels = {
                "step": method.step,
                "method": string(method.label),
                "lam": double(lam),
                "mu": mu,
            }
            points.append((None if lam is None else method.candidate(lam), labels))
        return self.family.errors(joined_df, points)

    def model(self, method: Method) -> EffectsModel | None:
        """Return a standalone model for saving or prediction, or None if the method has no lambda."""
        return (
            None
            if self.lams[method] is None
            else self.family.model(self.lams[method], len(method.terms))
        )


def fit_methods(
    train: DataFrame,
    lams: Mapping[Method, float | None],
    movies: DataFrame | None = None,
) -> FittedMethods:
    """Fit each method with its given lambda, sharing one pass per effect."""
    terms, catalogue = _resolve_fit_inputs(train, list(lams), movies)
    return FittedMethods(
        fit_family(train, terms, _build_candidates(lams), catalogue), lams
    )


def evaluate(
    train: DataFrame,
    holdout: DataFrame,
    lams: Mapping[Method, float | None],
    movies: DataFrame | None = None,
    n_scorings: int = 1,
) -> DataFrame:
    """Fit and score each method with its given lambda and return ``step, method, lam, mu, n, rmse``."""

    def compute_errors(family: ModelFamily, joined_df: DataFrame) -> DataFrame:
        return FittedMethods(family, lams).errors_of_attached(joined_df)

    terms, catalogue = _resolve_fit_inputs(train, list(lams), movies)
    return fit_and_score(
        train,
        holdout,
        terms,
        _build_candidates(lams),
        catalogue,
        compute_errors,
        n_scorings,
    )


def compare(
    sets: RatingSets,
    methods: Sequence[Method] = ALL_METHODS,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Tune, refit on dev, score on validation and return ``step, method, lam, test_rmse, mu, n, rmse``.

    If the test set is empty, methods with a grid cannot be tuned and get a null lambda and error.
    """
    tunable_methods = [method for method in methods if method.grid]
    best_points = (
        get_best_grid_points(
            sweep(sets["train"], sets["test"], tunable_methods, movies)
        )
        if tunable_methods
        else {}
    )
    lams = select_lambdas(methods, best_points)
    test_rmse_sql = "".join(
        f"IF(step = {step}, {double(point.rmse)}, NULL), "
        for step, point in best_points.items()
    )
    return evaluate(sets["dev"], sets["validation"], lams, movies).selectExpr(
        "step",
        "method",
        "lam",
        f"coalesce({test_rmse_sql}{double(None)}) AS test_rmse",
        "mu",
        "n",
        "rmse",
    )


def _build_candidates(lams: Mapping[Method, float | None]) -> list[Candidate]:
    return [method.candidate(lam) for method, lam in lams.items() if lam is not None]


def _resolve_fit_inputs(
    ratings: DataFrame, methods: Sequence[Method], movies: DataFrame | None
) -> tuple[tuple[Term, ...], DataFrame | None]:
    """Return the terms that cover all methods, plus the catalogue if genres are needed and the ratings lack them."""
    terms = max((method.terms for method in methods), key=len)
    if any(method.terms != terms[: len(method.terms)] for method in methods):
        raise ValueError(
            "methods that are fitted together must add their effects in the same order"
        )
    needs_genres = GENRES in terms and GENRES.key not in ratings.columns
    if needs_genres and movies is None:
        raise ValueError("a genre effect needs movies, or ratings with a genres column")
    return terms, movies.select("item_id", "genres") if needs_genres else None
