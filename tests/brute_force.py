"""Brute-force reference implementations of the library's computations, on lists of (user, item, rating, ts)."""

import hashlib
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def regularized_means(pairs, lam: float) -> dict:
    return {
        key: sum(values) / (len(values) + lam)
        for key, values in group_by_key(pairs).items()
    }


def fit(rows, lam: float = 4.6):
    """Return the global mean, the item effects and the user effects."""
    mu = sum(row[2] for row in rows) / len(rows)
    item_effects = regularized_means(
        ((item, rating - mu) for _, item, rating, _ in rows), lam
    )
    user_effects = regularized_means(
        ((user, rating - mu - item_effects[item]) for user, item, rating, _ in rows),
        lam,
    )
    return mu, item_effects, user_effects


def fit_predictor(rows, genres: dict, lam: float = 4.6):
    """Return a function mapping (user, item) to the global mean and the item, user and genre effects (0 if missing)."""
    mu, item_effects, user_effects = fit(rows, lam)
    genre_residuals = (
        (genres.get(item), rating - mu - item_effects[item] - user_effects[user])
        for user, item, rating, _ in rows
    )
    genre_effects = regularized_means(genre_residuals, lam)
    return lambda user, item: (
        mu,
        item_effects.get(item, 0),
        user_effects.get(user, 0),
        genre_effects.get(genres.get(item), 0),
    )


def residuals(train, holdout, lam: float = 4.6) -> list[tuple]:
    """Return (user, item, residual) for each holdout row whose user and item appear in the training set."""
    mu, item_effects, user_effects = fit(train, lam)
    known_rows = (
        row for row in holdout if row[0] in user_effects and row[1] in item_effects
    )
    return [
        (user, item, rating - mu - item_effects[item] - user_effects[user])
        for user, item, rating, _ in known_rows
    ]


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def ticket(row, seed: int) -> str:
    user, item, rating, ts = row
    return hashlib.md5(
        f"{seed}|{user}|{item}|{ts}|{int(2 * rating)}".encode()
    ).hexdigest()


def stratified_sample(rows, seed: int, fraction: str = "0.1") -> list[tuple]:
    """Return each row with its stratum and a flag indicating whether it was sampled."""
    boundaries = set(
        np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1]).tolist()
    )
    return [
        (*row, stratum, rank < len(stratum_rows) * Fraction(fraction))
        for stratum, stratum_rows in group_by_key(
            (max(1, sum(boundary < row[2] for boundary in boundaries)), row)
            for row in rows
        ).items()
        for rank, row in enumerate(sorted(stratum_rows, key=lambda r: ticket(r, seed)))
    ]


def nested_split(rows) -> list[tuple]:
    labelled_rows = []
    for seed, label in ((1, "validation"), (2, "test")):
        flagged_rows = stratified_sample(rows, seed)
        users, items = (
            {row[col_idx] for row in flagged_rows if not row[-1]} for col_idx in (0, 1)
        )
        holdout_mask = [
            row[-1] and row[0] in users and row[1] in items for row in flagged_rows
        ]
        labelled_rows += [
            (*row[:4], label)
            for row, is_holdout in zip(flagged_rows, holdout_mask)
            if is_holdout
        ]
        rows = [
            row[:4]
            for row, is_holdout in zip(flagged_rows, holdout_mask)
            if not is_holdout
        ]
    return labelled_rows + [(*row, "train") for row in rows]


def fit_ridge(feature_rows, targets, lam: float = 4.6) -> dict:
    """Fit a ridge regression on multi-hot encoded feature names and return the weight of each feature."""
    feature_names = sorted({name for row in feature_rows for name in row})
    design = np.array(
        [[name in row for name in feature_names] for row in feature_rows], float
    )
    weights = np.linalg.solve(
        design.T @ design + lam * np.eye(len(feature_names)),
        design.T @ np.array(targets),
    )
    return dict(zip(feature_names, weights.tolist()))
