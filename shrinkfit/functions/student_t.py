"""Critical values of Student's t distribution, which Spark SQL does not provide."""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def _central_probability(t: float, dof: int) -> float:
    """Compute P(|T| <= t). Substituting t = sqrt(dof) * tan(angle) reduces the density to a power of the cosine."""
    angle = math.atan(t / math.sqrt(dof))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return (
        scale * angle * float(_WEIGHTS @ np.cos(angle * (_NODES + 1) / 2) ** (dof - 1))
    )


def critical_value(confidence_level: float, dof: int) -> float:
    """Return the two-sided critical value for ``confidence_level`` with ``dof`` degrees of freedom."""
    if not 0 < confidence_level < 1 or dof < 1:
        raise ValueError("level must lie between 0 and 1, and degrees be at least 1")
    low, high = 0.0, 1.0
    while _central_probability(high, dof) < confidence_level:
        low, high = high, 2 * high
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _central_probability(mid, dof) < confidence_level
            else (low, mid)
        )
    return high
