"""Helpers for generating Spark SQL expression strings.

A parameter sweep has hundreds of near-identical expressions. Passing them as SQL strings takes one
JVM call each, compared with dozens through the Column API.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping


def double(value: float | None) -> str:
    """Format ``value`` as a DOUBLE literal with no loss of precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def string(value: str) -> str:
    """Format ``value`` as a STRING literal. Also escapes dollar signs to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def inline_rows(rows: Iterable[Mapping[str, object]]) -> str:
    """Build a generator that explodes each input row into ``rows``, each mapping column names to SQL expressions."""
    structs = (
        ", ".join(f"{string(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )
