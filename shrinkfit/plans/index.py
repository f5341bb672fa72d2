"""Registry of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shrinkfit.plans import (
    comparison,
    distributions,
    effects,
    evaluation,
    genres,
    loading,
    prediction,
    recommendation,
    shrinkage,
    splitting,
    streams,
    upkeep,
)

TOPICS = (
    loading,
    splitting,
    effects,
    comparison,
    shrinkage,
    prediction,
    evaluation,
    recommendation,
    distributions,
    genres,
    upkeep,
    streams,
)


@dataclass(frozen=True)
class NamedQuery:
    """A query function and its equivalent DuckDB SQL, or ``None`` if it cannot be expressed in SQL."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def saves_output(self) -> bool:
        """Whether the query takes an ``output_dir``."""
        return "output_dir" in inspect.signature(self.run).parameters


def get_named_queries() -> dict[str, NamedQuery]:
    """Return a query for each public function defined in the ``TOPICS`` modules, keyed by function name."""
    return {
        name: NamedQuery(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
