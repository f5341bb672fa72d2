"""Range bucketing for integer columns, with O(log n) bucket lookup."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_union,
    coalesce,
    get,
    lit,
    percentile_approx,
    split,
    when,
)

# The relative error in a bucket's row count is roughly the inverse of this factor.
_QUANTILE_ACCURACY_FACTOR = 10


def quantile_boundaries(column: Column | str, n_buckets: int) -> Column:
    """Aggregate a column into the distinct, ascending lower bounds of ``n_buckets`` roughly equal-sized buckets."""
    probabilities = _array_literal((n / n_buckets for n in range(n_buckets)), "double")
    boundaries = array_union(
        array(F.min(column)),
        percentile_approx(column, probabilities, _QUANTILE_ACCURACY_FACTOR * n_buckets),
    )
    return coalesce(boundaries, array())


def search_sorted(boundaries: Sequence[int], value: Column) -> Column:
    """Count the sorted ``boundaries`` that are <= ``value`` using binary search. Returns 0 for a null value."""

    def search_step(count: Column, step: Column) -> Column:
        return when(
            boundary_at(boundaries, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(
        _array_literal(
            (2**n for n in reversed(range(len(boundaries).bit_length()))), "int"
        ),
        lit(0),
        search_step,
    )


def boundary_at(boundaries: Sequence[int], index: Column) -> Column:
    """Return the boundary at a zero-based index, or null if the index is out of range."""
    return get(_array_literal(boundaries, "bigint"), index)


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from a single string that Spark constant-folds, avoiding one JVM call per element."""
    return array_remove(split(lit(" ".join(map(str, values))), " "), "").cast(
        f"array<{element_type}>"
    )
