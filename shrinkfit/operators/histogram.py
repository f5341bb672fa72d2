"""Histograms as DataFrames with columns ``bin, lo, hi, n``.

For b bins the width is (max - min) / (b - 1). Bin k is centred on k * width and is right-closed,
except that a minimum on an edge goes to the bin above. Empty bins between the minimum and maximum are kept.
If all values are equal, there is a single bin 0 with both edges at that value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from shrinkfit.functions.sql_text import double, inline_rows, string
from shrinkfit.sources.scratch import checkpoint_with_totals

# Values within this fraction of a bin width snap to the edge, so floating-point error can't change their bin.
EDGE_TOLERANCE = 1e-8


def compute_histogram(df: DataFrame, value: Column | str, bins: int) -> DataFrame:
    """Bin the non-null values of one column."""
    return compute_histograms(df, {"only": (value, bins)}).drop("chart").orderBy("bin")


def compute_histograms(
    df: DataFrame, charts: Mapping[str, tuple[Column | str, int]]
) -> DataFrame:
    """Bin several columns in two shared passes. ``charts`` maps each chart name to a column and a bin count."""
    columns = {chart: f"value_{index}" for index, chart in enumerate(charts)}
    values, ranges = checkpoint_with_totals(
        df.select(*(value for value, _ in charts.values())).toDF(*columns.values()),
        **{
            f"{agg}_{column}": f"double({agg}({column}))"
            for column in columns.values()
            for agg in ("min", "max")
        },
    )
    bin_specs = {
        chart: _BinSpec(
            ranges[f"min_{column}"], ranges[f"max_{column}"], charts[chart][1]
        )
        for chart, column in columns.items()
        if ranges[f"min_{column}"] is not None
    }
    if not bin_specs:
        return df.sparkSession.createDataFrame(
            [], "chart STRING, bin BIGINT, lo DOUBLE, hi DOUBLE, n BIGINT"
        )
    binning_sql = inline_rows(
        {"chart": string(chart), "bin": spec.bin_sql(columns[chart])}
        for chart, spec in bin_specs.items()
    )
    counts = (
        values.selectExpr(binning_sql)
        .groupBy("chart", "bin")
        .agg(count("*").alias("n"))
    )
    all_bins = reduce(
        DataFrame.union,
        (
            df.sparkSession.range(
                spec.first, spec.last + 1, numPartitions=1
            ).selectExpr(
                f"{string(chart)} AS chart",
                "id AS bin",
                f"{spec.edge_sql(-0.5)} AS lo",
                f"{spec.edge_sql(0.5)} AS hi",
            )
            for chart, spec in bin_specs.items()
        ),
    )
    return all_bins.join(counts, ["chart", "bin"], "left").fillna({"n": 0})


class _BinSpec:
    """Equal-width bins covering a range of values."""

    def __init__(self, lowest: float, highest: float, bins: int):
        if bins < 2:
            raise ValueError("a histogram needs at least two bins")
        self.lowest = lowest
        self.width = (highest - lowest) / (bins - 1)
        self.first = (
            math.floor(lowest / self.width + 0.5 + EDGE_TOLERANCE) if self.width else 0
        )
        self.last = (
            math.ceil(highest / self.width - 0.5 - EDGE_TOLERANCE) if self.width else 0
        )

    def bin_sql(self, value: str) -> str:
        bin_index = (
            f"ceil({value} / {double(self.width)} - 0.5D - {double(EDGE_TOLERANCE)})"
            if self.width
            else "0L"
        )
        return f"IF({value} IS NULL, NULL, greatest({bin_index}, {self.first}L))"

    def edge_sql(self, offset: float) -> str:
        return (
            f"(id + {double(offset)}) * {double(self.width)}"
            if self.width
            else double(self.lowest)
        )
