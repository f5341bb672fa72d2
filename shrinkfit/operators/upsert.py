"""Merge-on-read upserts into a saved table, with write cost proportional to batch size rather than table size.

Rows are hash-partitioned into buckets by key, and a batch writes only to the buckets it affects. In each one it
appends a new layer, compacting into it any previous layers that are not much larger (as in an LSM tree). A bucket
therefore has a logarithmic number of layers, and its base layer is rewritten only when the changes approach its size.

A key lookup scans the matching buckets in full, which becomes a full table scan once keys outnumber buckets. Streaming
jobs therefore keep the aggregates of large tables in Spark's state store, and only write here. For a large table, only
rows that pass a Bloom filter on the requested or changed keys are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from shrinkfit.operators.frames import is_estimated_small
from shrinkfit.operators.lookup import semi_join, sieve
from shrinkfit.operators.skew import Salting
from shrinkfit.sources.saved import VersionedTable
from shrinkfit.sources.scratch import (
    COMPACT_WRITE_OPTIONS,
    checkpoint,
    checkpoint_with_totals,
    write_unsorted,
)

BUCKET_ROWS = 4_000_000
# Each version's metadata lists the layers of every bucket, so cap the count. Beyond it, buckets grow in size instead.
MAX_BUCKETS = 16_384
# Rebucket the table when it needs more than this multiple of its current bucket count.
MAX_GROWTH = 4
# Compact the previous layer into a new one as long as it has at most this multiple of the new layer's rows.
MERGE_RATIO = 2

# A bucket's layers as (folder, row count) pairs, oldest first.
Layers = list[tuple[str, int]]


class KeyedTable(VersionedTable):
    """A table with one row per key. Upserts write the changed rows, and reads merge them with the base data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.stored_schema = StructType(list(self.schema)).add("_batch", "long")

    @property
    def layer_pattern(self) -> str:
        """Glob matching every layer folder ever written. For each key, the row with the highest ``_batch`` is current."""
        return f"{self.versions.path}/*/*/bucket=*"

    def load(self, before: int | None = None) -> DataFrame:
        """Load the current snapshot, or the snapshot before a given batch, as needed to replay that batch."""
        return self._current(self._buckets(before)).drop("_batch")

    def unchanged_since(self, batch: int) -> DataFrame:
        """Return the current rows that were last written before ``batch``."""
        return (
            self._current(self._buckets()).where(col("_batch") < batch).drop("_batch")
        )

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the stored rows for ``keys``. Reads only their buckets, and avoids shuffling them for few keys."""
        buckets = self._buckets(before)
        if len(buckets) > 1:
            buckets = [
                buckets[bucket] for bucket in self._rows_per_bucket(keys, len(buckets))
            ]
        stored = self._current(buckets).drop("_batch")
        if _count_rows(buckets) > BUCKET_ROWS:
            # Checkpoint so the Bloom filter is sent only once, since the exact join may scan its input twice.
            stored = checkpoint(sieve(stored, keys, keys.count(), *self.key)[0])
        return semi_join(stored, keys, *self.key) if any(buckets) else stored

    def upsert(self, changes: DataFrame, batch: int | None = None) -> None:
        """Insert or replace rows. ``changes`` must have one row per key. Rewriting a batch is idempotent."""
        batch = self.versions.next_number() if batch is None else batch
        with_batch_id = changes.selectExpr(*self.schema.names, f"{batch}L AS _batch")
        rows, buckets = self._next_layers(with_batch_id, self._buckets(batch))
        rows = rows.withColumn("bucket", self._bucket(len(buckets)))
        self._publish(
            rows.hint("rebalance", "bucket") if len(buckets) > 1 else rows,
            buckets,
            batch,
        )

    def fill(self, rows: DataFrame, **aggregations: str) -> None:
        """Initialize the table from rows that may have duplicate keys. ``aggregations`` maps non-key columns to SQL aggregates.

        Rows are repartitioned by bucket before they are aggregated, which takes one shuffle instead of two.
        """
        if self.exists():
            raise ValueError(f"{self.versions.path} already holds a table")
        agg_exprs = [expr(sql).alias(name) for name, sql in aggregations.items()]
        n_buckets = _compute_bucket_count(rows.count())
        if n_buckets == 1 or Salting.of(rows, *self.key).hot_keys is not None:
            return self.upsert(rows.groupBy(self.key).agg(*agg_exprs))
        n_tasks = n_buckets * max(
            math.ceil(self.spark.sparkContext.defaultParallelism / n_buckets), 2
        )
        repartitioned = rows.withColumn(
            "_task", self._bucket(n_tasks).cast("int")
        ).repartitionById(n_tasks, "_task")
        aggregated = repartitioned.groupBy("_task", *self.key).agg(*agg_exprs)
        with_batch_id = aggregated.selectExpr(
            *self.schema.names, "0L AS _batch", f"_task % {n_buckets} AS bucket"
        )
        self._publish(with_batch_id, [[] for _ in range(n_buckets)], 0)

    def accumulate(self, partials: DataFrame, batch: int, **aggregations: str) -> None:
        """Merge one batch's partial aggregates into the table.

        ``aggregations`` maps each stored column to a SQL aggregate over a key's existing row and its partials.
        """
        if self.versions.latest(batch):
            partials = checkpoint(partials)
            partials = (
                self.rows_for(partials, before=batch)
                .select(*partials.columns)
                .unionByName(partials)
            )
        merged = partials.groupBy(self.key).agg(
            *(expr(sql).alias(name) for name, sql in aggregations.items())
        )
        self.upsert(merged, batch)

    def _buckets(self, before: int | None = None) -> list[Layers]:
        return self.versions.note(before) or []

    def _next_layers(
        self, changes: DataFrame, buckets: list[Layers]
    ) -> tuple[DataFrame, list[Layers]]:
        """Return the rows to write (``changes`` plus any compacted layers) and the existing layers to retain."""
        if not buckets and is_estimated_small(changes):
            return changes, [[]]
        changes, totals = checkpoint_with_totals(changes, n="count(*)")
        target_n_buckets = _compute_bucket_count(totals["n"] + _count_rows(buckets))
        if target_n_buckets > MAX_GROWTH * len(buckets):
            to_compact, buckets = buckets, [[] for _ in range(target_n_buckets)]
        else:
            change_counts = (
                self._rows_per_bucket(changes, len(buckets))
                if len(buckets) > 1
                else {0: totals["n"]}
            )
            to_compact = [
                _pop_layers_to_compact(buckets[bucket], n)
                for bucket, n in change_counts.items()
            ]
        return (
            self._newest(changes.unionByName(self._rows_of(to_compact)))
            if any(to_compact)
            else changes
        ), buckets

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(
            xxhash64(
                *(col(name).cast(self.schema[name].dataType) for name in self.key)
            ),
            n_buckets,
        )

    def _rows_per_bucket(self, rows: DataFrame, n_buckets: int) -> dict[int, int]:
        return dict(rows.groupBy(self._bucket(n_buckets)).count().collect())

    def _publish(self, rows: DataFrame, buckets: list[Layers], batch: int) -> None:
        """Commit a new version that appends ``rows`` as the newest layer of their ``bucket``."""
        with self.versions.publish(batch, note=buckets) as folder:
            for bucket, n in self._write_layers(rows, len(buckets), folder).items():
                buckets[bucket].append((f"{self._part(folder)}/bucket={bucket}", n))

    def _write_layers(
        self, rows: DataFrame, n_buckets: int, folder: str
    ) -> dict[int, int]:
        """Write one partition folder per non-empty bucket, and return the row count of each."""
        observation = Observation()
        write_unsorted(
            rows.observe(observation, count("*").alias("n")),
            folder,
            "bucket",
            **COMPACT_WRITE_OPTIONS,
        )
        if n_buckets == 1 and observation.get["n"]:
            return {0: observation.get["n"]}
        return dict(
            self.spark.read.schema(rows.schema)
            .parquet(folder)
            .groupBy("bucket")
            .count()
            .collect()
        )

    def _rows_of(self, buckets: Iterable[Layers]) -> DataFrame:
        return self._read(
            (folder for layers in buckets for folder, _ in layers), self.stored_schema
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(self.key)
            .agg(max_by(struct(*rows.columns), "_batch").alias("_row"))
            .select("_row.*")
        )

    def _current(self, buckets: Sequence[Layers]) -> DataFrame:
        base = self._rows_of(layers[:1] for layers in buckets)
        max_layers = max(map(len, buckets), default=0)
        if max_layers < 2:
            return base
        changes = self._rows_of(layers[1:] for layers in buckets)
        join_condition = expr(
            " AND ".join(f"{column} <=> _changed_{column}" for column in self.key)
        )
        changed_keys = changes.selectExpr(
            *(f"{column} AS _changed_{column}" for column in self.key)
        )
        possibly_changed = base
        known_unchanged = base.limit(0)
        # Bloom filtering scans the base twice, so skip it when the changes are small enough for Spark to broadcast.
        if (
            n_changed := _count_rows(layers[1:] for layers in buckets)
        ) > BUCKET_ROWS // 16:
            possibly_changed, known_unchanged = sieve(
                base, changes, n_changed, *self.key
            )
        unchanged = known_unchanged.union(
            possibly_changed.join(changed_keys, join_condition, "left_anti")
        )
        return unchanged.unionByName(
            self._newest(changes) if max_layers > 2 else changes
        )


def _count_rows(buckets: Iterable[Layers]) -> int:
    return sum(n for layers in buckets for _, n in layers)


def _compute_bucket_count(n_rows: int) -> int:
    return min(max(math.ceil(n_rows / BUCKET_ROWS), 1), MAX_BUCKETS)


def _pop_layers_to_compact(layers: Layers, n_rows: int) -> Layers:
    """Remove and return the newest layers that should be compacted into a new layer of ``n_rows`` rows."""
    to_compact = []
    while layers and layers[-1][1] <= MERGE_RATIO * n_rows:
        to_compact.append(layers.pop())
        n_rows += to_compact[-1][1]
    return to_compact
