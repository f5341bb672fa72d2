"""Hot key detection and salting for shuffles on skewed keys."""

from __future__ import annotations

from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from shrinkfit.sources.scratch import checkpoint_with_totals

# A hot key is split into salt buckets of about this many rows. Hot keys are detected in a sample,
# which only affects partitioning and never changes a result.
HOT_KEY_ROWS = 50_000
HOT_KEY_SAMPLE = 0.005
# At or above this row count, each key spans so many tasks that map-side aggregation has little to combine.
SCATTERED_FROM_ROWS = 50_000_000

# A fit shuffles the same rows once per effect, so cache the salting to avoid sampling them each time.
_salting_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], Salting]] = (
    WeakKeyDictionary()
)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Salting:
    """Splits keys that are too frequent for one task by adding a second key column, ``_salt``.

    ``hot_keys`` holds each hot key's hash and salt count. It has at most four rows per shuffle
    partition, so it can be broadcast, and any key left out has under a quarter of an average
    partition's rows. No salt is added if there are no hot keys.
    """

    key: tuple[str, ...]
    key_hash: Column
    hot_keys: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, *key: str) -> Salting:
        """Detect the hot keys of ``rows`` from a sample, caching the result."""
        cached_saltings = _salting_cache.setdefault(rows, {})
        if key not in cached_saltings:
            sample_df = rows.select(*key).sample(HOT_KEY_SAMPLE, seed=0)
            cached_saltings[key] = cls.by_weight(
                sample_df, lit(1 / HOT_KEY_SAMPLE), *key
            )
        return cached_saltings[key]

    @classmethod
    def by_weight(cls, rows: DataFrame, weight: Column, *key: str) -> Salting:
        """Detect hot keys from weighted rows, each representing ``weight`` rows of the data to be shuffled."""
        # Equal numbers of different types hash differently, so cast every table's key to the types in ``rows``.
        key_hash = xxhash64(
            *(col(column).try_cast(rows.schema[column].dataType) for column in key)
        )
        key_counts_df = rows.groupBy(key_hash.alias("_key_hash")).agg(
            F.sum(weight).alias("count")
        )
        n_salts_sql = f"ceil(count / {HOT_KEY_ROWS})"
        limit = 4 * get_shuffle_partitions(rows)
        top_keys_df = (
            key_counts_df.where(f"{n_salts_sql} > 1")
            .orderBy(desc("count"))
            .limit(limit)
        )
        hot_keys_df, totals = checkpoint_with_totals(
            top_keys_df.selectExpr(
                "_key_hash", f"int(least({n_salts_sql}, {limit})) AS _salts"
            ),
            n="count(*)",
        )
        return cls(key, key_hash, hot_keys_df if totals["n"] else None)

    @property
    def salted_key(self) -> tuple[str, ...]:
        """The columns to shuffle by."""
        return self.key if self.hot_keys is None else (*self.key, "_salt")

    def above(self, n_rows: float) -> Salting:
        """Restrict the salting to keys that may have more than ``n_rows`` rows."""
        if self.hot_keys is None:
            return self
        hot_keys_df = self.hot_keys.where(
            col("_salts")
            >= min(n_rows / HOT_KEY_ROWS, 4 * get_shuffle_partitions(self.hot_keys))
        )
        return Salting(
            self.key, self.key_hash, None if hot_keys_df.isEmpty() else hot_keys_df
        )

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        if self.hot_keys is None:
            return rows.limit(0)
        return rows.join(
            broadcast(self.hot_keys), self.key_hash == col("_key_hash"), "left_semi"
        )

    def other_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key, the complement of ``hot_rows``."""
        if self.hot_keys is None:
            return rows
        return rows.join(
            broadcast(self.hot_keys), self.key_hash == col("_key_hash"), "left_anti"
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt by input partition id, which also separates duplicate rows and is deterministic across task retries."""
        return self._salted(rows, "spark_partition_id() % coalesce(_salts, 1)")

    def spread_by(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Salt by a hash of other columns, which is deterministic across jobs regardless of partitioning."""
        return self._salted(
            rows, f"pmod(xxhash64({', '.join(columns)}), coalesce(_salts, 1))"
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key, so that it joins to every row of that key from ``spread``."""
        return self._salted(table, "explode(sequence(0, coalesce(_salts, 1) - 1))")

    def _salted(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        if self.hot_keys is None:
            return rows
        joined_df = rows.withColumn("_key_hash", self.key_hash).join(
            broadcast(self.hot_keys), "_key_hash", "left"
        )
        return joined_df.selectExpr(*rows.columns, f"{salt_sql} AS _salt")


def should_repartition(n_rows: int) -> bool:
    """Return whether ``n_rows`` is large enough to repartition by key before a wide aggregation."""
    return n_rows >= SCATTERED_FROM_ROWS


def repartition_by_key(
    rows: DataFrame, key: str, source: DataFrame, n_rows: int
) -> DataFrame:
    """Repartition large inputs by ``key`` before an aggregation whose output is much wider than its input rows.

    Spark partially aggregates before it shuffles. If a task holds one row per user, that expands each
    narrow rating into dozens of sums and shuffles those, so shuffling the ratings first is far cheaper.
    Hot keys stay split by salt; they are sampled from ``source``, the ``n_rows`` rows before any join.
    """
    if not should_repartition(n_rows):
        return rows
    salting = Salting.of(source, key)
    return salting.spread(rows).repartition(*salting.salted_key).drop("_salt")
