"""Skew-tolerant many-to-one left joins.

Every join between rating rows and a per-key table goes through ``lookup``. The table's size is
measured first. A small table is broadcast, which avoids shuffling the ratings. A larger one uses
a shuffle join, with hot keys salted across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StringType, StructField

from shrinkfit.operators.skew import (
    Salting,
    repartition_by_key,
    should_repartition,
    get_shuffle_partitions,
)
from shrinkfit.sources.scratch import checkpoint_with_totals

# spark.sql.autoBroadcastJoinThreshold is meant for compressed file sizes. Scale it by this factor
# to get the in-memory size limit (80 MB by default), capped at MAX_BROADCAST_BYTES.
MEMORY_PER_FILE_BYTE = 8
MAX_BROADCAST_BYTES = 512 * 2**20
# Use a shuffle hash join up to this table size per task, and a sort-merge join above it.
MAX_HASHED_BYTES_PER_TASK = 64 * 2**20
# Pre-partitioned facts are split into blocks (partitions) of at most about BLOCK_ROWS rows. A hash join is used
# while the table's size per block stays within MAX_HASHED_BYTES_PER_BLOCK.
BLOCK_ROWS = 10_000_000
MAX_HASHED_BYTES_PER_BLOCK = 256 * 2**20
BLOCK_COLUMN = "_block"
# Approximate number of tables joined in an iterative fit. They share one broadcast budget.
REPEATED_JOINS = 32
# Bloom filter sizing: keys per 64-bit word, and the in-memory size of one word as a broadcast row.
KEYS_PER_WORD = 8
_WORD_BYTES = 32


@dataclass(frozen=True)
class LookupTable:
    """A table with at most one row per key, plus its size statistics. Null is a valid key value."""

    rows: DataFrame
    key: tuple[str, ...]
    totals: Mapping[str, Any]
    n_sharing: int = 1

    @classmethod
    def store(cls, rows: DataFrame, *key: str, **totals: str) -> LookupTable:
        """Checkpoint a table, computing its size statistics and the SQL aggregates ``totals`` in the same pass."""
        checkpointed_df, stats = checkpoint_with_totals(
            rows, **_build_stats_aggregates(rows, key), **totals
        )
        return cls(checkpointed_df, key, stats)

    @classmethod
    def measure(cls, rows: DataFrame, *key: str) -> LookupTable:
        """Compute size statistics for a table that is already cheap to read, such as a saved one."""
        stats_df = rows.selectExpr(
            *(
                f"{sql} AS {name}"
                for name, sql in _build_stats_aggregates(rows, key).items()
            )
        )
        return cls(rows, key, stats_df.collect()[0].asDict())

    def select(self, *columns: Column | str) -> LookupTable:
        """Select the key and the given columns. New columns must be fixed-width, or the size would be unknown."""
        return replace(self, rows=self.rows.select(*self.key, *columns))

    def where(self, condition: str, n_rows: int | None = None) -> LookupTable:
        """Filter the table. Pass ``n_rows`` if an upper bound on the filtered row count is known."""
        max_rows = self.n_rows if n_rows is None else min(n_rows, self.n_rows)
        return replace(
            self,
            rows=self.rows.where(condition),
            totals={**self.totals, "n_rows": max_rows},
        )

    def shared_by(self, n_joins: int) -> LookupTable:
        """Split the broadcast budget across ``n_joins`` similar tables, since all broadcasts go through the driver."""
        return replace(self, n_sharing=n_joins)

    def narrowed_to(self, batch_df: DataFrame) -> LookupTable:
        """Prune the table to the keys in a small batch, so that a large table is scanned rather than shuffled."""
        if self.fits_broadcast or not set(self.key) <= set(batch_df.columns):
            return self
        return LookupTable.store(semi_join(self.rows, batch_df, *self.key), *self.key)

    def keyed_by(self, *key: str) -> LookupTable:
        """Return the same rows with a different join key, which must also be unique."""
        return replace(self, key=key)

    def renamed(self, **names: str) -> LookupTable:
        """Return the table with the given columns renamed. They must be fixed-width."""
        key = tuple(names.get(column, column) for column in self.key)
        return replace(self, rows=self.rows.withColumnsRenamed(names), key=key)

    @property
    def values(self) -> list[str]:
        """The non-key columns, which a lookup adds to the facts."""
        return [column for column in self.rows.columns if column not in self.key]

    @property
    def n_rows(self) -> int:
        """The row count, or an upper bound on it after ``where``."""
        return self.totals["n_rows"]

    @property
    def n_bytes(self) -> int:
        """The estimated uncompressed size, including hash table overhead."""
        variable_bytes = sum(
            self.totals[f"bytes_of_{field.name}"]
            for field in self.rows.schema
            if _variable_width_bytes_sql(field)
        )
        return self.n_rows * 8 * (len(self.rows.columns) + 2) + variable_bytes

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast. False if the session has disabled broadcast joins."""
        return self.n_bytes * self.n_sharing <= _get_broadcast_limit(self.rows)


def _get_broadcast_limit(rows: DataFrame) -> int:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return min(threshold * MEMORY_PER_FILE_BYTE, MAX_BROADCAST_BYTES)


def _variable_width_bytes_sql(field: StructField) -> str:
    """Return SQL for a value's size beyond its eight-byte slot, or an empty string for fixed-width types."""
    is_array = isinstance(field.dataType, ArrayType)
    size_terms = [f"8L * array_size({field.name}) + 16"] if is_array else []
    if isinstance(
        field.dataType.elementType if is_array else field.dataType, StringType
    ):
        size_terms.append(f"octet_length(string({field.name})) + 8L")
    return " + ".join(size_terms)


def _build_stats_aggregates(rows: DataFrame, key: Sequence[str]) -> dict[str, str]:
    return {
        "n_rows": "count(*)",
        "has_null_key": f"count_if({' OR '.join(f'{column} IS NULL' for column in key)}) > 0",
        **{
            f"bytes_of_{field.name}": f"coalesce(sum({size_sql}), 0)"
            for field in rows.schema
            if (size_sql := _variable_width_bytes_sql(field))
        },
    }


def lookup(
    facts: DataFrame,
    *tables: LookupTable,
    hot_keys: Callable[..., Salting] | None = None,
) -> DataFrame:
    """Left join each table to ``facts``, adding null values for unmatched keys.

    No row is dropped or duplicated. A table may be keyed by a column that an earlier table adds. For facts that are
    expensive or impossible to sample, such as a stream, pass ``hot_keys`` to supply the salting for each join key.
    """
    joined_df = facts
    join_order = _plan_join_order(tables)
    for table in (tables[index] for index in join_order):
        joined_df = joined_df.drop(*table.values)
        if table.fits_broadcast:
            joined_df = _left_join(
                joined_df,
                broadcast(table.rows),
                table.key,
                table.totals["has_null_key"],
            )
        else:
            # Sample the original facts if they have the join key, to avoid running the earlier joins twice.
            sample_source_df = (
                facts if set(table.key) <= set(facts.columns) else joined_df
            )
            salting = (
                hot_keys(*table.key)
                if hot_keys
                else Salting.of(sample_source_df, *table.key)
            )
            joined_df = _salted_shuffle_join(salting.spread(joined_df), table, salting)
    if join_order == sorted(join_order):
        return joined_df
    columns = facts.columns
    for table in tables:
        columns = [
            column for column in columns if column not in table.values
        ] + table.values
    return joined_df.select(*columns)


def _plan_join_order(tables: Sequence[LookupTable]) -> list[int]:
    """Order shuffle joins before independent broadcast joins, so that the shuffles carry fewer columns."""

    def should_join_before(table: LookupTable, earlier_table: LookupTable) -> bool:
        shared_columns = set(table.rows.columns) & set(earlier_table.rows.columns)
        return (
            earlier_table.fits_broadcast
            and not table.fits_broadcast
            and shared_columns <= set(table.key) & set(earlier_table.key)
        )

    join_order = []
    for index, table in enumerate(tables):
        position = index
        while position and should_join_before(table, tables[join_order[position - 1]]):
            position -= 1
        join_order.insert(position, index)
    return join_order


def repartitioned_lookup(
    facts: DataFrame, per: str, n_rows: int, *tables: LookupTable
) -> DataFrame:
    """Run a ``lookup`` on ``n_rows`` facts before a wide aggregation by ``per``, a key other than the first table's.

    The facts are shuffled at most once, while still narrow, and the tables are routed to their partitions. Rows with
    the same ``per`` value share a ``BLOCK_COLUMN`` value. Also grouping by it lets Spark aggregate without a shuffle.
    """
    if all(table.fits_broadcast for table in tables):
        return lookup(
            repartition_by_key(facts, per, facts, n_rows), *tables
        ).withColumn(BLOCK_COLUMN, lit(0))
    # Even with few facts, a large table keyed by ``per`` needs enough blocks for each to fit a hash join.
    same_key_bytes = sum(table.n_bytes for table in tables if table.key == (per,))
    n_rows = max(
        n_rows, math.ceil(same_key_bytes / MAX_HASHED_BYTES_PER_BLOCK * BLOCK_ROWS)
    )
    return _PartitionedFacts(facts, per, n_rows, tables[0].key).lookup(*tables)


class _PartitionedFacts:
    """Facts partitioned into blocks by ``per``. Hot keys that would fill much of a block are salted by ``other_key``.

    Each table row is sent once to every block that contains its key, rather than once per fact or through the driver.
    """

    def __init__(
        self, facts: DataFrame, per: str, n_rows: int, other_key: Sequence[str]
    ):
        n_cores = facts.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = n_cores * max(math.ceil(n_rows / (n_cores * BLOCK_ROWS)), 1)
        self._salting = Salting.of(facts, per).above(n_rows / self._n_blocks / 4)
        self._is_split = self._salting.hot_keys is not None
        key_hash = xxhash64(per, "_salt") if self._is_split else self._salting.key_hash
        self._block = pmod(key_hash, self._n_blocks).cast("int")
        self._placed = self._salting.spread_by(facts, *other_key).select(
            *facts.columns, self._block.alias(BLOCK_COLUMN)
        )
        self._routes: dict[tuple[str, ...], LookupTable] = {}
        self.facts = self._placed.repartitionById(self._n_blocks, BLOCK_COLUMN)

    def lookup(self, *tables: LookupTable) -> DataFrame:
        joined_df = self.facts
        for table in tables:
            key_aliases = {
                column: f"_table_{column}"
                for column in table.key
                if column != BLOCK_COLUMN
            }
            replicated_df, n_replicated_rows = self._copies(table)
            fits_hash_join = (
                table.n_bytes * n_replicated_rows
                <= table.n_rows * self._n_blocks * MAX_HASHED_BYTES_PER_BLOCK
            )
            replicated_df = replicated_df.withColumnsRenamed(key_aliases)
            if BLOCK_COLUMN not in table.key:
                replicated_df = replicated_df.repartitionById(self._n_blocks, "_to")
            join_condition = expr(f"{BLOCK_COLUMN} = _to") & _build_join_condition(
                key_aliases, table.totals["has_null_key"]
            )
            joined_df = joined_df.drop(*table.values).join(
                replicated_df.hint(_join_hint(fits_hash_join)), join_condition, "left"
            )
            joined_df = joined_df.drop(*key_aliases.values(), "_to")
        return (
            joined_df.withColumn(BLOCK_COLUMN, lit(0)) if self._is_split else joined_df
        )

    def _copies(self, table: LookupTable) -> tuple[DataFrame, int]:
        """Return the table's rows replicated once per target block (``_to``), and the resulting row count."""
        if BLOCK_COLUMN in table.key:
            return table.rows.withColumnRenamed(BLOCK_COLUMN, "_to"), table.n_rows
        if table.key == self._salting.key and not self._is_split:
            return table.rows.withColumn("_to", self._block), table.n_rows
        key_aliases = {column: f"_route_{column}" for column in table.key}
        if table.key not in self._routes:
            key_blocks_df = self._placed.withColumnsRenamed(key_aliases).withColumn(
                "_word", expr(f"{BLOCK_COLUMN} DIV 64")
            )
            key = [*key_aliases.values(), "_word"]
            block_bitmap = expr(f"bit_or(shiftleft(1L, {BLOCK_COLUMN} % 64)) AS _bits")
            n_copies_sql = "coalesce(sum(bit_count(_bits)), 0)"
            self._routes[table.key] = LookupTable.store(
                key_blocks_df.groupBy(key).agg(block_bitmap),
                *key,
                n_copies=n_copies_sql,
            )
        routing_table = self._routes[table.key]
        replicated_df = (
            table.rows.join(
                _with_join_hint(routing_table.rows, routing_table),
                _build_join_condition(key_aliases, table.totals["has_null_key"]),
            )
            .selectExpr(
                "*", f"explode(sequence(0, {min(self._n_blocks, 64) - 1})) AS _bit"
            )
            .where("getbit(_bits, _bit) = 1")
            .selectExpr(*table.rows.columns, "int(64 * _word + _bit) AS _to")
        )
        return replicated_df, routing_table.totals["n_copies"]


class CachedBlocks(_PartitionedFacts):
    """The cached facts yielded by ``gathered_once``, and the tables co-partitioned with them."""

    def __init__(
        self, facts: DataFrame, per: str, n_rows: int, other_key: Sequence[str]
    ):
        super().__init__(facts, per, n_rows, other_key)
        self._per, self._cached = per, [self.facts.persist()]

    def join(self, *tables: LookupTable) -> DataFrame:
        """Join tables as ``repartitioned_lookup`` does. They must be keyed by columns of the facts."""

        def uses_block_join(table: LookupTable) -> bool:
            return (
                table.key in ((self._per,), (BLOCK_COLUMN, self._per))
                or not table.fits_broadcast
            )

        return lookup(
            self.lookup(*filter(uses_block_join, tables)),
            *(table for table in tables if not uses_block_join(table)),
        )

    def keep(self, aggregated_df: DataFrame) -> LookupTable:
        """Cache a ``join`` result aggregated by block and key, keeping it co-partitioned for later joins.

        It stays cached until ``release``. If a hot key spans several blocks, the table is checkpointed instead and
        routed to the blocks on each join.
        """
        if self._is_split:
            return LookupTable.store(aggregated_df.drop(BLOCK_COLUMN), self._per)
        self._cached.append(aggregated_df.persist())
        return LookupTable.measure(aggregated_df, BLOCK_COLUMN, self._per)

    def release(self) -> None:
        """Unpersist the cached facts and tables."""
        for cached_df in reversed(self._cached):
            cached_df.unpersist()


@contextmanager
def gathered_once(
    facts: DataFrame, per: str, n_rows: int, *other_key: str
) -> Iterator[CachedBlocks]:
    """Yield narrow ``facts``, shuffled once into blocks by ``per`` and cached for reuse over a few passes.

    Hot keys of ``per`` are salted by ``other_key``. Lost cache partitions are recomputed from ``facts``.
    """
    blocks = CachedBlocks(facts, per, n_rows, other_key)
    try:
        blocks.facts.count()
        yield blocks
    finally:
        blocks.release()


@contextmanager
def repeated_lookups(
    facts: DataFrame, n_rows: int = 0
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``lookup`` function on ``facts`` for iterative fits, which join a new table in every iteration.

    For tables too large to broadcast every time, the facts are repartitioned once per join key and cached, so each
    iteration shuffles only its table. Lost cache partitions are recomputed from ``facts``. When passed ``per``, the
    key that the ``n_rows`` facts are then aggregated by, the function acts as a ``repartitioned_lookup``, so the
    aggregation needs no shuffle either.
    """
    facts_by_join_key, blocks_by_group_key = {}, {}

    def join(table: LookupTable, per: str | None = None) -> DataFrame:
        table = table.shared_by(REPEATED_JOINS)
        return join_by_key(table) if per is None else join_repartitioned(table, per)

    def join_repartitioned(table: LookupTable, per: str) -> DataFrame:
        if table.fits_broadcast and not should_repartition(n_rows):
            return repartitioned_lookup(facts, per, n_rows, table)
        if per not in blocks_by_group_key:
            blocks_by_group_key[per] = _PartitionedFacts(facts, per, n_rows, table.key)
            blocks_by_group_key[per].facts.persist().count()
        return blocks_by_group_key[per].lookup(table)

    def join_by_key(table: LookupTable) -> DataFrame:
        if table.fits_broadcast:
            return lookup(facts, table)
        salting = Salting.of(facts, *table.key)
        if table.key not in facts_by_join_key:
            partitioned_df = salting.spread(facts).repartition(
                get_shuffle_partitions(facts), *salting.salted_key
            )
            facts_by_join_key[table.key] = partitioned_df.persist()
            # Spark only uses a cache's partitioning once the cache is materialized.
            partitioned_df.count()
        return _salted_shuffle_join(facts_by_join_key[table.key], table, salting)

    try:
        yield join
    finally:
        for cached_df in (
            *facts_by_join_key.values(),
            *(blocks.facts for blocks in blocks_by_group_key.values()),
        ):
            cached_df.unpersist()


def with_movies(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the movie catalogue on ``item_id``. Its columns are null for items not in the catalogue."""
    return lookup(rows, LookupTable.measure(movies, "item_id"))


def semi_join(rows: DataFrame, other_df: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``. Matching is null-safe, and duplicates are kept."""
    return (
        _with_match_flag(rows, other_df, key)
        .where("_matched IS NOT NULL")
        .drop("_matched")
    )


def anti_join(rows: DataFrame, other_df: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``, the complement of ``semi_join``."""
    return (
        _with_match_flag(rows, other_df, key).where("_matched IS NULL").drop("_matched")
    )


def sieve(
    rows: DataFrame, other_df: DataFrame, n_other_rows: int, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``other_df`` and definite non-matches, using a Bloom filter.

    Neither output is shuffled, so an exact join only needs to shuffle the first. The filter is sized for
    ``n_other_rows`` keys and broadcast, so its false positive rate rises once it reaches the broadcast size limit.
    """
    n_words = min(
        n_other_rows // KEYS_PER_WORD + 1, _get_broadcast_limit(rows) // _WORD_BYTES
    )
    if n_words < 1:
        return rows, rows.limit(0)
    key_hash = xxhash64(
        *(col(column).try_cast(rows.schema[column].dataType) for column in key)
    ).alias("_hash")
    word_index_sql = f"pmod(_hash >> 12, {n_words}) AS _word"
    mask_sql = (
        "(shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int((_hash >> 6) & 63)))"
    )
    bloom_filter_df = (
        other_df.select(key_hash)
        .groupBy(expr(word_index_sql))
        .agg(expr(f"bit_or({mask_sql}) AS _bits"))
    )
    probed_df = (
        rows.select("*", key_hash)
        .selectExpr("*", word_index_sql)
        .join(broadcast(bloom_filter_df), "_word", "left")
    )
    might_match = expr(f"(coalesce(_bits, 0) & {mask_sql}) = {mask_sql}")
    return probed_df.where(might_match).select(*rows.columns), probed_df.where(
        ~might_match
    ).select(*rows.columns)


def _with_match_flag(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return lookup(
        rows,
        LookupTable.store(
            other_df.select(*key).distinct().withColumn("_matched", lit(True)), *key
        ),
    )


def _left_join(
    facts: DataFrame, lookup_df: DataFrame, key: Sequence[str], null_safe: bool
) -> DataFrame:
    key_aliases = {column: f"_table_{column}" for column in key}
    joined_df = facts.join(
        lookup_df.withColumnsRenamed(key_aliases),
        _build_join_condition(key_aliases, null_safe),
        "left",
    )
    return joined_df.drop(*key_aliases.values())


def _build_join_condition(key_aliases: Mapping[str, str], null_safe: bool) -> Column:
    operator = "<=>" if null_safe else "="
    return expr(
        " AND ".join(
            f"{column} {operator} {alias}" for column, alias in key_aliases.items()
        )
    )


def _join_hint(fits_hash_join: bool) -> str:
    return "shuffle_hash" if fits_hash_join else "merge"


def _with_join_hint(rows: DataFrame, table: LookupTable) -> DataFrame:
    return rows.hint(
        _join_hint(
            table.n_bytes <= get_shuffle_partitions(rows) * MAX_HASHED_BYTES_PER_TASK
        )
    )


def _salted_shuffle_join(
    salted_facts: DataFrame, table: LookupTable, salting: Salting
) -> DataFrame:
    replicated_df = _with_join_hint(salting.replicate(table.rows), table)
    return _left_join(
        salted_facts, replicated_df, salting.salted_key, table.totals["has_null_key"]
    ).drop("_salt")
