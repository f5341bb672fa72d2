"""State store helpers that keep a micro-batch's cost proportional to its own keys and avoid scanning saved tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, max_by, pmod, struct, xxhash64

from shrinkfit.operators.upsert import KeyedTable
from shrinkfit.sources.saved import VersionStore, save_table
from shrinkfit.sources.scratch import checkpoint
from shrinkfit.streaming.job import read_parquet_stream

# Number of salt buckets that a row's duplicates are spread across in the first deduplication stage.
DEDUP_SALT_BUCKETS = 256


def deduplicate_stream(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit each distinct ``key`` once, in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` has no map-side combine, so without salting all duplicates would go to one task.
    """
    salted_df = feed.select(
        *key, pmod(xxhash64("feed_id"), DEDUP_SALT_BUCKETS).alias("_salt")
    )
    return (
        salted_df.dropDuplicates([*key, "_salt"]).select(*key).dropDuplicates(list(key))
    )


def create_bootstrap_stream(df: DataFrame, path: str) -> DataFrame:
    """Return a stream that emits ``df`` only in a job's first micro-batch. The first run saves it to ``path``."""
    version_store = VersionStore(df.sparkSession, path)
    if not version_store.latest():
        save_table(df, path)
    return read_parquet_stream(df.sparkSession, version_store.newest(), df.schema)


def lookup_current_rows(table: KeyedTable, stream_df: DataFrame) -> DataFrame:
    """Stream the table's current rows for the keys in each micro-batch and any keys written since the previous one.

    The state store mirrors the table by streaming its files, reading each once. Rows rewritten by a replay or a
    compaction have no effect. Use this in a ``StagedStreamJob``, which lists new files before every batch.
    """
    changes_df = read_parquet_stream(
        table.spark, table.layer_pattern, table.stored_schema
    )
    versions_df = changes_df.select(
        *table.key, struct(*table.schema.names).alias("_row"), "_batch"
    )
    grouped_by_key = versions_df.unionByName(
        stream_df.select(*table.key), allowMissingColumns=True
    ).groupBy(table.key)
    return (
        grouped_by_key.agg(max_by("_row", "_batch").alias("_row"))
        .where("_row IS NOT NULL")
        .select("_row.*")
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams as named struct columns, so one handler receives them all under the same batch ID."""
    struct_dfs = (
        stream_df.select(struct("*").alias(name)) for name, stream_df in streams.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def demultiplex_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
    """Split a ``multiplex_streams`` micro-batch by stream name. It is computed only once, as that updates the state."""
    stored_df = checkpoint(batch_df)
    return {
        name: stored_df.where(isnotnull(name)).select(f"{name}.*")
        for name in stored_df.columns
    }
