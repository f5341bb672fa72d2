"""File sources and job runners shared by all streaming jobs.

Spark replays an interrupted micro-batch with the same batch ID. Every job's writes are
idempotent per batch ID, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from shrinkfit.session import overriding
from shrinkfit.sources import files
from shrinkfit.sources.tables import FEED_SCHEMA, LINE_SCHEMA
from shrinkfit.sources.text import LINE_END, TEXT_SCHEMA, escape_leading_bom

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 4096
# Some streams keep one state row per user and movie, so use RocksDB to allow state larger than memory.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark skips files whose timestamp is more than a week older than that of the newest file.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and a function that reads the output written so far."""

    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_dir: str

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers every ``interval``."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self.handle)
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with overriding(self.stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
            return writer.option(
                "checkpointLocation", f"{self.output_dir}/checkpoint"
            ).start()


@dataclass(frozen=True)
class StagingArea:
    """A directory that stages a stream's rows exactly once, so they can be read regardless of file boundaries."""

    source: DataFrame
    path: str

    def fill(self, **trigger: bool | str) -> StreamingQuery:
        """Start the query that writes the source to the staging directory."""
        writer = self.source.writeStream.trigger(**trigger)
        return writer.start(
            f"{self.path}/rows", "parquet", checkpointLocation=f"{self.path}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return a stream in which each micro-batch contains all rows staged since the previous one."""
        files.make_folder(self.source.sparkSession, f"{self.path}/rows")
        return read_parquet_stream(
            self.source.sparkSession, f"{self.path}/rows", self.source.schema
        )


@dataclass(frozen=True)
class StagedStreamJob(StreamJob):
    """A job that must process its backlog in one micro-batch, because row order does not follow file order.

    The source is first drained into the staging area ``pool`` at its own batch size, and ``stream`` reads from there.
    """

    pool: StagingArea

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the result."""
        self.pool.fill(availableNow=True).awaitTermination()
        # Unlike availableNow, this trigger also picks up files written by the job's own batches.
        query = self._start(processingTime="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def start(self, interval: str = "1 minute") -> StagedQueryPair:
        """Stage the backlog, then start the long-running staging and processing queries."""
        self.pool.fill(availableNow=True).awaitTermination()
        return StagedQueryPair(
            self.pool.fill(processingTime=interval),
            self._start(processingTime=interval),
        )


class StagedQueryPair(NamedTuple):
    """The staging query (``flow``) and processing query (``job``) of a running ``StagedStreamJob``."""

    flow: StreamingQuery
    job: StreamingQuery

    def stop(self) -> None:
        """Stop both queries."""
        for query in self:
            query.stop()


def read_parquet_stream(
    spark: SparkSession, pattern: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files written by this library. Each micro-batch includes all new files."""
    return (
        spark.readStream.schema(schema)
        .options(**_NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(pattern)
    )


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the rating feed from a landing directory of Parquet files, or from a single file."""
    return _create_stream_reader(spark, FEED_SCHEMA, files_per_batch).parquet(
        _to_source_glob(spark, path)
    )


def read_landed_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file`` and ``line`` from a landing directory of text files, or from a single file."""
    text_df = _create_stream_reader(spark, TEXT_SCHEMA, files_per_batch).text(
        _to_source_glob(spark, path), lineSep=LINE_END
    )
    return text_df.selectExpr("_metadata.file_name AS file", "line")


def land_lines(spark: SparkSession, path: str, output_dir: str) -> str:
    """Export each new Parquet file of lines as text, exactly once, and return the landing directory."""
    lines_df = _create_stream_reader(spark, LINE_SCHEMA, FILES_PER_BATCH).parquet(
        _to_source_glob(spark, path)
    )
    # A stream can't tell which line starts a file, so escape all. A line with a BOM is invalid either way.
    writer = (
        lines_df.select(escape_leading_bom(lit(True)))
        .writeStream.format("text")
        .trigger(availableNow=True)
    )
    landing_dir = f"{output_dir}/lines"
    writer.start(
        landing_dir, lineSep=LINE_END, checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    return landing_dir


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, **_NO_FILE_AGE_LIMIT_OPTIONS
    )


def _to_source_glob(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob matching only that file, as file streams need a directory or a glob."""
    return f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
