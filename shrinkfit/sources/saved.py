"""Versioned Parquet tables that are safe to rerun and safe to read during a write.

Each write goes to a new numbered directory and is committed by creating a marker file in it. An
interrupted job therefore leaves either the old or the new version, never a partial one, without
relying on atomic renames. Nothing is overwritten or deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shrinkfit.sources import files

MARKER = "_COMPLETE"
NOTE = "_note.json"
# Version numbers per bucket directory. Bucketing avoids listing every version to find the latest.
SHELF_VERSIONS = 32
# A log table compacts parts smaller than SMALL_PART_BYTES into one once it has MAX_SMALL_PARTS of them.
SMALL_PART_BYTES = 128 * 2**20
MAX_SMALL_PARTS = 32


@dataclass(frozen=True, order=True)
class Version:
    """A committed write."""

    number: int
    folder: str


class VersionStore:
    """Numbered, immutable version directories under one path. If a number is written twice, only one copy is used."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest committed version, optionally limited to numbers below ``before``."""
        upper_bound = math.inf if before is None else before
        for bucket_dir in reversed(
            files.find(self.spark, f"{self.path}/from-{'[0-9]' * 10}")
        ):
            if int(bucket_dir[-10:]) < upper_bound:
                markers = files.find(self.spark, f"{bucket_dir}/*/{MARKER}")
                folders = (marker.removesuffix(f"/{MARKER}") for marker in markers)
                versions = (
                    Version(int(folder.rpartition("/")[2].partition("-")[0]), folder)
                    for folder in folders
                )
                if candidates := [
                    version for version in versions if version.number < upper_bound
                ]:
                    return max(candidates)
        return None

    def newest(self, before: int | None = None) -> str:
        """Return the directory of the ``latest`` version. Raises ``FileNotFoundError`` if there is none."""
        if not (version := self.latest(before)):
            raise FileNotFoundError(f"nothing complete is saved in {self.path}")
        return version.folder

    def next_number(self, before: int | None = None) -> int:
        """Return the ``latest`` version number plus one, or 0 if there is no version."""
        return version.number + 1 if (version := self.latest(before)) else 0

    def has(self, number: int) -> bool:
        """Return whether a version with this number has been committed."""
        return self.next_number(before=number + 1) == number + 1

    def note(self, before: int | None = None) -> Any:
        """Return the metadata of the ``latest`` version, or None if there is no version."""
        version = self.latest(before)
        return version and json.loads(
            files.read_text(self.spark, f"{version.folder}/{NOTE}")
        )

    def leave_note(self, note: Any, number: int | None = None) -> None:
        """Commit a metadata-only version."""
        with self.publish(number, note):
            pass

    @contextmanager
    def publish(self, number: int | None = None, note: Any = None) -> Iterator[str]:
        """Yield a new version directory and commit it if the block succeeds.

        ``note`` is saved as JSON metadata when the block exits, so it includes changes made inside the block.
        """
        number = self.next_number() if number is None else number
        folder = f"{self.path}/from-{number - number % SHELF_VERSIONS:010d}/{number:010d}-{uuid.uuid4().hex}"
        yield folder
        if note is not None:
            files.write_text(self.spark, f"{folder}/{NOTE}", json.dumps(note))
        files.touch(self.spark, f"{folder}/{MARKER}")


def read_with_schema_check(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read Parquet saved by an earlier run. Raises ``ValueError`` unless its schema matches ``schema`` exactly."""
    try:
        stored_schema = spark.read.parquet(folder).schema.simpleString()
    except AnalysisException as error:
        # An empty partitioned table has no files to infer a schema from.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        if stored_schema != (
            expected_schema := StructType.fromDDL(schema).simpleString()
        ):
            raise ValueError(f"{folder} holds {stored_schema}, not {expected_schema}")
    return spark.read.schema(schema).parquet(folder)


class VersionedTable:
    """Base class for tables with a version store and an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.latest() is not None

    def _part(self, folder: str) -> str:
        """Return a version's path relative to the table root, so that the table can be moved."""
        return "/".join(folder.split("/")[-2:])

    def _read(
        self, parts: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        folders = (f"{self.versions.path}/{part}" for part in parts)
        return self.spark.read.schema(schema or self.schema).parquet(*folders)


class SnapshotTable(VersionedTable):
    """A table where each write is a full snapshot that replaces the previous one."""

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        with self.versions.publish() as folder:
            rows.select(*self.schema.names).write.parquet(folder)

    def load(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame before the first write."""
        version = self.versions.latest()
        return self._read([self._part(version.folder)] if version else [])


def save_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Replace the table at ``path`` and read it back. Each partition directory can be loaded independently."""
    with VersionStore(rows.sparkSession, path).publish() as folder:
        rows.write.partitionBy(*partition_by).parquet(folder)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that ``save_table`` wrote to ``path``."""
    return spark.read.parquet(VersionStore(spark, path).newest())


class PartitionedTable(VersionedTable):
    """A table partitioned by a date column. Each batch reads and replaces only the partitions it affects."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, date_column: str
    ):
        super().__init__(spark, path, schema)
        self._date_column = date_column

    def load(
        self, dates: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all partitions or only ``dates``, optionally as they were before batch ``before``."""
        manifest = self.versions.note(before) or {}
        return self._read(
            part
            for day, part in manifest.items()
            if dates is None or date.fromisoformat(day) in dates
        )

    def replace_dates(self, rows: DataFrame, batch: int) -> None:
        """Replace the date partitions present in ``rows``. Idempotent per batch ID."""
        manifest = self.versions.note(before=batch) or {}
        with self.versions.publish(batch, note=manifest) as folder:
            output_df = rows.selectExpr(
                *self.schema.names, f"{self._date_column} AS part"
            )
            output_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                folder
            )
            days = (
                partition_dir.rpartition("=")[2]
                for partition_dir in files.find(self.spark, f"{folder}/part=*")
            )
            manifest.update({day: f"{self._part(folder)}/part={day}" for day in days})


class LogTable(VersionedTable):
    """An append-only table with increasing batch IDs. Each version stores a manifest of all active parts."""

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append one batch, compacting small parts when needed. Idempotent per batch ID."""
        part_sizes, rows = self.versions.note(before=batch) or {}, rows.select(
            *self.schema.names
        )
        small_parts = [
            part for part, n_bytes in part_sizes.items() if n_bytes < SMALL_PART_BYTES
        ]
        if len(small_parts) >= MAX_SMALL_PARTS:
            rows = rows.unionByName(self._read(small_parts).hint("rebalance"))
            part_sizes = {
                part: n_bytes
                for part, n_bytes in part_sizes.items()
                if part not in small_parts
            }
        with self.versions.publish(batch, note=part_sizes) as folder:
            rows.write.parquet(folder)
            part_sizes[self._part(folder)] = files.size(self.spark, folder)

    def load(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._read(self.versions.note() or {})
