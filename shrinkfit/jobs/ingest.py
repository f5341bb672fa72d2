"""Ingest the archive's text files into typed tables and quarantine invalid lines.

Each run publishes its accepted and quarantined rows atomically, as the ``status=accepted``
and ``status=quarantined`` partitions of one version. A rerun replaces both.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.operators import parsing
from shrinkfit.session import run_in_parallel
from shrinkfit.sources import files
from shrinkfit.sources.saved import VersionStore
from shrinkfit.sources.tables import MOVIE_SCHEMA, RATING_COLUMNS, RATING_SCHEMA
from shrinkfit.sources.text import read_lines

QUARANTINE_SCHEMA = "file STRING, line STRING, reason STRING"
_ACCEPTED_PARTITION = "status=accepted"
_QUARANTINED_PARTITION = "status=quarantined"


@dataclass(frozen=True)
class IngestResult:
    """Saved output of an ingest run: the typed rows, and the invalid lines with their file and rejection reason."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_ratings(spark: SparkSession, source: str, output_dir: str) -> IngestResult:
    """Ingest ratings from the file or directory ``source``.

    The input is read once, and a single write routes each line to exactly one of the two partitions, so
    the accepted and quarantined counts always sum to the input count.
    """
    validated = parsing.validate_rating_lines(read_lines(spark, source)).selectExpr(
        *RATING_COLUMNS,
        "IF(valid, NULL, file) AS file",
        "IF(valid, NULL, line) AS line",
        "reason",
        "IF(valid, 'accepted', 'quarantined') AS status",
    )
    with VersionStore(spark, output_dir).publish() as version_dir:
        validated.write.partitionBy("status").parquet(version_dir)
    return load_ratings(spark, output_dir)


def ingest_movies(spark: SparkSession, source: str, output_dir: str) -> IngestResult:
    """Ingest movies from the file or directory ``source``, keeping each one's last line by file name and position."""
    lines = read_lines(spark, source)
    with VersionStore(spark, output_dir).publish() as version_dir:
        run_in_parallel(
            spark,
            partial(
                parsing.parse_movies(lines).write.parquet,
                f"{version_dir}/{_ACCEPTED_PARTITION}",
            ),
            partial(
                parsing.get_invalid_movies(lines.drop("line_no")).write.parquet,
                f"{version_dir}/{_QUARANTINED_PARTITION}",
            ),
        )
    return load_movies(spark, output_dir)


def load_ratings(spark: SparkSession, output_dir: str) -> IngestResult:
    """Load the output of the latest successful ``ingest_ratings`` run."""
    return _load_ingest_result(spark, output_dir, RATING_SCHEMA)


def load_movies(spark: SparkSession, output_dir: str) -> IngestResult:
    """Load the output of the latest successful ``ingest_movies`` run."""
    return _load_ingest_result(spark, output_dir, MOVIE_SCHEMA)


def _load_ingest_result(
    spark: SparkSession, output_dir: str, schema: str
) -> IngestResult:
    version_dir = VersionStore(spark, output_dir).newest()
    # A partition directory is missing if no rows had that status.
    accepted_paths, quarantined_paths = (
        files.find(spark, f"{version_dir}/{partition}")
        for partition in (_ACCEPTED_PARTITION, _QUARANTINED_PARTITION)
    )
    return IngestResult(
        spark.read.schema(schema).parquet(*accepted_paths),
        spark.read.schema(QUARANTINE_SCHEMA).parquet(*quarantined_paths),
    )
