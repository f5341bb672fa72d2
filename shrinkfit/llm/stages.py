"""Checkpointed pipeline execution, so that an interrupted run loses at most one stage of work."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.llm.workspace import totals, write_table
from shrinkfit.sources.files import UniqueFolder
from shrinkfit.sources.saved import VersionStore

Stage = Callable[[DataFrame], DataFrame]


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short string that changes when a file of the table at ``path`` is added, removed or rewritten."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return "{} files, {}".format(
        *totals(
            files_df, "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
    )


def run_stages(
    df: DataFrame, stages: Mapping[str, Stage], work_dir: str, fingerprint: str
) -> DataFrame:
    """Apply the stages in order, checkpointing each result as Parquet under ``work_dir`` for the next stage to read.

    ``fingerprint`` identifies the input and settings. A run resumes from the last checkpoint if the fingerprint matches
    and the completed stages are a prefix of ``stages``. Otherwise it starts from the beginning.

    Each checkpoint is deleted once the next is complete, so a run stores at most two. Those of earlier runs are kept.
    """
    spark, stage_names = df.sparkSession, list(stages)
    progress = VersionStore(spark, f"{work_dir}/progress")
    n_completed = 0
    previous_folder = None
    if (
        (checkpoint := progress.note())
        and checkpoint["stamp"] == fingerprint
        and checkpoint["stages"] == stage_names[: len(checkpoint["stages"])]
    ):
        df = spark.read.parquet(f"{work_dir}/{checkpoint['table']}")
        n_completed = len(checkpoint["stages"])

    for stage_number, name in enumerate(stage_names[n_completed:], n_completed + 1):
        with ExitStack() as on_failure:
            folder = UniqueFolder(spark, work_dir, name)
            on_failure.callback(folder.remove)
            df = write_table(stages[name](df), f"{folder.path}/rows")
            on_failure.pop_all()
        progress.leave_note(
            {
                "stamp": fingerprint,
                "stages": stage_names[:stage_number],
                "table": f"{folder.name}/rows",
            }
        )
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return df
