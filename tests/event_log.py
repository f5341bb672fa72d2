"""Helpers for reading executed plans and stage metrics from the Spark event log."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path

import zstandard

UNUSED_EVENTS = (
    "SparkListenerTaskStart,SparkListenerTaskEnd,SparkListenerStageSubmitted"
)


class EventLog:
    """Reader for a directory of event logs, with one file per Spark application."""

    def __init__(self, log_dir: Path):
        self.settings = {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": log_dir.as_uri(),
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.compression.codec": "zstd",
            "spark.eventLog.excludedPatterns": UNUSED_EVENTS,
            "spark.sql.ui.explainMode": "simple",
        }
        self._folder = log_dir

    def operators(self) -> set[str]:
        """Return the names of all operators across all executed plans."""
        operator_names, n_executions = set(), 0
        for line in chain.from_iterable(
            map(_read_log_lines, self._folder.glob("local-*"))
        ):
            operator_names.update(re.findall(r'"nodeName":"(\w+)', line))
            n_executions += "SQLExecutionStart" in line
        assert operator_names or not n_executions
        return operator_names

    @contextmanager
    def measured(self, spark) -> Iterator[Counter]:
        """Yield a counter that holds, after the block, the sums of its stages' metrics, such as input.recordsRead."""
        (path,) = self._folder.glob(f"{spark.sparkContext.applicationId}*")
        totals = Counter()
        start = _flushed_size(spark, path)
        yield totals
        _flushed_size(spark, path)
        for line in _read_log_lines(path, start):
            if line.startswith('{"Event":"SparkListenerStageCompleted"'):
                for metric in json.loads(line)["Stage Info"]["Accumulables"]:
                    if str(metric.get("Value")).isdigit() and "Name" in metric:
                        totals[metric["Name"].removeprefix("internal.metrics.")] += int(
                            metric["Value"]
                        )


@contextmanager
def written_plans(log: EventLog, spark) -> Iterator[list[list[str]]]:
    """Yield a list that is populated on exit with the operator names of each write executed in the block."""
    (path,) = log._folder.glob(f"{spark.sparkContext.applicationId}*")
    plans, start = [], _flushed_size(spark, path)
    yield plans
    _flushed_size(spark, path)
    executed_plans = (
        re.findall(r'"nodeName":"(\w+)', line)
        for line in _read_log_lines(path, start)
        if "SQLExecutionStart" in line
    )
    plans.extend(
        operator_names
        for operator_names in executed_plans
        if "WriteFiles" in operator_names
    )


def _flushed_size(spark, path: Path) -> int:
    """Flush the log and return its size. Ending a job closes the zstd frame, so the size is a valid read offset."""
    spark.sparkContext.parallelize([], 1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    return path.stat().st_size


def _read_log_lines(path: Path, start: int = 0) -> Iterator[str]:
    with path.open("rb") as file:
        file.seek(start)
        decompressed = zstandard.ZstdDecompressor().stream_reader(
            file, read_across_frames=True
        )
        yield from io.TextIOWrapper(decompressed, "utf-8")
