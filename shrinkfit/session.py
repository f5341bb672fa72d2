"""SparkSession helpers and tuned defaults. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A rating takes about six bytes on disk, so even a few megabytes are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # The study generates several hundred classes, and any evicted from the codegen cache must warm up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every Column takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session UUID, *config keys) to the original values and a reference count of active ``with`` blocks.
_overrides: dict[tuple[str, ...], tuple[dict[str, str | None], int]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName("shrinkfit").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings, restoring them when the last ``with`` block using them, in any thread, exits."""
    key = (spark._jsparkSession.sessionUUID(), *settings)
    with _overrides_lock:
        original_settings, ref_count = _overrides.get(key) or (
            {name: spark.conf.get(name, None) for name in settings},
            0,
        )
        _overrides[key] = original_settings, ref_count + 1
        _apply_settings(spark, settings)
    try:
        yield
    finally:
        with _overrides_lock:
            if ref_count := _overrides.pop(key)[1] - 1:
                _overrides[key] = original_settings, ref_count
            else:
                _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
