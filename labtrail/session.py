"""Spark session setup and configuration defaults tuned for the jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# None of these affect results, so the library also runs on an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamp parsing is CPU-intensive, so even a log of a few megabytes is worth several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # One run of the feature job generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Boosting runs thousands of short stages. Each allocates a whole broadcast block, and each
    # sort or aggregate a whole page, which by default are 4 MB and up to 64 MB.
    "spark.broadcast.blockSize": "512k",
    "spark.buffer.pageSize": "4m",
    # Streaming state has an entry per student, so it belongs on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCAN_TASKS_PER_CORE = 4

_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("labtrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_default(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily apply a performance-only setting, unless the session sets it explicitly.

    Overrides are reference counted, so blocks may overlap across threads. The last exit unsets it.
    """
    key = (spark, setting)
    with _override_lock:
        if (
            can_override := key in _override_counts
            or spark.conf.get(setting, None) is None
        ):
            spark.conf.set(setting, value)
            _override_counts[key] += 1
    try:
        yield
    finally:
        if can_override:
            with _override_lock:
                _override_counts[key] -= 1
                if not _override_counts[key]:
                    del _override_counts[key]
                    spark.conf.unset(setting)


def balanced_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Split file scans into several tasks per core.

    Spark targets one, but files rarely pack evenly, so a few extra tasks run while most cores idle.
    """
    min_partitions = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return temporary_default(spark, "spark.sql.files.minPartitionNum", min_partitions)
