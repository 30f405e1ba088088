"""Create a Spark session and share it between concurrent actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# Performance tuning only; every job gives the same result without these settings.
TUNING_CONFIG = {
    # Split skewed join partitions even when that costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write a few output partitions concurrently instead of sorting the rows by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Parallelise even a few megabytes of input or shuffle data, since it may be highly compressed JSON.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile methods over this many bytes, such as those Spark generates to clean a wide CSV row.
    METHOD_LIMIT_SETTING: "8000",
    # Let Spark remove a checkpoint once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 10

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("fundloom")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **TUNING_CONFIG,
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def borrowed_setting(
    spark: SparkSession, name: str, value: int | str, default: str
) -> Iterator[None]:
    """Temporarily override a Spark setting's ``default`` with ``value``.

    The default is restored when the last overlapping block exits. A value customised on the session is left unchanged.
    """
    with _lock:
        if (
            is_overridden := (spark, name) in _setting_ref_counts
            or spark.conf.get(name) == default
        ):
            spark.conf.set(name, value)
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _lock:
            if is_overridden:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.set(name, default)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables do not queue behind large ones.

    Results keep the order of ``items``. The first failure is raised once all the actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
