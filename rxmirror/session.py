"""SparkSession defaults and helpers for reading session configuration."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and reliability, never results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A response or message can reach 100 KB, and each task holds this many in memory at once.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # One sync compiles several hundred classes. By default, the codegen cache keeps only the last
    # 100, and every new stream compiles its own.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing Python call sites triples the time it takes to build wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MIN_SLICE_SETTING = "spark.rxmirror.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "500"
_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.appName("rxmirror")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in single-process local mode, where all tasks share one machine."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_salt_factor(spark: SparkSession) -> int:
    """Return the number of salt buckets used to spread a hot key evenly over shuffle partitions."""
    return 4 * get_shuffle_partitions(spark)


def max_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum rows one key may send to a task before it is split into slices."""
    min_slice_rows = int(spark.conf.get(MIN_SLICE_SETTING, _DEFAULT_MIN_SLICE_ROWS))
    return max(total_rows // get_salt_factor(spark), min_slice_rows)


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: int
) -> int:
    """Estimate the task count for a step whose cost Spark can't infer from its input size."""
    num_tasks = min(math.ceil(total_work / work_per_task), get_salt_factor(spark))
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
