"""Helpers for configuring a Spark session and running independent actions concurrently."""

import os
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning these jobs does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each batch of dates generates several hundred classes that the next batch can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[1])
_defaults_lock = Lock()
_default_ref_counts: Counter[tuple[object, str]] = Counter()


def create_spark_session(
    app_name: str, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the CLI session. Master, memory and file systems come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(conf or {})}).getOrCreate()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's path to this library to the Python workers' ``PYTHONPATH``.

    This works for a checkout on a single machine or a shared mount. Otherwise use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), _LIBRARY_ROOT]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the AQE advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply config defaults without overriding explicitly set values.

    Threads share the session config, so each default is reference-counted and unset only when
    the last context using it exits.
    """
    java_session = spark._jsparkSession
    with _defaults_lock:
        acquired_keys = [
            key
            for key in defaults
            if _default_ref_counts[java_session, key]
            or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            spark.conf.set(key, defaults[key])
            _default_ref_counts[java_session, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in acquired_keys:
                _default_ref_counts[java_session, key] -= 1
                if not _default_ref_counts[java_session, key]:
                    del _default_ref_counts[java_session, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to use cores left idle by straggler tasks.

    All actions finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
