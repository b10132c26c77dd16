"""Helpers for creating a Spark session and running independent actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12
# When enabled, shuffle files are deleted as soon as an action completes instead of at the next garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    # Avoid recompilation: a job generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs or files, so sessions do not need isolated class loaders.
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(app_name: str = "claimcohorts") -> SparkSession.Builder:
    """Return a session builder with the project defaults. The caller configures master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM (local mode), e.g. with master ``local[8]``."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's scratch scope and job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class Once[T]:
    """Thread-safe cache that computes each entry once. Other callers block and share its result or exception."""

    def __init__(self) -> None:
        self._started: dict[str, Future[T]] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._started

    def get(self, name: str, compute: Callable[[], T]) -> T:
        future: Future[T] = Future()
        if self._started.setdefault(name, future) is future:
            try:
                future.set_result(compute())
            except BaseException as error:
                future.set_exception(error)
        return self._started[name].result()
