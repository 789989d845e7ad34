"""Helpers to create and configure a SparkSession and run independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings are tuned for this workload and do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Wide plans generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Every stage and sort allocates multi-megabyte buffers. With the small heap in local mode, these
# trigger frequent marking cycles in the default garbage collector, which competes with tasks for CPU.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m"
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    settings = dict(settings or {})
    is_local = settings.get("spark.master", "").partition("[")[0] == "local"
    defaults = RECOMMENDED_SETTINGS | (LOCAL_SETTINGS if is_local else {})
    return (
        SparkSession.builder.appName("riskpanel")
        .config(map=defaults | settings)
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns the results in submission order. The first failure is raised after all actions have
    finished. The threads inherit the caller's job group, so cancelling it cancels their jobs too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
