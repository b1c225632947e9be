"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with key cardinality, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("weirworks").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run callables that submit Spark jobs in a thread pool, so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. The jobs inherit the caller's job group and tags.
    """

    def run_in_session(func: Callable[[], Any]) -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return func()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), func)
            for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply `func` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
