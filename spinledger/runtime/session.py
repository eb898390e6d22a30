"""Spark session setup and helpers for running jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import spinledger

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    # Lookup joins rely on adaptive query execution to split partitions skewed by a hot key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Much post-shuffle work is CPU-bound parsing and matching, which is worth parallelizing even for small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A refresh generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries keep state for every key, which does not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("spinledger").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_active_session(spark: SparkSession) -> None:
    """Set the current thread's active session, which Spark uses to resolve Python data sources."""
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy work: default parallelism in local mode, else shuffle partitions."""
    if is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[K, R](
    spark: SparkSession, job: Callable[[K], R], items: Iterable[K]
) -> list[Future[R]]:
    """Run ``job`` on all items concurrently, so that their Spark jobs share the cluster.

    Blocks until all have finished. Each future holds its own result or exception, so one failure does not
    affect the others.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        return [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]


def run_in_background[R](spark: SparkSession, job: Callable[[], R]) -> Future[R]:
    """Start ``job`` in a background thread and return its future."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
    pool.shutdown(wait=False)
    return future


def map_concurrently[K, R](
    spark: SparkSession, job: Callable[[K], R], items: Iterable[K]
) -> list[R]:
    """Run ``job`` on all items concurrently, and return the results in input order or raise the first exception."""
    return [future.result() for future in run_concurrently(spark, job, items)]


def register_package_by_value() -> None:
    """Pickle this package's functions by value, so that it does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(spinledger)
