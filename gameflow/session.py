"""Spark session setup, default configuration and helpers for running actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect job results. Anything passed to spark-submit takes precedence.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Events and requests compress more than 10x, so a 1 MB split justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One micro-batch compiles more classes than the default codegen cache can retain for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams keep appending to the registered tables, so cached file listings would go stale.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Streaming state grows with the number of players, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "gameflow") -> SparkSession:
    """Return the active session, or create one using ``DEFAULT_SETTINGS`` for any unset keys."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    conf = SparkConf().setAppName(app_name).set("spark.ui.enabled", "false")
    submitted_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not submitted_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently[T](
    spark: SparkSession, tasks: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers don't leave the cluster idle.

    Actions inherit the caller's job group and scratch scope. Any error is raised after all finish.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(task)) for task in tasks
        ]
    return [future.result() for future in futures]
