"""SparkSession setup with the settings the jobs expect, plus parallelism helpers."""

import contextvars
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Above this limit, shuffle overhead outweighs the benefit of smaller tasks.
MAX_TASKS = 2**17

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(name: str = "reelrank") -> SparkSession:
    """Get or create a SparkSession, applying ``SETTINGS`` for keys that are not already set."""
    spark = (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(values), struct_type)


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use every core.

    On a cluster, some executors may not have started yet, so the configured shuffle partition count
    is used as a lower bound.
    """
    sc = spark.sparkContext
    if is_local_mode(spark):
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def partition_count(
    spark: SparkSession, total_work: float, work_per_partition: int
) -> int:
    """Return a partition count that bounds the work per partition and uses every core."""
    return max(target_parallelism(spark), math.ceil(total_work / work_per_partition))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently in a thread pool to improve core utilization.

    Each thread inherits the caller's job group and scratch scope. Results preserve the order of
    ``items``, and pending items are cancelled after a failure.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(func),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda step: step(), steps)
