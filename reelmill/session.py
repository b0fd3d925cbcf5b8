"""Spark session creation, configuration and task sizing helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BYTES_PER_TASK = 8 << 20
"""Target input file bytes per task, to bound memory use: about a million ratings as Parquet."""

ROWS_PER_TASK = 1 << 20
"""Target number of narrow rows in memory per task, used when the row count is known."""

_UNKNOWN_BYTES = 2**63 - 1
_MAX_TASKS = 1 << 15
_MIN_PARTITION_BYTES = 256 * 1024
_PARTITION_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes a quarter of a small job's runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs cycle through more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_spark_session(
    app_name: str = "reelmill", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources come from `spark-submit` or `extra_conf`.

    Results do not depend on session configuration, so the library also works with other sessions.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def round_up_to_core_multiple(spark: SparkSession, num_tasks: float) -> int:
    """Round `num_tasks` up to a multiple of the core count, with at least one task per core."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, ceil(num_tasks / num_cores))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the query planner's size estimate, based on file sizes, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count from the size of `rows`, capped at the shuffle partition count.

    Use this where adaptive query execution cannot resize partitions, such as for cached data.
    """
    partitions_by_size = ceil(estimate_size_in_bytes(rows) / _MIN_PARTITION_BYTES)
    return max(1, min(get_shuffle_partitions(rows.sparkSession), partitions_by_size))


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count for `rows` as one per `BYTES_PER_TASK` of its largest source table.

    Returns None if the input is streaming, small or of unknown size.

    Spark sizes tasks by compressed bytes and never exceeds the session's partition count. Narrow
    rows take ten times as much space in a hash table or sort, so its tasks can grow very large.
    """
    if rows.isStreaming:
        return None
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    num_tasks = (
        max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)
        / BYTES_PER_TASK
    )
    return (
        round_up_to_core_multiple(rows.sparkSession, min(num_tasks, _MAX_TASKS))
        if num_tasks > 1
        else None
    )


def repartition_if_large(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a large DataFrame by `key_cols` to bound memory use when grouping by them."""
    num_tasks = estimate_task_count(rows)
    return rows.repartition(num_tasks, *key_cols) if num_tasks else rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily use at least one shuffle partition per `ROWS_PER_TASK` of the given row count.

    Unlike `estimate_task_count`, this is independent of the compression ratio. It also stops Spark
    from coalescing files or shuffle partitions into tasks larger than `BYTES_PER_TASK`.
    """
    num_tasks = min(rows / ROWS_PER_TASK, _MAX_TASKS)
    conf = {
        "spark.sql.shuffle.partitions": max(
            round_up_to_core_multiple(spark, num_tasks), get_shuffle_partitions(spark)
        )
    }
    conf |= dict.fromkeys(_PARTITION_SIZE_CONF_KEYS, BYTES_PER_TASK)
    with settings(
        spark,
        {name: str(value) for name, value in conf.items()} if num_tasks > 1 else {},
    ):
        yield


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one independent Spark action per item in a thread pool to avoid idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
