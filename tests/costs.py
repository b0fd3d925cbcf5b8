"""Shuffle metrics for the Spark jobs that an action triggers, read from Spark's status store."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    shuffled_bytes: int
    shuffled_rows: int


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    stages = _collect_stage_metrics(spark, action)
    return ShuffleMetrics(
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the maximum number of shuffle rows read by a single task."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    row_counts = []
    for stage in _collect_stage_metrics(spark, action):
        if stage.shuffleReadRecords():
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            task_metrics = (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            )
            row_counts.extend(
                metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
            )
    return max(row_counts)
