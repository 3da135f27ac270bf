"""Measure input and shuffle row counts from Spark stage and task metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_stage_input_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run the action and return the input row count of each stage that read any input."""
    return [
        n_rows for stage in _stages(spark, action) if (n_rows := stage.inputRecords())
    ]


def measure_shuffle_write_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run the action and return the total shuffle write row count across its stages."""
    return sum(stage.shuffleWriteRecords() for stage in _stages(spark, action))


def measure_max_task_shuffle_read_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run the action and return the maximum shuffle read row count of any single task."""
    store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _stages(spark, action):
        if stage.shuffleReadRecords() > max_rows:
            tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
            metrics = (tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
            max_rows = max(
                max_rows, *(task.shuffleReadMetrics().recordsRead() for task in metrics)
            )
    return max_rows


def _stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
