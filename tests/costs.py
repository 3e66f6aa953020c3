"""Shuffle and output metrics for Spark jobs, read from the session's status store."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    shuffled_rows: int
    written_rows: int


def measure_job(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    """Run `job` and count the rows that its tasks shuffle and write."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {}
    for job_info in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        for stage_id in job_info.stageIds:
            # A long session evicts skipped stages first, even recent ones. They process no rows.
            with suppress(Py4JJavaError):
                stages[stage_id] = status_store.lastStageAttempt(stage_id)
        retained_count = sum(stage_id in stages for stage_id in job_info.stageIds)
        assert (
            retained_count >= status_store.job(job_info.jobId).numCompletedStages()
        ), "a stage that ran is forgotten"
    return JobMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages.values()),
        sum(stage.outputRecords() for stage in stages.values()),
    )
