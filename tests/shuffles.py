"""Measure the shuffle records and bytes an action writes, using the session's task metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def measure_shuffle(spark, action: Callable[[], object]) -> ShuffleMetrics:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages = [jvm_sc.statusStore().lastStageAttempt(stage) for stage in stage_ids]
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )
