"""Measure rows read and shuffled using the Spark application's task metrics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run ``action`` and sum the metrics of all stages that run during it, including streaming stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        jvm_context.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    return StageMetrics(
        rows_read=sum(stage.inputRecords() for stage in stages),
        rows_shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
    )
