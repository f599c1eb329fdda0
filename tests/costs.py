"""Helpers for collecting stage metrics from the Spark jobs run by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Total shuffle write and output bytes, and the highest average peak memory per task of any stage."""

    shuffled: int = 0
    written: int = 0
    memory: int = 0


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield a ``StageMetrics`` that is populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = StageMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.shuffled += stage.shuffleWriteBytes()
            metrics.written += stage.outputBytes()
            metrics.memory = max(
                metrics.memory, stage.peakExecutionMemory() // stage.numTasks()
            )
