"""Measure rows read, shuffled and written using the Spark session's stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Row counts, and the peak bytes that any one task used for sorting and aggregation.

    ``task_fetched`` is the maximum number of shuffle records read by a single task.
    """

    read: int = 0
    shuffled: int = 0
    written: int = 0
    task_memory: int = 0
    task_fetched: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the jobs started in this block. They are populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    # Long sessions evict skipped stages first, even recent ones. Those processed no rows.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.written += stage.outputRecords()
        summary = jvm_sc.statusStore().taskSummary(
            stage_id, stage.attemptId(), quantiles
        )
        if summary.isDefined():
            metrics.task_memory = max(
                metrics.task_memory, int(summary.get().peakExecutionMemory().head())
            )
            max_shuffle_read = summary.get().shuffleReadMetrics().readRecords().head()
            metrics.task_fetched = max(metrics.task_fetched, int(max_shuffle_read))
