"""Measure how much data an action reads from storage, using Spark's task metrics."""

from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tablework.session import generate_unique_name

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"
"""Must be disabled for metered scans, because Spark's input metrics miss vectored reads."""


class ScanMetrics(NamedTuple):
    """Total input bytes, input rows and shuffle write rows for an action."""

    bytes_read: int
    rows_read: int
    rows_shuffled: int


def metered[T](spark: SparkSession, action: Callable[[], T]) -> tuple[T, ScanMetrics]:
    """Run ``action`` and return its result and scan metrics, excluding other threads' jobs."""
    sc = spark.sparkContext
    tag = generate_unique_name("metered")
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stages.append(jvm_sc.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first; those read no data.
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
    return result, ScanMetrics(
        sum(stage.inputBytes() for stage in stages),
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )
