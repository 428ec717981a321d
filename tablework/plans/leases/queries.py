"""Queries on the lock request log."""

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import leases
from tablework.session import new_work_folder
from tablework.sources.dataset import read_table
from tablework.streaming.leases import LeaseRequestProcessor


def lease_outcomes_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the lock request log as a stream and determine whether each request is granted."""
    job = LeaseRequestProcessor(spark, new_work_folder(spark, "leases"))
    return job.replay(
        read_table(spark, dataset, "lease_requests"), "requested_at"
    ).outcomes.read()


def lease_contention_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report lease grants, denials, takeovers, releases and hold time per resource."""
    return leases.contention_report(read_table(spark, dataset, "lease_requests"))
