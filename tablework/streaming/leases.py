"""Streaming job that resolves lease requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tablework.jobs import leases
from tablework.session import materialize
from tablework.sources.versioned import Batch
from tablework.streaming.base import StreamJob

_OUTCOME_SCHEMA = """
    request_id bigint, resource_name string, outcome string, holder string, lease_end timestamp"""


class LeaseRequestProcessor(StreamJob):
    """Applies :func:`tablework.jobs.leases.resolve_lease_requests` to each micro-batch.

    Requests are sorted within a batch, but a resource's batches must arrive in time order. Lease
    state is stored in a table. Each batch reads only the buckets for its resources, and rewrites
    only those in which a lease changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.outcomes = self.table("outcomes").create_if_missing(_OUTCOME_SCHEMA)
        self.leases = self.keyed_table("leases", leases.RESOURCE_KEY)
        self.leases.create_if_missing(leases.LEASE_SCHEMA)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        outcomes_df = materialize(
            leases.resolve_lease_requests(batch_df, self.leases.read(for_keys=batch_df))
        )
        self.outcomes.append(outcomes_df, batch)
        self.leases.merge(
            leases.changed_leases(outcomes_df), batch, delete_when=isnull("holder")
        )
