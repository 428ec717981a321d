"""Streaming consumers for a queue of job messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tablework.jobs.messages import Pattern, matches, with_route
from tablework.session import run_concurrently
from tablework.sources.dataset import SCHEMAS
from tablework.sources.versioned import Batch
from tablework.streaming.base import StreamJob

ROUTES = ("success", "failure")


class FilteredCounter(StreamJob):
    """Maintains a running count of messages that match ``pattern`` and discards the rest."""

    output_mode = "complete"
    stateful = True

    def __init__(self, spark: SparkSession, folder: str, pattern: Pattern):
        super().__init__(spark, folder)
        self.pattern = pattern
        self.summary = self.table("summary").create_if_missing(
            "counter bigint, discarded bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_match = matches(self.pattern, stream.schema)
        counts = count_if(is_match).alias("counter"), count_if(~is_match).alias(
            "discarded"
        )
        return stream.agg(*counts)

    def process(self, batch_df: DataFrame, batch_id: Batch) -> None:
        self.summary.replace(batch_df, batch_id)

    def counter(self) -> DataFrame:
        """Return the stored counts as exactly one row, with zeros if nothing has been written."""
        count_exprs = (
            f"coalesce(max({name}), 0) AS {name}" for name in ("counter", "discarded")
        )
        return self.summary.read().selectExpr("'SUMMARY' AS pk", *count_exprs)


class OutcomeRouter(StreamJob):
    """Routes each message to the success or failure table based on its job's outcome."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['queue_messages']}, route string"
        self.destinations = {
            route: self.table(route).create_if_missing(schema) for route in ROUTES
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_route(stream)

    def process(self, batch_df: DataFrame, batch_id: Batch) -> None:
        append_tasks = (
            partial(
                destination.append, batch_df.filter(col("route") == route), batch_id
            )
            for route, destination in self.destinations.items()
        )
        run_concurrently(self.spark, *append_tasks)

    def routed(self) -> DataFrame:
        """Return the union of the success and failure tables."""
        success_df, failure_df = (
            destination.read() for destination in self.destinations.values()
        )
        return success_df.unionByName(failure_df)
