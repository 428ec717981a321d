"""Queries that consume the job queue and execute the requested remote calls."""

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import messages
from tablework.plans import stand_ins
from tablework.session import new_work_folder
from tablework.sources.dataset import SCHEMAS, read_table, table_path
from tablework.streaming.base import read_archive_stream
from tablework.streaming.messages import FilteredCounter, OutcomeRouter

MESSAGE_FILTER_PATTERN = {
    "message_attributes": {"process_with_lambda": {"stringValue": ["1"]}}
}


def filtered_message_counter(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream queue messages and keep a running count of those matching an attribute filter."""
    job = FilteredCounter(
        spark, new_work_folder(spark, "message_counter"), MESSAGE_FILTER_PATTERN
    )
    return job.catch_up(_read_message_stream(spark, dataset)).counter()


def route_outcomes_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Route each streamed job to the success or failure sink and read both sinks back."""
    job = OutcomeRouter(spark, new_work_folder(spark, "routes"))
    routed_messages = job.catch_up(_read_message_stream(spark, dataset)).routed()
    return routed_messages.select("message_id", "route", "body")


def decode_log_tails(spark: SparkSession, dataset: str) -> DataFrame:
    """Decode the messages' base64 log tails into text, flagging malformed values."""
    return messages.decode_log_tails(_read_messages(spark, dataset))


def system_test_run(spark: SparkSession, dataset: str) -> DataFrame:
    """Test all queued configurations concurrently and report which passed."""
    results_path = new_work_folder(spark, "system_tests")
    configurations = _read_configurations(spark, dataset)
    return messages.run_system_tests(
        configurations, stand_ins.system_test, results_path
    )


def retry_failed_calls(spark: SparkSession, dataset: str) -> DataFrame:
    """Make a call for each queued configuration, retrying transient failures.

    Backoff delays are recorded without actually sleeping.
    """
    return messages.call_with_retries(
        _read_configurations(spark, dataset),
        stand_ins.unreliable_call,
        new_work_folder(spark, "attempts"),
        sleep=lambda seconds: None,
    )


def _read_messages(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "queue_messages")


def _read_configurations(spark: SparkSession, dataset: str) -> DataFrame:
    return messages.distinct_members(
        _read_messages(spark, dataset), messages.CONFIGURATION
    )


def _read_message_stream(spark: SparkSession, dataset: str) -> DataFrame:
    return read_archive_stream(
        spark, table_path(dataset, "queue_messages"), SCHEMAS["queue_messages"]
    )
