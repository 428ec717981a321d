"""Queries that collect, report and model timing samples."""

import re

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import timings
from tablework.session import new_work_folder
from tablework.sources.dataset import SCHEMAS, read_table, table_path
from tablework.sources.versioned import VersionedTable
from tablework.streaming.base import read_archive_stream
from tablework.streaming.measurements import SampleCollector

UNMEASURED_CASE = {"item_kb": 200, "memory_mb": 512}


def startup_time_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish mean startup times as a CSV report and return its rows."""
    return _publish_and_read_report(
        timings.startup_report(_read_samples(spark, dataset)), "startup_times.csv"
    )


def read_time_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish mean read times as a wide-format CSV report and return its rows."""
    return _publish_and_read_report(
        timings.read_report(_read_samples(spark, dataset)), "read_times.csv"
    )


def collect_samples_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Collect streamed samples into one list per configuration and return the lists as strings."""
    job = SampleCollector(spark, new_work_folder(spark, "samples"))
    return _format_sample_lists(
        job.catch_up(_read_sample_stream(spark, dataset)).lists()
    )


def sample_list_parts(spark: SparkSession, dataset: str) -> DataFrame:
    """Split each configuration's ordered samples into numbered chunks of bounded size."""
    return _format_sample_lists(
        timings.collect_sample_chunks(_read_samples(spark, dataset))
    )


def read_time_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit and save read time models, then load them to predict an unmeasured configuration."""
    model_table = VersionedTable(spark, new_work_folder(spark, "read_time_models"))
    model_table.replace(timings.fit_read_times(_read_samples(spark, dataset)))
    return timings.predict_read_time(model_table.read(), **UNMEASURED_CASE)


def _read_samples(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "timing_samples")


def _format_sample_lists(sample_lists: DataFrame) -> DataFrame:
    return sample_lists.selectExpr(
        "* EXCEPT (`values`)",
        "bigint(size(`values`)) AS sample_count",
        "array_join(CAST(`values` AS array<string>), ',') AS samples",
    )


def _publish_and_read_report(report: DataFrame, name: str) -> DataFrame:
    """Publish the report and return its rows with column names that need no quoting in SQL."""
    published_report = timings.publish(
        report, f"{new_work_folder(report.sparkSession, 'reports')}/{name}"
    )
    metric_columns = (
        re.sub(r"^(\d+)kb", r"kb\1", column.lower())
        for column in published_report.columns[1:]
    )
    return published_report.toDF("memory_size", *metric_columns)


def _read_sample_stream(spark: SparkSession, dataset: str) -> DataFrame:
    return read_archive_stream(
        spark, table_path(dataset, "timing_samples"), SCHEMAS["timing_samples"]
    )
