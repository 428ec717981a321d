"""Queries that list, classify and aggregate stored objects."""

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import inventory
from tablework.jobs.messages import distinct_members
from tablework.sources.dataset import read_table


def directory_listings(spark: SparkSession, dataset: str) -> DataFrame:
    """List the contents of every folder in each bucket, with subfolders before files."""
    return inventory.directory_listings(_read_objects(spark, dataset))


def folder_sizes(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each folder's object count and total bytes, including all subfolders."""
    return inventory.folder_sizes(_read_objects(spark, dataset))


def classify_objects(spark: SparkSession, dataset: str) -> DataFrame:
    """Classify objects by file extension and flag those small enough to display inline."""
    return inventory.classify(_read_objects(spark, dataset))


def object_details(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse the URIs in queued jobs and look up the referenced objects."""
    uris = distinct_members(read_table(spark, dataset, "queue_messages"), "uri")
    return inventory.object_details(uris, _read_objects(spark, dataset))


def encode_image_payloads(spark: SparkSession, dataset: str) -> DataFrame:
    """Encode each fetched image as a base64 request payload for a remote service."""
    return inventory.image_payloads(_read_objects(spark, dataset))


def _read_objects(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "stored_objects")
