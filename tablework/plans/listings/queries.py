"""Queries on paginated responses ingested from the listing APIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tablework.jobs import listings
from tablework.session import new_work_folder
from tablework.sources import json_pages
from tablework.sources.dataset import read_table
from tablework.sources.versioned import VersionedTable


def flatten_pin_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten pin pages from JSON files into one table and quarantine unparseable pages."""
    folder = new_work_folder(spark, "pin_pages")
    pin_pages = read_table(spark, dataset, "api_pages").filter("feed = 'pins'")
    json_pages.write_page_files(pin_pages, f"{folder}/pages")
    pages = json_pages.read_page_files(spark, f"{folder}/pages")
    VersionedTable(spark, f"{folder}/unreadable").replace(
        listings.unreadable_pin_pages(pages)
    )
    return listings.pins(pages).withColumn("tag_ids", array_join("tag_ids", ","))


def edge_region_match(spark: SparkSession, dataset: str) -> DataFrame:
    """Match each regional edge cache to the region with the most similar name."""
    return listings.match_edge_caches(read_table(spark, dataset, "api_pages"))


def instances_to_stop(spark: SparkSession, dataset: str) -> DataFrame:
    """Save and return the running instances that are tagged to be stopped."""
    instances = listings.instances_to_stop(read_table(spark, dataset, "api_pages"))
    return (
        VersionedTable(spark, new_work_folder(spark, "instances_to_stop"))
        .replace(instances)
        .read()
    )
