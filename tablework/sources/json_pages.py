"""Read, write and parse raw responses from paginated APIs, one JSON document per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tablework.functions.json_text import UNLIMITED_PARSER_OPTIONS, with_parsed_object
from tablework.sources.dataset import SCHEMAS

_TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def write_page_files(pages_df: DataFrame, folder: str) -> None:
    """Write pages as JSON Lines. Bodies stay strings, so a truncated one cannot corrupt the file."""
    pages_df.write.options(**_TIME_FORMAT).json(folder)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw pages in ``folder`` as (page_id, feed, fetched_at, body) rows."""
    return (
        spark.read.schema(SCHEMAS["api_pages"])
        .options(**_TIME_FORMAT, **UNLIMITED_PARSER_OPTIONS)
        .json(folder)
    )


def parse_feed(pages_df: DataFrame, feed: str, schema: str) -> DataFrame:
    """Parse one feed's bodies into ``page``, which is null unless the JSON matches ``schema``."""
    return with_parsed_object(
        pages_df.filter(col("feed") == feed), "page", col("body"), schema
    )


def explode_page_entries(parsed_df: DataFrame, array_field: str) -> DataFrame:
    """Explode each page's ``array_field`` into one row per ``entry``, with a 1-based ``position``."""
    entries_df = parsed_df.select(
        "page_id", "fetched_at", posexplode(col("page")[array_field])
    )
    return entries_df.selectExpr(
        "page_id", "fetched_at", "pos + 1 AS position", "col AS entry"
    )
