"""Read delimited text that has no header, quoting or escaping, using a declared layout."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from tablework.functions.fields import typed_field_sql

Layout = Mapping[str, str]
"""Mapping of column names to SQL types, in field order."""


def split_lines(lines_df: DataFrame, separator: str = "|") -> DataFrame:
    """Drop empty lines and split each remaining ``line`` into a ``fields`` array."""
    return lines_df.filter("line != ''").withColumn(
        "fields", split("line", re.escape(separator))
    )


def parse_lines(
    lines_df: DataFrame, layout: Layout, separator: str = "|", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-empty ``line`` into typed columns, followed by the ``keep`` columns.

    Malformed lines are retained: a missing, empty or unparseable field becomes null without
    affecting the others. Extra fields beyond the layout are ignored.
    """
    select_exprs = (
        f"{typed_field_sql(f'get(fields, {position})', data_type)} AS `{name}`"
        for position, (name, data_type) in enumerate(layout.items())
    )
    return split_lines(lines_df, separator).selectExpr(*select_exprs, *keep)


def read_delimited(
    spark: SparkSession, folder: str, layout: Layout, separator: str = "|"
) -> DataFrame:
    """Read the delimited text files in ``folder`` in place as a typed DataFrame."""
    return parse_lines(spark.read.schema("line string").text(folder), layout, separator)
