"""Shared helpers for document operators: building row keys and attaching results.

A document is a row with an integer ``doc_id`` and a ``text``. Operators pass other columns through,
but a result column overwrites any input column with the same name.

Ids may be duplicated or null. Rows with the same id and text are one document and get the same
result. Rows that share only the id are different documents, ordered by text hash. A null id is
treated as the largest id.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

DOC_KEY_COLUMNS = ["id", "text_hash"]
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def build_key_columns() -> list[Column]:
    """Build the non-null key columns that identify and order documents."""
    return [
        coalesce("doc_id", lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ]


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the struct ``result`` as columns, evaluating it once per row.

    The struct is wrapped in a generator to stop Catalyst from inlining it into downstream filters.
    """
    name = _get_unused_column_name(docs)
    result_df = docs.select("*", explode(array(result)).alias(name))
    fields = result_df.schema[name].dataType.names
    return result_df.drop(*fields).select("*", f"{name}.*").drop(name)


def join_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``findings`` and add the fields of the struct that ``build_result`` returns.

    ``build_result`` receives the matching row, or null if there is none. Texts are shuffled once.
    """
    name = _get_unused_column_name(docs)
    return with_struct_fields(
        _join(docs, findings, name, "left"), build_result(col(name))
    ).drop(name)


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows whose document key appears in ``keys``."""
    return _join(docs, keys, _get_unused_column_name(docs), "left_semi")


def _join(docs: DataFrame, keyed_df: DataFrame, name: str, how: str) -> DataFrame:
    conditions = [
        key == col(name)[field]
        for key, field in zip(build_key_columns(), DOC_KEY_COLUMNS, strict=True)
    ]
    # Build the hash table on the narrow side, smaller in every partition, to avoid sorting texts.
    return docs.join(
        keyed_df.select(struct("*").alias(name)).hint("shuffle_hash"), conditions, how
    )


def _get_unused_column_name(df: DataFrame) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name
