"""Build the sparse secondary index and validate the key types that determine index membership."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    forall,
    inline,
    lit,
    regexp_replace,
    struct,
    transform_values,
    try_element_at,
    when,
)

from tablework.functions import json_text, tagged
from tablework.jobs.items.model import (
    INDEX_KEYS,
    KEY,
    TABLE_KEYS,
    attribute,
    mistyped_index_keys,
)
from tablework.session import materialize, run_concurrently, create_literal_df
from tablework.sources.keyed import KeyedTable
from tablework.sources.versioned import VersionedTable
from tablework.staging import stage

INDEX_COLUMNS = [name.lower() for name in INDEX_KEYS]
INDEX_ORDER = [*INDEX_COLUMNS, *KEY]

_STATES = ("indexed", "absent", "mistyped")


def index_key_columns(
    attrs: Column | str = "attrs", index_keys: Sequence[str] = INDEX_KEYS
) -> list[Column]:
    """Extract the two ``index_keys`` as ``INDEX_COLUMNS``; each is null unless tagged S."""
    key_aliases = zip(index_keys, INDEX_COLUMNS, strict=True)
    return [
        tagged.text(attribute(name, attrs)).alias(column)
        for name, column in key_aliases
    ]


def is_indexed(
    attrs: Column | str = "attrs", index_keys: Sequence[str] = INDEX_KEYS
) -> Column:
    """Check whether both index keys are present and tagged S."""
    partition_key, sort_key = (
        tagged.text(attribute(name, attrs)) for name in index_keys
    )
    return partition_key.isNotNull() & sort_key.isNotNull()


def index_entries(
    items: DataFrame, index_keys: Sequence[str] = INDEX_KEYS
) -> DataFrame:
    """Return items with their index key columns, silently dropping those that cannot be indexed."""
    keys = index_key_columns(index_keys=index_keys)
    return items.select(*keys, *KEY, "attrs").dropna(subset=INDEX_COLUMNS)


def index_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the index table, clustered by index key so that lookups read few pages."""
    return VersionedTable(spark, path, cluster_by=INDEX_ORDER)


def build_index(
    items: DataFrame, path: str, index_keys: Sequence[str] = INDEX_KEYS
) -> VersionedTable:
    """Write the index of ``items`` with all attributes, overwriting any existing index."""
    return index_table(items.sparkSession, path).replace(
        index_entries(items, index_keys)
    )


def check_key_types(
    requests: DataFrame, index_keys: Sequence[str] = INDEX_KEYS
) -> DataFrame:
    """Validate the key types of every ``put`` and ``put_if_absent`` request.

    Table keys must be present and tagged S; index keys must be tagged S if present. Adds validity
    flags without and with the index, and the first invalid key with its expected and actual types.
    """

    def get_violation(name: str, source: str, required: bool) -> Column:
        value = attribute(name, source)
        is_invalid = tagged.text(value).isNull() & (value.isNotNull() | lit(required))
        return when(is_invalid, struct(lit(name).alias("name"), value.alias("value")))

    violation = coalesce(
        *(get_violation(name, "item_key", required=True) for name in TABLE_KEYS),
        *(get_violation(name, "attrs", required=False) for name in index_keys),
    )
    checked = requests.filter("op IN ('put', 'put_if_absent')").withColumn(
        "offence", violation
    )
    checked = checked.withColumn(
        "tag", tagged.get_tag(json_text.parse(col("offence.value")))
    )
    return checked.selectExpr(
        *requests.columns,
        f"coalesce(offence.name NOT IN {TABLE_KEYS}, true) AS valid_without_index",
        "offence IS NULL AS valid_with_index",
        "offence.name AS key_name",
        "IF(offence IS NULL, NULL, 'S') AS expected_type",
        """CASE WHEN offence IS NULL THEN NULL
                WHEN offence.value IS NULL THEN 'missing'
                WHEN tag != 'S' THEN tag
                ELSE 'untagged' END AS actual_type""",
    )


def quarantine_requests(
    requests: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write requests that pass and fail :func:`check_key_types` to separate tables; return both."""
    spark = requests.sparkSession
    checked = check_key_types(requests)
    is_valid = col("valid_with_index")
    valid, quarantined = run_concurrently(
        spark,
        lambda: VersionedTable(spark, valid_path).replace(checked.filter(is_valid)),
        lambda: VersionedTable(spark, quarantine_path).replace(
            checked.filter(~is_valid)
        ),
    )
    return valid.read().unionByName(quarantined.read())


def repair_index_keys(
    table: KeyedTable, quarantine_path: str, index_keys: Sequence[str] = INDEX_KEYS
) -> DataFrame:
    """Convert numeric index keys to strings so that their items can be indexed.

    An item with an index key of any other invalid type is left unchanged and copied to the
    quarantine table. Returns the resulting state of every mistyped item, with its ``bad_keys``,
    ``outcome`` and ``indexed`` flag.
    """

    def is_number(name: Column) -> Column:
        return tagged.number_text(try_element_at("attrs", name)).isNotNull()

    def repair_value(name: Column, value: Column) -> Column:
        needs_repair = col("repairable") & array_contains("bad_keys", name)
        return when(
            needs_repair, tagged.encode_string(tagged.text(value, "N"))
        ).otherwise(value)

    results = materialize(
        table.read()
        .withColumn("bad_keys", mistyped_index_keys(index_keys))
        .filter("size(bad_keys) > 0")
        .withColumn("repairable", forall("bad_keys", is_number))
        .select(
            *KEY,
            "bad_keys",
            expr("IF(repairable, 'repaired', 'quarantined') AS outcome"),
            transform_values("attrs", repair_value).alias("attrs"),
        )
    )
    quarantine = VersionedTable(table.spark, quarantine_path)
    run_concurrently(
        table.spark,
        lambda: quarantine.replace(results.filter("outcome = 'quarantined'")),
        lambda: table.merge(results.filter("outcome = 'repaired'")),
    )
    return results.withColumn("indexed", is_indexed(index_keys=index_keys))


def design_report(
    items: DataFrame, indexes: Mapping[str, Mapping[str, str]], mistyped_path: str
) -> DataFrame:
    """Report the coverage and key skew of each proposed index.

    ``indexes`` maps each index to its ordered key attributes and their types, S or N. An item is
    ``indexed``, ``absent`` (missing a key) or ``mistyped``; mistyped keys are written to
    ``mistyped_path`` with their expected and actual types. ``partitions`` and ``largest_partition``
    describe the partition key, and ``ambiguous`` counts the items whose full key is not unique.
    Numbers are compared by value.
    """

    def parse_key(name: str, key_type: str) -> Column:
        value = attribute(name)
        text = {"S": tagged.text, "N": _normalize_number}[key_type](value)
        key_spec = lit(name).alias("key_name"), lit(key_type).alias("expected_type")
        return struct(
            *key_spec, text.alias("text"), when(text.isNull(), value).alias("misfit")
        )

    def to_entry(name: str, keys: Mapping[str, str]) -> Column:
        parsed_keys = array(*(parse_key(*key_spec) for key_spec in keys.items()))
        return struct(lit(name).alias("index_name"), parsed_keys.alias("keys"))

    entries = stage(
        items.select(*KEY, inline(array(*(to_entry(*i) for i in indexes.items()))))
    )
    mistyped = entries.selectExpr("index_name", *KEY, "inline(keys)").filter(
        "misfit IS NOT NULL"
    )
    actual_type = coalesce(
        tagged.get_tag(json_text.parse(col("misfit"))), lit("untagged")
    )
    mistyped = mistyped.withColumn("actual_type", actual_type).drop("text")
    VersionedTable(items.sparkSession, mistyped_path).replace(mistyped)

    state_sql = """CASE WHEN exists(keys.misfit, one -> one IS NOT NULL) THEN 'mistyped'
        WHEN exists(keys.text, one -> one IS NULL) THEN 'absent' ELSE 'indexed' END AS state"""
    full_key = expr("IF(state = 'indexed', keys.text, NULL) AS key")
    counts = (
        entries.selectExpr("*", state_sql)
        .groupBy("index_name", "state", full_key)
        .count()
    )
    partitions = counts.groupBy("index_name", "state", expr("key[0] AS first_key")).agg(
        expr("sum(count) AS items"),
        expr("sum(count) FILTER (WHERE key IS NOT NULL AND count > 1) AS shared"),
    )
    metrics = {
        **{name: f"sum(items) FILTER (WHERE state = '{name}')" for name in _STATES},
        "partitions": "count(first_key)",
        "largest_partition": "max(items) FILTER (WHERE state = 'indexed')",
        "ambiguous": "sum(shared)",
    }
    index_names = create_literal_df(
        items.sparkSession, zip(indexes), "index_name string"
    )
    return (
        partitions.unionByName(index_names, allowMissingColumns=True)
        .groupBy("index_name")
        .agg(
            *(expr(f"coalesce({sql}, 0)").alias(name) for name, sql in metrics.items())
        )
    )


def _normalize_number(value: Column) -> Column:
    """Normalise a tagged number to its shortest decimal string, without losing precision."""
    trimmed = regexp_replace(tagged.number_text(value), r"\A(-?)0+(?=\d)", "$1")
    trimmed = regexp_replace(trimmed, r"\.0*+\z|(\.\d*[1-9])0++\z", "$1")
    return regexp_replace(trimmed, r"\A-0\z", "0")
