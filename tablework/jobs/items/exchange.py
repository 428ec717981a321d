"""Convert tables to and from the tagged format used for key-value store imports and exports."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from tablework.functions import codec, json_text, prefixed, tagged, tagged_tree
from tablework.functions.encoding import from_base64
from tablework.jobs.items.model import KEY, TABLE_KEYS, attribute
from tablework.operators.ordering import collect_ordered_lists
from tablework.session import to_arrow_batch, arrow_schema

ITEM_BYTES = 400 * 1024

# Matches a map tag, two list tags, or a Unicode escape that could encode either tag.
_MAY_BE_NESTED = r'(?s)"M"|\A(?>.*?"L").*"L"|\\u004[CDcd]'
_LEAVES_PER_BATCH = 10_000


def encode_rows(
    rows: DataFrame, keep: Sequence[str] = (), prefix_types: bool = False
) -> DataFrame:
    """Return the ``keep`` columns and ``item``, the row as JSON with one tagged field per column.

    The encoding is derived from the schema. Raises TypeError for a type with no tagged encoding.
    """
    item = codec.encode_members(struct("*"), rows.schema, prefix_types)
    return rows.select(*keep, item.alias("item"))


def with_children(
    parents: DataFrame, children: DataFrame, key: str, name: str
) -> DataFrame:
    """Nest each parent's child rows, minus the join key, in the sorted array ``name`` (or [])."""
    fields = [column for column in children.columns if column != key]
    child_lists = collect_ordered_lists(children, [key], [], struct(*fields))
    empty_array = array().cast(child_lists.schema["values"].dataType)
    # Sort-merge join: the lists are already partitioned by key and far exceed planner estimates.
    nested = parents.join(child_lists.hint("merge"), key, "left")
    return nested.select(*parents.columns, coalesce("values", empty_array).alias(name))


def decode_items(items: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Decode items into typed columns, each declared as (attribute, type).

    An attribute that is missing or tagged NULL decodes to null. One that does not match its
    declared type also decodes to null, and is counted in the item's ``misfits`` column.
    """
    aliases = {name: f"_parsed_{index}" for index, name in enumerate(columns)}
    rows = items.withColumns(
        {
            aliases[name]: json_text.parse(attribute(source))
            for name, (source, _) in columns.items()
        }
    )
    rows = rows.withColumns(
        {
            name: codec.decode(col(aliases[name]), DataType.fromDDL(data_type))
            for name, (_, data_type) in columns.items()
        }
    )

    def is_invalid(name: str) -> Column:
        tagged_null = tagged.get_tag(col(aliases[name])).eqNullSafe("NULL")
        return (
            isnull(name) & attribute(columns[name][0]).isNotNull() & ~tagged_null
        ).cast("int")

    return rows.select(
        *KEY, *columns, sum(map(is_invalid, columns), lit(0)).alias("misfits")
    )


def explode_list(items: DataFrame, name: str, element_type: str) -> DataFrame:
    """Explode the list attribute ``name`` into rows of 1-based ``position`` and ``element``."""
    lists = items.select(*KEY, json_text.parse(attribute(name)).alias("parsed"))
    elements = json_text.elements_at(tagged.get_content(col("parsed"), "L"))
    return lists.select(*KEY, posexplode(elements)).select(
        *KEY,
        expr("pos + 1 AS position"),
        codec.decode(col("col"), DataType.fromDDL(element_type)).alias("element"),
    )


def flatten_items(items: DataFrame) -> DataFrame:
    """Flatten items of unknown schema to one row per leaf value, with its ``path`` and ``tag``.

    Scalar attributes are parsed in the JVM. Nested attributes can be arbitrarily deep, so they are
    traversed in Python workers in a single pass.
    """
    scalars, nested = _split_scalar_and_nested(items)
    text = coalesce(
        tagged.unquote(col("content")), expr("IF(tag = 'BOOL', content, NULL)")
    )
    scalars = scalars.select(*KEY, "path", "tag", when(expr("tag != 'NULL'"), text))
    return _flatten_attributes(
        nested, tagged_tree.leaves, ["path", "tag", "value"]
    ).union(scalars)


def audit_sizes(items: DataFrame, limit: int = ITEM_BYTES) -> DataFrame:
    """Compute each item's ``size_bytes`` by a key-value store's rules, to find oversized items.

    Names and strings count their UTF-8 bytes, binary values their decoded bytes, a number 1 plus
    half its significant digits, a boolean or null 1, and a list or map 3 plus 1 per element. The
    ``verdict`` is ``fits``, ``too_large``, or ``unreadable`` if any value has an unknown format.
    """

    @arrow_udf("bigint")
    def nested_size(values: pa.Array) -> pa.Array:
        return pa.array(
            [tagged_tree.stored_size(text) for text in values.to_pylist()], pa.int64()
        )

    scalars, nested = _split_scalar_and_nested(items)
    text = tagged.unquote(col("content"))
    digits_sql = "btrim(translate(number, '-.', ''), '0')"
    scalars = scalars.withColumns(
        {"text": text, "number": tagged.number_text(col("value"))}
    )
    scalar_size_sql = f"""CASE
        WHEN tag = 'S' THEN octet_length(text)
        WHEN tag = 'N' THEN 1 + (length({digits_sql}) + 1) DIV 2
        WHEN tag = 'B' THEN length(data)
        WHEN tag = 'BOOL' AND text IS NULL OR tag = 'NULL' AND content = 'true' THEN 1 END"""
    sizes = (
        scalars.withColumn("data", from_base64(col("text")))
        .selectExpr(*KEY, f"octet_length(path) + {scalar_size_sql} AS size")
        .union(nested.select(*KEY, octet_length("path") + nested_size("value")))
        .union(items.select(*KEY, octet_length(concat(*map(lit, TABLE_KEYS), *KEY))))
    )
    total_size = expr("IF(count(size) = count(*), sum(size), NULL) AS size_bytes")
    verdict_sql = f"""CASE WHEN size_bytes IS NULL THEN 'unreadable'
        WHEN size_bytes > {limit:d} THEN 'too_large' ELSE 'fits' END AS verdict"""
    return sizes.groupBy(*KEY).agg(total_size).selectExpr("*", verdict_sql)


def _flatten_attributes(
    attributes: DataFrame, walk: Callable, columns: Sequence[str]
) -> DataFrame:
    """Replace the last two columns (name, value) with the string ``columns`` ``walk`` yields."""
    leaf_fields = (StructField(name, StringType()) for name in columns)
    schema = StructType([*attributes.schema[:-2], *leaf_fields])
    batch_schema = arrow_schema(schema)

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = (
                (*keys, *leaf)
                for *keys, name, text in zip(*batch.to_pydict().values(), strict=True)
                for leaf in walk(name, text)
            )
            for chunk in batched(leaves, _LEAVES_PER_BATCH):
                yield to_arrow_batch(chunk, batch_schema)

    return attributes.mapInArrow(flatten, schema)


def _split_scalar_and_nested(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    attributes = items.select(*KEY, explode("attrs").alias("path", "value"))
    value = col("value")
    parts = dict(zip(("tag", "content"), tagged.scalar_parts(value), strict=True))
    is_scalar = tagged.is_scalar(value)
    return attributes.filter(is_scalar).withColumns(parts), attributes.filter(
        ~is_scalar
    )


def encode_attributes(rows: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Replace the columns listed in ``types`` with an ``attrs`` map of their tagged values."""
    values = (
        codec.encode(col(name), dtype, prefix_types=True)
        for name, dtype in types.items()
    )
    attrs = map_from_arrays(lit(list(types)), array(*values))
    return rows.withColumn("attrs", attrs).drop(*types)


def decode_attributes(items: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Add a typed column for each attribute in ``types``; type mismatches decode to null."""
    return items.withColumns(
        {
            name: codec.decode_text(attribute(name), dtype)
            for name, dtype in types.items()
        }
    )


def stored_leaves(
    items: DataFrame, keys: Sequence[str], plain_bytes: Sequence[str] = ()
) -> DataFrame:
    """Flatten ``attrs`` to one row per leaf, traversing lists, maps and sets to any depth.

    Each leaf has its ``path``, the ``tags`` along that path, and either its ``stored`` text or its
    decoded ``float_back``; a timestamp has both its text and ``time_back``. Set members share the
    set's path. Binary values at the ``plain_bytes`` paths are never decoded by type prefix.

    One list level and its sets are exploded in the JVM. Python workers traverse deeper values.
    """

    def explode_tags(leaves: DataFrame, *tags: str) -> DataFrame:
        elements = when(col("tag").isin(*tags), json_text.elements_at(col("node")))
        return leaves.select("*", posexplode_outer(elements).alias("place", "element"))

    attributes = items.select(*keys, explode("attrs").alias("path", "value"))
    is_deep = col("value").rlike(_MAY_BE_NESTED).eqNullSafe(True)
    member = json_text.single_member(json_text.parse(col("value")))
    flat = json_text.with_column_evaluated_once(
        attributes.filter(~is_deep), "member", member
    ).selectExpr(
        *keys, "path", "member.key AS tags", "member.key AS tag", "member.value AS node"
    )
    member = json_text.single_member(col("element"))
    flat = json_text.with_column_evaluated_once(
        explode_tags(flat, "L"), "member", member
    ).selectExpr(
        *keys,
        "concat_ws('/', path, string(place + 1)) AS path",
        "concat_ws('/', tags, member.key) AS tags",
        "IF(place IS NULL, tag, member.key) AS tag",
        "IF(place IS NULL, node, member.value) AS node",
    )
    text = json_text.string_at(coalesce("element", "node"))
    flat = json_text.with_column_evaluated_once(
        explode_tags(flat, *tagged.SET_TAGS), "text", text
    )
    leaf_columns = ["path", "tags", "tag", "text"]
    deep = _flatten_attributes(
        attributes.filter(is_deep), tagged_tree.traced_leaves, leaf_columns
    )

    leaves = flat.select(deep.columns).union(deep)
    is_prefixed = col("tag").isin("B", "BS") & ~col("path").isin(list(plain_bytes))
    leaves = leaves.withColumn("data", when(is_prefixed, from_base64(col("text"))))
    data = col("data")
    decoded = {
        "float_back": prefixed.to_float(data),
        "time_back": prefixed.to_instant(data),
    }
    return leaves.withColumns(decoded).selectExpr(
        *keys, "path", "tags", "IF(float_back IS NULL, text, NULL) AS stored", *decoded
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Move ``instant`` and ``number`` into ``attrs``, each tagged B and in the set ``both``."""
    values = {
        "instant": prefixed.encode_instant(col("instant")),
        "number": prefixed.encode_float(col("number")),
    }
    scalars = [codec.encode(col(name), BinaryType()) for name in values]
    attrs = map_from_arrays(
        lit([*values, "both"]), array(*scalars, codec.encode_binary_set(array(*values)))
    )
    return readings.withColumns(values).withColumn("attrs", attrs).drop(*values)


def decode_readings(items: DataFrame) -> DataFrame:
    """Add ``set_size``, ``instant`` and ``number``, decoded from the binary set ``both``."""
    with_members = items.withColumn(
        "members", codec.decode_binary_set(attribute("both"))
    )
    return with_members.select(
        *items.columns,
        size("members").alias("set_size"),
        array_max(transform("members", prefixed.to_instant)).alias("instant"),
        array_max(transform("members", lambda data: prefixed.to_float(data))).alias(
            "number"
        ),
    )


def binary_values(items: DataFrame) -> DataFrame:
    """Decode every binary attribute, set member and direct list element by its type prefix.

    ``kind`` is ``float``, ``datetime``, ``bytes`` for values without a prefix, or ``invalid`` for
    malformed base64 or a prefix followed by an unparseable payload.
    """
    node, data = col("node"), col("data")
    attributes = items.select(*KEY, explode("attrs").alias("path", "node"))
    # Only parse values that contain a binary tag, or a Unicode escape that could encode one.
    values = attributes.filter(node.rlike(r'"BS?"|\\u00'))
    values = json_text.with_column_evaluated_once(values, "node", json_text.parse(node))
    values = _explode_tagged_nodes(values, "L", otherwise=array(node))
    scalar = F.filter(
        array(json_text.single_member(node)), lambda member: member["key"] == "B"
    )
    values = _explode_tagged_nodes(values, "BS", otherwise=scalar["value"])
    values = json_text.with_column_evaluated_once(
        values, "node", json_text.string_at(node)
    )

    decoded = values.withColumn("data", from_base64(node)).withColumns(
        {
            "float_value": prefixed.to_float(data, finite_only=True),
            "time_value": prefixed.to_instant(data),
            "plain": ~prefixed.has_prefix(data),
        }
    )
    return decoded.selectExpr(
        *KEY,
        "path",
        """CASE WHEN float_value IS NOT NULL THEN 'float'
                WHEN time_value IS NOT NULL THEN 'datetime'
                WHEN plain THEN 'bytes'
                ELSE 'invalid' END AS kind""",
        "float_value",
        "time_value",
        "IF(plain, hex(data), NULL) AS bytes_hex",
    )


def _explode_tagged_nodes(nodes: DataFrame, tag: str, otherwise: Column) -> DataFrame:
    """Explode each ``node`` tagged ``tag``; for all other nodes, explode ``otherwise`` instead."""
    children = json_text.elements_at(tagged.get_content(col("node"), tag))
    flagged = nodes.withColumn("inside", children).withColumn(
        "entered", isnotnull("inside")
    )
    elements = posexplode(coalesce("inside", otherwise))
    return flagged.select(*KEY, "path", "entered", elements).selectExpr(
        *KEY, "IF(entered, concat(path, '/', pos + 1), path) AS path", "col AS node"
    )
