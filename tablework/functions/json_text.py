"""Strict JSON parsing for values of any size and nesting depth.

Spark's JSON functions accept single quotes, ignore text after the first value and coerce numbers to
strings, and its variant type rejects large values and duplicate keys. These helpers do none of
that. Keys are case-sensitive, and the last occurrence of a duplicate key takes precedence.

A parsed value is stored as text. A string is prefixed with a marker, JSON null becomes SQL null,
and anything else stays JSON, with the same marker prefixed to every nested string value. This
distinguishes a string from a number or object with the same text, at any depth.

Spark's parser also rejects valid JSON that is nested a thousand levels deep or has a very long key.
Only input that it rejects is revalidated without these limits. If valid, that input is losslessly
rewritten into a form the parser accepts:

- A long key moves into the value of a placeholder member, inserted just before the original member.
- Content below a fixed depth is escaped into a string. That string has no marker, so it reads back
  as the parsed value it replaces.
"""

import operator
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablework.functions.binding import let

UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)
"""Options that disable the configurable limits of Spark's JSON readers."""

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
    **UNLIMITED_PARSER_OPTIONS,
}
_STRING_MARKER = "~"
# Input cannot predict the sentinel, so finding it proves the parser consumed everything before it.
_SENTINEL = uuid.uuid4().hex
_NAME_HOLDER = f"{_SENTINEL}_name"
_STAND_IN = f"{_SENTINEL}_value"
# Both are well within the parser's limits. They affect how input is rewritten, never the result.
_LONG_NAME, _FOLD_DEPTH = 10_000, 900

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+")({_STRING_REST})'
_OTHER_STRING = rf'"(?:[^"\\]|\\.){{0,{_LONG_NAME}}}+"|"{_STRING_REST}(?!\s*+:)'
_NEXT_LONG_NAME = rf'\G((?:[^"]++|{_OTHER_STRING})*+)"({_STRING_REST})'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_WHITESPACE = r"[ \t\r\n]*+"
_BRACKET_AND_REST = rf'[\[\]{{}}](?:[^"\[\]{{}}]++|"{_STRING_REST})*+'

# A bracket's depth is derived from its index among all brackets and among the opening (or closing)
# ones, so no running count is needed. Valid JSON has no raw U+0001, making it a safe delimiter.
_SPLIT_AT_FOLD_DEPTH = f"""pieces -> split(array_join(sort_array(concat(
    transform(
        filter(pieces, one -> one.opens),
        (one, k) -> struct(one.at, IF(2 * k + 1 - one.at = {_FOLD_DEPTH},
            concat(char(1), one.piece), one.piece) AS piece)),
    transform(
        filter(pieces, one -> NOT one.opens),
        (one, k) -> struct(one.at, IF(one.at - 2 * k = {_FOLD_DEPTH},
            overlay(one.piece, char(1), 2, 0), one.piece) AS piece)))).piece, ''), char(1))"""
_INDEXED_TOKEN = """(piece, at) ->
    struct(at AS at, piece AS piece, substr(piece, 1, 1) IN ('[', '{') AS opens)"""
_ESCAPED_PART = "(part, at) -> IF(at % 2 = 1, btrim(to_json(array(part)), '[]'), part)"

_ORIGINAL_NAME = f"""CASE name WHEN '{_NAME_HOLDER}' THEN map_values(members)[at]
    WHEN '{_STAND_IN}' THEN map_values(members)[at - 1] ELSE name END"""
_SORTED_BY_NAME_AND_POSITION = f"""sort_array(transform(map_keys(members),
    (name, at) -> named_struct('name', {_ORIGINAL_NAME}, 'at', at)))"""
# After sorting by key and position, a key's last occurrence is the one followed by a different key.
_DEDUPLICATE_MEMBERS = f"""members -> IF(
    size(array_union(map_keys(members), array('{_STAND_IN}'))) > size(members),
    members,
    map_from_entries(array_compact(zip_with(
        {_SORTED_BY_NAME_AND_POSITION},
        slice({_SORTED_BY_NAME_AND_POSITION}, 2, size(members)),
        (one, later) -> IF(one.name = later.name, NULL,
            named_struct('key', one.name, 'value', map_values(members)[one.at]))))))"""
_DISTINCT_NAMES = (
    f"array_distinct(transform(map_keys(members), (name, at) -> {_ORIGINAL_NAME}))"
)
_SINGLE_MEMBER = f"""members -> CASE WHEN size(members) = 1 THEN map_entries(members)[0]
    WHEN size({_DISTINCT_NAMES}) = 1
    THEN named_struct('key', {_DISTINCT_NAMES}[0], 'value', element_at(map_values(members), -1)) END"""


def parse(text: Column) -> Column:
    """Parse JSON text, returning null unless the entire input is a single JSON value."""
    marked = regexp_replace(text, _NEXT_STRING_VALUE, f"$1{_STRING_MARKER}$2")
    with_sentinel = concat(lit("["), marked, lit(f',"{_SENTINEL}"]'))

    def parse_array(array_json: Column) -> Column:
        rewritten = when(
            octet_length(array_json) > _FOLD_DEPTH, _fit_parser_limits(array_json)
        )
        return coalesce(
            _parse_strict(array_json, "array<string>"),
            _parse_strict(rewritten, "array<string>"),
        )

    return let(
        let(with_sentinel, parse_array),
        f"pair -> IF(get(pair, 1) = '{_SENTINEL}', pair[0], NULL)",
    )


def string_at(value: Column, *path: str) -> Column:
    """Return the string at the key path ``path``, or null if it is missing or not a string."""

    def extract_string(node: Column) -> Column:
        return when(
            node.startswith(_STRING_MARKER), _strip_string_markers(node, StringType())
        )

    return let(_extract_path(value, path), extract_string)


def elements_at(value: Column, *path: str) -> Column:
    """Return the parsed elements of the array at ``path``, or null if there is no array."""
    return _parse_strict(_extract_path(value, path), "array<string>")


def with_members(
    value: Column, names: Sequence[str], build: Callable[..., Column]
) -> Column:
    """Extract the parsed members ``names`` in a single pass and apply ``build`` to them."""
    # Rename the fields by position, as Spark cannot distinguish names that differ only in case.
    positional_schema = StructType(
        [StructField(f"_{i}", StringType()) for i in range(len(names))]
    )
    parsed = _parse_strict(value, ", ".join(f"`{name}` string" for name in names)).cast(
        positional_schema
    )
    return let(
        parsed,
        lambda members: build(*(members[name] for name in positional_schema.names)),
    )


def object_members(value: Column) -> Column:
    """Return an object's parsed members as a map, or null if ``value`` is not an object."""
    return let(_parse_strict(value, "map<string,string>"), _DEDUPLICATE_MEMBERS)


def single_member(value: Column) -> Column:
    """Return the ``key`` and parsed ``value`` of an object with one distinct key, else null."""
    return let(_parse_strict(value, "map<string,string>"), _SINGLE_MEMBER)


def has_member(value: Column, name: str) -> Column:
    """Check whether an object has the key ``name``, even if set to null; null for a non-object."""
    return map_contains_key(_parse_strict(value, "map<string,string>"), name)


def extract_single_string(text: Column, name: str) -> Column:
    """Extract the string from JSON of the form ``{name: string}``; null for any other input.

    Unlike :func:`parse`, this uses no lambda, so it does not disable whole-stage codegen. The
    parser's limits do not apply: all other keys are replaced with a short flag, and only the last
    member is requested, so earlier duplicates are validated but never copied.
    """
    key_pattern = '"{}"'.format(
        "".join(rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in name)
    )
    next_other_key = (
        rf'\G((?:[^"]++|{key_pattern}|"{_STRING_REST}(?!\s*+:))*+){_VALID_STRING}'
    )
    last_member = _WHITESPACE.join(
        [key_pattern, ":", f"({_VALID_STRING})", r"\}", r"\z"]
    )
    flagged = regexp_replace(
        text, next_other_key, f'$1"{_NAME_HOLDER}":true,"{_STAND_IN}"'
    )
    with_sentinel = regexp_replace(flagged, last_member, f'"{_SENTINEL}":$1}}')
    members = _parse_strict(
        with_sentinel, f"`{_NAME_HOLDER}` boolean, `{_SENTINEL}` string"
    )
    return when(members[_NAME_HOLDER].isNull(), members[_SENTINEL])


def decode_string(literal: Column) -> Column:
    """Unquote and unescape a valid JSON string literal."""
    return get(_parse_strict(concat(lit("["), literal, lit("]")), "array<string>"), 0)


def quote_string(value: Column) -> Column:
    """Encode a string or binary value as a JSON string literal, using base64 for binary."""
    return btrim(to_json(array(value)), lit("[]"))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Catalyst inlines a projected expression into every filter that it pushes down. It cannot push a
    filter through the generator that produces the filtered column.
    """
    return df.withColumn(name, explode(array(expr)))


def with_parsed_object(
    df: DataFrame, name: str, text: Column, data_type: str
) -> DataFrame:
    """Add ``text`` parsed as the struct or map ``data_type``; null unless it is matching JSON.

    Members may be missing, null or undeclared, but a type mismatch makes the whole result null.
    Only the outermost type can be a map.
    """
    schema = DataType.fromDDL(data_type)
    column = col(name)
    if not isinstance(schema, MapType):
        return with_column_evaluated_once(df, name, _parse_as_type(parse(text), schema))

    def as_json(value: Column) -> Column:
        return when(value.startswith(_STRING_MARKER), quote_string(value)).otherwise(
            value
        )

    joined_values = array_join(transform(map_values(column), as_json), ",", "null")
    values = _parse_as_type(
        concat(lit("["), joined_values, lit("]")), ArrayType(schema.valueType)
    )
    members_df = with_column_evaluated_once(df, name, object_members(parse(text)))
    return with_column_evaluated_once(
        members_df, name, map_from_arrays(map_keys(column), values)
    )


def _parse_strict(text: Column, schema: str) -> Column:
    return from_json(text, schema, _STRICT_OPTIONS)


def _extract_path(value: Column, path: tuple[str, ...]) -> Column:
    return reduce(
        lambda parent, name: _parse_strict(parent, f"`{name}` string")[name],
        path,
        value,
    )


def _fit_parser_limits(array_json: Column) -> Column:
    """Rewrite a JSON array to fit within the parser's limits, returning null if it is invalid."""

    def escape_deep_values(text: Column) -> Column:
        # A member that is not in the schema is validated but not copied, which works at any depth.
        wrapped = concat(lit('{"skipped":'), text, lit(f',"{_SENTINEL}":true}}'))
        is_valid = _parse_strict(wrapped, f"`{_SENTINEL}` boolean")[_SENTINEL]
        tokens = regexp_extract_all(text, lit(_BRACKET_AND_REST), 0)
        parts = let(_transform_with_sql(tokens, _INDEXED_TOKEN), _SPLIT_AT_FOLD_DEPTH)
        return when(is_valid, array_join(_transform_with_sql(parts, _ESCAPED_PART), ""))

    placeholder = f'$1"{_NAME_HOLDER}":"$2,"{_STAND_IN}"'
    return let(
        regexp_replace(array_json, _NEXT_LONG_NAME, placeholder), escape_deep_values
    )


def _transform_with_sql(values: Column, sql_lambda: str) -> Column:
    return call_function("transform", values, F.expr(sql_lambda))


def _parse_as_type(parsed: Column, schema: DataType) -> Column:
    def validate_and_unwrap(record: Column) -> Column:
        is_valid = record["_damaged"].isNull() & _string_types_match(
            record["value"], schema
        )
        return when(is_valid, _strip_string_markers(record["value"], schema))

    wrapped = concat(lit('{"value":'), parsed, lit("}"))
    return let(
        _parse_strict(wrapped, f"value {schema.simpleString()}, _damaged string"),
        validate_and_unwrap,
    )


def _string_types_match(value: Column, schema: DataType) -> Column:
    match schema:
        case StringType():
            is_valid = value.startswith(_STRING_MARKER)
        case ArrayType():
            is_valid = forall(
                value, lambda x: _string_types_match(x, schema.elementType)
            )
        case MapType():
            raise TypeError("only the outermost type can be a map")
        case StructType():
            field_checks = (
                _string_types_match(value[field.name], field.dataType)
                for field in schema
            )
            is_valid = reduce(operator.and_, field_checks)
        case _:
            is_valid = lit(True)
    return coalesce(is_valid, lit(True))


def _strip_string_markers(value: Column, schema: DataType) -> Column:
    match schema:
        case StringType():
            return substr(value, lit(len(_STRING_MARKER) + 1))
        case ArrayType():
            return transform(
                value, lambda x: _strip_string_markers(x, schema.elementType)
            )
        case StructType():
            fields = (
                _strip_string_markers(value[field.name], field.dataType).alias(
                    field.name
                )
                for field in schema
            )
            return when(value.isNotNull(), struct(*fields))
    return value
