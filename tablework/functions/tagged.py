"""Encode and decode tagged values, the wire format of key-value items.

A tagged value is a JSON object with a single member, whose key is the type tag:
``{"S":"text"}``, ``{"N":"-12.5"}``, ``{"BOOL":true}``, ``{"NULL":true}``, ``{"B":"<base64>"}``,
the sets ``{"SS":["text"]}``, ``{"NS":["1"]}`` and ``{"BS":[<base64>]}``, ``{"L":[<tagged>]}`` or
``{"M":{"name":<tagged>}}``. Decoders return null for values that do not match the expected format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    named_struct,
    regexp_extract,
    regexp_substr,
    substr,
    to_json,
    when,
)

from tablework.functions import json_text
from tablework.functions.binding import let

WHOLE_NUMBER = r"-?[0-9]{1,18}"
NUMBER = WHOLE_NUMBER + r"(?:\.[0-9]+)?"
SET_TAGS = ("SS", "NS", "BS")

_WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED_CHAR = r'[^"\\\x00-\x1f]'
_JSON_STRING = rf'"(?:{_UNESCAPED_CHAR}++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"'
_SCALAR = _WHITESPACE.join(
    [
        r"\A",
        r"\{",
        f"({_JSON_STRING})",
        ":",
        f"({_JSON_STRING}|true|false)",
        r"\}",
        r"\z",
    ]
)


def text(value: Column, tag: str = "S") -> Column:
    """Extract and unescape the string stored under ``tag``."""
    # Fast path: nearly all values are compact and have no escapes, so they need no JSON parser.
    compact_pattern = rf'\A\{{"{tag}":"({_UNESCAPED_CHAR}*+)"\}}\z'
    could_have_tag = value.rlike(
        rf'\A{_WHITESPACE}\{{{_WHITESPACE}"(?:{tag}"|[^"\\]*+\\)'
    )
    fast_path = when(
        value.rlike(compact_pattern), regexp_extract(value, compact_pattern, 1)
    )
    return fast_path.when(could_have_tag, json_text.extract_single_string(value, tag))


def number_text(value: Column) -> Column:
    """Extract an N value as a string, if it is a plain decimal with at most 18 integer digits."""
    return regexp_substr(text(value, "N"), lit(rf"\A{NUMBER}\z"))


def decimal(value: Column, data_type: str = "decimal(21,2)") -> Column:
    """Decode an N value as ``data_type``, rounding half up."""
    return regexp_extract(text(value, "N"), rf"\A{NUMBER}\z", 0).try_cast(data_type)


def decode_integer(value: Column) -> Column:
    """Decode an N value with no decimal point as bigint."""
    return regexp_extract(text(value, "N"), rf"\A{WHOLE_NUMBER}\z", 0).try_cast(
        "bigint"
    )


def get_tag(parsed: Column) -> Column:
    """Return the tag of a value parsed by :func:`json_text.parse`, or null if it is untagged."""
    return json_text.single_member(parsed)["key"]


def get_content(parsed: Column, tag: str | None = None) -> Column:
    """Return a parsed value's content, or null if it is untagged or does not match a given ``tag``."""
    member = json_text.single_member(parsed)
    if tag is None:
        return member["value"]
    return let(member, lambda entry: when(entry["key"] == tag, entry["value"]))


def is_scalar(value: Column) -> Column:
    """Check whether ``value`` is a tagged JSON string or boolean, which a regex can parse."""
    return coalesce(value.rlike(_SCALAR), lit(False))


def scalar_parts(value: Column) -> tuple[Column, Column]:
    """Split a tagged scalar into its tag and raw JSON content."""
    tag, content = (regexp_extract(value, _SCALAR, group) for group in (1, 2))
    return unquote(tag), content


def unquote(literal: Column) -> Column:
    """Unquote and unescape a valid JSON string literal, returning null for other JSON types."""
    unquoted = substr(literal, lit(2), length(literal) - 2)
    decoded = when(literal.contains("\\"), json_text.decode_string(literal)).otherwise(
        unquoted
    )
    return when(literal.startswith('"'), decoded)


def encode_string(value: Column) -> Column:
    """Encode a string as an S value, preserving nulls."""
    return when(value.isNotNull(), to_json(named_struct(lit("S"), value)))


def digits(value: Column) -> Column:
    """Format an integer or decimal without scientific notation."""
    # Unlike cast, try_cast never formats a decimal with an exponent, regardless of ANSI mode.
    return value.try_cast("string")


def encode_number(value: Column) -> Column:
    """Encode an integer or decimal as an N value, preserving nulls."""
    return concat(lit('{"N":"'), digits(value), lit('"}'))
