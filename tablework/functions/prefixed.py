"""Encode floats and instants as prefixed bytes, for a store that supports neither type.

A float is encoded in UTF-8 as ``FL:`` followed by its decimal string, and an instant as ``DT:``
followed by its ISO timestamp. Since both are plain bytes, they can share one binary set.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substr, substring, when

from tablework.functions import times
from tablework.functions.encoding import decode_utf8

FLOAT_PREFIX = "FL:"
INSTANT_PREFIX = "DT:"

_FINITE = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NOT_FINITE = r"(?i:nan|[+-]?inf(?:inity)?)"


def encode_float(value: Column) -> Column:
    """Encode a double, including NaN and infinity, as prefixed bytes."""
    return concat(lit(FLOAT_PREFIX), value.cast("string")).cast("binary")


def encode_instant(value: Column, offset: Column | None = None) -> Column:
    """Encode an instant as prefixed bytes with microsecond precision, in UTC or at ``offset``."""
    text = times.format_iso_instant(value, microseconds=True, offset=offset)
    return concat(lit(INSTANT_PREFIX), text).cast("binary")


def has_prefix(data: Column) -> Column:
    """Check whether ``data`` starts with either prefix. It does not have to be valid UTF-8."""
    prefixes = (lit(prefix.encode()) for prefix in (FLOAT_PREFIX, INSTANT_PREFIX))
    return substring(data, 1, len(FLOAT_PREFIX)).isin(*prefixes)


def to_float(data: Column, finite_only: bool = False) -> Column:
    """Decode a double, returning null if invalid. ``finite_only`` rejects NaN and infinity."""
    pattern = _FINITE if finite_only else f"{_FINITE}|{_NOT_FINITE}"
    return _extract_payload(data, FLOAT_PREFIX, pattern).try_cast("double")


def to_instant(data: Column) -> Column:
    """Decode an instant, returning null if invalid."""
    return _extract_payload(data, INSTANT_PREFIX, times.ISO_TIME).try_cast("timestamp")


def decode_offset(data: Column) -> Column:
    """Return the UTC offset of an encoded instant in minutes, or null if invalid."""
    return times.parse_iso_offset(
        _extract_payload(data, INSTANT_PREFIX, times.ISO_TIME)
    )


def _extract_payload(data: Column, prefix: str, pattern: str) -> Column:
    text = decode_utf8(data)
    payload = substr(text, lit(len(prefix) + 1))
    return when(text.rlike(rf"\A{prefix}(?:{pattern})\z"), payload)
