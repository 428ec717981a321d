"""Base64 and UTF-8 conversions that return null instead of failing on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    lit,
    octet_length,
    replace,
    try_to_binary,
    try_validate_utf8,
    when,
)

_PADDED_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def to_base64(data: Column) -> Column:
    """Encode as padded standard base64, removing the line breaks Spark inserts in long values."""
    return replace(base64(data.cast("binary")), lit("\r\n"), lit(""))


def from_base64(text: Column) -> Column:
    """Decode padded standard base64. Return null if it is malformed or contains whitespace."""
    well_formed = text.rlike(_PADDED_BASE64) & (octet_length(text) % 4 == 0)
    return when(well_formed, try_to_binary(text, lit("base64")))


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(data.cast("string"))
