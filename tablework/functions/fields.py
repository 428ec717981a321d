"""Parsing and type casting for delimited text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from tablework.functions.times import ISO_DATE

INTEGER = r"-?\d+"
FRACTIONAL = r"-?\d+(?:\.\d+)?"

# The only formats accepted for each type. Spark's casts alone would also accept "+1", "1e3" or
# "1995-6", masking malformed input.
_TYPE_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "decimal": FRACTIONAL,
    "double": FRACTIONAL,
    "date": ISO_DATE,
}
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def typed_field_sql(field: str, data_type: str) -> str:
    """Return SQL that casts the string expression ``field`` to ``data_type``.

    Strings are left as is. For other types, surrounding spaces are ignored, and decimals are
    rounded half up. Empty, malformed or out-of-range fields become null.
    """
    if data_type == "string":
        return f"nullif({field}, '')"
    pattern = _TYPE_PATTERNS.get(data_type.partition("(")[0])
    if pattern is None:
        raise ValueError(f"delimited text cannot be read as {data_type}")
    return rf"IF({field} RLIKE r'\A *{pattern} *\z', try_cast({field} AS {data_type}), NULL)"


def split_csv_line(line: Column, separator: str = ";") -> Column:
    """Split a CSV line into any number of unquoted fields. Empty fields become null."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    pattern = rf"\G({_QUOTED_FIELD}|[^{escaped_sep}]*+){escaped_sep}"
    fields = regexp_extract_all(concat(line, lit(separator)), lit(pattern), 1)

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return (
            when(field.isin("", '""'), None)
            .when(
                field.rlike(rf"\A{_QUOTED_FIELD}\z"),
                replace(inner, lit('""'), lit('"')),
            )
            .otherwise(field)
        )

    return transform(fields, unquote)
