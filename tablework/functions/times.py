"""Strict ISO 8601 parsing and timestamp conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    dayofmonth,
    expr,
    floor,
    format_string,
    lit,
    lpad,
    month,
    pmod,
    regexp_extract,
    regexp_substr,
    substring_index,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_TIME = ISO_DATE + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_PER_HOUR = 3600


def parse_iso_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null for any other input."""
    return regexp_extract(text, rf"\A{ISO_DATE}\z", 0).try_cast("date")


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO timestamp with ``Z`` or a UTC offset, returning null for any other input."""
    return regexp_extract(text, rf"\A{ISO_TIME}\z", 0).try_cast("timestamp")


def utc_ntz_to_instant(utc_ntz: Column) -> Column:
    """Convert a timestamp without time zone to an instant, interpreting it as UTC."""
    return timestamp_seconds((utc_ntz - expr(_EPOCH)).cast("decimal(19,6)"))


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert ``instant`` to its UTC wall-clock time, as a timestamp without time zone."""
    return expr(_EPOCH) + unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of ``instant``."""
    return instant_to_utc_ntz(instant).cast("date")


def utc_hour(instant: Column) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, lit(_SECONDS_PER_HOUR))
    )


def parse_iso_offset(text: Column) -> Column:
    """Return an ISO timestamp's UTC offset in minutes, or null for any other input."""
    offset_text = regexp_substr(text, lit(r"[+-]\d\d:\d\d\z"))
    minutes = offset_text.try_cast("interval hour to minute").cast("int")
    return when(parse_iso_instant(text).isNotNull(), coalesce(minutes, lit(0)))


def format_local_time(
    instant: Column, microseconds: bool = False, offset: Column | None = None
) -> Column:
    """Format the local time ``offset`` minutes ahead of UTC, e.g. ``2024-03-01T08:05:09``."""
    local_time = instant_to_utc_ntz(instant)
    if offset is not None:
        local_time += offset * expr("INTERVAL '1' MINUTE")
    parts = [translate(substring_index(local_time.cast("string"), ".", 1), " ", "T")]
    if microseconds:
        fraction = pmod(unix_micros(instant), lit(1_000_000))
        parts += [lit("."), lpad(fraction.cast("string"), 6, "0")]
    return concat(*parts)


def format_iso_instant(
    instant: Column, microseconds: bool = False, offset: Column | None = None
) -> Column:
    """Format ``instant`` in UTC or at ``offset``, e.g. ``2024-03-01T08:05:09+00:00``."""
    offset_text = lit("+00:00")
    if offset is not None:
        sign = when(offset < 0, "-").otherwise("+")
        abs_minutes = F.abs(offset)
        offset_text = format_string(
            "%s%02d:%02d", sign, floor(abs_minutes / 60), abs_minutes % 60
        )
    return concat(format_local_time(instant, microseconds, offset), offset_text)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact milliseconds from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1000))


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return a date's year, month, day of month and day of week (Monday is 1) as bigint columns."""
    parts = {
        "year": year(date),
        "month": month(date),
        "day_of_month": dayofmonth(date),
        "day_of_week": weekday(date) + 1,
    }
    return {name: part.cast("bigint") for name, part in parts.items()}
