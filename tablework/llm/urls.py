"""Extract the host and path of a URL by delimiter, so malformed URLs never raise errors."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


def extract_host(url: Column) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the raw text after the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
