"""Extract and format Markdown image links."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARACTERS = 1000

# The patterns are anchored or possessive, so a line full of brackets still takes linear time.
_FIRST_OPENING_TO_LAST_CLOSING = r"(?s)\A(?>.*?(?=!\[))(.*\))"
_PLAIN_LINK = r"(!\[[^\[\]]*+\]\([^()]*+\))"
_LINK = r"(?s)\A!\[(.*)\]\((.*)\)\z"


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return regexp_replace(text, r"\r\n?", "\n")


def image_links(text: Column, greedy: bool = True) -> Column:
    """Extract image links as an array of (line_no, full_match, alt_text, path) structs.

    In greedy mode, a line has at most one link: from its first ``![`` to its last ``)``, split at
    the last ``](`` between them. Otherwise a line can have several, but alt text cannot contain
    square brackets and paths cannot contain parentheses. Empty alt text is returned as null.
    """
    pattern = lit(_FIRST_OPENING_TO_LAST_CLOSING if greedy else _PLAIN_LINK)

    def parse_link(span: Column, line_no: Column) -> Column:
        alt_text = regexp_extract(span, _LINK, 1)
        return struct(
            line_no.alias("line_no"),
            span.alias("full_match"),
            when(alt_text != "", alt_text).alias("alt_text"),
            regexp_extract(span, _LINK, 2).alias("path"),
        )

    def extract_line_links(line: Column, index: Column) -> Column:
        spans = F.filter(
            regexp_extract_all(line, pattern, 1), lambda span: span.rlike(_LINK)
        )
        return when(
            line.contains("!["),
            transform(spans, lambda span: parse_link(span, index + 1)),
        )

    return flatten(array_compact(transform(split(text, "\n"), extract_line_links)))


def image_link(alt_text: Column, path: Column) -> Column:
    """Format a Markdown image link."""
    return concat(lit("!["), alt_text, lit("]("), path, lit(")"))
