"""Case-sensitive helpers for slash-separated paths and object keys, with no decoding or trimming."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    concat,
    endswith,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

# File extensions that identify an image.
IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png", ".gif", ".webp", ".bmp")


def ends_with_any(path: Column, suffixes: Iterable[str]) -> Column:
    """Check whether ``path`` ends with any of the literal ``suffixes``."""
    return reduce(operator.or_, (endswith(path, lit(suffix)) for suffix in suffixes))


def file_name(path: Column) -> Column:
    """Return the part after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including the last slash, or an empty string if there is none."""
    return regexp_extract(path, r"(?s)\A.*/", 0)


def path_depth(path: Column) -> Column:
    """Count the slashes in ``path``."""
    return octet_length(path) - octet_length(replace(path, lit("/"), lit("")))


def ancestor_folders(folder: Column) -> Column:
    """Return the empty root and every slash-terminated prefix of ``folder``, shortest first."""

    def get_prefix(depth: Column) -> Column:
        segments = call_function("substring_index", folder, lit("/"), depth)
        return when(depth == 0, "").otherwise(concat(segments, lit("/")))

    return transform(sequence(lit(0), path_depth(folder)), get_prefix)


def normalize(path: Column) -> Column:
    """Resolve empty, ``.`` and ``..`` segments, returning null if the path escapes its root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment != "..", concat(acc, array(segment)))
            .when(size(acc) > 0, F.slice(acc, 1, size(acc) - 1))
        )

    root = array().cast("array<string>")
    return array_join(aggregate(split(path, "/"), root, apply_segment), "/")
