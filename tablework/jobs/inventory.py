"""Derive folder listings, file types and payloads from a flat object store inventory.

Keys are never normalised: a folder is any prefix ending in a slash, so ``a//`` is inside ``a/``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    isnotnull,
    left,
    lit,
    locate,
    regexp_extract,
    regexp_replace,
    when,
)

from tablework.functions import paths
from tablework.functions.encoding import to_base64
from tablework.operators.ordering import with_row_number
from tablework.operators.placement import filter_by_keys
from tablework.staging import stage

OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]
URI_SCHEME = "s3://"

# Key suffixes that identify each object kind.
KIND_SUFFIXES = {
    "folder": ("/",),
    "code": (".json", ".py", ".yaml", ".yml"),
    "archive": (".zip", ".gz", ".tar"),
    "text": (".txt",),
    "pdf": (".pdf",),
    "tabular": (".csv", ".parquet", ".avro"),
    "image": paths.IMAGE_SUFFIXES,
}
# Suffixes that support inline preview, and the exclusive size limit for previews.
PREVIEW_SUFFIXES = (
    ".json",
    ".yaml",
    ".yml",
    ".ini",
    ".config",
    ".py",
    ".js",
    ".sh",
    ".java",
    ".rb",
    ".txt",
)
PREVIEW_LIMIT_BYTES = 2 * 1024 * 1024

# JSON template for sending an image to a remote service.
_IMAGE_PAYLOAD = '{"type": "base64", "media_type": "image/jpeg", "data": "%s"}'


def classify(objects: DataFrame) -> DataFrame:
    """Return each object's ``kind``, based on its suffix, and whether it is ``previewable``."""
    key = col("object_key")
    kinds = (
        when(paths.ends_with_any(key, exts), kind)
        for kind, exts in KIND_SUFFIXES.items()
    )
    kind = coalesce(*kinds, lit("other")).alias("kind")
    return objects.select(*OBJECT_KEY_COLUMNS, kind, _is_previewable(key))


def split_uris(uris: DataFrame) -> DataFrame:
    """Add the bucket_name, object_key and file_name of each ``uri``, without URL decoding."""
    uri = col("uri")
    return uris.withColumns(
        {
            "bucket_name": regexp_extract(uri, rf"\A(?:{URI_SCHEME})?([^/]*)", 1),
            "object_key": regexp_replace(uri, rf"\A{URI_SCHEME}[^/]*/", ""),
            "file_name": paths.file_name(uri),
        }
    )


def object_details(uris: DataFrame, objects: DataFrame) -> DataFrame:
    """Look up each distinct ``uri``: its size, content type, and found and previewable flags."""
    requested = split_uris(uris)
    metadata = objects.select(*OBJECT_KEY_COLUMNS, "size_bytes", "content_type")
    return requested.join(
        filter_by_keys(metadata, requested, OBJECT_KEY_COLUMNS),
        OBJECT_KEY_COLUMNS,
        "left",
    ).select(
        *requested.columns,
        isnotnull("size_bytes").alias("found"),
        "size_bytes",
        "content_type",
        _is_previewable(col("file_name")),
    )


def directory_listings(objects: DataFrame) -> DataFrame:
    """List the entries of every folder: subfolders first, then files, each sorted by name."""
    files = objects.select(
        "bucket_name",
        paths.parent_folder(col("object_key")).alias("folder"),
        col("object_key").alias("entry"),
        lit("file").alias("kind"),
    )
    entry = explode(paths.ancestor_folders(col("folder"))).alias("entry")
    parent = paths.parent_folder(expr("left(entry, length(entry) - 1)")).alias("folder")
    folders_with_files = files.select("bucket_name", "folder").distinct()
    folders = (
        folders_with_files.select("bucket_name", entry).filter("entry != ''").distinct()
    )
    folders = folders.select(
        "bucket_name", parent, "entry", lit("folder").alias("kind")
    )
    return _format_listing(stage(folders).unionByName(files))


def list_folder(objects: DataFrame, bucket: str, folder: str = "") -> DataFrame:
    """List the entries of one folder, reading only the keys under its prefix."""
    if folder and not folder.endswith("/"):
        raise ValueError(f"a folder is empty or ends in a slash, unlike {folder!r}")
    key = col("object_key")
    descendants = objects.filter(
        (col("bucket_name") == bucket) & key.startswith(folder)
    )
    slash_pos = locate("/", key, len(folder) + 1)
    entries = descendants.select(
        "bucket_name",
        lit(folder).alias("folder"),
        when(slash_pos > 0, left(key, slash_pos)).otherwise(key).alias("entry"),
        when(slash_pos > 0, "folder").otherwise("file").alias("kind"),
    )
    return _format_listing(stage(entries.distinct()))


def folder_sizes(objects: DataFrame) -> DataFrame:
    """Compute each folder's recursive object count and size, and its direct object count."""
    parent = paths.parent_folder(col("object_key")).alias("own_folder")
    # Pre-aggregate by parent folder so that the explode runs per folder, not per object.
    totals = objects.groupBy("bucket_name", parent).agg(
        count("*").alias("objects"), F.sum("size_bytes").alias("bytes")
    )
    ancestors = totals.withColumn(
        "folder", explode(paths.ancestor_folders(col("own_folder")))
    )
    return ancestors.groupBy("bucket_name", "folder").agg(
        paths.path_depth(col("folder")).alias("depth"),
        F.sum("objects").alias("objects"),
        expr("sum(IF(folder = own_folder, objects, 0)) AS direct_objects"),
        F.sum("bytes").alias("total_bytes"),
    )


def image_payloads(objects: DataFrame) -> DataFrame:
    """Encode each fetched image as base64 ``data`` and wrap it in a base64 JSON ``payload``."""
    is_image = paths.ends_with_any(col("object_key"), paths.IMAGE_SUFFIXES)
    images = objects.filter(is_image & isnotnull("body"))
    encoded = images.select(*OBJECT_KEY_COLUMNS, to_base64(col("body")).alias("data"))
    return encoded.withColumn(
        "payload", to_base64(format_string(_IMAGE_PAYLOAD, "data"))
    )


def _format_listing(entries: DataFrame) -> DataFrame:
    labelled = entries.withColumn(
        "label", regexp_extract("entry", r"(?<![^/])[^/]*+/?\z", 0)
    )
    return with_row_number(labelled, ["bucket_name", "folder"], [desc("kind"), "entry"])


def _is_previewable(name: Column) -> Column:
    is_under_limit = coalesce(col("size_bytes") < PREVIEW_LIMIT_BYTES, lit(False))
    return (is_under_limit & paths.ends_with_any(name, PREVIEW_SUFFIXES)).alias(
        "previewable"
    )
