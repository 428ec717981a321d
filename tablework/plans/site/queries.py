"""Queries for site files, image links and the stages of the alt text pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tablework.functions.paths import file_name
from tablework.jobs import alt_text
from tablework.jobs.site import Site
from tablework.plans import stand_ins
from tablework.session import materialize, new_work_folder
from tablework.sources import file_tree
from tablework.sources.dataset import read_table, table_path
from tablework.sources.keyed import KeyedTable
from tablework.sources.versioned import VersionedTable

SITE_BUCKET = "site-source"


def list_site_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the site to a directory tree and list its files."""
    files = file_tree.list_files(spark, _write_site_files(spark, dataset))
    return files.select("path", file_name(col("path")).alias("file_name"), "size_bytes")


def link_coverage(spark: SparkSession, dataset: str) -> DataFrame:
    """Count image links and missing alt text per article; save the paths of invalid UTF-8 files."""
    coverage = materialize(
        Site.from_folder(spark, _write_site_files(spark, dataset)).coverage()
    )
    _store(coverage.filter("characters IS NULL").select("article_path"), "invalid_utf8")
    return coverage.filter("characters IS NOT NULL")


def resolve_image_links(spark: SparkSession, dataset: str) -> DataFrame:
    """Resolve each image link to its target file and identify broken links."""
    site = _load_site(spark, dataset)
    return site.resolve(site.image_links()).drop("link_no")


def unused_images(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the image files that no article links to."""
    return _load_site(spark, dataset).unused_images()


def link_context(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract the surrounding article text for each link in the ledger."""
    ledger_records = read_table(spark, dataset, "link_ledger")
    links_with_context = _load_site(spark, dataset).with_context(
        ledger_records, col("original_link_md")
    )
    return links_with_context.select(*alt_text.RECORD_KEY, "link_start", "context")


def links_by_status(
    spark: SparkSession, dataset: str, status: str | None = None
) -> DataFrame:
    """Group ledger links by status and article."""
    return alt_text.group_links_by_article(
        read_table(spark, dataset, "link_ledger"), status
    ).select(
        "status",
        "article_path",
        size("links").cast("bigint").alias("links"),
        array_join("links.rel_img_path", "\n").alias("image_paths"),
        array_join("links.original_link_md", "\n").alias("original_links"),
    )


def ledger_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Return ledger records that no longer match the site, with the reason for each mismatch."""
    return alt_text.audit_ledger(
        _load_site(spark, dataset), read_table(spark, dataset, "link_ledger")
    )


def discover_image_links(spark: SparkSession, dataset: str) -> DataFrame:
    """Enqueue new links without alt text, save broken links and return the ledger."""
    site = Site.from_folder(spark, _write_site_files(spark, dataset))
    ledger = _clone_ledger(spark, dataset)
    _store(alt_text.discover(site, ledger), "broken_links")
    return ledger.read()


def describe_pending_images(spark: SparkSession, dataset: str) -> DataFrame:
    """Generate alt text for pending images with a model, save failures and return the ledger."""
    ledger = _clone_ledger(spark, dataset)
    _store(
        alt_text.describe(_load_site(spark, dataset), ledger, stand_ins.image_model),
        "undescribed",
    )
    return ledger.read().select(
        *alt_text.RECORD_KEY, "new_alt_text", "new_link_md", "status"
    )


def rewrite_articles(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply generated alt text to the articles and return their updated content."""
    output_path = new_work_folder(spark, "articles")
    return alt_text.rewrite(
        _load_site(spark, dataset), _clone_ledger(spark, dataset), output_path
    )


def alt_text_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the full alt text pipeline from an empty ledger and return the updated articles."""
    ledger = alt_text.open_ledger(spark, new_work_folder(spark, "ledger"))
    output_path = new_work_folder(spark, "articles")
    return alt_text.refresh_alt_text(
        _load_site(spark, dataset), ledger, stand_ins.image_model, output_path
    )


def _load_site(spark: SparkSession, dataset: str) -> Site:
    return Site.from_inventory(
        read_table(spark, dataset, "stored_objects"), SITE_BUCKET
    )


def _write_site_files(spark: SparkSession, dataset: str) -> str:
    """Write the site's objects as files in a new directory tree and return its root path."""
    root = new_work_folder(spark, "site")
    file_tree.write_files(_load_site(spark, dataset).files, root)
    return root


def _clone_ledger(spark: SparkSession, dataset: str) -> KeyedTable:
    folder = new_work_folder(spark, "ledger")
    return alt_text.open_ledger(
        spark, folder, clone_of=table_path(dataset, "link_ledger")
    )


def _store(df: DataFrame, label: str) -> None:
    spark = df.sparkSession
    VersionedTable(spark, new_work_folder(spark, label)).replace(df)
