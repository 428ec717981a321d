"""Generate alt text for a site's images in three stages that share a ledger.

The ledger has one record per article and image path. Discovery queues a record as
INFERENCE_REQUIRED, a model response moves it to READY_TO_UPDATE, and rewriting the article marks it
UPDATED. Each stage resumes from the ledger, so any of them can be interrupted and rerun.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, size, struct

from tablework.functions import markdown
from tablework.functions.replacing import replace_sequentially
from tablework.jobs.site import Site
from tablework.operators.calls import (
    CALLS_PER_FLUSH,
    DEFAULT_CONCURRENCY,
    Journal,
    call_per_row,
)
from tablework.operators.ordering import get_first_per_key, collect_ordered_lists
from tablework.operators.skew import lookup_join
from tablework.session import materialize
from tablework.sources.dataset import SCHEMAS
from tablework.sources.file_tree import write_files
from tablework.sources.keyed import KeyedTable
from tablework.sources.storage import ManagedFolder, StoragePath
from tablework.sources.versioned import Batch, VersionedTable
from tablework.staging import stage, temporary_stages

INFERENCE_REQUIRED = "INFERENCE_REQUIRED"
READY_TO_UPDATE = "READY_TO_UPDATE"
UPDATED = "UPDATED"
STATUSES = (INFERENCE_REQUIRED, READY_TO_UPDATE, UPDATED)

RECORD_KEY = ["article_path", "rel_img_path"]

_RESPONSES_DIR = "_answers"
_OUTCOME_SCHEMA = "article_path string, rel_img_path string, reply string, error string"

Model = Callable[[str, bytes], str]
"""Takes the text around a link and the image's bytes, and returns the alt text."""

logger = logging.getLogger(__name__)


def open_ledger(
    spark: SparkSession, path: str, clone_of: str | None = None
) -> KeyedTable:
    """Open the ledger at ``path``. If missing, create it empty or from Parquet at ``clone_of``."""
    return KeyedTable(spark, path, RECORD_KEY).create_if_missing(
        SCHEMAS["link_ledger"], clone_of
    )


def discover(
    site: Site, ledger: KeyedTable, include_described: bool = False
) -> DataFrame:
    """Queue links that have no alt text and are not yet in the ledger; return the broken links.

    With ``include_described``, links that have alt text are queued too. Links are deduplicated by
    article and image path, keeping the first. Existing records are never modified.
    """
    links = site.image_links()
    links = stage(
        site.resolve(links if include_described else links.filter("alt_text IS NULL"))
    )
    resolved_links = links.filter("resolved_path IS NOT NULL")
    records = get_first_per_key(
        resolved_links, ["article_path", "path"], ["link_no"]
    ).selectExpr(
        "article_path",
        "path AS rel_img_path",
        "alt_text AS original_alt_text",
        "NULL AS new_alt_text",
        "resolved_path AS abs_img_path",
        "full_match AS original_link_md",
        "NULL AS new_link_md",
        f"'{INFERENCE_REQUIRED}' AS status",
    )
    ledger.merge(records.join(ledger.read(), RECORD_KEY, "left_anti"))
    return links.filter("resolved_path IS NULL").drop("resolved_path", "found_in")


@temporary_stages()
def describe(
    site: Site,
    ledger: KeyedTable,
    model: Model,
    concurrency: int = DEFAULT_CONCURRENCY,
    answers_per_save: int = CALLS_PER_FLUSH,
) -> DataFrame:
    """Call ``model`` for each queued record; return those that stay queued, with their ``problem``.

    All calls run in one Spark job. Each task flushes its responses to the ledger's folder every
    ``answers_per_save`` calls, so it repeats at most that many after an interruption or executor
    loss. The next stage to run merges saved responses into the ledger. A record stays queued if its
    article, link or image is missing, or if the model call fails.
    """
    apply_saved_responses(ledger)
    queued = _filter_by_status(ledger.read(), INFERENCE_REQUIRED)
    link = col("original_link_md")
    requests = stage(
        site.only(queued.select("article_path")).with_context(queued, link)
    )
    requests = site.only(queued.select("abs_img_path")).with_image(
        requests, "abs_img_path"
    )
    problem_expr = """CASE WHEN NOT has_article THEN 'article_gone'
        WHEN context IS NULL THEN 'link_gone' WHEN image IS NULL THEN 'image_gone' END AS problem"""
    requests = stage(requests.selectExpr(*RECORD_KEY, "context", "image", problem_expr))

    run_folder = ManagedFolder(
        ledger.spark,
        f"{ledger.path}/{_RESPONSES_DIR}",
        str(_next_response_batch(ledger).number),
    )
    run_folder.make_folder()
    outcomes = call_per_row(
        requests.filter("problem IS NULL"),
        model,
        arguments=["context", "image"],
        keep=RECORD_KEY,
        reply_type="string",
        concurrency=concurrency,
        journal=Journal(run_folder.uri(), answers_per_save),
    )
    outcomes.write.format("noop").mode("append").save()

    failure_expr = "concat('model_failed: ', coalesce(error, 'no answer'))"
    failed_calls = _read_saved_outcomes(ledger, run_folder.name).filter("reply IS NULL")
    missing_inputs = requests.select(*RECORD_KEY, "problem").filter(
        "problem IS NOT NULL"
    )
    problems = materialize(
        missing_inputs.union(
            failed_calls.selectExpr(*RECORD_KEY, failure_expr).distinct()
        )
    )
    apply_saved_responses(ledger)
    run_folder.remove()
    return problems


def apply_saved_responses(ledger: KeyedTable) -> None:
    """Merge responses saved by the last run, even if interrupted, and mark their records ready."""
    batch = _next_response_batch(ledger)
    responses_dir = StoragePath(ledger.spark, f"{ledger.path}/{_RESPONSES_DIR}")
    column_updates = {
        "new_alt_text": col("reply"),
        "new_link_md": markdown.image_link(col("reply"), col("rel_img_path")),
        "status": lit(READY_TO_UPDATE),
    }
    for run_name in responses_dir.children():
        if run_name.startswith(f"{batch.number}_"):
            successful_calls = _read_saved_outcomes(ledger, run_name).dropna(
                subset="reply"
            )
            responses = successful_calls.groupBy(RECORD_KEY).agg(
                F.min("reply").alias("reply")
            )
            queued = _filter_by_status(ledger.read(), INFERENCE_REQUIRED)
            ledger.merge(
                queued.join(responses, RECORD_KEY).withColumns(column_updates), batch
            )


def rewrite(
    site: Site, ledger: KeyedTable, destination: str | None = None
) -> DataFrame:
    """Rewrite the articles that have ready records, then mark those records as updated.

    Articles are written under ``destination``, or overwritten in place if it is not set. Returns
    each article's ``new_text`` and ``links_updated`` count.
    """
    destination = destination or site.root
    if destination is None:
        raise ValueError("a site that is not a folder needs a destination")
    apply_saved_responses(ledger)
    ready = _filter_by_status(ledger.read(), READY_TO_UPDATE).filter(
        "new_link_md IS NOT NULL"
    )
    replacement = expr("struct(original_link_md AS old, new_link_md AS new)")
    replacements = collect_ordered_lists(
        ready, ["article_path"], ["rel_img_path"], replacement
    )
    articles = site.only(ready.select("article_path")).with_text(replacements, "inner")
    rewritten = articles.select(
        "article_path",
        replace_sequentially(col("text"), col("values")).alias("new_text"),
        size("values").cast("bigint").alias("links_updated"),
    )

    # Persist the new text before modifying any file. A run that resumes on the same ledger version
    # writes it again instead of reapplying replacements to articles that are already rewritten.
    journal = VersionedTable(ledger.spark, f"{ledger.path}/_rewrites")
    rewritten = journal.replace(
        rewritten, Batch("ledger", ledger.version().number)
    ).read()
    files = rewritten.selectExpr("article_path AS path", "binary(new_text) AS body")
    write_files(files, destination)
    applied_records = lookup_join(
        ready, rewritten.select("article_path"), ["article_path"], "left_semi"
    )
    ledger.merge(applied_records.withColumn("status", lit(UPDATED)))
    return rewritten


def refresh_alt_text(
    site: Site, ledger: KeyedTable, model: Model, destination: str | None = None
) -> DataFrame:
    """Run all three stages, replacing existing alt text too, and return the rewritten articles."""
    discover(site, ledger, include_described=True)
    if failed_count := describe(site, ledger, model).count():
        logger.warning("%d links could not be described and stay queued", failed_count)
    return rewrite(site, ledger, destination)


def audit_ledger(site: Site, records: DataFrame) -> DataFrame:
    """Return the ledger records that are out of sync with the site, each with its ``finding``.

    An article should contain the new link if its record is UPDATED, and the original link
    otherwise. If it contains only the other one, the finding is ``edit_undone`` or
    ``already_applied``, respectively.
    """
    images = site.listing.selectExpr("path AS abs_img_path", "true AS has_image")
    link_versions = records.select(
        "article_path", explode(array("original_link_md", "new_link_md"))
    )
    located = stage(site.locate(link_versions).drop("context"))
    joined = lookup_join(records, images, ["abs_img_path"])
    for version in ("original", "new"):
        link_positions = located.selectExpr(
            "article_path",
            f"passage AS {version}_link_md",
            f"struct(has_article, link_start) {version}",
        )
        joined = lookup_join(
            joined, link_positions, ["article_path", f"{version}_link_md"]
        )
    finding_expr = f"""CASE
        WHEN NOT original.has_article THEN 'article_gone'
        WHEN has_image IS NULL THEN 'image_gone'
        WHEN IF(status = '{UPDATED}', new, original).link_start > 0 THEN NULL
        WHEN original.link_start > 0 THEN 'edit_undone'
        WHEN new.link_start > 0 THEN 'already_applied'
        ELSE 'link_gone' END AS finding"""
    return joined.selectExpr(*RECORD_KEY, "status", finding_expr).filter(
        "finding IS NOT NULL"
    )


def group_links_by_article(records: DataFrame, status: str | None = None) -> DataFrame:
    """Group records by status and article into a ``links`` array sorted by image path."""
    records = records if status is None else _filter_by_status(records, status)
    link = struct("rel_img_path", "original_link_md")
    grouped = collect_ordered_lists(records, ["status", "article_path"], [], link)
    return grouped.withColumnRenamed("values", "links")


def _next_response_batch(ledger: KeyedTable) -> Batch:
    """Return the batch ID of the next :func:`describe` run to be merged into the ledger."""
    return Batch(_RESPONSES_DIR, ledger.version().applied.get(_RESPONSES_DIR, -1) + 1)


def _read_saved_outcomes(ledger: KeyedTable, run_name: str) -> DataFrame:
    reader = ledger.spark.read.schema(_OUTCOME_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(f"{ledger.path}/{_RESPONSES_DIR}/{run_name}")


def _filter_by_status(records: DataFrame, status: str) -> DataFrame:
    if status not in STATUSES:
        raise ValueError(
            f"unknown status {status!r}; choose from {', '.join(STATUSES)}"
        )
    return records.filter(col("status") == status)
