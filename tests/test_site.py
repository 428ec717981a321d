import tracemalloc
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tablework.jobs import alt_text
from tablework.jobs.site import _LOCATED_SCHEMA, Site, _search_batches
from tablework.session import to_arrow_batch, arrow_schema
from tests.helpers import rows, write_tree

# Synthetic test data. Image contents are identifying labels, not valid image bytes.
FILES = {
    "content/_index.md": "![](/a.png)\r\n![old](a.png)\r![](/a.png) ![ ](x\n![](gone.png)",
    "content/post/.Hidden.MD": "😀 ![](../../b.png) $1\\\n![ ](a.png)\n![](../../../b.png)",
    "content/post/a.png": b"beside",
    "content/empty.md": "",
    "content/latin.md": b"![](/a.png) \xe9",
    "content/notes.txt": "![](/only_in_notes.png)",
    "README.md": "![](/a.png)",
    "b.png": b"root",
    "static/a.png": b"asset",
    "static/b.png": b"shadowed",
    "static/only_in_notes.png": b"",
}
INDEX = "content/_index.md"
HIDDEN = "content/post/.Hidden.MD"


def name_the_image(context: str, image: bytes) -> str:
    return image.decode()


@pytest.fixture
def site(spark, tmp_path):
    return Site.from_folder(spark, write_tree(tmp_path / "site", FILES))


@pytest.fixture
def ledger(spark, tmp_path):
    return alt_text.open_ledger(spark, str(tmp_path / "ledger"))


def make_ledger_record(
    article_path,
    rel_img_path,
    image_path,
    old_link,
    new_link=None,
    status=alt_text.INFERENCE_REQUIRED,
):
    return (
        article_path,
        rel_img_path,
        None,
        None,
        image_path,
        old_link,
        new_link,
        status,
    )


def test_coverage_includes_hidden_and_empty_articles(site):
    assert rows(site.coverage()) == [
        (INDEX, len(FILES[INDEX]) - 1, 4, 3),
        ("content/empty.md", 0, 0, 0),
        ("content/latin.md", None, None, None),
        (HIDDEN, len(FILES[HIDDEN]), 3, 2),
    ]


def test_links_resolve_to_first_matching_file(site, either_path):
    links_df = site.resolve(site.image_links())
    assert rows(links_df, "article_path", "line_no", "resolved_path", "found_in") == [
        *((INDEX, line_no, "static/a.png", "assets") for line_no in (1, 2, 3)),
        (INDEX, 4, None, None),
        (HIDDEN, 1, "b.png", "article"),
        (HIDDEN, 2, "content/post/a.png", "article"),
        (HIDDEN, 3, None, None),
    ]
    assert rows(site.unused_images()) == [
        ("static/b.png", 8),
        ("static/only_in_notes.png", 0),
    ]


def test_links_on_same_line_merge_only_with_greedy_matching(frame):
    files = [("content/a.md", 0, b"![](a.png) and ![b](b.png) (so)"), ("b.png", 0, b"")]
    site = Site(frame("path string, size_bytes bigint, body binary", files))
    assert rows(site.image_links(), "alt_text", "path") == [
        ("](a.png) and ![b", "b.png) (so")
    ]
    site = Site(site.files, greedy_links=False)
    resolved = rows(
        site.resolve(site.image_links()), "link_no", "line_no", "path", "found_in"
    )
    assert resolved == [(1, 1, "a.png", None), (2, 1, "b.png", "root")]


def test_context_counts_code_points_and_is_clipped(site, frame):
    passages = [
        (HIDDEN, "![](../../b.png)"),
        (HIDDEN, "absent"),
        ("content/latin.md", "![]"),
    ]
    passages_df = frame("article_path string, passage string", passages)
    context_df = site.with_context(passages_df, col("passage"), reach=3)
    assert rows(context_df, "has_article", "link_start", "context") == [
        (False, None, None),
        (True, None, None),
        (True, 3, "😀 ![](../../b.png) $1"),
    ]


def test_context_search_scales_linearly_for_long_article_with_many_links(frame):
    # Rescanning the article for each of these links would take about an hour.
    links = [f"![é]({i:05}.png)" for i in range(60_000)]
    text = " 😀 ".join(links)
    site = Site(
        frame(
            "path string, size_bytes bigint, body binary", [(INDEX, 0, text.encode())]
        )
    )
    passages_df = frame(
        "article_path string, passage string", [(INDEX, link) for link in links]
    )
    offsets = range(0, len(text), len(links[0]) + 3)
    assert rows(
        site.with_context(passages_df, col("passage"), reach=2), "link_start", "context"
    ) == [
        (start + 1, text[max(start - 2, 0) : start + len(links[0]) + 2])
        for start in offsets
    ]


@pytest.mark.parametrize("reach", [10, 50_000], ids=["short contexts", "long contexts"])
def test_context_search_has_bounded_peak_memory(spark, reach):
    # These articles total 100 MB as Python strings.
    link, suffix = "![](a.png)", "😀".ljust(50_000)
    paths = [f"content/{i}.md" for i in range(500)]
    input_schema = arrow_schema(
        "article_path string, passages array<string>, text string"
    )
    batch = to_arrow_batch(
        [(path, [link], link + suffix) for path in paths], input_schema
    )
    results = _search_batches(reach, arrow_schema(_LOCATED_SCHEMA), iter([batch]))
    result_paths = []
    tracemalloc.start()
    try:
        for result_batch in results:
            assert result_batch["context"].unique().to_pylist() == [
                link + suffix[:reach]
            ]
            result_paths += result_batch["article_path"].to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result_paths == paths
    assert peak_bytes < 10_000_000


def test_discover_inserts_only_new_links_and_reports_broken_links(site, ledger, frame):
    existing_record = make_ledger_record(
        HIDDEN, "../../b.png", "elsewhere", "![]()", status=alt_text.UPDATED
    )
    new_record = make_ledger_record(INDEX, "/a.png", "static/a.png", "![](/a.png)")
    ledger.merge(frame("link_ledger", [existing_record]))
    for _ in range(2):
        broken_links_df = alt_text.discover(site, ledger)
        assert rows(ledger.read()) == [new_record, existing_record]
    assert rows(broken_links_df, "path") == [("../../../b.png",), ("gone.png",)]
    assert rows(
        alt_text.group_links_by_article(ledger.read(), alt_text.UPDATED), "article_path"
    ) == [(HIDDEN,)]


def test_audit_classifies_inconsistent_ledger_records(site, frame):
    present = "![old](a.png)"
    absent = "![other](a.png)"
    records = [
        make_ledger_record(INDEX, "fine and waiting", "b.png", present),
        make_ledger_record(
            INDEX, "fine and done", "b.png", absent, present, alt_text.UPDATED
        ),
        make_ledger_record(
            INDEX, "already_applied", "b.png", absent, present, alt_text.READY_TO_UPDATE
        ),
        make_ledger_record("content/latin.md", "article_gone", "b.png", present),
        make_ledger_record(
            INDEX, "edit_undone", "b.png", present, absent, alt_text.UPDATED
        ),
        make_ledger_record(INDEX, "image_gone", "gone.png", present),
        make_ledger_record(INDEX, "link_gone", "b.png", absent),
    ]
    findings_df = alt_text.audit_ledger(site, frame("link_ledger", records))
    assert rows(findings_df, "rel_img_path", "finding") == [
        (row[1], row[1]) for row in records[2:]
    ]


def test_describe_reuses_saved_responses_on_retry(
    site, ledger, frame, tmp_path, stop_before_commit
):
    call_log = tmp_path / "calls"

    def fake_model(context, image):
        if image == b"root":
            raise ValueError("too dark")
        with call_log.open("a") as log:
            log.write("x")
        return "An asset"

    valid_records = [
        make_ledger_record(INDEX, str(i), "static/a.png", "![](/a.png)")
        for i in range(12)
    ]
    failing_records = [
        make_ledger_record("content/latin.md", "a", "b.png", "![]"),
        make_ledger_record(INDEX, "b", "b.png", "absent"),
        make_ledger_record(INDEX, "c", "gone.png", "![]"),
        make_ledger_record(INDEX, "d", "b.png", "![]"),
    ]
    ledger.merge(frame("link_ledger", valid_records + failing_records))
    with stop_before_commit("ledger"):
        alt_text.describe(site, ledger, fake_model)
    assert len(call_log.read_text()) == 12

    errors_df = alt_text.describe(site, ledger, fake_model)
    assert len(call_log.read_text()) == 12
    assert dict(rows(errors_df, "rel_img_path", "problem")) == {
        "a": "article_gone",
        "b": "link_gone",
        "c": "image_gone",
        "d": "model_failed: too dark",
    }
    assert rows(ledger.read().filter("new_link_md IS NULL")) == sorted(failing_records)


def test_task_retry_and_job_restart_repeat_only_unsaved_model_calls(
    site, ledger, frame, tmp_path
):
    call_log = tmp_path / "calls"

    def crashing_model(context, image):
        with call_log.open("a") as log:
            log.write("x")
        if len(call_log.read_text()) in (13, 28):
            raise SystemExit("killed by the test")
        return "An asset"

    pending_records = [
        make_ledger_record(INDEX, str(i), "static/a.png", "![](/a.png)")
        for i in range(60)
    ]
    ledger.merge(frame("link_ledger", pending_records))
    with pytest.raises(PythonException, match="killed by the test"):
        alt_text.describe(
            site, ledger, crashing_model, concurrency=1, answers_per_save=5
        )
    alt_text.apply_saved_responses(ledger)
    assert ledger.read().filter("new_link_md IS NOT NULL").count() == 20
    assert rows(alt_text.describe(site, ledger, crashing_model, concurrency=1)) == []
    assert set(rows(ledger.read(), "status")) == {(alt_text.READY_TO_UPDATE,)}
    assert len(call_log.read_text()) <= 60 + 2 * 5


def test_spark_job_count_does_not_grow_with_pending_records(spark, site, ledger, frame):
    def count_spark_jobs(num_records):
        pending_records = [
            make_ledger_record(INDEX, str(i), "static/a.png", "![](/a.png)")
            for i in range(num_records)
        ]
        ledger.replace(frame("link_ledger", pending_records))
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        alt_text.describe(
            site, ledger, name_the_image, concurrency=2, answers_per_save=20
        )
        return scheduler.numTotalJobs() - jobs_before

    assert count_spark_jobs(600) <= count_spark_jobs(20) + 3


def test_refresh_writes_to_destination_and_is_idempotent(site, ledger, tmp_path):
    output_dir = tmp_path / "out"
    rewritten_df = alt_text.refresh_alt_text(
        site, ledger, name_the_image, str(output_dir)
    )
    assert rows(rewritten_df.drop("new_text")) == [(INDEX, 2), (HIDDEN, 2)]
    assert (output_dir / INDEX).read_bytes() == (
        b"![asset](/a.png)\n![asset](a.png)\n![asset](/a.png) ![ ](x\n![](gone.png)"
    )
    assert Path(site.root, INDEX).read_bytes() == FILES[INDEX].encode()
    assert set(rows(ledger.read(), "status")) == {(alt_text.UPDATED,)}
    assert (
        rows(
            alt_text.refresh_alt_text(site, ledger, lambda *_: "again", str(output_dir))
        )
        == []
    )


def test_in_place_rewrite_is_not_reapplied_after_failed_commit(
    spark, site, ledger, frame, stop_before_commit
):
    edits = [(HIDDEN, "b", "$1$1", "\\0"), (HIDDEN, "a", "$1", "$1$1$1")]
    edits.append(("gone.md", "a", "x", "y"))
    ready_records = [
        make_ledger_record(*edit[:2], "", *edit[2:], alt_text.READY_TO_UPDATE)
        for edit in edits
    ]
    ledger.merge(frame("link_ledger", ready_records))
    with stop_before_commit("ledger"):
        alt_text.rewrite(site, ledger)
    alt_text.rewrite(Site.from_folder(spark, site.root), ledger)
    assert Path(site.root, HIDDEN).read_text("utf-8") == FILES[HIDDEN].replace(
        "$1", "\\0$1"
    )
    expected_statuses = [(HIDDEN, alt_text.UPDATED)] * 2 + [
        ("gone.md", alt_text.READY_TO_UPDATE)
    ]
    assert rows(ledger.read(), "article_path", "status") == expected_statuses


def test_pending_edit_is_applied_after_missing_article_is_restored(
    spark, site, ledger, frame
):
    ready_record = make_ledger_record(
        "content/back.md", "a", "", "old", "new", alt_text.READY_TO_UPDATE
    )
    ledger.merge(frame("link_ledger", [ready_record]))
    assert rows(alt_text.rewrite(site, ledger)) == []
    restored_site = Site.from_folder(
        spark, write_tree(Path(site.root), {"content/back.md": "old"})
    )
    assert rows(alt_text.rewrite(restored_site, ledger)) == [
        ("content/back.md", "new", 1)
    ]
