"""Tests for key, counter, index and size audits. Rows are synthetic and often malformed."""

from tablework.jobs.items import exchange, index, recount
from tablework.jobs.items.model import item_table
from tablework.plans.warehouse import queries
from tablework.sources.versioned import VersionedTable
from tests.helpers import landing_lines, n, rows, s, tag


def test_counts_null_duplicate_and_orphaned_keys_separately(spark, dataset):
    files = {
        "part/a.tbl": "1\n01\n2",
        "partsupp/a.tbl": "1|7\n1|7\n1|8\n3|7\n3|x\n|7",
    }
    audit_rows = rows(
        queries.warehouse_key_audit(spark, dataset(landing_lines=landing_lines(files)))
    )
    assert len(audit_rows) == 16
    assert [row for row in audit_rows if any(row[3:])] == [
        ("part", "primary", "part", 3, 0, 2, 1),
        ("partsupp", "foreign", "part", 6, 1, 2, 1),
        ("partsupp", "foreign", "supplier", 6, 1, 5, 2),
        ("partsupp", "primary", "partsupp", 6, 2, 2, 1),
    ]


def test_recount_writes_target_attribute_idempotently(spark, frame, tmp_path):
    items = [(f"URL#{url}", "T#1", {}) for url in "abcd"] + [("url#e", "T#1", {})]
    live_counts = {"b": n(1), "c": n(2), "d": s("1")}
    items += [
        (f"URL#{url}", "STATISTICS", {"hits": value})
        for url, value in live_counts.items()
    ]
    table = item_table(spark, str(tmp_path)).replace(frame("keyed_items", items))
    assert rows(recount.recount_markers(table, "hits", "seen")) == [
        ("a", 1, 0, "behind", {"seen": n(1)}),
        ("b", 1, 1, "equal", {"hits": n(1), "seen": n(1)}),
        ("c", 1, 2, "ahead", {"hits": n(2), "seen": n(1)}),
        ("d", 1, None, "unreadable", {"hits": s("1"), "seen": n(1)}),
    ]
    version = table.version()
    recount.recount_markers(table, "hits", "seen")
    assert table.version() == version


def test_index_design_report_compares_numeric_keys_by_value(spark, frame, tmp_path):
    values = [
        n("5"),
        n("05.00"),
        n("50"),
        n("-0.0"),
        n("0"),
        n("0.10"),
        n("0.1"),
        s("5"),
    ]
    items = [
        (str(idx), "x", {"a": value, "b": s("same")})
        for idx, value in enumerate(values)
    ]
    items += [("null", "x", {"b": tag("NULL", True)}), ("bare", "x", {})]
    indexes = {"a": {"a": "N"}, "ba": {"b": "S", "a": "N"}}
    report_df = index.design_report(frame("keyed_items", items), indexes, str(tmp_path))
    assert rows(report_df) == [("a", 7, 2, 1, 4, 2, 6), ("ba", 7, 1, 2, 1, 7, 6)]
    mismatches_df = (
        VersionedTable(spark, str(tmp_path)).read().filter("index_name = 'ba'")
    )
    type_mismatches = rows(mismatches_df, "key_name", "expected_type", "actual_type")
    assert type_mismatches == [("a", "N", "S"), ("b", "S", "NULL")]


def test_scalar_sizes_match_at_top_level_and_in_lists(frame):
    sizes = {s('é"'): 3, n("-001.230"): 3, n("0"): 1, n("10.1"): 3, tag("B", "QUI="): 2}
    sizes |= {tag("BOOL", False): 1, tag("NULL", True): 1, tag("BS", ["QQ==", ""]): 1}
    sizes |= {'{"M":{"ab":{"S":"x"},"ab":{"L":[]}}}': 9}
    sizes |= dict.fromkeys(
        [tag("B", "QQ"), n("1e3"), tag("BOOL", "true"), tag("S", True), "x"]
    )
    items = [("ITEM", "000KB_NESTED", {"payload": tag("L", [])})]
    expected = [30]
    for idx, (value, size) in enumerate(sizes.items()):
        list_value = f'{{"L":[{value}]}}'
        items += [
            (f"k{idx:02}", "a", {"v": value}),
            (f"k{idx:02}", "b", {"v": list_value}),
        ]
        expected += [size and size + 9, size and size + 13]
    audit_rows = rows(exchange.audit_sizes(frame("keyed_items", items), limit=22))
    assert [size for _, _, size, _ in audit_rows] == expected
    verdicts = {size: verdict for _, _, size, verdict in audit_rows}
    assert (verdicts[22], verdicts[30], verdicts[None]) == (
        "fits",
        "too_large",
        "unreadable",
    )
