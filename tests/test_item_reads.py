from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tablework.jobs.items import entities, index, reads, totals
from tablework.jobs.items.model import format_attrs, item_table
from tablework.sources.versioned import VersionedTable
from tests.helpers import at, key, n, rows, s, tag


@pytest.fixture
def requests(frame):
    def build(*specs):
        padded = ((*spec, None)[:3] for spec in specs)
        return frame(
            "item_requests", [(i, at(0), *spec) for i, spec in enumerate(padded)]
        )

    return build


def test_get_items_defaults_counter_to_zero(frame, requests):
    items = frame("keyed_items", [("a", "x", {"views": n(3)}), ("b", "x", {})])
    keys = key("a"), key("b"), key("A"), {"PK": s("a")}, None
    gets_df = requests(*(("get", item_key) for item_key in keys))
    results = rows(
        reads.get_items(items, gets_df), "request_id", "found", format_attrs(), "views"
    )
    assert [row[1:] for row in results] == [
        (True, 'views={"N":"3"}', 3),
        (True, "", 0),
        *[(False, None, 0)] * 3,
    ]
    with pytest.raises(SparkRuntimeException, match="no item for request"):
        reads.get_items(items, gets_df, strict=True).collect()


def test_prefix_queries_match_literally_and_sort_in_byte_order(
    frame, requests, either_path
):
    sort_keys = ["", "a", "a%", "a_b", "ab", "A", "é", "￿", "😀", "😀x"]
    prefixes = ["", "a", "a%", "a_", "😀", "too long to match"]
    items = frame(
        "keyed_items", [(pk, sk, {}) for pk in ("p", "other") for sk in sort_keys]
    )
    requests_df = requests(
        *(("query_prefix", key("p", prefix)) for prefix in prefixes * 2),
        ("query", key("p", "ignored")),
        ("query_prefix", {"PK": s("other"), "SK": n(1)}),
    )
    expected = [
        (prefix, position, sk)
        for prefix in sorted(prefixes)
        for position, sk in enumerate(
            sorted(sk for sk in sort_keys if sk.startswith(prefix)), 1
        )
    ]
    assert (
        rows(reads.query_collections(items, requests_df), "prefix", "position", "sk")
        == expected
    )


BOOKS = [
    ("b", "x", {"GSI1PK": s("1"), "GSI1SK": s("1"), "Title": s("Second")}),
    ("a", "x", {"GSI1PK": s("1"), "GSI1SK": s("1"), "Title": n(1)}),
    ("numeric", "x", {"GSI1PK": n(1), "GSI1SK": s("1")}),
    ("half", "x", {"GSI1SK": n("1.50")}),
    ("hopeless", "x", {"GSI1PK": n(1), "GSI1SK": tag("BOOL", True)}),
]


def test_index_contains_only_items_with_valid_key_types(frame, requests, tmp_path):
    items = frame("keyed_items", BOOKS)
    for _ in range(2):
        assert rows(index.build_index(items, str(tmp_path)).read(), "pk") == [
            ("a",),
            ("b",),
        ]
    requests_df = requests(("query_index", BOOKS[0][2]), ("query_index", BOOKS[2][2]))
    results = rows(reads.query_index(items, requests_df))
    assert results == [(0, 2, "a", "x", None), (1, 0, None, None, None)]
    with pytest.raises(SparkRuntimeException, match="no item for request 1"):
        reads.query_index(items, requests_df, strict=True).collect()


def test_numeric_index_keys_are_repaired_and_others_quarantined(spark, frame, tmp_path):
    table = item_table(spark, str(tmp_path / "items")).replace(
        frame("keyed_items", BOOKS)
    )
    quarantine_path = str(tmp_path / "quarantine")
    assert rows(
        index.repair_index_keys(table, quarantine_path).drop("sk", "attrs")
    ) == [
        ("half", ["GSI1SK"], "repaired", False),
        ("hopeless", ["GSI1PK", "GSI1SK"], "quarantined", False),
        ("numeric", ["GSI1PK"], "repaired", True),
    ]
    assert rows(table.read().filter("pk = 'half'"), "attrs") == [
        ({"GSI1SK": s("1.50")},)
    ]
    assert rows(index.repair_index_keys(table, quarantine_path), "outcome") == [
        ("quarantined",)
    ]
    assert (
        rows(VersionedTable(spark, quarantine_path).read(), "pk", "sk", "attrs")
        == BOOKS[4:]
    )


def test_quarantine_reports_first_invalid_key(spark, requests, tmp_path):
    batch_df = requests(
        ("put", key("a"), {"GSI1PK": s("")}),
        ("put", {"PK": n(1)}, {"GSI1PK": n(1)}),
        ("put_if_absent", None),
        ("put", key("a"), {"GSI1SK": "plain"}),
        ("update", None),
    )
    result_df = index.quarantine_requests(
        batch_df, str(tmp_path / "valid"), str(tmp_path / "bad")
    )
    assert rows(result_df.drop(*batch_df.columns[1:])) == [
        (0, True, True, None, None, None),
        (1, False, False, "PK", "S", "N"),
        (2, False, False, "PK", "S", "missing"),
        (3, True, False, "GSI1SK", "S", "untagged"),
    ]
    assert rows(
        VersionedTable(spark, str(tmp_path / "valid")).read(), "request_id"
    ) == [(0,)]


def test_client_totals_overwrite_summaries_and_default_to_zero(spark, frame, tmp_path):
    amounts = [n("3.005"), n("-0.005"), n(6), s("100")]
    tx_items = [
        ("CLIENT#1", f"TX#{i}", {"total": amount}) for i, amount in enumerate(amounts)
    ]
    tx_items += [
        ("CLIENT#1", "tx#9", {"total": n(100)}),
        ("CLIENT#2", "TX#1", {"total": n(1)}),
    ]
    stale = ("CLIENT#1", "SUMMARY", {"total": n(100), "old": s("")})
    table = item_table(spark, str(tmp_path)).replace(
        frame("keyed_items", [*tx_items, stale])
    )
    for _ in range(2):
        totals_df = totals.store_client_totals(
            table, frame("client_id string", [("1",), ("new",)])
        )
        assert rows(totals_df) == [("1", Decimal(9), 4, 1), ("new", Decimal(0), 0, 0)]
    assert rows(table.read().filter("sk != 'SUMMARY'")) == tx_items
    assert rows(table.read().filter("sk = 'SUMMARY'"), "attrs") == [
        ({"clientId": s("1"), "totalSum": n("9.00")},),
        ({"clientId": s("new"), "totalSum": n("0.00")},),
    ]


def test_rows_with_null_key_columns_are_quarantined(spark, frame, tmp_path):
    books = entities.Entity(
        "BOOK",
        frame("author string, isbn int", [("Ana", 1), (None, 2)]),
        keys={"pk": "AUTHOR#{author}", "sk": "ISBN#{isbn}"},
        attributes={"number": col("isbn")},
    )
    for _ in range(2):
        table = entities.build_single_table(
            [books], f"{tmp_path}/items", f"{tmp_path}/aside"
        )
    assert rows(table.read()) == [("AUTHOR#Ana", "ISBN#1", "BOOK", 1)]
    assert rows(VersionedTable(spark, f"{tmp_path}/aside").read()) == [
        ("BOOK", '{"isbn":2}')
    ]


def test_author_ages_are_signed_and_require_valid_iso_dates(frame):
    days = [
        *map(s, ["2024-02-29", "2024-04-02", "2023-02-29", "2024-4-1", " 2024-04-01"]),
        n(1),
    ]
    authors = [
        (f"AUTHOR#{i}", "METADATA", {"Birthday": day}) for i, day in enumerate(days)
    ]
    ages = reads.author_ages(frame("keyed_items", authors), date(2024, 4, 1))
    assert [age for _, _, age in rows(ages)] == [32, -1, None, None, None, None]


def test_split_single_table_uses_first_matching_entity(frame, tmp_path):
    shapes = [
        entities.EntityShape(
            "marker", "U.{url}", "T#{time}#C#{id}", {"ttl": ("ttl", "int")}
        ),
        entities.EntityShape(
            "note", "U.{url}", "{topic}!", {"tags": ("Tags", "array<string>")}
        ),
        entities.EntityShape("unused", "{{x}}", "y", {}),
    ]
    unmatched = [("U.a", "t#1#C#2", {"ttl": n(1)}), ("Ux", "T##C#", {})]
    items = [
        ("U.a#\nb", "T#1#C#2#C#3!", {"ttl": n(5)}),
        ("U.", "T##C#", {"ttl": n("1.5")}),
        ("U.é", "a!b!", {"Tags": tag("L", [{"S": "x"}])}),
    ]
    for _ in range(2):
        input_df = frame("keyed_items", items + unmatched)
        tables = entities.split_single_table(input_df, shapes, str(tmp_path))
    assert rows(tables["marker"].read()) == [
        ("U.", "T##C#", "", "", "", None),
        ("U.a#\nb", "T#1#C#2#C#3!", "a#\nb", "1", "2#C#3!", 5),
    ]
    assert rows(tables["note"].read()) == [("U.é", "a!b!", "é", "a!b", ["x"])]
    assert (rows(tables["unused"].read()), rows(tables["other"].read())) == (
        [],
        unmatched,
    )
    with pytest.raises(ValueError, match="twice"):
        entities.EntityShape("twin", "{id}", "{id}", {})
