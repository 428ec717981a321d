import json
from difflib import SequenceMatcher

import pytest

from tablework.jobs import listings
from tablework.plans import equivalent_sql
from tablework.plans.listings import queries
from tablework.sources import json_pages
from tests.helpers import at, run_duckdb_query, rows

REGIONAL_TAGS = [{"id": "map#regional-edge-caches"}]


def make_map_pin(name, description=None, tags=REGIONAL_TAGS):
    fields = {"pinName": name, "pinDescription": description, "y": 1}
    return {"item": {"id": "p", "additionalFields": fields}, "tags": tags}


def page(page_id, feed, body, second=0):
    return (page_id, feed, at(second), json.dumps(body, indent=1))


def locations(*names, kind=listings.REGION_TYPE):
    return {name: {"name": name, "code": name.lower(), "type": kind} for name in names}


def test_malformed_pages_yield_no_pins(spark, frame, tmp_path):
    tags = [{"id": "b"}, {"id": None}, None, {"id": "B"}, {"id": "b"}]
    # Synthetic data, including truncated JSON, a null body and bodies that don't match the schema.
    pages = [
        page(
            1,
            "pins",
            {"items": [make_map_pin("a"), None, make_map_pin("b", tags=tags)]},
            second=0.000001,
        ),
        page(2, "pins", {"items": []}),
        (3, "pins", at(0), json.dumps({"items": [make_map_pin("cut")] * 2})[:-9]),
        (4, "pins", at(0), None),
        page(5, "pins", [{"items": [make_map_pin("c")]}]),
        page(6, "pins", {"Items": [make_map_pin("d")]}),
    ]
    json_pages.write_page_files(frame("api_pages", pages), str(tmp_path / "pages"))
    pages_df = json_pages.read_page_files(spark, str(tmp_path / "pages"))
    assert rows(pages_df) == pages
    assert rows(
        listings.pins(pages_df), "position", "pin_name", "y", "tag_ids", "regional"
    ) == [
        (1, "a", 1.0, ["map#regional-edge-caches"], True),
        (2, None, None, [], False),
        (3, "b", 1.0, ["B", "b", "b"], False),
    ]
    assert rows(listings.unreadable_pin_pages(pages_df)) == pages[2:]


def test_edge_caches_match_by_name_then_by_description(frame):
    pins = [
        make_map_pin("North"),
        make_map_pin("", "in the South"),
        make_map_pin("zzz"),
        make_map_pin("South", tags=None),
    ]
    locations_by_name = locations("North 1", "North 2", "South") | locations(
        "North", kind="Zone"
    )
    pages = [
        page(1, "pins", {"items": pins}),
        page(2, "locations", locations_by_name),
        page(3, "locations", locations("zzz"), second=-1),
    ]
    assert rows(
        listings.match_edge_caches(frame("api_pages", pages)).drop("page_id")
    ) == [
        (1, "North", "name", "North 2", "north 2", 10 / 12),
        (2, "", "description", "South", "south", 10 / 17),
        (3, "zzz", None, None, None, None),
    ]
    with pytest.raises(LookupError, match="zzz"):
        listings.match_edge_caches(frame("api_pages", pages), strict=True)
    assert (
        rows(listings.match_edge_caches(frame("api_pages", pages[:1])), "score")
        == [(None,)] * 3
    )


def test_edge_region_match_agrees_with_brute_force_search(spark, data_root):
    dataset = data_root / "sf0.01"
    latest_first_sql = (
        "FROM api_pages WHERE feed = 'locations' ORDER BY fetched_at DESC, page_id DESC"
    )
    locations_by_name = json.loads(
        run_duckdb_query(dataset, latest_first_sql)["body"][0].as_py()
    )
    regions = [
        name
        for name, location in locations_by_name.items()
        if location["type"] == listings.REGION_TYPE
    ]

    def find_best_match(pin):
        for field, threshold in (("name", 0.4), ("description", 0.3)):
            text = pin[f"pin_{field}"] or ""
            scores = (
                (SequenceMatcher(None, region, text, False).ratio(), region)
                for region in regions
            )
            score, name = max(scores)
            if score >= threshold:
                return field, name, locations_by_name[name]["code"], score
        return (None,) * 4

    pins = run_duckdb_query(
        dataset, equivalent_sql(queries.flatten_pin_pages)
    ).to_pylist()
    edge_caches = (pin for pin in pins if pin["regional"])
    expected = [
        (pin["page_id"], pin["position"], pin["pin_name"], *find_best_match(pin))
        for pin in edge_caches
    ]
    assert rows(queries.edge_region_match(spark, str(dataset))) == sorted(expected)


def test_instances_to_stop_uses_latest_record_per_instance(frame):
    def make_instance(name, status="available", tags=(listings.SLEEP_TAG,)):
        tag_list = tags and [{"Key": key, "Value": value} for key, value in tags]
        return {
            "DBInstanceIdentifier": name,
            "DBInstanceStatus": status,
            "TagList": tag_list,
        }

    mismatched_tags = [("PUT_ME_TO_SLEEP", "NO"), ("BACKUP", "YES")]
    newer = [
        make_instance("stopped"),
        make_instance("stopped", "stopping"),
        make_instance("woken"),
    ]
    older = [
        make_instance("woken", None),
        make_instance("split", tags=mismatched_tags),
        make_instance(None),
    ]
    pages = [
        page(1, "instances", {"DBInstances": newer}, second=5),
        page(
            2,
            "instances",
            {"DBInstances": [*older, make_instance("untagged", tags=None)]},
        ),
    ]
    assert rows(listings.instances_to_stop(frame("api_pages", pages))) == [
        ("woken", 1, at(5))
    ]
