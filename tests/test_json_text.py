"""Test JSON parsing with synthetic inputs, most of which are deliberately malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, map_keys, sort_array, struct

from tablework.functions import json_text, tagged_tree
from tablework.jobs import latency, listings, messages
from tablework.plans.exchange import queries
from tests.helpers import at, rows

JSON_SUFFIXES = [',"x":1', ',"closed":true} junk', "] junk", ",1", '],"x":[1', " {}"]


@pytest.fixture(scope="module")
def damaged():
    """Generate JSON with duplicate keys: intact, truncated, suffixed or with one character changed."""
    rng = random.Random(12)

    def generate_json(depth):
        scalars = [
            '"a"',
            '"~"',
            '""',
            r'"\":\\"',
            '"[1]"',
            '"5"',
            "5",
            "-0.5e1",
            "true",
            "null",
        ]
        children = [
            generate_json(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        ]
        members = ", ".join(f'"{rng.choice("ab~")}" : {child}' for child in children)
        return rng.choice(
            [rng.choice(scalars), f"[{','.join(children)}]", f"{{{members}}}"]
        )

    texts = []
    for _ in range(150):
        text = f'{{"a":{generate_json(0)},"{rng.choice("ab")}":{generate_json(3)}}}'
        offset = rng.randrange(len(text))
        mutated = text[:offset] + rng.choice("\"'[]{},:\\ 0") + text[offset + 1 :]
        texts += [
            text,
            generate_json(2),
            text[:offset],
            text + rng.choice(JSON_SUFFIXES),
            mutated,
        ]
    return [*texts, '{"a":NaN}', "{'a':1}", '{"a":01}', '{"a":"\n"}', '\n{"a":"b"}\r\n']


def parse_json_or_none(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def test_column_functions_match_stdlib_json(evaluate, damaged):
    def extract_fields(text):
        parsed = json_text.parse(text)
        names = sort_array(map_keys(json_text.object_members(parsed)))
        size = array_size(json_text.elements_at(parsed, "a"))
        columns = parsed.isNotNull(), names, json_text.string_at(parsed, "a"), size
        return struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))

    for text, actual in zip(damaged, evaluate(extract_fields, damaged), strict=True):
        value = parse_json_or_none(text)
        member = value.get("a") if isinstance(value, dict) else None
        assert list(actual.values()) == [
            value is not None,
            sorted(value) if isinstance(value, dict) else None,
            member if isinstance(member, str) else None,
            len(member) if isinstance(member, list) else None,
        ], text


def test_load_by_levels_matches_stdlib_json(damaged):
    for text in damaged:
        try:
            value = tagged_tree._load_by_levels(text)
        except (ValueError, IndexError):
            value = None
        assert value == parse_json_or_none(text), text


def test_parses_very_long_numbers_and_strings(spark):
    json_expr = """concat('{"deep":', repeat('[', 900), repeat(']', 900),
        ',"wide":', repeat('9', 5000), ',"long":"', repeat('x', int(id)), '"}')"""
    length = F.length(json_text.string_at(json_text.parse(expr(json_expr)), "long"))
    assert rows(spark.range(21_000_000, 21_000_001).select(length)) == [(21_000_000,)]


def test_jobs_reject_trailing_data_and_keep_last_duplicate_key(frame):
    bodies = ['{"return":"failure","return":{"a":1,"a":2},"uri":"1","uri":"2"}']
    bodies += [f'{{"return":"ok","uri":"3"}}{suffix}' for suffix in JSON_SUFFIXES]
    queue = frame(
        "queue_messages", [(str(i), at(0), body, {}) for i, body in enumerate(bodies)]
    )
    assert rows(
        messages.with_route(queue).filter("route = 'success'"), "message_id"
    ) == [("0",)]
    assert rows(messages.distinct_members(queue, "uri")) == [("2",)]

    payload = '{"Records":[{"z":1,"z":2},{"eventSource":"aws:s3","eventTime":"t"}]}'
    deliveries = [
        (i, at(0), payload + suffix) for i, suffix in enumerate(["", *JSON_SUFFIXES])
    ]
    events = latency.object_events(frame("notifications", deliveries))
    assert rows(events, "delivery_id", "event_time") == [(0, "t")]


def test_pages_with_trailing_data_or_mistyped_fields_yield_no_pins(frame):
    items = ['{"id":"a"}', '{"id":{"a":1}}', '{"additionalFields":{"pinName":5}}']
    items += ['{"additionalFields":{"y":"NaN"}}']
    bodies = [f'{{"items":[{{"item":{item}}}]}}' for item in items]
    bodies += [bodies[0] + suffix for suffix in JSON_SUFFIXES]
    pages = frame(
        "api_pages", [(i, "pins", at(0), body) for i, body in enumerate(bodies)]
    )
    assert rows(listings.pins(pages), "page_id", "pin_id") == [(0, "a")]


def test_tagged_decoders_reject_trailing_data_and_keep_last_duplicate_key(
    spark, dataset
):
    payload = '{"L":[{"M":{"id":{"S":"old"},"id":{"S":"new"}}},{"z":1,"z":2}]}'
    attrs = {"payload": payload, "Title": '{"S":"a"}', "data": '{"B":"QQ=="}'}
    items = [("a", "x", {"payload": payload})]
    items += [
        ("b", "x", {name: value + JSON_SUFFIXES[0] for name, value in attrs.items()})
    ]
    data_dir = dataset(keyed_items=items)
    elements = queries.decode_nested_payloads(spark, data_dir)
    assert rows(elements, "pk", "position", "entry_id") == [
        ("a", 1, "new"),
        ("a", 2, None),
    ]
    decoded_df = queries.decode_tagged_items(spark, data_dir)
    assert rows(decoded_df, "title", "misfits") == [(None, 0), (None, 1)]
    assert rows(queries.decode_tagged_binary(spark, data_dir)) == []
