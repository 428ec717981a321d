"""Test that valid JSON exceeding Spark's parser limits is parsed correctly and in linear time.

All inputs are synthetic, and some are deliberately malformed.
"""

import json
import random
import time

import pytest
from pyspark.sql.functions import array_sort, map_values

from tablework.functions import json_text, tagged
from tablework.jobs import listings
from tablework.plans.exchange import queries as exchange
from tablework.plans.inventory.queries import object_details
from tablework.plans.items.queries import get_items
from tablework.plans.latency.queries import latency_summary_report, unwrap_notifications
from tablework.plans.listings import queries as pages
from tablework.plans.messages.queries import route_outcomes_stream, system_test_run
from tests.helpers import at, rows, s


def make_nested_json(depth, leaf='"a\\"]"'):
    return '[{"k":' * (depth // 2) + leaf + "}]" * (depth // 2)


LONG_NAME = "n😀" * 30_000
EXTRA_FIELDS = {
    "deep": f'"extra":{make_nested_json(1100)}',
    "very deep": f'"extra":{make_nested_json(100_000)}',
    "long name": f'"{LONG_NAME}":1',
    "both": f'"{LONG_NAME}" : {make_nested_json(2000, json.dumps({LONG_NAME: []}))}',
}


def test_parses_nesting_depths_near_parser_limits(evaluate):
    depths = [*range(895, 905), *range(995, 1005)]
    texts = [
        f'{{"a":{"[" * depth}"]"{"]" * depth},\n"b":"{depth}"}}' for depth in depths
    ]
    actual = evaluate(
        lambda text: json_text.string_at(json_text.parse(text), "b"), texts
    )
    assert actual == list(map(str, depths))


def test_rejects_malformed_json_beyond_parser_limits(evaluate):
    deep = make_nested_json(3000)
    texts = [
        make_nested_json(3000, leaf)
        for leaf in ("", "01", "'a'", '"\n"', "[1,]", "NaN", "[}", "\x01")
    ]
    texts += [
        deep[:-1],
        f"{deep}]",
        f"{deep} x",
        f"{deep},1",
        f'1,"x":{deep}',
        f'{deep}],"x":[1',
    ]
    texts += [f'["{LONG_NAME}":1]', f'{{"{LONG_NAME}\n":1}}', f'{{"{LONG_NAME}":}}']
    texts += [f'{{"a":"{LONG_NAME}":1}}']
    valid = evaluate(lambda text: json_text.parse(text).isNotNull(), [*texts, deep])
    assert valid == [False] * len(texts) + [True]


def test_long_keys_are_preserved_and_duplicates_keep_last_value(evaluate):
    text = f'{{"{LONG_NAME}":1,"a":2,"{LONG_NAME}x":3,"{LONG_NAME}":4,"a":5}}'
    (members,) = evaluate(
        lambda text: json_text.object_members(json_text.parse(text)), [text]
    )
    assert members == {LONG_NAME: "4", f"{LONG_NAME}x": "3", "a": "5"}


def test_all_parsers_keep_last_value_of_duplicate_tag(evaluate):
    texts = [
        '{"S":1,"S":"a"}',
        '{"S":[{"S":"b"}], "\\u0053" : "a" }',
        '{"S":"a","S":1}',
    ]
    texts += [
        '{"S":"b","N":"1","S":"a"}',
        '{"S":01,"S":"a"}',
        '{"S":"b"}{"S":"a"}',
        '{"S":"a\\"}',
    ]
    expected = ["a", "a", *[None] * 5]

    def parse_tagged_string(text):
        return json_text.string_at(tagged.get_content(json_text.parse(text), "S"))

    assert (
        evaluate(tagged.text, texts) == evaluate(parse_tagged_string, texts) == expected
    )


def test_key_lookup_ignores_oversized_overridden_duplicates(spark, dataset):
    keys = [f'{{"S":{{{extra}}},"S":"p"}}' for extra in EXTRA_FIELDS.values()]
    keys += [f'{{{extra},"S":"p"}}' for extra in EXTRA_FIELDS.values()]
    keys += [
        f'{{"S":{make_nested_json(3000, "01")},"S":"p"}}',
        f'{{"S":{{"{LONG_NAME}\n":1}},"S":"p"}}',
    ]
    gets = [
        (i, at(0), "get", {"PK": pk, "SK": s("x")}, None) for i, pk in enumerate(keys)
    ]
    data_dir = dataset(keyed_items=[("p", "x", {})], item_requests=gets)
    expected = [True] * len(EXTRA_FIELDS) + [False] * (len(EXTRA_FIELDS) + 2)
    assert rows(get_items(spark, data_dir), "request_id", "found") == list(
        enumerate(expected)
    )


def test_tagged_strings_match_stdlib_json(evaluate):
    rng = random.Random(11)
    names = ['"S"'] * 6 + ['"\\u0053"', '"s"', '"N"', '"\\"S"', '""']
    values = [
        '"a"',
        '""',
        '"S"',
        '"\\"S\\":\\"b"',
        '"\\u00e9\\\\"',
        '"$1"',
        "1",
        "null",
        '["S"]',
    ]

    def generate_object(depth):
        candidates = names, [*values, generate_object(depth - 1)] if depth else values
        colons = rng.choices([":", " : "], k=rng.randint(1, 3))
        return (
            "{"
            + ",".join(colon.join(map(rng.choice, candidates)) for colon in colons)
            + "}"
        )

    def corrupt(text):
        offset = rng.randrange(len(text) + 1)
        char = rng.choice(["", *'"\\{}[],: \n\f'])
        return text[:offset] + char + text[offset + rng.randrange(2) :]

    def parse_with_stdlib(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        return (
            parsed["S"]
            if list(parsed) == ["S"] and isinstance(parsed["S"], str)
            else None
        )

    texts = [generate_object(2) for _ in range(3000)]
    texts += [corrupt(text) for text in texts * 5]
    assert evaluate(tagged.text, texts) == list(map(parse_with_stdlib, texts))


def test_wide_object_with_duplicate_key_parses_within_time_limit(evaluate):
    text = "{" + "".join(f'"m{i}":{i},' for i in range(100_000)) + '"m0":-1}'

    def get_sorted_values(text):
        return array_sort(map_values(json_text.object_members(json_text.parse(text))))

    start_time = time.monotonic()
    (values,) = evaluate(get_sorted_values, [text])
    assert (len(values), values[:2]) == (100_000, ["-1", "1"])
    assert time.monotonic() - start_time < 20


def test_oversized_messages_preserve_route_and_fields(spark, dataset):
    extras = {
        **EXTRA_FIELDS,
        "wide": ",".join(f'"m{i % 99_999}":0' for i in range(100_000)),
    }
    template = '"configuration_identifier":"{0}","uri":"s3://b/{0}","return":"{1}"'
    messages = [
        (outcome, at(0), f"{{{extra},{template.format(name, outcome)}}}", {})
        for name, extra in extras.items()
        for outcome in ("success", "failure")
    ]
    data_dir = dataset(queue_messages=messages, stored_objects=[])
    routed = rows(route_outcomes_stream(spark, data_dir), "message_id", "route")
    assert routed == [("failure",) * 2] * 5 + [("success",) * 2] * 5
    names = sorted(zip(extras))
    assert rows(system_test_run(spark, data_dir), "configuration_identifier") == names
    assert rows(object_details(spark, data_dir), "object_key") == names


def test_oversized_sibling_record_does_not_drop_events_on_either_route(spark, dataset):
    timestamp = "2024-03-01T00:00:00Z"

    def make_payload(name, extra):
        location = {"bucket": {"name": "b"}, "object": {"key": name}}
        event = json.dumps(
            {"eventSource": "aws:s3", "eventTime": timestamp, "s3": location}
        )
        return f'{{"Records":[{{{extra}}},{event}]}}'

    def wrap_in_sns(message):
        envelope = {
            "EventSource": "aws:sns",
            "Sns": {"Message": message, "Timestamp": timestamp},
        }
        return json.dumps({"Records": [envelope]})

    payloads = [make_payload(*extra) for extra in EXTRA_FIELDS.items()]
    payloads += [wrap_in_sns(payload) for payload in payloads]
    data_dir = dataset(
        notifications=[(i, at(1), payload) for i, payload in enumerate(payloads)]
    )
    events = unwrap_notifications(spark, data_dir).filter("bucket_name = 'b'")
    expected = [
        (route, name) for route in ("direct", "topic") for name in sorted(EXTRA_FIELDS)
    ]
    assert rows(events, "route", "object_key") == expected
    assert rows(latency_summary_report(spark, data_dir), "objects", "total_mean") == [
        (4, 1000)
    ]


def test_tagged_lists_are_not_truncated(spark, dataset):
    deep = '{"L":[' * 600 + "]}" * 600
    elements = [
        '{"M":{"id":{"S":"first"}}}',
        deep,
        f'{{"M":{{"{LONG_NAME}":1,"id":{{"S":"b"}}}}}}',
    ]
    attrs = {"payload": f'{{"L":[{",".join(elements)},{{"B":"QQ=="}}]}}'}
    attrs |= {"Title": f'{{"S":{deep},"S":"last"}}', "type": f'{{"NULL":{deep}}}'}
    data_dir = dataset(keyed_items=[("p", "s", attrs)])
    entries = rows(
        exchange.decode_nested_payloads(spark, data_dir), "position", "entry_id"
    )
    assert entries == [(1, "first"), (2, None), (3, "b"), (4, None)]
    values = exchange.decode_tagged_binary(spark, data_dir)
    assert rows(values, "path", "bytes_hex") == [("payload/4", "41")]
    assert rows(exchange.decode_tagged_items(spark, data_dir), "title", "misfits") == [
        ("last", 0)
    ]


@pytest.mark.parametrize("extra", ["deep", "both"])
def test_oversized_api_pages_preserve_entries(spark, frame, dataset, extra):
    stop_fields = '"TagList":[{"Key":"PUT_ME_TO_SLEEP","Value":"YES"}],"DBInstanceStatus":"available"'
    bodies = {
        "pins": f'{{"items":[{{{EXTRA_FIELDS[extra]},"item":{{"id":"a"}}}}]}}',
        "instances": f'{{{EXTRA_FIELDS[extra]},"DBInstances":[{{"DBInstanceIdentifier":"i",{stop_fields}}}]}}',
        "locations": f'{{"{LONG_NAME}":{{"type":"AWS Region","code":"c",{EXTRA_FIELDS[extra]}}}}}',
    }
    page_rows = [
        (i, feed, at(0), body) for i, (feed, body) in enumerate(bodies.items())
    ]
    data_dir = dataset(api_pages=page_rows)
    assert rows(pages.flatten_pin_pages(spark, data_dir), "pin_id") == [("a",)]
    assert rows(pages.instances_to_stop(spark, data_dir), "instance_id") == [("i",)]
    assert rows(listings.regions(frame("api_pages", page_rows))) == [(LONG_NAME, "c")]
