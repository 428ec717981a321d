"""Tests for item encoding and decoding. All data is synthetic; some is intentionally malformed."""

import base64
import json
import math
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    MapType,
    StringType,
    VariantType,
)

from tablework.functions.codec import BinarySet, SetOf
from tablework.jobs.items import exchange
from tablework.plans.exchange import queries
from tests.helpers import at, n, rows, s, tag


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def test_encodes_orders_with_sorted_line_items(spark, dataset, either_path):
    def make_line_item(line_number, product):
        return (1, product, None, line_number, *[None] * 7)

    dataset_dir = dataset(
        orders=[(1, 0, "O", 0.0, None, 'é"/\n'), (2, 0, None, 0.0, None, None)],
        lineitem=[
            *[make_line_item(10, 5)] * 5,
            make_line_item(2, 7),
            make_line_item(None, None),
        ],
    )
    (_, first_order), (_, second_order) = rows(
        queries.encode_tagged_items(spark, dataset_dir)
    )
    pairs = [
        ({"NULL": True},) * 2,
        ({"N": "2"}, {"N": "7"}),
        *[({"N": "10"}, {"N": "5"})] * 5,
    ]
    line_items = [
        {"M": {"number": line_number, "product": product}}
        for line_number, product in pairs
    ]
    item = {"id": {"N": "1"}, "priority": {"S": 'é"/\n'}, "open": {"BOOL": True}}
    assert first_order == json.dumps(
        item | {"lines": {"L": line_items}}, separators=",:", ensure_ascii=False
    )
    assert second_order == (
        '{"id":{"N":"2"},"priority":{"NULL":true},"open":{"NULL":true},"lines":{"L":[]}}'
    )


def test_type_mismatches_decode_to_null_and_are_counted(spark, dataset):
    valid_attrs = {
        "type": s(" a\n"),
        "total": n("1.005"),
        "settled": tag("BOOL", False),
        "ttl": n(-1),
    }
    invalid_attrs = {
        "type": n(1),
        "Title": "x",
        "total": s("12"),
        "settled": tag("BOOL", "true"),
    }
    items = [
        ("a", "x", valid_attrs | {"views": tag("NULL", True)}),
        ("b", "x", invalid_attrs),
        ("c", "x", {}),
    ]
    decoded_df = queries.decode_tagged_items(spark, dataset(keyed_items=items))
    assert [row[2:] for row in rows(decoded_df)] == [
        (" a\n", None, Decimal("1.01"), False, None, -1, 0),
        (*[None] * 6, 4),
        (*[None] * 6, 0),
    ]


def test_preserves_positions_of_malformed_list_elements(spark, dataset):
    map_element = {"M": {"time": {"S": "1"}, "action": {"N": "2"}, "ID": {"S": "3"}}}
    payloads = [
        tag("L", [map_element, None, 5, {"S": "x"}, map_element]),
        tag("L", []),
        s("flat"),
        '{"L":[',
    ]
    items = [
        (str(idx), "x", {"payload": payload}) for idx, payload in enumerate(payloads)
    ]
    decoded_rows = rows(
        queries.decode_nested_payloads(spark, dataset(keyed_items=items))
    )
    expected_times = enumerate(["1", None, None, None, "1"], start=1)
    assert decoded_rows == [
        ("0", "x", position, time, None, None) for position, time in expected_times
    ]


def test_flattens_deeply_nested_items(frame):
    members = {
        "a/b": {"BOOL": False},
        "set": {"BS": ["QQ==", "QQ=="]},
        "none": {"M": {}},
    }
    attrs = {
        "deep": '{"L":[' * 20_000 + n("1.50") + "]}" * 20_000,
        "map": tag("M", members),
        "list": tag("L", ["untagged", {"NULL": True}]),
        "broken": '{"S":',
        "scalar": ' { "\\u0053" : "a\\n" }',
    }
    leaves_df = exchange.flatten_items(frame("keyed_items", [("a", "x", attrs)]))
    assert rows(leaves_df, "path", "tag", "value") == [
        ("deep" + "/1" * 20_000, "N", "1.50"),
        ("list/2", "NULL", None),
        ("map/a/b", "BOOL", "false"),
        ("map/set/1", "B", "QQ=="),
        ("map/set/2", "B", "QQ=="),
        ("scalar", "S", "a\n"),
    ]


def test_floats_and_timestamps_round_trip_losslessly(spark, dataset):
    rng = random.Random(7)
    floats = [None, -0.0, 5e-324, 1e7, math.inf, -math.inf, math.nan]
    floats += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    naive_times = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 120),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    events = [
        (idx, naive_times[idx % 3], 0, "", value, "")
        for idx, value in enumerate(floats)
    ]
    encoded_rows = rows(queries.encode_tagged_binary(spark, dataset(events=events)))
    for (_, naive_time, _, _, value, _), row in zip(events, encoded_rows, strict=True):
        _, encoded_time, encoded_float, set_size, decoded_time, decoded_float = row
        utc_time = naive_time and naive_time.replace(tzinfo=UTC)
        expected_encoding = utc_time and b64(
            f"DT:{utc_time.isoformat(timespec='microseconds')}".encode()
        )
        assert (decoded_time, encoded_time, repr(decoded_float)) == (
            utc_time,
            expected_encoding,
            repr(value),
        )
        assert set_size == (naive_time is not None) + (value is not None)
        parsed_float = encoded_float and float(
            base64.b64decode(encoded_float).removeprefix(b"FL:")
        )
        assert repr(parsed_float) == repr(value)


def test_decodes_binary_values_by_type_prefix(frame):
    timestamp_bytes = b"DT:2024-03-01T05:00:00.123456+05:00"
    mixed_values = [
        {"S": "skip"},
        {"B": b64(timestamp_bytes)},
        {"BS": [b64(b"FL:-2e3")]},
        {"L": [{"B": ""}]},
    ]
    attrs = {
        "mixed": tag("L", mixed_values),
        "set": tag(
            "BS", [b64(b"fl:1"), b64(b"\xff\xfe"), "", b64(b"FL:NaN"), b64(b"DT:\xff")]
        ),
        "unpadded": tag("B", "QQ"),
        "text": s("B"),
    }
    values_df = exchange.binary_values(frame("keyed_items", [("a", "x", attrs)]))
    assert rows(values_df.drop("pk", "sk")) == [
        ("mixed/2", "datetime", None, at(0.123456), None),
        ("mixed/3/1", "float", -2000.0, None, None),
        ("set/1", "bytes", None, None, "666C3A31"),
        ("set/2", "bytes", None, None, "FFFE"),
        ("set/3", "bytes", None, None, ""),
        ("set/4", "invalid", None, None, None),
        ("set/5", "invalid", None, None, None),
        ("unpadded", "invalid", None, None, None),
    ]


def test_encodes_each_leaf_of_mixed_lists_with_sets(spark, dataset):
    events = [(1, datetime(2024, 3, 1), 7, "FL:1", -0.5, "FL:2"), (2, *[None] * 5)]
    encoded_time = b64(b"DT:2024-03-01T00:00:00.000000+00:00")
    assert rows(queries.nested_item_round_trip(spark, dataset(events=events))) == [
        (1, "mixed/1", "L/B", None, -0.5, None),
        (1, "mixed/2", "L/B", encoded_time, None, at(0)),
        (1, "mixed/3", "L/S", "FL:1", None, None),
        (1, "mixed/4", "L/N", "7", None, None),
        (1, "mixed/5", "L/BS", None, -0.5, None),
        (1, "mixed/5", "L/BS", encoded_time, None, at(0)),
        (1, "raw", "B", b64(b"FL:2"), None, None),
        *(
            (2, f"mixed/{position}", "L/NULL", None, None, None)
            for position in range(1, 6)
        ),
        (2, "raw", "NULL", None, None, None),
    ]


def test_extracts_leaves_from_lists_and_maps_at_any_depth(frame):
    schema = "id int, a array<array<double>>, b map<string,array<int>>"
    input_df = frame(schema, [(1, [[1.5, 2.5], []], {"x": [7]})])
    encoded_df = exchange.encode_attributes(
        input_df, {field.name: field.dataType for field in input_df.schema[1:]}
    )
    assert rows(
        exchange.stored_leaves(encoded_df, ["id"]),
        "path",
        "tags",
        "stored",
        "float_back",
    ) == [
        ("a/1/1", "L/L/B", None, 1.5),
        ("a/1/2", "L/L/B", None, 2.5),
        ("a/2", "L/L", None, None),
        ("b/x/1", "M/L/N", "7", None),
    ]
    nested_json = (
        '{"L":[' * 3000 + tag("BS", [b64(b"FL:1"), b64(b"FL:2")]) + "]}" * 3000
    )
    leaves_df = exchange.stored_leaves(
        frame("keyed_items", [("p", "s", {"a": nested_json})]), ["pk"]
    )
    assert rows(leaves_df, "path", "float_back") == [
        ("a" + "/1" * 3000, value) for value in (1, 2)
    ]


def test_jvm_and_python_traversals_return_same_leaves(frame, monkeypatch):
    edge_cases = [
        {"S": "a"},
        {"N": 1},
        {},
        5,
        None,
        {"SS": ["a", 1, None]},
        {"NS": []},
        {"BS": "x"},
    ]
    attrs = {str(idx): json.dumps(value) for idx, value in enumerate(edge_cases)}
    attrs |= {
        "list": tag("L", edge_cases),
        "empty": tag("L", []),
        "cut": '{"L":[',
        "text": tag("L", "x"),
    }
    items_df = frame("keyed_items", [("p", "s", attrs)])
    jvm_rows = rows(exchange.stored_leaves(items_df, ["pk"]))
    monkeypatch.setattr(exchange, "_MAY_BE_NESTED", "")
    assert rows(exchange.stored_leaves(items_df, ["pk"])) == jvm_rows


def test_string_and_number_sets_round_trip(frame):
    column_types = {
        "texts": SetOf(StringType()),
        "in_list": ArrayType(SetOf(LongType())),
        "in_map": MapType(StringType(), SetOf(DecimalType(38, 10))),
    }
    strings = ["", " a", "A", "a", 'é"\n', "e\u0301"]
    small_decimal = Decimal("1e-10")
    large_decimal = Decimal("9" * 28)
    input_rows = [
        (
            strings * 2,
            [[2**63 - 1, 1, 1], []],
            {"x": [large_decimal, small_decimal, Decimal("1.0"), Decimal(1)]},
        )
    ]
    schema = ", ".join(
        f"{name} {data_type.simpleString()}" for name, data_type in column_types.items()
    )
    encoded_df = exchange.encode_attributes(frame(schema, input_rows), column_types)
    ((attrs, *decoded_values),) = rows(
        exchange.decode_attributes(encoded_df, column_types)
    )
    assert json.loads(attrs["texts"]) == {"SS": sorted(strings)}
    assert attrs["in_list"] == tag("L", [{"NS": ["1", str(2**63 - 1)]}, {"NULL": True}])
    assert "0.0000000001" in attrs["in_map"]
    assert decoded_values == [
        sorted(strings),
        [[1, 2**63 - 1], []],
        {"x": [small_decimal, 1, large_decimal]},
    ]


def test_rejects_sets_with_nulls_or_mixed_types(frame):
    input_df = frame(
        "texts array<string>, mixed struct<a: string, b: int>",
        [(["a", None], ("a", 1))],
    )
    with pytest.raises(SparkRuntimeException, match="cannot hold a null"):
        exchange.encode_attributes(input_df, {"texts": SetOf(StringType())}).collect()
    for set_type in (
        SetOf(VariantType()),
        BinarySet(input_df.schema["mixed"].dataType.fields),
    ):
        with pytest.raises(TypeError):
            exchange.encode_attributes(input_df, {"mixed": set_type})


def test_deduplicates_pages_and_arrivals_per_visit(spark, dataset):
    views = [("", "t", "c", at(0.25))] * 2 + [
        (None, "t", "c", at(86_400)),
        ("a", "t", None, at(0)),
    ]
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    assert rows(queries.tagged_set_round_trip(spark, dataset(page_views=views))) == [
        (
            "c",
            first_day,
            "arrivals",
            "NS",
            "1709251200.250000",
            Decimal("1709251200.25"),
        ),
        ("c", first_day, "pages", "SS", "", None),
        ("c", second_day, "arrivals", "NS", "1709337600.000000", Decimal(1709337600)),
        ("c", second_day, "pages", "NULL", None, None),
    ]


def test_timestamp_round_trip_preserves_utc_offset(spark, dataset):
    naive_times = [
        "2024-03-10T02:30:00",
        "1969-12-31T23:59:59.9",
        "1500-02-28T00:00:00.000001",
    ]
    utc_offsets = ["Z", "-00:00", "-00:30", "+05:45", "-12:00", "+14:00"]
    valid = [
        naive_time + offset for naive_time in naive_times for offset in utc_offsets
    ]
    invalid = [
        None,
        "",
        naive_times[0],
        f" {valid[0]}",
        "2023-02-29T00:00:00Z",
        f"{naive_times[0]}+01:60",
    ]
    views = [("a", text, "c", at(0)) for text in valid + invalid] * 2
    result = rows(queries.offset_time_round_trip(spark, dataset(page_views=views)))

    def get_expected_fields(timestamp):
        text = timestamp.isoformat(timespec="microseconds")
        return (
            b64(f"DT:{text}".encode()),
            timestamp,
            timestamp.utcoffset().total_seconds() // 60,
            text[:-6],
        )

    expected = {
        text: (2, *get_expected_fields(datetime.fromisoformat(text))) for text in valid
    }
    expected |= dict.fromkeys(invalid, (2, None, None, None, None))
    assert {text: tuple(rest) for text, *rest in result} == expected
