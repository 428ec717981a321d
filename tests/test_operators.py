import asyncio
import random
import time
from collections import Counter
from difflib import SequenceMatcher
from itertools import batched, groupby

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    spark_partition_id,
)

from tablework.operators import chains, ordering, skew
from tablework.operators.calls import call_per_row
from tablework.operators.matching import fuzzy_match_names
from tablework.operators.placement import MAX_PUSHDOWN_VALUES, filter_by_keys
from tablework.session import session_setting
from tests.helpers import to_multiset, in_order, rows


@pytest.fixture
def skewed():
    """Return (key, place, value) rows skewed toward one hot key and the null key."""
    rng = random.Random(3)
    keys = rng.choices(["hot", None, *"abcdefghij"], [30, 10, *[0.3] * 10], k=400)
    return [
        (key, index, rng.choice([None] * 40 + [index]))
        for index, key in enumerate(keys)
    ]


SKEWED_SCHEMA = "key string, place int, value int"


def test_small_table_has_no_hot_keys(frame, skewed):
    assert skew.detect_hot_keys(frame(SKEWED_SCHEMA, skewed), ["key"]) is None


def test_detects_hot_key_in_highly_compressed_data(spark, tmp_path):
    spark.range(2_000_000).selectExpr("'same' AS key").write.parquet(f"{tmp_path}/tiny")
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000
    regular_df, hot_df = skew.split_by_hot_keys(
        spark.read.parquet(f"{tmp_path}/tiny"), ["key"]
    )
    assert (regular_df.count(), hot_df.count()) == (0, 2_000_000)


def test_splits_all_hot_keys_when_broadcast_limit_is_exceeded(spark, hot, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 3)
    facts_df = spark.range(130).selectExpr("IF(id < 100, id % 10, id) AS key", "id")
    regular_df, hot_df = skew.split_by_hot_keys(facts_df, ["key"])
    assert (regular_df.count(), hot_df.count()) == (30, 100)
    lookup_df = spark.range(0, 130, 2).selectExpr("id AS key", "-id AS label")
    assert to_multiset(skew.lookup_join(facts_df, lookup_df, ["key"])) == to_multiset(
        facts_df.join(lookup_df, "key", "left")
    )


def test_sampling_detects_hot_key(spark):
    large_df = spark.range(3_000_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    _, hot_df = skew.split_by_hot_keys(large_df, ["key"])
    assert rows(hot_df.groupBy("key").count()) == [(-1, 1_000_000)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(frame, skewed, hot, how):
    facts_df = frame(SKEWED_SCHEMA, skewed)
    lookup_df = frame(
        "key string, label int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    assert to_multiset(
        skew.lookup_join(facts_df, lookup_df, ["key"], how)
    ) == to_multiset(facts_df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_across_partitions(spark, frame, hot):
    facts_df = spark.range(2000).selectExpr("7 AS key", "id")
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = skew.lookup_join(
            facts_df, frame("key bigint", [(7,)]), ["key"], "inner"
        )
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 2000
    assert max(sizes) < 1200


@pytest.mark.parametrize("count", [0, 3, MAX_PUSHDOWN_VALUES + 1])
def test_filter_by_keys_returns_exactly_the_matching_rows(spark, frame, count):
    keys_df = frame("id bigint", zip([*range(count), *range(count), None]))
    assert rows(filter_by_keys(spark.range(5000), keys_df, ["id"])) == list(
        zip(range(count))
    )


def test_window_columns_match_sequential_computation(frame, skewed, either_path):
    value_col = col("value")
    result_df = ordering.with_window_columns(
        frame(SKEWED_SCHEMA, skewed),
        ["key"],
        [desc("place")],
        sums={"total": col("place")},
        previous={"before": value_col},
        following={"after": value_col},
    )
    expected = {}
    sorted_rows = sorted(skewed, key=lambda row: (row[0] or "", -row[1]))
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        _, positions, values = zip(*group, strict=True)
        for index, position in enumerate(positions):
            windows = reversed(values[:index]), values[index + 1 :]
            nearest_non_null = (
                next((x for x in window if x is not None), None) for window in windows
            )
            expected[position] = (sum(positions[: index + 1]), *nearest_non_null)
    assert {row[1]: row[3:] for row in in_order(result_df)} == expected


def test_row_number_balances_hot_key_across_partitions(spark, hot):
    numbered_df = ordering.with_row_number(
        spark.range(4000).selectExpr("id % 1 k", "id"), ["k"], ["id"]
    )
    result_rows = in_order(numbered_df.select("id", "position", spark_partition_id()))
    assert all(position == row_id + 1 for row_id, position, _ in result_rows)
    assert (
        max(Counter(partition_id for _, _, partition_id in result_rows).values()) < 1400
    )


def test_duplicate_sort_keys_span_slices_and_get_consecutive_row_numbers(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, NULL) AS value"
    )
    order_by = [asc_nulls_last("value")]
    sizes_df = (
        ordering.assign_range_slices(duplicates_df, order_by)
        .groupBy(ordering.SLICE_COLUMN)
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) < 2000
    numbered = rows(
        ordering.with_global_row_number(duplicates_df, order_by), "position", "value"
    )
    assert numbered == list(enumerate([*range(0, 4000, 10), *[None] * 3600], start=1))


def test_ordered_lists_follow_sort_order(frame, skewed, either_path):
    lists_df = ordering.collect_ordered_lists(
        frame(SKEWED_SCHEMA, skewed[::-1]), ["key"], ["place"], col("value")
    )
    expected = {
        key: [row[2] for row in skewed if row[0] == key] for key, _, _ in skewed
    }
    assert dict(in_order(lists_df)) == expected


def test_ordered_chunks_respect_size_limit_and_preserve_all_values(frame, skewed, hot):
    chunks_df = ordering.collect_ordered_chunks(
        frame(SKEWED_SCHEMA, skewed), ["key"], ["place"], col("value"), 50
    )
    for group_key, chunks in groupby(rows(chunks_df), lambda row: row[0]):
        group_values = [value for key, _, value in skewed if key == group_key]
        assert [tuple(values) for *_, values in chunks] == list(
            batched(group_values, 50)
        )


def test_trace_roots_handles_long_chains_cycles_and_orphans(frame):
    chain = [
        (f"n{depth}", f"n{depth - 1}" if depth else None, 2) for depth in range(70)
    ]
    edge_cases = [
        ("self", "self", 1),
        ("a", "b", 1),
        ("b", "a", 1),
        ("tail", "a", 1),
        ("lost", "?", 5),
    ]
    roots_df = chains.trace_roots(
        frame("node string, parent string, weight bigint", chain + edge_cases)
    )
    expected = {f"n{depth}": ("n0", None, depth, 2 * depth) for depth in range(70)}
    expected |= dict.fromkeys(["self", "a", "b", "tail"], (None,) * 4)
    expected["lost"] = ("lost", "?", 0, 0)
    assert {row[0]: row[2:] for row in in_order(roots_df)} == expected


def test_path_from_first_handles_disjoint_chains(frame, hot):
    rng = random.Random(4)
    edges = {("steady", node): node + 3 for node in range(1, 39)}
    edges |= {("jumpy", node): node + rng.choice([1, 2, 12]) for node in range(1, 30)}
    edges["single", 1] = 2
    expected = []
    for key in ("jumpy", "single", "steady"):
        node = 1
        while (key, node) in edges:
            expected.append((key, node))
            node = edges[key, node]
    edges_df = frame(
        "key string, node bigint, next bigint",
        [(*src, dst) for src, dst in edges.items()],
    )
    assert rows(chains.path_from_first(edges_df, ["key"])) == expected


@pytest.mark.parametrize(
    ("cutoff", "hot_rows"), [(0.4, 50_000), (0.1, 40), (0.85, 50_000)]
)
def test_fuzzy_match_agrees_with_brute_force_search(spark, frame, cutoff, hot_rows):
    rng = random.Random(5)

    def generate_strings(count, max_length):
        return [
            "".join(rng.choices("abcA é😀", k=rng.randint(1, max_length)))
            for _ in range(count)
        ]

    def add_typos(name):
        return "".join(rng.choice([char] * 12 + ["", "x", f"{char}a"]) for char in name)

    names = (
        generate_strings(30, 8) + generate_strings(60, 25) + generate_strings(2, 400)
    )
    texts = (
        generate_strings(150, 8)
        + generate_strings(3, 400)
        + ["zzz", "z" * 9000, *map(add_typos, names * 2)]
    )
    expected = []
    for text in sorted(set(texts)):
        scores = (
            (SequenceMatcher(None, name, text, False).ratio(), name) for name in names
        )
        score, name = max(scores)
        expected += [(text, name, score)] if text and score >= cutoff else []
    input_dfs = frame("text string", zip([*texts, "", None])), frame(
        "name string", zip(names)
    )
    with session_setting(spark, skew.HOT_KEY_SETTING, str(hot_rows)):
        assert rows(fuzzy_match_names(*input_dfs, cutoff, 20)) == expected


def test_call_errors_are_isolated_per_row(frame):
    class ServiceBusyError(Exception):
        transient = True

    async def call_service(number):
        await asyncio.sleep(0)
        if number == 1:
            raise ServiceBusyError
        return "not a number" if number == 2 else 10 // number

    numbers_df = frame("number int", zip([0, 1, 2, 5]))
    result_df = call_per_row(
        numbers_df,
        call_service,
        arguments=["number"],
        keep=["number"],
        reply_type="int",
    )
    assert rows(result_df, "number", "reply", isnotnull("error"), "transient") == [
        (0, None, True, False),
        (1, None, True, True),
        (2, None, True, False),
        (5, 2, False, False),
    ]


def test_calls_are_distributed_across_partitions_after_small_shuffle(spark):
    small_df = spark.range(200).selectExpr("id % 100 AS id").distinct()
    options = {"arguments": ["id"], "keep": ["id"], "reply_type": "int"}
    result_df = call_per_row(
        small_df, lambda _: TaskContext.get().partitionId(), **options
    )
    assert set(rows(result_df, "reply")) == {(0,), (1,), (2,), (3,)}


def test_calls_run_concurrently_within_limit(spark):
    def simulate_slow_call(_):
        start_time = time.time()
        time.sleep(0.1)
        return [start_time, time.time()]

    options = {"arguments": ["id"], "keep": ["id"], "reply_type": "array<double>"}
    result_df = call_per_row(
        spark.range(96), simulate_slow_call, concurrency=12, **options
    )
    intervals = [interval for (interval,) in rows(result_df, "reply")]
    peak_concurrency = max(
        sum(start <= ts < end for start, end in intervals) for ts, _ in intervals
    )
    assert 3 <= peak_concurrency <= 12
