"""Test that small keyed reads and writes avoid full scans, and large ones avoid table shuffles."""

import random

import pytest

from tablework.jobs import latency, leases
from tablework.jobs.items import reads, totals, writes
from tablework.jobs.items.lookups import LookupStore
from tablework.jobs.items.model import item_table
from tablework.operators import placement
from tablework.plans.items import queries
from tablework.session import (
    IN_FILTER_THRESHOLD_SETTING,
    SHUFFLE_PARTITIONS,
    session_setting,
)
from tablework.sources.keyed import KeyedTable
from tablework.sources.metering import metered
from tablework.sources.versioned import Batch, VersionedTable
from tablework.streaming.leases import LeaseRequestProcessor
from tests.helpers import at, key, n, rows

ROW_COUNT = 400_000
LOOKUP_SCHEMA = "op string, key_value string, sort_value string"
KEY_DISTRIBUTIONS = {
    "neighbours and a far one": [*range(300_000, 300_149), 7],
    "scattered": random.Random(1).sample(range(ROW_COUNT), 60),
    "thousands and a far one": [*range(300_000, 305_000), 7],
}


def transactions(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "concat('CLIENT#', id DIV 2) AS pk",
        "concat('TX#', id % 2) AS sk",
        f"""map('total', '{n(2)}', 'Code', to_json(struct(string(id) AS S)), 'Kind', '{{"S":"k"}}')
            AS attrs""",
    )


def key_of(number):
    return f"CLIENT#{number // 2}", f"TX#{number % 2}"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    LookupStore(spark, store_dir).build(
        transactions(spark, ROW_COUNT), index_keys=["Code", "Kind"]
    )
    return LookupStore(spark, store_dir)


@pytest.fixture(scope="module")
def table(spark, store, tmp_path_factory):
    return item_table(spark, str(tmp_path_factory.mktemp("table"))).replace(
        store.items.read()
    )


@pytest.fixture
def no_broadcasts(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize(
    "question, keys",
    [
        (("get", "CLIENT#7", "TX#"), [(None, None)]),
        (
            ("query_prefix", "CLIENT#7", "TX#"),
            [("CLIENT#7", "TX#0"), ("CLIENT#7", "TX#1")],
        ),
        (("query_index", "15", "k"), [("CLIENT#7", "TX#1")]),
    ],
)
def test_single_lookup_avoids_full_scan(spark, frame, store, question, keys):
    result_df, metrics = metered(
        spark, lambda: store.answer(frame(LOOKUP_SCHEMA, [question] * 2))
    )
    assert rows(result_df, "pk", "sk") == keys
    assert metrics.rows_read < ROW_COUNT / 50


@pytest.mark.parametrize("numbers", KEY_DISTRIBUTIONS.values(), ids=KEY_DISTRIBUTIONS)
def test_gets_and_index_lookups_scan_under_ten_percent(spark, frame, store, numbers):
    gets = frame(
        "item_requests", [(i, at(0), "get", key(*key_of(i)), None) for i in numbers]
    )
    items = store.items.read()
    actual, metrics = metered(
        spark, lambda: rows(reads.get_items(items, gets), "found")
    )
    assert actual == [(True,)] * len(numbers)
    assert 0 < metrics.rows_read < ROW_COUNT / 10

    lookups = frame(
        LOOKUP_SCHEMA, [("query_index", str(number), "k") for number in numbers]
    )
    result_df, metrics = metered(spark, lambda: store.answer(lookups))
    assert rows(result_df, "pk", "sk") == sorted(map(key_of, numbers))
    assert 0 < metrics.rows_read < ROW_COUNT / 10


def test_scattered_lookups_scan_at_most_one_page_per_key(spark, frame, tmp_path):
    num_rows = 3_000_000
    items = spark.range(num_rows).selectExpr(
        "concat('CLIENT#', id) AS pk", "xxhash64(id) AS total"
    )
    clustered_table = VersionedTable(spark, str(tmp_path), cluster_by=["pk"]).replace(
        items
    )
    for num_keys, in_threshold in ((400, "10"), (1_500, "250")):
        numbers = random.Random(num_keys).sample(range(num_rows), num_keys)
        keys = frame("pk string", [(f"CLIENT#{number}",) for number in numbers])
        with session_setting(spark, IN_FILTER_THRESHOLD_SETTING, in_threshold):
            filtered_df = placement.filter_by_keys(clustered_table.read(), keys, ["pk"])
            actual, metrics = metered(spark, filtered_df.select("pk").collect)
        assert sorted(map(tuple, actual)) == rows(keys)
        assert 0 < metrics.rows_read <= 500 * num_keys


def test_scattered_lookups_scan_at_most_one_page_per_key_per_bucket(
    spark, frame, tmp_path
):
    num_rows = 2_000_000
    num_keys = 300
    num_buckets = 2
    items = spark.range(num_rows).selectExpr("id", "xxhash64(id) AS total")
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], buckets=num_buckets).replace(
        items
    )
    keys = frame("id bigint", zip(random.Random(2).sample(range(num_rows), num_keys)))
    actual, metrics = metered(
        spark, lambda: rows(keyed_table.read(for_keys=keys), "id")
    )
    assert actual == rows(keys)
    assert 0 < metrics.rows_read <= 500 * num_keys * num_buckets


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "string",
            ["", "'", "\\", "${x}", "\0", "é", "\uffff", "😀", *map(str, range(600))],
        ),
        ("bigint", [-(2**63), 2**63 - 1, *range(-300, 300)]),
        ("int", [-(2**31), 2**31 - 1, *range(-300, 300)]),
    ],
)
def test_large_pushdown_filter_matches_edge_case_keys(
    frame, monkeypatch, data_type, values
):
    monkeypatch.setattr(placement, "_PAGE_BYTES", 0)
    source_df = frame(f"pk {data_type}", zip([*values, None]))
    keys_df = frame(f"pk {data_type}", zip([*values[:501], *values[:5], None]))
    filtered_df = source_df.filter(placement.build_pushdown_filter(keys_df, source_df))
    assert rows(filtered_df) == sorted(zip(values[:501]))


def test_single_client_total_avoids_full_scan_after_merge(spark, frame, table):
    table.merge(frame("keyed_items", [("CLIENT#8", "TX#2", {"total": n(1)})]))
    client = frame("client_id string", [("8",)])
    actual, metrics = metered(
        spark, lambda: rows(totals.client_totals(table.read(), client))
    )
    assert actual == [("8", 5, 3, 0)]
    assert 0 < metrics.rows_read < ROW_COUNT / 50


@pytest.mark.parametrize(
    "spread", ["neighbours and a far one", "thousands and a far one"]
)
def test_read_by_keys_avoids_full_scan(spark, frame, table, spread):
    keys = frame("pk string, sk string", map(key_of, KEY_DISTRIBUTIONS[spread]))
    actual, metrics = metered(
        spark, lambda: rows(table.read(for_keys=keys), "pk", "sk")
    )
    assert actual == rows(keys)
    assert 0 < metrics.rows_read < ROW_COUNT / 10


def test_contiguous_keys_above_list_limit_avoid_full_scan(spark, table):
    keys = spark.range(70_000, 85_000).selectExpr(
        "concat('CLIENT#', id) AS pk", "'TX#1' AS sk"
    )
    actual, metrics = metered(
        spark, lambda: rows(table.read(for_keys=keys), "pk", "sk")
    )
    assert actual == rows(keys)
    assert 0 < metrics.rows_read < ROW_COUNT / 4


@pytest.mark.parametrize(
    ("op", "planner", "expiring", "growth"),
    [
        ("put", writes.plan_puts, 401, -201),
        ("put_if_absent", writes.plan_inserts, 200, 0),
        ("update", writes.plan_updates, 401, -201),
        ("add", writes.plan_counter_steps, 0, 200),
        ("delete", writes.plan_deletes, 0, -201),
    ],
)
def test_batch_spanning_all_buckets_does_not_shuffle_table(
    spark, frame, tmp_path, no_broadcasts, op, planner, expiring, growth
):
    num_rows = 100_000
    attrs = {} if op == "delete" else {"views": n(1), "ttl": n(5)}
    items = item_table(spark, f"{tmp_path}/items").replace(
        transactions(spark, num_rows)
    )
    numbers = range(0, 2 * num_rows, 499)
    requests = frame(
        "item_requests", [(i, at(0), op, key(*key_of(i)), attrs) for i in numbers]
    )

    def write_and_expire():
        writes.apply_writes(
            items, requests, planner, f"{tmp_path}/rejected", Batch("batch")
        )
        return writes.delete_expired_items(items, 6)

    # More shuffle partitions than buckets must not make Spark prefer the batch's partitioning.
    with session_setting(spark, SHUFFLE_PARTITIONS, "7"):
        expired_count, metrics = metered(spark, write_and_expire)
    assert (expired_count, items.read().count()) == (expiring, num_rows + growth)
    assert 0 < metrics.rows_shuffled < num_rows / 10


def test_upsert_reads_target_table_without_shuffle(spark, data_root, no_broadcasts):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = queries.upsert_items(
            spark, str(data_root / "sf0.001")
        )._jdf.queryExecution()
        node, shuffles = plan.executedPlan(), 0
    while node.children().nonEmpty():
        node, shuffles = node.children().head(), shuffles + (
            node.nodeName() == "Exchange"
        )
    assert "Bucketed: true" in node.toString()
    assert shuffles == 0


def test_small_lease_batch_rewrites_only_affected_buckets(spark, inbox, tmp_path):
    with session_setting(spark, SHUFFLE_PARTITIONS, "16"):
        job = LeaseRequestProcessor(spark, str(tmp_path / "job"))
    leases_df = spark.range(80_000).selectExpr(
        "string(id)", "'old'", "timestamp_seconds(0)"
    )
    old_version = job.leases.replace(
        leases_df.toDF(*job.leases.read().columns)
    ).version()
    stream = inbox("lease_requests").land([(1, "77", at(0), "acquire", "new", 5)])
    _, metrics = metered(spark, lambda: job.catch_up(stream))
    assert rows(job.leases.read().filter("holder = 'new'"), *leases.RESOURCE_KEY) == [
        ("77",)
    ]
    assert len(set(old_version.folders) - set(job.leases.version().folders)) == 1
    assert 0 < metrics.rows_read < 80_000 / 10


def test_leases_with_no_net_change_do_not_rewrite_buckets(spark, inbox, tmp_path):
    job = LeaseRequestProcessor(spark, str(tmp_path / "job"))
    source = inbox("lease_requests")
    acquire_requests = [
        (i, f"held {i}", at(0), "acquire", "old", 60) for i in range(50)
    ]
    old_version = job.catch_up(source.land(acquire_requests)).leases.version()

    steps = [
        ("held", "acquire"),
        ("held", "release"),
        ("free", "acquire"),
        ("free", "release"),
    ]
    noop_requests = [
        (100 * second + i, f"{state} {i}", at(second), op, "new", 60)
        for second, (state, op) in enumerate(steps, start=1)
        for i in range(50)
    ]
    job.catch_up(
        source.land([*noop_requests, (999, "held 7", at(9), "release", "old", None)])
    )
    assert len(set(old_version.folders) - set(job.leases.version().folders)) == 1
    expected_leases = sorted((f"held {i}", "old") for i in range(50) if i != 7)
    assert rows(job.leases.read(), *leases.RESOURCE_KEY, "holder") == expected_leases


def test_small_measurement_batch_rewrites_only_affected_buckets(spark, tmp_path):
    def make_batch(num_rows, second):
        batch_df = spark.range(num_rows).selectExpr(
            "'b' bucket_name",
            "string(id) object_key",
            f"timestamp_seconds({second}) received_at",
        )
        return batch_df.to(target.read().schema)

    with session_setting(spark, SHUFFLE_PARTITIONS, "16"):
        target = latency.measurement_table(spark, str(tmp_path))
    old_version = target.replace(make_batch(80_000, 0)).version()
    _, metrics = metered(
        spark, lambda: latency.record_measurements(target, make_batch(1, 9))
    )
    assert rows(
        target.read().filter("unix_seconds(received_at) = 9"), "object_key"
    ) == [("0",)]
    assert len(set(old_version.folders) - set(target.version().folders)) == 1
    assert 0 < metrics.rows_read < 80_000 / 10
