"""Compare bulk writes with a reference implementation that applies requests sequentially."""

import json
import random
import re

import pytest

from tablework.jobs.items import index, replay, writes
from tablework.jobs.items.model import item_table
from tablework.plans.items import queries
from tablework.sources.dataset import read_table
from tablework.sources.versioned import Batch, VersionedTable
from tests.helpers import at, in_order, key, n, rows, s, tag, write_rows

PLANNERS = {
    writes.plan_puts: ["put"],
    writes.plan_inserts: ["put_if_absent"],
    writes.plan_updates: ["update"],
    writes.plan_counter_steps: ["add", "increment"],
    writes.plan_deletes: ["delete"],
    replay.plan_replay: replay.WRITE_OPS,
}
REPLAY_PLANNERS = [replay.plan_replay, replay.plan_walk]


def whole(value):
    match = re.fullmatch(r'\{"N":"(-?[0-9]{1,18})"\}', value or "")
    return int(match[1]) if match else None


def evaluate_request(item, op, attrs):
    """Return whether the request's condition is met, and the item that would result."""
    if op in ("put", "put_if_absent"):
        return op == "put" or item is None, attrs
    if op == "update":
        return True, {**(item or {}), **attrs}
    if op == "delete":
        return (
            item is not None and all(item.get(name) == attrs[name] for name in attrs),
            None,
        )
    current = whole((item or {}).get("views", n(0) if op == "add" else None))
    delta = whole(attrs.get("views"))
    if current is None or delta is None:
        return False, None
    return True, {**(item or {}), "views": n(current + delta)}


def apply_sequentially(items, requests, ops, check_index=True):
    store = {(pk, sk): attrs for pk, sk, attrs in items}
    rejected = set()
    for request_id, _, op, item_key, attrs in sorted(
        requests, key=lambda row: (row[1], row[0])
    ):
        if op not in ops:
            continue
        key_parts = (
            json.loads((item_key or {}).get(name, "{}")) for name in ("PK", "SK")
        )
        row_key = tuple(part.get("S") for part in key_parts)
        condition_met, after = evaluate_request(store.get(row_key), op, attrs or {})
        index_keys = [
            text for name, text in (after or {}).items() if name in ("GSI1PK", "GSI1SK")
        ]
        mistyped = check_index and any(
            "S" not in json.loads(text) for text in index_keys
        )
        if None in row_key or not condition_met or mistyped:
            rejected.add(request_id)
        else:
            store[row_key] = after
    return {
        row_key: attrs for row_key, attrs in store.items() if attrs is not None
    }, rejected


@pytest.fixture(scope="module")
def workload():
    rng = random.Random(6)
    choices = {
        "views": [n(0), n(1), n(1), n(-1), n(2), n("1.5"), s("1")],
        "GSI1PK": [s("a"), s("b"), n(1)],
        "GSI1SK": [s("a"), tag("NULL", True)],
        "note": [s("x"), s("y")],
    }

    def generate_attrs():
        probabilities = zip(choices, (0.8, 0.3, 0.2, 0.3), strict=True)
        return {
            name: rng.choice(choices[name])
            for name, p in probabilities
            if rng.random() < p
        }

    keys = [key("busy"), None, {"PK": n(1), "SK": s("x")}, {"PK": s("busy")}]
    keys += [key(f"k{i}") for i in range(120)]
    weights = [60, 3, 3, 3, *[1] * 120]
    ops = [*replay.WRITE_OPS, "add", "update", "increment", "get"]
    requests = [
        (
            request_id,
            at(rng.randrange(200)),
            rng.choice(ops),
            rng.choices(keys, weights)[0],
            generate_attrs() or None,
        )
        for request_id in range(1500)
    ]
    return [(f"k{i}", "x", generate_attrs()) for i in range(0, 130, 2)], requests


@pytest.mark.parametrize("planner", PLANNERS, ids=lambda planner: planner.__name__)
def test_bulk_writes_match_reference(
    spark, frame, tmp_path, workload, either_path, planner
):
    items, requests = workload
    snapshot = write_rows(tmp_path / "snapshot.parquet", "keyed_items", items)
    table = item_table(spark, str(tmp_path / "items"), snapshot)
    rejects = str(tmp_path / "rejects")
    args = table, frame("item_requests", requests), planner, rejects, Batch("monday")
    assert writes.apply_writes(*args) is not None
    assert writes.apply_writes(*args) is None

    check_index = planner is not writes.plan_counter_steps
    store, rejected = apply_sequentially(
        items, requests, PLANNERS[planner], check_index
    )
    assert rows(table.read()) == [
        (*row_key, store[row_key]) for row_key in sorted(store)
    ]
    rejected_df = VersionedTable(spark, rejects).read().filter("reason IS NOT NULL")
    assert rows(rejected_df, "request_id") == sorted(zip(rejected))


def test_keys_with_single_op_type_match_sequential_replay(frame, workload, either_path):
    items, source_requests = workload
    op_groups = [*PLANNERS.values(), ["add", "increment"]]
    requests = []
    for request_id, timestamp, _, _, attrs in source_requests:
        key_id = request_id % 130
        ops = op_groups[key_id % len(op_groups)]
        no_gsi = {
            name: text
            for name, text in (attrs or {}).items()
            if not name.startswith("GSI")
        }
        op = ops[request_id // 130 % len(ops)]
        requests.append(
            (
                request_id,
                timestamp,
                op,
                key(f"k{key_id}"),
                no_gsi if key_id % 5 else attrs,
            )
        )
    tables = frame("keyed_items", items), frame("item_requests", requests)
    routed = replay.plan_replay(*tables)
    sequential = replay.plan_walk(*tables)
    columns = "request_id", "reason"
    assert rows(routed.verdicts, *columns) == rows(sequential.verdicts, *columns)
    actual = {(pk, sk): attrs for pk, sk, attrs in [*items, *rows(routed.changes)]}
    expected, _ = apply_sequentially(items, requests, replay.WRITE_OPS)
    assert {
        row_key: attrs for row_key, attrs in actual.items() if attrs is not None
    } == expected


def test_keys_with_single_op_type_skip_sequential_replay(frame, monkeypatch):
    monkeypatch.delattr(replay, "_replay")
    specs = enumerate([("add", "a"), ("increment", "a"), ("put", "b")] * 3)
    requests = [(i, at(0), op, key(pk), {"views": n(i)}) for i, (op, pk) in specs]
    items = frame("keyed_items", [])
    plan = replay.plan_replay(items, frame("item_requests", requests))
    assert rows(plan.changes) == [
        ("a", "x", {"views": n(21)}),
        ("b", "x", {"views": n(8)}),
    ]
    empty_plan = replay.plan_replay(items, frame("item_requests", []))
    assert rows(empty_plan.changes) == rows(empty_plan.verdicts) == []


def test_hot_counter_with_conditional_deletes_replays_exactly(frame, hot):
    specs = [("add", {"views": n(1)}), ("delete", {"views": n(7)})] * 40
    requests = [(i, at(i), op, key("a"), attrs) for i, (op, attrs) in enumerate(specs)]
    plan = replay.plan_replay(
        frame("keyed_items", []), frame("item_requests", requests)
    )
    assert rows(plan.changes) == [("a", "x", {"views": n(40 % 7)})]
    assert rows(plan.receipts(), "applied", "rejected") == [(45, 35)]


def test_hot_counter_converges_in_one_extra_pass(frame, hot, monkeypatch):
    passes, replay_once = [], replay._replay
    monkeypatch.setattr(
        replay, "_replay", lambda *args: passes.append(1) or replay_once(*args)
    )
    specs = [("update", {"note": s("x")})] + [("increment", {"views": n(2)})] * 99
    requests = [(i, at(i), op, key("a"), attrs) for i, (op, attrs) in enumerate(specs)]
    items = frame("keyed_items", [("a", "x", {"views": n(2)})])
    plan = replay.plan_replay(items, frame("item_requests", requests))
    assert rows(plan.changes) == [("a", "x", {"views": n(200), "note": s("x")})]
    assert len(passes) == 3


@pytest.mark.parametrize("planner", [writes.plan_counter_steps, *REPLAY_PLANNERS])
def test_counter_rejects_updates_after_overflow(frame, planner):
    deltas = enumerate([-1, 1, 1, -5])
    requests = [(i, at(0), "add", key("a"), {"views": n(delta)}) for i, delta in deltas]
    items = frame("keyed_items", [("a", "x", {"views": n(10**18 - 1)})])
    plan = planner(items, frame("item_requests", requests))
    assert rows(plan.changes, "attrs") == [({"views": n(10**18)},)]
    assert rows(plan.rejected(), "request_id", "reason") == [(3, "counter_not_whole")]


def test_updates_are_rejected_until_one_repairs_all_mistyped_index_keys(frame):
    patches = [
        {"a": s("lost")},
        {"GSI1PK": s("p")},
        {"GSI1PK": s("p"), "GSI1SK": s("s")},
        None,
    ]
    requests = [
        (i, at(0), "update", key("a"), patch) for i, patch in enumerate(patches)
    ]
    items = frame("keyed_items", [("a", "x", {"GSI1PK": n(1), "GSI1SK": n(2)})])
    plan = writes.plan_updates(items, frame("item_requests", requests))
    assert rows(plan.changes, "attrs") == [(patches[2],)]
    expected_rejections = [(0, "mistyped_index_key"), (1, "mistyped_index_key")]
    assert rows(plan.rejected(), "request_id", "reason") == expected_rejections


@pytest.mark.parametrize(
    "planner",
    [writes.plan_puts, writes.plan_inserts, writes.plan_updates, *REPLAY_PLANNERS],
)
@pytest.mark.parametrize("index_keys, written", [(["owner"], ["a"]), ([], ["a", "b"])])
def test_planners_use_custom_index_keys(frame, planner, index_keys, written):
    specs = enumerate([("a", {"GSI1PK": n(1)}), ("b", {"owner": n(1)})])
    op, *_ = PLANNERS.get(planner, replay.WRITE_OPS)
    requests = [(i, at(0), op, key(pk), attrs) for i, (pk, attrs) in specs]
    tables = frame("keyed_items", []), frame("item_requests", requests)
    assert rows(planner(*tables, index_keys=index_keys).changes, "pk") == list(
        zip(written)
    )


@pytest.mark.parametrize("planner", REPLAY_PLANNERS)
def test_replay_increments_custom_counter(frame, either_path, planner):
    requests = [(i, at(i), "add", key("a"), {"likes": n(2)}) for i in range(60)]
    items = frame("keyed_items", [("a", "x", {"likes": n(1), "views": n(5)})])
    plan = planner(items, frame("item_requests", requests), counter="likes")
    assert rows(plan.changes) == [("a", "x", {"likes": n(121), "views": n(5)})]


def test_repair_uses_custom_index_keys(spark, frame, tmp_path):
    table = item_table(spark, f"{tmp_path}/items")
    table.replace(frame("keyed_items", [("a", "x", {"owner": n(1), "day": s("d")})]))
    repaired_df = index.repair_index_keys(
        table, f"{tmp_path}/quarantine", ["owner", "day"]
    )
    assert rows(repaired_df, "bad_keys", "outcome", "indexed") == [
        (["owner"], "repaired", True)
    ]


def test_only_items_with_past_numeric_ttl_expire(spark, frame, tmp_path):
    ttls = [n(99), n("99.9"), n(-1), n(100), n("100.9"), s("1"), n("1e1")]
    items = [(str(i), "x", {"ttl": ttl}) for i, ttl in enumerate(ttls)]
    table = item_table(spark, str(tmp_path))
    table.replace(frame("keyed_items", [*items, ("7", "x", {"TTL": n(1)})]))
    assert [
        writes.delete_expired_items(table, now=100),
        writes.delete_expired_items(table, now=100),
    ] == [3, 0]
    remaining = rows(table.read(), "pk", writes.time_to_live())
    assert remaining == [("3", 100), ("4", 100), ("5", None), ("6", None), ("7", None)]


def test_full_log_replay_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    tables = (
        read_table(spark, data_dir, name) for name in ("keyed_items", "item_requests")
    )
    store, _ = apply_sequentially(*map(in_order, tables), replay.WRITE_OPS)
    expected = [
        (
            *row_key,
            ";".join(f"{name}={text}" for name, text in sorted(store[row_key].items())),
        )
        for row_key in sorted(store)
    ]
    assert rows(queries.item_write_replay(spark, data_dir)) == expected
