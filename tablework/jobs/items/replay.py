"""Replay a log of mixed write requests, where each outcome depends on earlier requests.

Most keys receive only one request type. These are routed to the bulk planners, which need neither
sorted rows nor Python workers, even for hot keys.

The remaining requests are partitioned by key and sorted, and tasks stream through them with one
item in memory. A hot key's log is split into slices that are replayed in parallel, each from a
speculative start state. The slices' net effects are used to correct the start states, and
mispredicted slices are replayed until each start state equals the previous slice's end state. Puts,
updates and increments converge in two or three passes; each pass finalizes at least one more slice.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, size, when

from tablework.functions import tagged, tagged_tree
from tablework.jobs.items import writes
from tablework.jobs.items.model import (
    CONDITION_FAILED,
    COUNTER,
    COUNTER_ABSENT,
    COUNTER_NOT_WHOLE,
    INDEX_KEYS,
    ITEM_ABSENT,
    ITEM_EXISTS,
    KEY,
    MISTYPED_INDEX_KEY,
    REQUEST_ORDER,
    STEP_NOT_WHOLE,
    attribute,
    mistyped_index_keys,
)
from tablework.jobs.items.writes import WritePlan, keyed_requests
from tablework.operators.ordering import (
    SLICE_COLUMN,
    get_last_per_key,
    assign_range_slices,
)
from tablework.operators.skew import lookup_join, split_by_hot_keys
from tablework.session import (
    arrow_schema,
    materialize,
    run_concurrently,
    get_task_count,
)
from tablework.staging import stage, staged_result

Item = dict[str, str] | None

WRITE_OPS = ("put", "put_if_absent", "update", "add", "increment", "delete")

_KIND, _MIXED = "kind_of_key", "mixed"
_SLICE_KEY = [*KEY, SLICE_COLUMN]
# A split key is replayed at least twice, so splitting only helps well above the usual threshold.
_TOLERANCE = 4
_ROWS_PER_BATCH = 2_000

_ATTRS_TYPE = "map<string,string>"
_START_SCHEMA = f"pk string, sk string, {SLICE_COLUMN} int, attrs {_ATTRS_TYPE}"
# A replayed row is either a rejected request or, if request_id is null, a slice's net effect.
_REPLAYED_SCHEMA = f"""{_START_SCHEMA}, request_id bigint, refusal string, started_as {_ATTRS_TYPE},
    restarted boolean, assigned array<string>, stepped_counter string"""


def plan_replay(
    items: DataFrame,
    requests: DataFrame,
    counter: str = COUNTER,
    index_keys: Sequence[str] = INDEX_KEYS,
) -> WritePlan:
    """Plan write requests of all types as if applied sequentially in request order.

    Increments apply to ``counter``. Writes that leave any of ``index_keys`` mistyped are rejected.
    """
    planners = {
        "put": partial(writes.plan_puts, index_keys=index_keys),
        "put_if_absent": partial(writes.plan_inserts, index_keys=index_keys),
        "update": partial(writes.plan_updates, index_keys=index_keys),
        "add": partial(writes.plan_counter_steps, counter=counter),
        "delete": writes.plan_deletes,
        _MIXED: partial(plan_walk, counter=counter, index_keys=index_keys),
    }
    classified = stage(_classify_requests_by_key(items, requests, index_keys), [_KIND])

    def build_plan(kind: str) -> WritePlan:
        return planners[kind](items, classified.filter(col(_KIND) == kind).drop(_KIND))

    kinds = sorted(
        kind for (kind,) in classified.select(_KIND).distinct().collect()
    ) or ["put"]
    plans = run_concurrently(
        requests.sparkSession, *(partial(build_plan, kind) for kind in kinds)
    )
    return reduce(WritePlan.union, plans)


def plan_walk(
    items: DataFrame,
    requests: DataFrame,
    counter: str = COUNTER,
    index_keys: Sequence[str] = INDEX_KEYS,
) -> WritePlan:
    """Build the same plan as :func:`plan_replay` by replaying every key's requests row by row."""
    replay = partial(_replay, counter, index_keys)
    keyed = materialize(keyed_requests(requests, *WRITE_OPS))
    log = keyed.filter("reason IS NULL").select(*KEY, *REQUEST_ORDER, "op", "attrs")
    regular_log, hot_log = split_by_hot_keys(log, KEY, _TOLERANCE)
    regular_log = regular_log.withColumn(SLICE_COLUMN, lit(0))
    replayed = materialize(
        replay(regular_log, _stored_start_states(regular_log, items))
    )
    final_states = _slice_effects(replayed).select(*KEY, "attrs")
    if hot_log is not None:
        slices = assign_range_slices(hot_log, [*KEY, *REQUEST_ORDER]).select(
            *regular_log.columns
        )
        converged = _replay_until_converged(replay, slices, items)
        replayed = replayed.unionByName(converged)
        final_states = final_states.union(
            get_last_per_key(_slice_effects(converged), KEY, [SLICE_COLUMN]).select(
                *KEY, "attrs"
            )
        )

    rejections = replayed.filter("request_id IS NOT NULL").select(
        "request_id", "refusal"
    )
    verdicts = keyed.join(rejections, "request_id", "left")
    verdicts = verdicts.withColumn("reason", coalesce("reason", "refusal")).drop(
        "refusal"
    )
    deleted = final_states.filter("attrs IS NULL").join(items, KEY, "left_semi")
    return WritePlan(
        verdicts, final_states.filter("attrs IS NOT NULL").unionByName(deleted)
    )


def _classify_requests_by_key(
    items: DataFrame, requests: DataFrame, index_keys: Sequence[str]
) -> DataFrame:
    """Label each write request with its key's request type, or ``mixed`` if there are several.

    A key with mistyped index keys, in a request or the stored item, is also labeled ``mixed``: not
    every bulk planner rejects those, or checks for them before other errors.
    """
    is_mistyped = size(mistyped_index_keys(index_keys)) > 0
    request_kind = when(is_mistyped, _MIXED).otherwise(
        expr("IF(op = 'increment', 'add', op)")
    )
    keyed = materialize(
        keyed_requests(requests, *WRITE_OPS).withColumn(_KIND, request_kind)
    )
    valid = keyed.filter("reason IS NULL")
    mistyped_items = items.filter(is_mistyped).select(*KEY, lit(_MIXED).alias(_KIND))
    key_kind = when(F.min(_KIND) == F.max(_KIND), F.min(_KIND)).otherwise(_MIXED)
    kinds = (
        valid.select(*KEY, _KIND)
        .union(mistyped_items)
        .groupBy(*KEY)
        .agg(key_kind.alias(_KIND))
    )
    classified = lookup_join(valid.drop(_KIND), kinds, KEY, "inner")
    return classified.unionByName(keyed.filter("reason IS NOT NULL")).select(
        *requests.columns, _KIND
    )


class _ParsedItem(NamedTuple):
    """Item attributes plus values pre-parsed in the JVM, to avoid parsing requests in Python."""

    attrs: Item = None
    counter: int | None = None
    mistyped: Sequence[str] = ()


def _apply_request(
    item: _ParsedItem, op: str, incoming: _ParsedItem, counter: str
) -> tuple[_ParsedItem, str | None]:
    """Apply one request and return the resulting item and the rejection reason, if any."""
    if op == "delete":
        if item.attrs is None:
            return item, ITEM_ABSENT
        condition_met = incoming.attrs.items() <= item.attrs.items()
        return (_ParsedItem(), None) if condition_met else (item, CONDITION_FAILED)
    if op == "put_if_absent" and item.attrs is not None:
        return item, ITEM_EXISTS
    if op in ("add", "increment"):
        has_counter = counter in (item.attrs or {})
        if incoming.counter is None:
            return item, STEP_NOT_WHOLE
        if has_counter and item.counter is None:
            return item, COUNTER_NOT_WHOLE
        if op == "increment" and not has_counter:
            return item, COUNTER_ABSENT
        total = (item.counter or 0) + incoming.counter
        incoming = _ParsedItem(
            _encode_counter(total, counter), total if abs(total) < 10**18 else None
        )
    if op != "put" and item.attrs is not None:
        incoming = _ParsedItem(
            item.attrs | incoming.attrs,
            (incoming if counter in incoming.attrs else item).counter,
            [
                *incoming.mistyped,
                *(name for name in item.mistyped if name not in incoming.attrs),
            ],
        )
    return (item, MISTYPED_INDEX_KEY) if incoming.mistyped else (incoming, None)


@staged_result
def _replay_until_converged(
    replay: Callable[..., DataFrame], slices: DataFrame, items: DataFrame
) -> DataFrame:
    replayed = stage(replay(slices, _stored_start_states(slices, items)))
    while True:
        sorted_effects = (
            _slice_effects(replayed).repartition(*KEY).sortWithinPartitions(*_SLICE_KEY)
        )
        starts = stage(_map_rows(sorted_effects, _correct_start_states, _START_SCHEMA))
        if starts.isEmpty():
            return replayed
        recomputed = replay(slices.join(starts, _SLICE_KEY, "left_semi"), starts)
        replayed = stage(
            replayed.join(starts, _SLICE_KEY, "left_anti").unionByName(recomputed)
        )


def _stored_start_states(log: DataFrame, items: DataFrame) -> DataFrame:
    return log.select(*_SLICE_KEY).distinct().join(items, KEY)


def _slice_effects(replayed: DataFrame) -> DataFrame:
    return replayed.filter("request_id IS NULL")


def _replay(
    counter: str, index_keys: Sequence[str], log: DataFrame, starts: DataFrame
) -> DataFrame:
    num_partitions = get_task_count(log.sparkSession)
    partition_id = expr(
        f"int(pmod(bigint(hash(pk, sk)) + {SLICE_COLUMN}, {num_partitions}))"
    )
    rows = log.unionByName(starts, allowMissingColumns=True).repartitionById(
        num_partitions, partition_id
    )
    # A start-state row has a null request time, so it sorts before the requests in its slice.
    sorted_rows = rows.sortWithinPartitions(*_SLICE_KEY, *REQUEST_ORDER).drop(
        "requested_at"
    )
    parsed_rows = sorted_rows.select(
        "*",
        tagged.decode_integer(attribute(counter)).alias("counter"),
        mistyped_index_keys(index_keys).alias("mistyped"),
    )
    return _map_rows(parsed_rows, partial(_replay_slices, counter), _REPLAYED_SCHEMA)


def _map_rows(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    batch_schema = arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in batch.to_pylist(maps_as_pydicts="lossy")
        )
        for output_rows in batched(transform(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(output_rows), batch_schema)

    return rows.mapInArrow(transform_batches, schema)


def _replay_slices(counter: str, rows: Iterator[dict]) -> Iterator[dict]:
    for key_values, slice_rows in groupby(rows, itemgetter(*_SLICE_KEY)):
        slice_key = dict(zip(_SLICE_KEY, key_values, strict=True))
        item = start_state = _ParsedItem()
        applied_ops, assigned_attrs = set(), set()
        for row in slice_rows:
            incoming = _ParsedItem(row["attrs"], row["counter"], row["mistyped"])
            if row["op"] is None:
                item = start_state = incoming
                continue
            item, reason = _apply_request(item, row["op"], incoming, counter)
            if reason:
                yield slice_key | {"request_id": row["request_id"], "refusal": reason}
            else:
                applied_ops.add(row["op"])
                assigned_attrs.update(row["attrs"] if row["op"] == "update" else ())
        yield slice_key | {
            "attrs": item.attrs,
            "started_as": start_state.attrs,
            "restarted": not applied_ops.isdisjoint({"put", "delete"}),
            "assigned": sorted(assigned_attrs),
            "stepped_counter": counter if applied_ops & {"add", "increment"} else None,
        }


def _correct_start_states(effects: Iterator[dict]) -> Iterator[dict]:
    """Yield new start states for slices that did not start from the previous slice's end state."""
    for _, slices in groupby(effects, itemgetter(*KEY)):
        item = next(slices)["attrs"]
        for effect in slices:
            if item == effect["started_as"]:
                item = effect["attrs"]
            else:
                yield effect | {"attrs": item}
                item = _predict_end_state(effect, item)


def _predict_end_state(effect: dict, start: Item) -> Item:
    """Predict a slice's end state from a new ``start``, assuming the same requests are accepted."""
    end_state = effect["attrs"]
    if effect["restarted"]:
        return end_state
    updates = {name: end_state[name] for name in effect["assigned"]}
    if (counter := effect["stepped_counter"]) and counter not in updates:
        delta = _counter_value(end_state, counter) - _counter_value(
            effect["started_as"], counter
        )
        updates |= _encode_counter(_counter_value(start, counter) + delta, counter)
    return (start or {}) | updates if updates else start


def _counter_value(item: Item, name: str) -> int:
    match tagged_tree.load((item or {}).get(name)):
        case {"N": str(digits)} if re.fullmatch(tagged.WHOLE_NUMBER, digits):
            return int(digits)
    return 0


def _encode_counter(value: int, name: str) -> dict[str, str]:
    return {name: f'{{"N":"{value}"}}'}
