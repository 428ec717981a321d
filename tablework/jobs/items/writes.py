"""Apply a batch of write requests of a single type to a keyed table.

Results match applying the requests sequentially in request order, but no task iterates over a key's
requests: the rules are expressed as aggregations and joins, which distribute hot keys like any
other key. Mixed logs need row-by-row replay; see :mod:`tablework.jobs.items.replay`.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    substring_index,
    when,
)

from tablework.functions import tagged
from tablework.jobs.items import model
from tablework.jobs.items.model import (
    COUNTER,
    INDEX_KEYS,
    KEY,
    REQUEST_ORDER,
    attribute,
)
from tablework.operators.ordering import (
    with_window_columns,
    get_first_per_key,
    get_last_per_key,
)
from tablework.operators.skew import lookup_join
from tablework.session import materialize
from tablework.sources.keyed import KeyedTable
from tablework.sources.versioned import Batch, VersionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WritePlan:
    """The request outcomes and table changes for a batch of write requests.

    ``verdicts`` contains every request with its key and rejection ``reason`` (null if accepted).
    ``changes`` contains the new ``attrs`` of every item written (null for deleted items).
    """

    verdicts: DataFrame
    changes: DataFrame

    def union(self, other: "WritePlan") -> "WritePlan":
        """Combine this plan with a plan for a disjoint set of keys."""
        return WritePlan(
            self.verdicts.unionByName(other.verdicts),
            self.changes.unionByName(other.changes),
        )

    def rejected(self) -> DataFrame:
        """Return the rejected requests with their reasons."""
        return self.verdicts.filter("reason IS NOT NULL")

    def receipts(self) -> DataFrame:
        """Return ``applied`` and ``rejected`` counts and the last applied request per valid key."""
        applied_order = when(isnull("reason"), struct(*REQUEST_ORDER))
        return (
            self.verdicts.dropna(subset=KEY)
            .groupBy(*KEY)
            .agg(
                count_if(isnull("reason")).alias("applied"),
                F.count("reason").alias("rejected"),
                max_by("request_id", applied_order).alias("request_id"),
            )
        )

    def deleted_count(self) -> int:
        """Return the number of items the plan deletes."""
        return self.changes.filter("attrs IS NULL").count()


Planner = Callable[[DataFrame, DataFrame], WritePlan]
"""Builds a plan from the items and the requests, ignoring request types it does not handle."""


def apply_writes(
    table: KeyedTable,
    requests: DataFrame,
    planner: Planner,
    rejected_path: str,
    batch_id: Batch,
) -> WritePlan | None:
    """Apply ``requests`` to ``table`` in one commit and log the rejected ones.

    An interrupted run leaves the previous table version readable. Reruns are idempotent: if
    ``batch_id`` has already been applied, nothing is written and None is returned.
    """
    if table.has_applied(batch_id):
        logger.info("%s has already been applied to %s", batch_id, table.path)
        return None
    plan = planner(table.read(for_keys=model.with_key(requests)), requests)
    VersionedTable(table.spark, rejected_path).append(plan.rejected(), batch_id)
    table.merge(plan.changes, batch_id, delete_when=isnull("attrs"))
    return plan


def plan_puts(
    items: DataFrame, requests: DataFrame, index_keys: Sequence[str] = INDEX_KEYS
) -> WritePlan:
    """Plan ``put`` requests: upsert the whole item regardless of ``items``; last write wins."""
    verdicts = _reject_mistyped(keyed_requests(requests, "put"), index_keys)
    accepted = _filter_accepted(verdicts).select(*KEY, *REQUEST_ORDER, "attrs")
    return WritePlan(
        verdicts, get_last_per_key(accepted, KEY, REQUEST_ORDER).select(*KEY, "attrs")
    )


def plan_inserts(
    items: DataFrame, requests: DataFrame, index_keys: Sequence[str] = INDEX_KEYS
) -> WritePlan:
    """Plan ``put_if_absent`` requests: accept only the first valid insert for each new key."""
    validated = _reject_mistyped(keyed_requests(requests, "put_if_absent"), index_keys)
    first_requests = get_first_per_key(
        _filter_accepted(validated).select(*KEY, *REQUEST_ORDER), KEY, REQUEST_ORDER
    )
    inserts = first_requests.join(items, KEY, "left_anti").selectExpr(
        "request_id", "true AS wins"
    )
    flagged = validated.join(inserts, "request_id", "left")
    verdicts = materialize(
        _reject_where(flagged, isnull("wins"), model.ITEM_EXISTS).drop("wins")
    )
    return WritePlan(verdicts, _filter_accepted(verdicts).select(*KEY, "attrs"))


def plan_updates(
    items: DataFrame, requests: DataFrame, index_keys: Sequence[str] = INDEX_KEYS
) -> WritePlan:
    """Plan ``update`` requests: set only the given attributes, creating the item if it is missing.

    Updates to an item with mistyped index keys are rejected until one update fixes all such keys.
    """
    validated = _reject_mistyped(keyed_requests(requests, "update"), index_keys)
    mistyped_keys = items.select(
        *KEY, model.mistyped_index_keys(index_keys).alias("broken")
    )
    verdicts = _reject_until_unblocked(
        lookup_join(validated, mistyped_keys.filter("size(broken) > 0"), KEY),
        blocked=isnotnull("broken"),
        unblocks=expr("forall(broken, name -> map_contains_key(attrs, name))"),
        reason=model.MISTYPED_INDEX_KEY,
    ).select(*validated.columns)

    assignments = _filter_accepted(verdicts).select(
        *KEY, *REQUEST_ORDER, explode_outer("attrs")
    )
    patch_sql = "map_from_entries(collect_list(struct(key, value)) FILTER (WHERE key IS NOT NULL))"
    patches = (
        get_last_per_key(assignments, [*KEY, "key"], REQUEST_ORDER)
        .groupBy(*KEY)
        .agg(expr(patch_sql).alias("patch"))
    )
    attrs = model.merge_attrs("attrs", col("patch")).alias("attrs")
    return WritePlan(verdicts, patches.join(items, KEY, "left").select(*KEY, attrs))


def plan_counter_steps(
    items: DataFrame, requests: DataFrame, counter: str = COUNTER
) -> WritePlan:
    """Plan integer ``add`` and ``increment`` requests; only ``add`` initializes a counter at 0."""
    counter_value = tagged.decode_integer(attribute(counter)).cast("decimal(20,0)")
    keyed = keyed_requests(requests, "add", "increment")
    validated = _reject_where(
        keyed.withColumn("step", counter_value), isnull("step"), model.STEP_NOT_WHOLE
    )
    counters = items.filter(attribute(counter).isNotNull())
    counters = counters.select(
        *KEY, lit(True).alias("counts"), counter_value.alias("start")
    )
    is_invalid_counter = expr("counts AND start IS NULL")
    verdicts = _reject_until_unblocked(
        _reject_where(
            lookup_join(validated, counters, KEY),
            is_invalid_counter,
            model.COUNTER_NOT_WHOLE,
        ),
        blocked=isnull("counts"),
        unblocks=expr("op = 'add'"),
        reason=model.COUNTER_ABSENT,
    )
    verdicts = _reject_after_overflow(verdicts.fillna({"start": 0}))

    totals = (
        _filter_accepted(verdicts)
        .groupBy(*KEY)
        .agg(expr("max(start) + sum(step) AS total"))
    )
    attrs = model.with_counter("attrs", col("total"), counter).alias("attrs")
    changes = totals.join(items, KEY, "left").select(*KEY, attrs)
    return WritePlan(verdicts.select(*keyed.columns), changes)


def plan_deletes(items: DataFrame, requests: DataFrame) -> WritePlan:
    """Plan ``delete`` requests: remove an item if it matches every request attribute as text."""
    keyed = keyed_requests(requests, "delete")
    joined = lookup_join(keyed, items.withColumnRenamed("attrs", "item"), KEY)
    condition_met = expr(
        "forall(map_entries(attrs), one -> try_element_at(item, one.key) <=> one.value)"
    )
    validated = _reject_where(joined, isnull("item"), model.ITEM_ABSENT)
    validated = materialize(
        _reject_where(validated, ~condition_met, model.CONDITION_FAILED).drop("item")
    )

    order = struct(*REQUEST_ORDER)
    deletions = (
        _filter_accepted(validated).groupBy(*KEY).agg(F.min(order).alias("deleted_by"))
    )
    reason = when(order > col("deleted_by"), model.ITEM_ABSENT).otherwise(col("reason"))
    verdicts = lookup_join(validated, deletions, KEY).withColumn("reason", reason)
    changes = deletions.selectExpr(*KEY, "CAST(NULL AS map<string,string>) AS attrs")
    return WritePlan(verdicts.select(*keyed.columns), changes)


def time_to_live() -> Column:
    """Return ``ttl`` in epoch seconds, truncated toward zero; null if missing or not numeric."""
    return substring_index(tagged.number_text(attribute("ttl")), ".", 1).cast("bigint")


def delete_expired_items(table: KeyedTable, now: int) -> int:
    """Delete items whose ``ttl`` is before ``now`` (epoch seconds) and return the count."""
    if now <= 0:
        raise ValueError("the clock must lie after the start of 1970")
    expired = materialize(table.read().filter(time_to_live() < now).select(*KEY))
    count = expired.count()
    if count:
        table.merge(expired.withColumn("attrs", lit(None)), delete_when=lit(True))
    logger.info("%d items of %s expired", count, table.path)
    return count


def keyed_requests(requests: DataFrame, *ops: str) -> DataFrame:
    """Filter requests to ``ops``, adding key columns and a rejection reason for invalid keys."""
    keyed = model.with_key(requests.filter(col("op").isin(*ops)))
    reason = when(expr("pk IS NULL OR sk IS NULL"), model.INVALID_KEY)
    return keyed.withColumns({"attrs": model.attrs_or_empty("attrs"), "reason": reason})


def _filter_accepted(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter("reason IS NULL")


def _reject_where(verdicts: DataFrame, condition: Column, reason: str) -> DataFrame:
    return verdicts.withColumn("reason", coalesce("reason", when(condition, reason)))


def _reject_mistyped(verdicts: DataFrame, index_keys: Sequence[str]) -> DataFrame:
    is_mistyped = size(model.mistyped_index_keys(index_keys)) > 0
    return _reject_where(verdicts, is_mistyped, model.MISTYPED_INDEX_KEY)


def _reject_until_unblocked(
    verdicts: DataFrame, blocked: Column, unblocks: Column, reason: str
) -> DataFrame:
    """Reject requests for a ``blocked`` key that precede the first request that unblocks it."""
    verdicts = materialize(verdicts)
    order = struct(*REQUEST_ORDER)
    unblocking_requests = _filter_accepted(verdicts).filter(blocked & unblocks)
    first_unblocking = unblocking_requests.groupBy(*KEY).agg(
        F.min(order).alias("opened_by")
    )
    is_still_blocked = blocked & coalesce(order < col("opened_by"), lit(True))
    return _reject_where(
        lookup_join(verdicts, first_unblocking, KEY), is_still_blocked, reason
    )


def _reject_after_overflow(verdicts: DataFrame) -> DataFrame:
    """Reject increments after a counter exceeds 18 digits and is no longer a valid integer."""
    limit = 10**18
    accepted = _filter_accepted(verdicts)
    upper_bounds = accepted.groupBy(*KEY).agg(
        expr("abs(max(start)) + sum(abs(step)) AS reach")
    )
    at_risk_keys = upper_bounds.filter(f"reach >= {limit}")
    if at_risk_keys.isEmpty():
        return verdicts
    increments = lookup_join(accepted, at_risk_keys, KEY, "left_semi")
    running_totals = with_window_columns(
        increments, KEY, REQUEST_ORDER, sums={"moved": col("step")}
    )
    order = struct(*REQUEST_ORDER)
    overflows = running_totals.filter(f"abs(start + moved) >= {limit}")
    first_overflows = overflows.groupBy(*KEY).agg(F.min(order).alias("overflowed_by"))
    is_after_overflow = order > col("overflowed_by")
    return _reject_where(
        lookup_join(verdicts, first_overflows, KEY),
        is_after_overflow,
        model.COUNTER_NOT_WHOLE,
    )
