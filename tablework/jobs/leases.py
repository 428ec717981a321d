"""Resolve a log of lock requests against expiring leases.

An acquire is granted if the resource has no lease or its lease expired before the current second;
otherwise it is refused, even for the holder. Only the holder can release a lease, expired or not.

Requests for a non-skewed resource are collected into an array and folded in order in the JVM. Hot
resources use path traversal instead: the state after a granted acquire is independent of earlier
requests, so each acquire can be linked to the one that would be granted next. The granted acquires
are those on the path from the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from tablework.operators.chains import path_from_first
from tablework.operators.ordering import with_window_columns
from tablework.operators.skew import split_by_hot_keys
from tablework.staging import stage, staged_result

RESOURCE_KEY = ["resource_name"]
LEASE_SCHEMA = "resource_name string, holder string, lease_end timestamp"

_REQUEST_ORDER = ["requested_at", "request_id"]
# Path traversal needs many shuffles, so it is only worthwhile above the usual hot-key threshold.
TOLERANCE = 2
_IS_VALID = (
    "tx_id IS NOT NULL AND (op = 'release' OR op = 'acquire' AND timeout_s IS NOT NULL)"
)


def resolve_lease_requests(
    requests: DataFrame, leases: DataFrame | None = None
) -> DataFrame:
    """Add each request's ``outcome`` and the resulting ``holder`` and ``lease_end``.

    The outcome is ``granted``, ``refused`` or ``invalid``. ``earlier_end`` is the expiry of the
    lease in place before the request. Resources start with their row in ``leases``, or unlocked.
    """
    log = requests.selectExpr(
        "*",
        f"IF({_IS_VALID}, op, NULL) AS action",
        "unix_seconds(requested_at) AS now",
        "unix_seconds(requested_at) + timeout_s AS ends",
    )
    if leases is not None:
        # Model an existing lease as an acquire with a null request time, so that it sorts first.
        existing_leases = leases.selectExpr(
            *RESOURCE_KEY,
            "holder AS tx_id",
            "'acquire' AS action",
            "unix_seconds(lease_end) AS ends",
        )
        log = log.unionByName(existing_leases, allowMissingColumns=True)

    regular_df, hot_df = split_by_hot_keys(log, RESOURCE_KEY, TOLERANCE)
    with_prior_lease = _with_prior_lease_by_fold(regular_df)
    if hot_df is not None:
        with_prior_lease = with_prior_lease.unionByName(
            _with_prior_lease_by_path(hot_df)
        )

    outcome_sql = """CASE
        WHEN action IS NULL THEN 'invalid'
        WHEN action = 'acquire' AND (found_end IS NULL OR found_end < now) THEN 'granted'
        WHEN action = 'release' AND found_holder = tx_id THEN 'granted'
        ELSE 'refused' END AS outcome"""
    next_state_template = (
        "CASE WHEN outcome != 'granted' THEN {} WHEN action = 'acquire' THEN {} END"
    )
    return (
        with_prior_lease.filter("request_id IS NOT NULL")
        .selectExpr("*", outcome_sql)
        .selectExpr(
            *requests.columns,
            "outcome",
            f"{next_state_template.format('found_holder', 'tx_id')} AS holder",
            f"timestamp_seconds({next_state_template.format('found_end', 'ends')}) AS lease_end",
            "timestamp_seconds(found_end) AS earlier_end",
        )
    )


def changed_leases(resolved_requests: DataFrame) -> DataFrame:
    """Return the final lease of each changed resource; ``holder`` is null if it was released.

    A resource is unchanged if nothing was granted, or if it both started and ended unlocked.
    """
    sort_key = struct(*_REQUEST_ORDER)
    states = (
        resolved_requests.filter("outcome = 'granted'")
        .groupBy(*RESOURCE_KEY)
        .agg(
            min_by(isnull("earlier_end"), sort_key).alias("was_free"),
            max_by(struct("holder", "lease_end"), sort_key).alias("lease"),
        )
    )
    return states.filter("NOT was_free OR lease.holder IS NOT NULL").select(
        *RESOURCE_KEY, "lease.*"
    )


def contention_report(requests: DataFrame) -> DataFrame:
    """Summarize acquire and release outcomes and total lease hold time per resource.

    A lease is held until it expires or is released, whichever comes first.
    """
    acquired, released = (
        f"op = '{op}' AND outcome = 'granted'" for op in ("acquire", "release")
    )
    unused_seconds = (
        "greatest(unix_seconds(earlier_end) - unix_seconds(requested_at), 0)"
    )
    agg_exprs = (
        f"count_if({acquired}) AS granted",
        "count_if(op = 'acquire' AND outcome = 'refused') AS refused",
        f"count_if({acquired} AND earlier_end IS NOT NULL) AS takeovers",
        f"count_if({released}) AS released",
        "count_if(op = 'release' AND outcome = 'refused') AS bad_releases",
        f"""sum(CASE WHEN {acquired} THEN timeout_s WHEN {released} THEN -{unused_seconds} ELSE 0 END)
            AS held_seconds""",
    )
    return (
        resolve_lease_requests(requests)
        .groupBy(*RESOURCE_KEY)
        .agg(*map(expr, agg_exprs))
    )


def _with_prior_lease_by_fold(log: DataFrame) -> DataFrame:
    """Add the lease state before each request as ``found_holder`` and ``found_end``."""
    payload_columns = [
        name for name in log.columns if name not in (*RESOURCE_KEY, *_REQUEST_ORDER)
    ]
    sorted_requests = sort_array(
        collect_list(struct(*_REQUEST_ORDER, *payload_columns))
    ).alias("requests")
    # The accumulator is copied at every step, so record only one character per request.
    grant_flags_sql = """aggregate(
        requests,
        named_struct('holder', string(NULL), 'ends', bigint(NULL), 'grants', ''),
        (lease, one) -> CASE
            WHEN one.action = 'acquire' AND (lease.ends IS NULL OR lease.ends < one.now)
                THEN (one.tx_id AS holder, one.ends, lease.grants || 'y' AS grants)
            WHEN one.action = 'release' AND one.tx_id = lease.holder
                THEN (NULL AS holder, NULL AS ends, lease.grants || 'y' AS grants)
            ELSE (lease.holder, lease.ends, lease.grants || 'n' AS grants) END).grants"""
    zipped_sql = f"arrays_zip(requests, split({grant_flags_sql}, ''))"
    by_resource = (
        log.repartition(*RESOURCE_KEY).groupBy(*RESOURCE_KEY).agg(sorted_requests)
    )
    resolved = by_resource.selectExpr(
        *RESOURCE_KEY, f"inline({zipped_sql}) AS (request, granted)"
    )

    def build_lag_sql(column: str) -> str:
        state_sql = (
            f"IF(granted = 'y', array(IF(action = 'acquire', {column}, NULL)), NULL)"
        )
        window = f"PARTITION BY {', '.join(RESOURCE_KEY)} ORDER BY {', '.join(_REQUEST_ORDER)}"
        return f"(lag({state_sql}) IGNORE NULLS OVER ({window}))[0]"

    return resolved.select(*RESOURCE_KEY, "request.*", "granted").selectExpr(
        *log.columns,
        f"{build_lag_sql('tx_id')} AS found_holder",
        f"{build_lag_sql('ends')} AS found_end",
    )


@staged_result
def _with_prior_lease_by_path(log: DataFrame) -> DataFrame:
    """Add the columns of :func:`_with_prior_lease_by_fold`, splitting each resource across tasks."""
    counters = {"place": lit(1), "node": expr("int(action <=> 'acquire')")}
    numbered = stage(
        with_window_columns(log, RESOURCE_KEY, _REQUEST_ORDER, sums=counters)
    )

    releases = {"release": expr("IF(action = 'release', struct(place, node), NULL)")}
    valid_df = numbered.filter("action IS NOT NULL")
    acquires = with_window_columns(
        valid_df, [*RESOURCE_KEY, "tx_id"], ["place"], following=releases
    )
    acquires = stage(acquires.filter("action = 'acquire'"))

    grant_path = path_from_first(_find_next_grants(acquires), RESOURCE_KEY)
    granted = acquires.join(
        grant_path, [*RESOURCE_KEY, "node"], "left_semi"
    ).selectExpr(
        *RESOURCE_KEY,
        "place",
        "struct(tx_id, ends, release.place AS released_at) AS lease",
    )
    with_grants = stage(numbered.join(granted, [*RESOURCE_KEY, "place"], "left"))
    with_prior_lease = with_window_columns(
        with_grants, RESOURCE_KEY, ["place"], previous={"lease": col("lease")}
    )
    return with_prior_lease.selectExpr(
        *log.columns,
        "IF(lease.released_at < place, NULL, lease.tx_id) AS found_holder",
        "IF(lease.released_at < place, NULL, lease.ends) AS found_end",
    )


def _find_next_grants(acquires: DataFrame) -> DataFrame:
    """For each acquire, find the ``next`` one to be granted, assuming it is granted itself.

    This is the first subsequent acquire after the lease expires or its holder releases it.
    """
    # In the combined timeline, a lease's expiry sorts after the last acquire that it blocks.
    arrivals = acquires.selectExpr(
        *RESOURCE_KEY, "node", "now AS second", "false AS is_end"
    )
    expiries = acquires.selectExpr(
        *RESOURCE_KEY, "node", "ends AS second", "true AS is_end", "release"
    )
    timeline = with_window_columns(
        arrivals.unionByName(expiries, allowMissingColumns=True),
        RESOURCE_KEY,
        ["second", "is_end", "node"],
        previous={"blocked": expr("IF(is_end, NULL, node)")},
    )
    return timeline.filter("is_end").selectExpr(
        *RESOURCE_KEY,
        "node",
        "least(greatest(blocked, node), release.node) + 1 AS next",
    )
