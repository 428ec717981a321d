import random
from datetime import UTC, datetime

import pytest

from tablework.jobs import leases
from tablework.operators.skew import detect_hot_keys
from tablework.streaming.leases import LeaseRequestProcessor
from tests.helpers import at, rows

# Each scenario lists (second, op, caller, timeout) requests and the last one's expected outcome.
SCENARIOS = [
    ([(0, "acquire", "a", 10)], "granted"),
    ([(0, "acquire", "a", 1), (2, "acquire", "b", 1)], "granted"),
    ([(0.9, "acquire", "a", 1), (1.99, "acquire", "b", 1)], "refused"),
    ([(0, "acquire", "a", 10), (1, "acquire", "a", 10)], "refused"),
    (
        [(0, "acquire", "a", 10), (0, "release", "a", None), (0, "acquire", "b", 1)],
        "granted",
    ),
    ([(0, "release", "a", None)], "refused"),
    ([(0, "acquire", "a", 10), (1, "release", "b", None)], "refused"),
    ([(0, "acquire", "a", 1), (99, "release", "a", None)], "granted"),
    ([(0, "acquire", "a", None)], "invalid"),
    ([(0, "acquire", None, 1)], "invalid"),
    ([(0, "Acquire", "a", 1)], "invalid"),
]
OUTCOME_COLUMNS = ("request_id", "outcome", "holder", "lease_end")


def sort_by_time(requests):
    return sorted(requests, key=lambda row: (row[2], row[0]))


def compute_expected_outcomes(requests):
    lease_state, outcomes = {}, []
    for request_id, resource, requested_at, op, caller, timeout in sort_by_time(
        requests
    ):
        now = int(requested_at.timestamp())
        outcome = "invalid"
        if caller is not None and op == "acquire" and timeout is not None:
            outcome = "refused"
            if (
                resource not in lease_state
                or lease_state[resource][1].timestamp() < now
            ):
                outcome = "granted"
                lease_state[resource] = caller, datetime.fromtimestamp(
                    now + timeout, UTC
                )
        elif caller is not None and op == "release":
            outcome = "refused"
            if resource in lease_state and lease_state[resource][0] == caller:
                outcome = "granted"
                del lease_state[resource]
        outcomes.append((request_id, outcome, *lease_state.get(resource, (None, None))))
    return sorted(outcomes)


@pytest.fixture(scope="module")
def contended():
    rng = random.Random(9)
    return [
        (
            request_id,
            rng.choice(["busy"] * 6 + ["also busy"] * 5 + [str(rng.randrange(9))]),
            at(rng.randrange(400) / 2),
            rng.choice(["acquire"] * 3 + ["release"] * 2 + ["renew"]),
            rng.choice(["a", "b", "c", "a", "b", "", None]),
            rng.choice([-1, 0, 1, 3, 3, 40, None]),
        )
        for request_id in range(320)
    ]


def test_lease_rules(frame):
    requests = [
        (10 * scenario_id + step, str(scenario_id), at(second), *rest)
        for scenario_id, (steps, _) in enumerate(SCENARIOS)
        for step, (second, *rest) in enumerate(steps)
    ]
    outcomes = rows(
        leases.resolve_lease_requests(frame("lease_requests", requests)),
        "request_id",
        "outcome",
    )
    last_outcomes = {request_id // 10: outcome for request_id, outcome in outcomes}
    assert list(last_outcomes.values()) == [outcome for _, outcome in SCENARIOS]


def test_batch_outcomes_match_sequential_processing(frame, contended, either_path):
    initial_leases = [("busy", "a", at(3)), ("0", "b", at(50)), ("idle", "c", at(9))]
    seed_requests = [
        (-1, resource, at(-1), "acquire", holder, end.second + 1)
        for resource, holder, end in initial_leases
    ]
    requests_df = frame("lease_requests", contended)
    outcomes_df = leases.resolve_lease_requests(
        requests_df, frame(leases.LEASE_SCHEMA, initial_leases)
    )
    assert (
        rows(outcomes_df, *OUTCOME_COLUMNS)
        == compute_expected_outcomes(seed_requests + contended)[len(seed_requests) :]
    )


def test_contended_resources_are_detected_as_hot_keys(frame, contended, hot):
    hot_keys = detect_hot_keys(
        frame("lease_requests", contended), leases.RESOURCE_KEY, leases.TOLERANCE
    )
    assert hot_keys.hottest.count() == 2


def test_lease_state_recovers_after_restart(
    spark, inbox, tmp_path, contended, stop_before_commit
):
    source = inbox("lease_requests")
    job_dir = str(tmp_path / "job")
    sorted_requests = sort_by_time(contended)
    LeaseRequestProcessor(spark, job_dir).catch_up(
        source.land(sorted_requests[:100][::-1])
    )
    with stop_before_commit("leases"):
        LeaseRequestProcessor(spark, job_dir).catch_up(
            source.land(sorted_requests[100:200])
        )
    job = LeaseRequestProcessor(spark, job_dir).catch_up(
        source.land(sorted_requests[200:])
    )
    assert rows(job.outcomes.read(), *OUTCOME_COLUMNS) == compute_expected_outcomes(
        contended
    )


def test_lease_is_held_until_expiry_or_release(frame):
    steps = [
        (0, "acquire", "a", 10),
        (1, "acquire", "b", 10),
        (4, "release", "a", None),
        (5, "acquire", "b", 20),
        (30, "acquire", "c", 100),
        (31, "release", "b", None),
        (500, "release", "c", None),
    ]
    requests = [(second, "r", at(second), *rest) for second, *rest in steps]
    requests.append((999, "idle", at(0), "renew", "a", 1))
    report_df = leases.contention_report(frame("lease_requests", requests))
    assert rows(report_df) == [("idle", 0, 0, 0, 0, 0, 0), ("r", 3, 1, 1, 2, 1, 124)]
