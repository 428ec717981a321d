import os
from collections import Counter

import pytest

from tablework.jobs import messages
from tablework.operators.calls import TransientError
from tablework.streaming.messages import FilteredCounter, OutcomeRouter
from tests.helpers import at, rows


def message(body="{}", identity="m", **attributes):
    typed_attributes = {
        name: {"stringValue": value, "dataType": "String"}
        for name, value in attributes.items()
    }
    return (identity, at(0), body, typed_attributes or None)


def test_counter_starts_at_zero_and_recovers_after_restart(
    spark, inbox, tmp_path, stop_before_commit
):
    source = inbox("queue_messages")
    pattern = {"message_attributes": {"go": {"stringValue": ["1", "yes"]}}}
    job = FilteredCounter(spark, str(tmp_path / "job"), pattern)
    assert rows(job.counter()) == [("SUMMARY", 0, 0)]
    non_matching = [
        message(go="01"),
        message(go=" 1"),
        message(Go="1"),
        message(go=None),
        message(),
    ]
    job.catch_up(source.land([message(go="1"), message(go="1"), *non_matching]))
    with stop_before_commit("summary"):
        job.catch_up(source.land([message(go="yes")]))
    restarted_job = FilteredCounter(spark, job.folder, pattern).catch_up(source.stream)
    assert rows(restarted_job.counter()) == [("SUMMARY", 3, 5)]


def test_pattern_requires_all_fields_to_match(frame):
    messages_df = frame(
        "queue_messages", [message("a", "1"), message("a", "2"), message("b", "1")]
    )
    predicate = messages.matches(
        {"body": ["a"], "message_id": ["1"]}, messages_df.schema
    )
    assert rows(messages_df.filter(predicate), "body", "message_id") == [("a", "1")]
    assert (
        rows(messages_df.filter(messages.matches({"BODY": ["a"]}, messages_df.schema)))
        == []
    )


def test_each_delivery_is_routed_exactly_once(
    spark, inbox, tmp_path, stop_before_commit
):
    values = [
        '"Failure"',
        '"failure "',
        '""',
        "0",
        "null",
        '["failure"]',
        '"failure","return":1',
    ]
    successes = [f'{{"return":{value}}}' for value in values]
    # Synthetic data: bodies that are truncated or are not a single, strictly valid JSON object.
    failures = [
        '{"return":"ok"',
        '{"return":"ok"} x',
        '[{"return":"ok"}]',
        "{'return':'ok'}",
        "",
    ]
    failures += [
        '{"return":"\\u0066ailure"}',
        '{"Return":"ok"}',
        '{"a":{"return":"ok"}}',
        "null",
    ]
    source = inbox("queue_messages")
    job_dir = str(tmp_path / "job")
    source.land(list(map(message, successes + failures)) * 2)
    with stop_before_commit("failure"):
        OutcomeRouter(spark, job_dir).catch_up(source.stream)
    job = OutcomeRouter(spark, job_dir).catch_up(source.stream)
    assert rows(job.destinations["success"].read(), "body") == sorted(
        zip(successes * 2)
    )
    assert rows(job.destinations["failure"].read(), "body") == sorted(zip(failures * 2))


def test_distinct_members_extracts_only_top_level_strings(frame):
    bodies = [
        '{"id":"a"}',
        '{"id":"a"}',
        '{"id":""}',
        '{"id":1}',
        '{"id":null}',
        '[{"id":"b"}]',
    ]
    members_df = messages.distinct_members(
        frame("queue_messages", map(message, bodies)), "id"
    )
    assert rows(members_df) == [("",), ("a",)]


def test_malformed_log_tails_are_flagged(frame):
    # Synthetic data, including deliberately invalid base64 and UTF-8.
    log_tails = ["w6kNCg==", "", "w6kNCg", "/w==", None]
    records = [
        message(identity=str(index), log_tail=tail)
        for index, tail in enumerate(log_tails)
    ]
    assert rows(messages.decode_log_tails(frame("queue_messages", records * 2))) == [
        ("0", "ok", "é\r\n"),
        ("1", "ok", ""),
        ("2", "not_base64", None),
        ("3", "not_utf8", None),
    ]


def test_reading_results_does_not_rerun_system_tests(frame, tmp_path):
    call_log = tmp_path / "calls"

    def fake_system_test(name):
        with call_log.open("a") as log:
            log.write(f"{name}\n")
        if name == "raises":
            raise ValueError("boom")
        return {
            "good": {"system_test_successful": True, "took": 3},
            "flagless": {},
        }.get(name)

    names = ["flagless", "good", "raises", "silent"]
    configs_df = frame(f"{messages.CONFIGURATION} string", zip(names))
    results_df = messages.run_system_tests(
        configs_df, fake_system_test, str(tmp_path / "results")
    )
    for _ in range(2):
        assert rows(results_df) == [
            ("flagless", False, None, 1, 3, 4),
            ("good", True, None, 1, 3, 4),
            ("raises", False, "boom", 1, 3, 4),
            ("silent", False, None, 1, 3, 4),
        ]
    assert sorted(call_log.read_text().split()) == names


def test_task_retry_after_crash_writes_each_result_once(spark, tmp_path):
    crash_marker = tmp_path / "died"

    def crash_once(name):
        if name == "17" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return {"system_test_successful": True}

    configs_df = spark.range(40).selectExpr(f"string(id) AS {messages.CONFIGURATION}")
    results_df = messages.run_system_tests(
        configs_df, crash_once, str(tmp_path / "results")
    )
    assert crash_marker.exists()
    assert rows(results_df) == sorted(
        (str(index), True, None, 40, 0, 40) for index in range(40)
    )


def test_retries_resume_without_duplicate_calls_and_stop_early(frame, tmp_path):
    call_log, delays = tmp_path / "calls", []

    def call_flaky_service(name, attempt):
        with call_log.open("a") as log:
            log.write(f"{name}\n")
        if name == "never" or attempt == 1 and name != "quick":
            raise TransientError
        if name == "doomed":
            raise ValueError

    def interrupt(seconds):
        raise KeyboardInterrupt

    configs_df = frame(
        f"{messages.CONFIGURATION} string", zip(["doomed", "quick", "slow"])
    )
    path = str(tmp_path / "attempts")
    with pytest.raises(KeyboardInterrupt):
        messages.call_with_retries(
            configs_df, call_flaky_service, path, sleep=interrupt
        )
    outcomes_df = messages.call_with_retries(
        configs_df, call_flaky_service, path, sleep=delays.append
    )
    assert rows(outcomes_df) == [
        ("doomed", 2, "failed", 3),
        ("quick", 1, "succeeded", 0),
        ("slow", 2, "succeeded", 3),
    ]
    assert Counter(call_log.read_text().split()) == {"doomed": 2, "quick": 1, "slow": 2}
    assert delays == [3]

    always_failing_df = frame(f"{messages.CONFIGURATION} string", [("never",)])
    outcomes_df = messages.call_with_retries(
        always_failing_df, call_flaky_service, f"{path}2", [1, 2], delays.append
    )
    assert rows(outcomes_df) == [("never", 3, "exhausted", 3)]
