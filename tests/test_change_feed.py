from decimal import Decimal

import pytest

from tablework.jobs import changes
from tablework.streaming import change_feed as streams
from tests.helpers import at, key, n, rows, s, write_rows

HUGE_SEQUENCE_NUMBER = 10**39


def make_change_record(seq_num, pk, sk="x", old=None, new=None, shard="s"):
    event_name = "INSERT" if old is None else "REMOVE" if new is None else "MODIFY"
    images = (None if attrs is None else key(pk, sk) | attrs for attrs in (old, new))
    created_at = at(seq_num % 1000)
    return (
        f"e{seq_num}",
        event_name,
        shard,
        None,
        str(seq_num),
        created_at,
        key(pk, sk),
        *images,
        1,
    )


def indexed(name: str, total: int) -> dict:
    return {"GSI1PK": s(name), "GSI1SK": s(name), "total": n(total)}


SNAPSHOT = [
    ("CLIENT#1", "TX#kept", indexed("kept", 1)),
    ("CLIENT#1", "TX#moved", indexed("before", 10)),
    ("CLIENT#1", "TX#unindexed", indexed("unindexed", 100)),
    ("CLIENT#2", "TX#removed", indexed("removed", 5)),
]
NEWER_RECORDS = [
    make_change_record(
        HUGE_SEQUENCE_NUMBER,
        "CLIENT#1",
        "TX#moved",
        indexed("lost", 999),
        indexed("after", 20),
    ),
    make_change_record(100, "CLIENT#2", "TX#removed", old={}),
    make_change_record(101, "CLIENT#3", "TX#never seen", old={}),
]
LATE_RECORDS = [
    make_change_record(99, "CLIENT#1", "TX#moved", {}, indexed("stale", 30)),
    make_change_record(98, "CLIENT#2", "TX#removed", {}, indexed("revived", 7)),
    make_change_record(
        97, "CLIENT#1", "TX#unindexed", {}, {"GSI1PK": n(1), "GSI1SK": s("")}
    ),
    NEWER_RECORDS[0],
]


@pytest.fixture
def followed(spark, inbox, tmp_path, stop_before_commit):
    """Run a job on the newer records, then the late ones, with a restart between commits."""

    def run_job(job_class):
        snapshot = write_rows(tmp_path / "snapshot.parquet", "keyed_items", SNAPSHOT)
        source = inbox("change_records")
        job_args = (spark, str(tmp_path / "job"), snapshot)
        job_class(*job_args).catch_up(source.land(NEWER_RECORDS))
        with stop_before_commit("replica"):
            job_class(*job_args).catch_up(source.land(LATE_RECORDS))
        return job_class(*job_args).catch_up(source.stream)

    return run_job


def test_late_records_do_not_override_newer_updates_or_deletes(followed):
    assert rows(
        followed(streams.Replica).items(), "sk", "attrs", "sequence_number"
    ) == [
        ("TX#kept", indexed("kept", 1), None),
        ("TX#moved", indexed("after", 20), str(HUGE_SEQUENCE_NUMBER)),
        ("TX#unindexed", {"GSI1PK": n(1), "GSI1SK": s("")}, "97"),
    ]


def test_totals_match_full_recompute_despite_missing_records(followed):
    totals_df = followed(streams.ClientTotals).totals.read().drop("skipped")
    assert rows(totals_df) == [
        ("1", Decimal(21), 3),
        ("2", Decimal(0), 0),
        ("3", Decimal(0), 0),
    ]


def test_index_entries_are_updated_and_deleted(followed):
    assert rows(followed(streams.IndexUpkeep).index.read(), "gsi1pk") == [
        ("after",),
        ("kept",),
    ]


def test_each_handler_receives_records_exactly_once(
    spark, inbox, tmp_path, stop_before_commit
):
    source = inbox("change_records")
    job_dir = str(tmp_path / "job")
    mixed_type_key = {"SK": s('a"b'), "PK": n(5), "Z": '{"BOOL":true}'}
    record = ("e", "REMOVE", "s", None, "1", at(59.9), mixed_type_key, None, None, 1)
    with stop_before_commit("summaries"):
        streams.Watcher(spark, job_dir, streams.HANDLERS).catch_up(
            source.land([record, record])
        )
    job = streams.Watcher(spark, job_dir, streams.HANDLERS).catch_up(source.stream)
    assert rows(job.outputs["records"].read()) == [record, record]
    expected_summary = '[2024-03-01T00:00:59+00:00] - REMOVE - PK=5, SK=a"b, Z='
    assert rows(job.outputs["summaries"].read()) == [("e", expected_summary)] * 2


def test_starting_offsets_are_fixed_on_first_run(frame, inbox, tmp_path):
    source = inbox("change_records")
    job_dir = str(tmp_path / "job")
    history = [
        make_change_record(9, "a", shard="known"),
        make_change_record(10, "a", shard="known"),
    ]
    first_batch = [
        *history,
        make_change_record(50, "a", shard="known"),
        make_change_record(0, "a", shard="new"),
    ]
    streams.LatestWatcher(frame("change_records", history), job_dir).catch_up(
        source.land(first_batch)
    )
    restarted_job = streams.LatestWatcher(frame("change_records", first_batch), job_dir)
    restarted_job.catch_up(
        source.land([make_change_record(11, "a", shard="known"), first_batch[-1]])
    )
    assert rows(restarted_job.deliveries_by_shard()) == [
        ("known", "latest", 2, "11", "50"),
        ("new", "oldest", 2, "0", "0"),
    ]


LIFECYCLE_RECORDS = [
    make_change_record(8, "a", old={"b": s("2"), "a": s("1")}, new={}),
    make_change_record(9, "a", old={}),
    make_change_record(10, "a", old={}, new={"a": s("1")}),
    make_change_record(11, "a", old={"a": s("2")}, new={"a": s("2")}),
    make_change_record(12, "a", new={}),
    make_change_record(13, "a", old={}, new={}),
]


def test_detects_gaps_from_mismatched_old_images(frame, either_path):
    snapshot_df = frame(
        "keyed_items", [("a", "x", {"a": s("1"), "b": s("2")}), ("b", "x", {})]
    )
    records_df = frame(
        "change_records",
        [*LIFECYCLE_RECORDS, *LIFECYCLE_RECORDS, make_change_record(1, "b", new={})],
    )
    assert rows(changes.find_gaps(snapshot_df, records_df).drop("pk", "sk")) == [
        ("e1", "missed_remove", None),
        ("e10", "missed_insert", "e9"),
        ("e11", "missed_modify", "e10"),
        ("e12", "missed_remove", "e11"),
    ]


def test_version_numbers_continue_after_delete(frame, either_path):
    history_df = changes.version_history(frame("change_records", LIFECYCLE_RECORDS * 2))
    assert rows(history_df, "version", "valid_from", "valid_to", "ended_by") == [
        (1, at(8), at(9), "REMOVE"),
        (2, at(10), at(11), "MODIFY"),
        (3, at(11), at(12), "INSERT"),
        (4, at(12), at(13), "MODIFY"),
        (5, at(13), None, None),
    ]


@pytest.mark.parametrize(
    ("second", "expected"),
    [(7, [({"a": s("0")}, None)]), (9, []), (10, [({"a": s("1")}, at(10))])],
)
def test_restores_table_to_point_in_time(frame, second, expected):
    snapshot_df = frame("keyed_items", [("a", "x", {"a": s("0")})])
    restored_df = changes.items_as_of(
        snapshot_df, frame("change_records", LIFECYCLE_RECORDS * 2), at(second)
    )
    assert rows(restored_df, "attrs", "changed_at") == expected


def test_reports_volatile_attribute_only_when_added_or_removed(frame):
    records = [
        make_change_record(
            1,
            "a",
            old={"token": s("1"), "a": n(1)},
            new={"token": s("2"), "a": n("1.0")},
        ),
        make_change_record(2, "a", old={"token": s("2")}, new={"Token": s("2")}),
        make_change_record(3, "a", new={"a": n(1)}),
    ]
    assert rows(
        changes.changed_attributes(frame("change_records", records * 2), ["token"])
    ) == [
        ("e1", "a", "changed", n(1), n("1.0")),
        ("e2", "Token", "added", None, s("2")),
        ("e2", "token", "removed", s("2"), None),
    ]


def test_rejects_sequence_number_over_40_digits(evaluate):
    with pytest.raises(Exception, match="more than 40 digits"):
        evaluate(changes.sequence_rank, ["1" * 41])
