import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date

import numpy as np
import pytest

from tablework.jobs import views
from tablework.jobs.items.model import item_table
from tablework.plans.views import queries
from tablework.sources.dataset import read_table
from tablework.sources.metering import metered
from tablework.sources.versioned import VersionedTable
from tablework.streaming import markers
from tablework.streaming import views as streams
from tests.helpers import DAY, at, in_order, n, rows, s

WEEK = 7 * DAY
MARKERS_COLUMN = "value.groupState.markers"


def compute_expected_view_counts(deliveries, min_gap_seconds=WEEK + 1) -> Counter:
    """Return deduplicated view counts per URL.

    A duplicate counts again once at least ``min_gap_seconds`` whole seconds have
    passed since the event was last counted.
    """
    counts, last_counted_at = Counter(), {}
    for *event_key, arrived_at in sorted(deliveries, key=lambda row: row[3]):
        epoch_seconds = int(arrived_at.timestamp())
        if (
            None not in event_key
            and epoch_seconds - last_counted_at.get(tuple(event_key), -min_gap_seconds)
            >= min_gap_seconds
        ):
            counts[event_key[0]] += 1
            last_counted_at[tuple(event_key)] = epoch_seconds
    return counts


def test_dedup_marker_ttl_is_exactly_one_week_and_not_refreshed(frame, either_path):
    arrivals = {
        "not renewed": [0, 5 * DAY, 9 * DAY],
        "at the limit": [0.1, WEEK + 0.9],
        "past the limit": [0.9, WEEK + 1, WEEK + 1],
    }
    deliveries = [
        (url, "t", "c", at(second)) for url in arrivals for second in arrivals[url]
    ] * 3
    deliveries += [("anonymous", "t", None, at(0)), (None, "t", "c", at(0))]
    assert rows(views.build_overcount_report(frame("page_views", deliveries))) == [
        ("anonymous", 1, 1, 0, 0),
        ("at the limit", 6, 0, 1, 1),
        ("not renewed", 9, 0, 1, 2),
        ("past the limit", 9, 0, 1, 2),
    ]


@pytest.mark.parametrize("table", ["tallies", "set_aside", "counters"])
def test_expiring_counter_recovers_from_failed_commit_and_evicts_expired_markers(
    spark, inbox, tmp_path, stop_before_commit, table
):
    rng = random.Random(8)
    deliveries = [
        (
            rng.choice(["a", "b", None]),
            "t",
            rng.choice(["busy", str(rng.randrange(60))]),
            arrived_at,
        )
        for arrived_at in sorted(at(rng.uniform(0, 45 * DAY)) for _ in range(500))
    ]
    source = inbox("page_views")
    job_dir = str(tmp_path / "job")
    streams.ExpiringViewCounter(spark, job_dir, groups=1).catch_up(
        source.land(deliveries[:300])
    )
    with stop_before_commit(table):
        streams.ExpiringViewCounter(spark, job_dir).catch_up(
            source.land(deliveries[300:])
        )
    job = streams.ExpiringViewCounter(spark, job_dir).catch_up(source.stream)

    expected = compute_expected_view_counts(deliveries)
    raw_counts = Counter(row[0] for row in deliveries)
    assert rows(job.counters.read()) == [
        (url, expected[url], raw_counts[url] - expected[url]) for url in "ab"
    ]
    assert job.set_aside.read().count() == raw_counts[None]
    ((state,),) = rows(
        spark.read.format("statestore").load(job.checkpoint), MARKERS_COLUMN
    )
    min_counted_at = np.frombuffer(state, markers._MARKER_DTYPE)["counted_at"].min()
    assert min_counted_at >= int(deliveries[-1][3].timestamp()) - WEEK


@pytest.mark.parametrize(
    ("counter", "expected"),
    [
        (
            streams.ViewCounter,
            [("a", 5, 0, 15), ("broken", 1, 0, None), ("new", 1, 0, 1)],
        ),
        (
            streams.UniqueViewCounter,
            [("a", 1, 3, 11), ("broken", 1, 0, None), ("new", 1, 0, 1)],
        ),
    ],
)
@pytest.mark.parametrize("table", ["tallies", "items"])
def test_item_counters_recover_from_failed_commit(
    spark, frame, inbox, tmp_path, stop_before_commit, counter, expected, table
):
    initial_items = [
        ("URL#a", "STATISTICS", {"views": n(10), "title": s("kept")}),
        ("URL#a", "T#old#CID#c", {"ttl": n(1)}),
        ("URL#broken", "STATISTICS", {"views": s("10")}),
    ]
    items = item_table(spark, str(tmp_path / "items")).replace(
        frame("keyed_items", initial_items)
    )
    source = inbox("page_views")
    job_dir = str(tmp_path / "job")
    first_batch = [
        ("a", "t", "c"),
        ("a", "t", "c"),
        ("a", "old", "c"),
        (None, "t", "c"),
    ]
    second_batch = [
        ("a", "t", "c"),
        ("a", None, "c"),
        ("broken", "t", "c"),
        ("new", "t", "c"),
    ]
    counter(items, job_dir).catch_up(
        source.land([(*event, at(0)) for event in first_batch])
    )
    with stop_before_commit(table):
        counter(items, job_dir).catch_up(
            source.land([(*event, at(0)) for event in second_batch])
        )
    assert rows(counter(items, job_dir).catch_up(source.stream).counters()) == expected
    attrs_by_key = {(pk, sk): attrs for pk, sk, attrs in rows(items.read())}
    assert attrs_by_key["URL#a", "STATISTICS"]["title"] == s("kept")
    assert all(attrs_by_key[pk, sk] == attrs for pk, sk, attrs in initial_items[1:])


@pytest.mark.parametrize("counter", [streams.ViewCounter, streams.UniqueViewCounter])
def test_subsequent_batch_does_not_scan_item_table(spark, inbox, tmp_path, counter):
    initial_df = spark.range(50_000).selectExpr(
        "'URL#a' AS pk", "concat('T#', id, '#CID#c') AS sk", "map('note', '') AS attrs"
    )
    items = item_table(spark, str(tmp_path / "items")).replace(initial_df)
    source = inbox("page_views")
    job = counter(items, str(tmp_path / "job"))
    job.start(source.land([("a", "first", "c", at(0))])).awaitTermination()
    second_batch = [
        ("a", view_time, "c", at(1)) for view_time in ("first", "49999", "new")
    ]
    _, metrics = metered(
        spark, lambda: job.start(source.land(second_batch)).awaitTermination()
    )
    assert 0 < metrics.rows_read < 100
    view_count = 2 if job.stateful else 4
    assert rows(job.write_back().write_back().counters()) == [
        ("a", view_count, 4 - view_count, view_count)
    ]
    assert job.stateful == bool(
        list(tmp_path.glob("job/checkpoint/state/0/0/*.changelog"))
    )


def test_new_job_bootstraps_markers_and_counters_from_item_table(
    spark, frame, inbox, tmp_path
):
    items = item_table(spark, str(tmp_path / "items"))
    source = inbox("page_views")
    first_job = streams.UniqueViewCounter(items, str(tmp_path / "first"))
    first_job.start(source.land([("a", "t", "c", at(0))] * 3)).awaitTermination()
    items.merge(frame("keyed_items", [("URL#a", "STATISTICS", {"views": n(100)})]))
    first_job.write_back()
    second_job = streams.UniqueViewCounter(items, str(tmp_path / "second"))
    second_job.catch_up(source.land([("a", "u", "c", at(1))]))
    assert rows(second_job.counters()) == [("a", 1, 3, 102)]
    assert rows(items.read(), "sk") == [("STATISTICS",), ("T#t#CID#c",), ("T#u#CID#c",)]


def test_running_counter_writes_back_automatically(spark, inbox, tmp_path):
    job = streams.ViewCounter(
        item_table(spark, str(tmp_path / "items")), str(tmp_path / "job")
    )
    stream_df = inbox("page_views").land([("a", "t", "c", at(0))])
    target_table = VersionedTable(spark, job.items.path)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.follow, stream_df, "100 milliseconds", write_back_seconds=2
        )
        while wait([future], timeout=0.2).not_done:
            for query in spark.streams.active if target_table.version().folders else ():
                query.stop()
    assert rows(future.result().counters()) == [("a", 1, 0, 1)]


def test_counter_digit_limit_applies_only_to_initial_value(
    spark, frame, inbox, tmp_path
):
    initial_counts = {"valid": 10**18 - 1, "too long": 10**18}
    initial_items = [
        (f"URL#{url}", "STATISTICS", {"hits": n(count)})
        for url, count in initial_counts.items()
    ]
    items = item_table(spark, str(tmp_path / "items")).replace(
        frame("keyed_items", initial_items)
    )
    source = inbox("page_views")
    job = streams.ViewCounter(items, str(tmp_path / "job"), "hits")
    for _ in range(2):
        job.catch_up(
            source.land([(url, "t", "c", at(0)) for url in initial_counts] * 2)
        )
    assert rows(job.counters(), "url", "views") == [
        ("too long", None),
        ("valid", 10**18 + 3),
    ]


def test_lazy_expiry_quarantines_every_invalid_delivery(spark, inbox, tmp_path):
    invalid_deliveries = [(None, "t", "c", at(0))] * 3
    job = streams.LazyExpiryViewCounter(spark, str(tmp_path / "job"))
    assert (
        rows(
            job.catch_up(inbox("page_views").land(invalid_deliveries)).set_aside.read()
        )
        == invalid_deliveries
    )


def test_out_of_order_deliveries_correct_daily_counts(
    spark, inbox, tmp_path, stop_before_commit
):
    source = inbox("page_views")
    job_dir = str(tmp_path / "job")
    local_time = "2024-02-29T20:00:00-05:00"
    same_time_utc = "2024-03-01T01:00:00Z"
    late_deliveries = [
        ("a", view_time, "c", at(3 * DAY))
        for view_time in (local_time, same_time_utc, "Invalid Date")
    ]
    job = streams.DailyViews(spark, job_dir).catch_up(source.land(late_deliveries))
    assert rows(job.counts.read()) == [("a", date(2024, 3, 1), 2, 2)]
    with stop_before_commit("tallies"):
        job.catch_up(
            source.land([("a", local_time, "c", at(DAY - 1)), late_deliveries[1]])
        )
    job = streams.DailyViews(spark, job_dir).catch_up(source.stream)
    assert rows(job.counts.read()) == [("a", date(2024, 3, 1), 2, 1)]
    assert rows(job.set_aside.read()) == late_deliveries[2:]
    assert list(tmp_path.glob("job/counts/*/view_date=2024-03-01"))


def test_lazy_expiry_deduplicates_within_one_week_and_evicts_old_state(
    spark, inbox, tmp_path
):
    source = inbox("page_views")
    job = streams.LazyExpiryViewCounter(spark, str(tmp_path / "job"))
    for day, expected_views in [(0, 1), (6, 1), (20, 1), (21, 2)]:
        url = "clock" if day == 20 else "a"
        job.catch_up(
            source.land([(url, "1999-01-01T00:00:00Z", "c", at(day * DAY))] * 2)
        )
        assert dict(rows(job.counters.read(), "url", "views"))["a"] == expected_views
    (min_window_end,) = rows(
        spark.read.format("statestore").load(job.checkpoint), "key.window.end"
    )[0]
    assert min_window_end > at(19 * DAY)


def test_lazy_expiry_counts_are_bounded_by_no_expiry_and_eager_expiry(spark, data_root):
    dataset_path = str(data_root / "sf0.01")
    deliveries = in_order(read_table(spark, dataset_path, "page_views"))
    no_expiry_counts = compute_expected_view_counts(deliveries, 10**9)
    eager_expiry_counts = compute_expected_view_counts(deliveries, WEEK)
    counts = dict(rows(queries.lazy_expiry_view_counter(spark, dataset_path)))
    assert counts.keys() == no_expiry_counts.keys()
    assert all(
        no_expiry_counts[url] <= count <= eager_expiry_counts[url]
        for url, count in counts.items()
    )


def test_approximate_distinct_counts_are_within_tolerance_across_cardinalities(frame):
    deliveries = [
        (str(cardinality), str(i % 3), str(i // 2) if i else "", at(0))
        for cardinality in (1, 2, 30, 900, 60_000)
        for i in range(cardinality)
    ]
    events_by_url = defaultdict(set)
    visitors_by_url = defaultdict(set)
    for url, view_time, client_id, _ in deliveries:
        events_by_url[url].add((view_time, client_id))
        visitors_by_url[url].add(client_id)
    page_views_df = frame(
        "page_views", [*deliveries, *deliveries, ("1", None, "c", at(0))]
    )
    estimates = rows(views.estimate_distinct_counts(page_views_df))
    assert len(estimates) == 5
    for url, delivery_count, *approx_counts in estimates:
        assert delivery_count == 2 * int(url)
        assert approx_counts == pytest.approx(
            [len(events_by_url[url]), len(visitors_by_url[url])], rel=0.03
        )


def test_finds_frequent_urls_in_long_tail_distribution(spark):
    url_expr = """CASE WHEN id >= 100000 THEN NULL WHEN id % 1000 = 0 THEN 'scattered'
        WHEN id < 101 THEN 'early' WHEN id < 150 THEN 'too rare' ELSE string(id) END AS url"""
    frequent_urls_df = views.find_frequent_urls(
        spark.range(0, 120_000, numPartitions=5).selectExpr(url_expr)
    )
    assert rows(frequent_urls_df) == [
        ("early", 100, 100_000),
        ("scattered", 100, 100_000),
    ]
