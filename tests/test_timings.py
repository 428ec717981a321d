import random

import numpy as np
import pytest

from tablework.jobs import timings
from tablework.streaming.measurements import SampleCollector
from tests.helpers import at, rows


def sample(
    duration_ms, memory_size="128", method="client", size=None, number=0, second=0
):
    return (
        number,
        at(second),
        "read" if size else "startup",
        memory_size,
        method,
        size,
        duration_ms,
    )


def test_publish_overwrites_single_csv_and_writes_nulls_as_blanks(frame, tmp_path):
    report_path = tmp_path / "report.csv"
    empty_df = timings.publish(
        timings.startup_report(frame("timing_samples", [])), str(report_path)
    )
    assert rows(empty_df) == []
    assert report_path.read_text() == "memorySize;client;resource\n"

    samples = [sample(1), sample(2), sample(None), sample(9, "256", "other")]
    samples += [sample(-1, "N/A", "resource"), sample(-2, "N/A", "resource")]
    samples += [sample(2**63 - 1, " a;b")] * 2
    published_df = timings.publish(
        timings.startup_report(frame("timing_samples", samples)), str(report_path)
    )
    assert report_path.read_text().splitlines()[1:] == [
        f'" a;b";{2**63 - 1};',
        "128;1;",
        "N/A;;-1",
    ]
    assert rows(published_df) == [
        (" a;b", 2**63 - 1, None),
        ("128", 1, None),
        ("N/A", None, -1),
    ]


def test_read_report_has_fixed_header(frame, tmp_path):
    samples = [
        sample(5, method="resource", size="4KB_FLAT"),
        sample(7, method="deserialize", size="DESERIALIZED_NESTED"),
        sample(9, "256", "deserialize", "4KB_FLAT"),
    ]
    report_path = tmp_path / "report.csv"
    timings.publish(
        timings.read_report(frame("timing_samples", samples)), str(report_path)
    )
    header, line = report_path.read_text().splitlines()
    assert header.startswith(
        "memorySize;4KB_FLAT_C;4KB_FLAT_R;4KB_NESTED_C;4KB_NESTED_R;64KB_"
    )
    assert header.endswith("400KB_NESTED_R;DESERIALIZE_FLAT;DESERIALIZE_NESTED")
    assert line == "128;;5" + ";" * 20 + "7"


def test_late_sample_is_inserted_in_order(spark, inbox, tmp_path, stop_before_commit):
    source = inbox("timing_samples")
    job_dir = str(tmp_path / "job")
    first_batch = [
        sample(30, number=3, second=1),
        sample(30, number=1, second=2),
        sample(None),
    ]
    SampleCollector(spark, job_dir).catch_up(source.land(first_batch))
    with stop_before_commit("lists"):
        SampleCollector(spark, job_dir).catch_up(
            source.land([sample(40, number=2, second=1)])
        )
    sample_lists_df = SampleCollector(spark, job_dir).catch_up(source.stream).lists()
    assert rows(sample_lists_df) == [("startup", "client", "128", None, [40, 30, 30])]


def test_model_matches_least_squares_and_predicts_unseen_input(frame):
    rng = random.Random(11)
    cases = [(rng.choice([4, 64, 400]), rng.choice([128, 1024])) for _ in range(500)]
    ratios = np.array([size / memory for size, memory in cases])
    durations_ms = np.array(
        [int(20 + 900 * ratio + rng.gauss(0, 5)) for ratio in ratios]
    )
    samples = [
        sample(int(duration_ms), str(memory), size=f"{size}KB_NESTED")
        for duration_ms, (size, memory) in zip(durations_ms, cases, strict=True)
    ]
    samples += [
        sample(1, memory, size="4KB_NESTED") for memory in ("0", "N/A", "1" * 10)
    ]
    samples += [sample(1, "128", size="4KB_FLAT"), sample(9, "256", size="8KB_FLAT")]
    models_df = timings.fit_read_times(frame("timing_samples", samples))
    flat_row, nested_row = rows(timings.predict_read_time(models_df, 200, 512))

    assert flat_row == ("client", "FLAT", 2, None, None, None, None)
    slope, intercept = np.polyfit(ratios, durations_ms, 1)
    rmse = np.sqrt(np.mean((durations_ms - intercept - slope * ratios) ** 2))
    assert nested_row[2:6] == pytest.approx((500, intercept, slope, rmse))
    assert nested_row[6] == pytest.approx(20 + 900 * 200 / 512, rel=0.01)
