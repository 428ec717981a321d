import pytest

from tablework.sources.dataset import SCHEMAS
from tablework.staging import stage
from tablework.streaming.base import StreamJob, read_archive_stream
from tests.helpers import at, rows, list_staged_folders, write_rows

VIEW_EVENTS = [("a", "t", "c", at(second * 7 % 30)) for second in range(30)]


class BatchRecorder(StreamJob):
    def __init__(self, spark, folder):
        super().__init__(spark, str(folder))
        self.batches = []

    def process(self, batch_df, batch_id):
        self.batches.append(
            [arrived_at for (arrived_at,) in rows(batch_df, "arrived_at")]
        )


@pytest.mark.parametrize("files", [1, 6])
def test_archive_stream_reads_all_rows_in_multiple_batches(spark, tmp_path, files):
    for i in range(files):
        write_rows(
            tmp_path / "archive" / f"{i}.parquet", "page_views", VIEW_EVENTS[i::files]
        )
    stream_df = read_archive_stream(
        spark, str(tmp_path / "archive"), SCHEMAS["page_views"]
    )
    job = BatchRecorder(spark, tmp_path / "job").catch_up(stream_df).catch_up(stream_df)
    assert [len(batch) for batch in job.batches] == [10, 10, 10]
    assert sorted(sum(job.batches, [])) == [at(second) for second in range(30)]


def test_replay_preserves_time_order_across_batches(spark, frame, tmp_path):
    job = BatchRecorder(spark, tmp_path).replay(
        frame("page_views", VIEW_EVENTS), "arrived_at"
    )
    assert len(job.batches) == 3
    assert sum(job.batches, []) == [at(second) for second in range(30)]


def test_replay_resumes_after_interruption(spark, frame, tmp_path):
    class InterruptingRecorder(BatchRecorder):
        def catch_up(self, stream_df):
            if self.batches:
                raise InterruptedError
            return super().catch_up(stream_df)

    archive_df = frame("page_views", VIEW_EVENTS)
    interrupted_job = InterruptingRecorder(spark, tmp_path)
    with pytest.raises(InterruptedError):
        interrupted_job.replay(archive_df, "arrived_at")
    resumed_job = (
        BatchRecorder(spark, tmp_path)
        .replay(archive_df, "arrived_at")
        .replay(archive_df, "arrived_at")
    )
    assert sum(interrupted_job.batches + resumed_job.batches, []) == [
        at(second) for second in range(30)
    ]


def test_empty_archive_produces_no_batches(spark, frame, tmp_path):
    path = write_rows(tmp_path / "empty.parquet", "page_views", [])
    stream_df = read_archive_stream(spark, path, SCHEMAS["page_views"])
    assert BatchRecorder(spark, tmp_path / "one").catch_up(stream_df).batches == []
    replay_job = BatchRecorder(spark, tmp_path / "two").replay(
        frame("page_views", []), "arrived_at"
    )
    assert replay_job.batches == []


def test_stream_cleans_up_data_staged_by_each_batch(spark, frame, tmp_path):
    class StagingRecorder(BatchRecorder):
        def process(self, batch_df, batch_id):
            super().process(stage(batch_df), batch_id)

    folders_before = list_staged_folders(spark)
    job = StagingRecorder(spark, tmp_path).replay(
        frame("page_views", VIEW_EVENTS), "arrived_at"
    )
    assert len(job.batches) == 3
    assert list_staged_folders(spark) == folders_before


def test_batch_size_limit_increases_batch_count(spark, frame, tmp_path):
    for i in range(5):
        write_rows(
            tmp_path / "archive" / f"{i}.parquet", "page_views", VIEW_EVENTS[i::5]
        )
    stream_df = read_archive_stream(
        spark, f"{tmp_path}/archive", SCHEMAS["page_views"], bytes_per_batch=1
    )
    assert (
        list(
            map(len, BatchRecorder(spark, tmp_path / "one").catch_up(stream_df).batches)
        )
        == [6] * 5
    )
    replay_job = BatchRecorder(spark, tmp_path / "two").replay(
        frame("page_views", VIEW_EVENTS), "arrived_at", 6
    )
    assert list(map(len, replay_job.batches)) == [6] * 5
