"""Tests for processing a backlog of files that arrived while a job was not running."""

import pytest

from heatwire.jobs import ingest
from heatwire.session import BATCH_BYTES_PER_TASK
from heatwire.sinks.files import BatchLog
from tests.support import assert_rows_equal

BACKLOG = [("a", 1, 31.0), ("a", 2, 20.0), ("b", 3, 35.0)]


@pytest.fixture(autouse=True)
def one_oversized_file_per_reading(feed, configure):
    configure(BATCH_BYTES_PER_TASK, 1)
    for reading in BACKLOG:
        feed.land(",".join(map(str, reading)))


@pytest.fixture
def log(spark, tmp_path) -> BatchLog:
    return BatchLog(spark, str(tmp_path / "log"))


def get_batch_sizes(job) -> list[int]:
    with job:
        job.catch_up()
    return [
        progress.numInputRows
        for progress in job.queries[0].recentProgress
        if progress.numInputRows
    ]


def test_ingest_processes_backlog_in_bounded_micro_batches(spark, feed, tmp_path):
    table_path = str(tmp_path / "table")
    assert get_batch_sizes(
        ingest.ingest_feed(spark, str(feed.path), table_path, feed.checkpoint)
    ) == [1, 1, 1]
    assert_rows_equal(spark.read.parquet(table_path).drop("seq"), BACKLOG)
