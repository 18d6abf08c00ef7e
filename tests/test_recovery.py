"""Tests that output after a crash or a replay of the last micro-batch matches an uninterrupted run."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from heatwire.functions.aggregates import Mean
from heatwire.jobs import ingest, stores
from heatwire.jobs.history import repair_window_peaks, store_window_peaks
from heatwire.operators.lateness import LatenessPolicy
from heatwire.operators.windows import TimeWindows
from heatwire.sinks.files import PARQUET, BatchLog, SnapshotTable, UpsertLog
from heatwire.sinks.stores import FolderStore
from heatwire.streaming import alerts, late_data, ordered, watermarked
from heatwire.streaming.job import write_stream
from tests.support import assert_rows_equal, create_readings_df, collect_sorted_rows

BATCHES = [
    ["a,100,1", "a ,100,2", "not a reading"],
    ["a,103,20", "a,103,20", "b,170,5", "a,101,21"],
    ["a,200,3", "b,102,6"],
]


def run_with_batch_replay(feed, start_job):
    """Run a job over BATCHES, deleting the second batch's commit file to simulate a crash and force a replay."""
    with start_job(str(feed.path)) as job:
        for lines in BATCHES[:2]:
            feed.land(*lines)
            job.catch_up()
    for filename in ("1", ".1.crc"):
        Path(feed.checkpoint, "commits", filename).unlink()
    feed.land(*BATCHES[2])
    with start_job(str(feed.path)) as job:
        job.finish()
        assert [progress.batchId for progress in job.queries[0].recentProgress][:2] == [
            1,
            2,
        ]


def test_ingest_is_idempotent_on_replay(spark, feed, tmp_path):
    table_path = str(tmp_path / "table")
    run_with_batch_replay(
        feed, lambda path: ingest.ingest_feed(spark, path, table_path, feed.checkpoint)
    )
    assert_rows_equal(
        PARQUET.read(spark, table_path).select("seq"),
        [(seq,) for seq in (1, 2, 4, 5, 6, 7, 8, 9)],
    )


def test_output_directory_cannot_be_reused_with_new_checkpoint(spark, feed, tmp_path):
    feed.land("a,1,1")
    output = BatchLog(spark, str(tmp_path / "output"))
    write_stream(feed.stream(), output.append, f"{feed.checkpoint}/old").finish()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        write_stream(feed.stream(), output.append, f"{feed.checkpoint}/new").finish()


def test_temperature_cache_is_idempotent_on_replay(spark, feed, tmp_path):
    store = FolderStore(spark, str(tmp_path / "a store"))
    run_with_batch_replay(
        feed,
        lambda path: stores.cache_latest_temperatures(
            spark, path, store, feed.checkpoint
        ),
    )
    assert_rows_equal(
        store.read(spark).drop("collection"),
        [("a", "3.0"), ("a ", "2.0"), ("b", "6.0")],
    )


def test_search_indexing_is_idempotent_on_replay(spark, feed, tmp_path):
    store = FolderStore(spark, str(tmp_path / "store"))
    run_with_batch_replay(
        feed, lambda path: stores.index_readings(spark, path, store, feed.checkpoint)
    )
    documents = collect_sorted_rows(store.read(spark))
    assert [(index, doc_id) for index, doc_id, _ in documents] == [
        ("sensor", doc_id) for doc_id in "12456789"
    ]
    assert json.loads(documents[0][2]) == {
        "id": "a",
        "timestamp": "100",
        "temperature": "1.0",
    }


def test_fan_out_recovers_from_crash_between_sink_writes(
    spark, feed, tmp_path, monkeypatch
):
    start_job = partial(
        ingest.fan_out, spark, str(feed.path), str(tmp_path / "out"), feed.checkpoint
    )
    with start_job() as job, monkeypatch.context() as patch:
        feed.land(*BATCHES[0])
        job.catch_up()
        patch.setattr(UpsertLog, "upsert", lambda *_: 1 / 0)
        feed.land(*BATCHES[1])
        with pytest.raises(StreamingQueryException):
            job.catch_up()
    feed.land(*BATCHES[2])
    start_job().finish()

    targets = ingest.FanOutTargets(spark, str(tmp_path / "out"))
    assert targets.archive.read().count() == 8
    assert_rows_equal(
        targets.quarantine.read(), [(3, "feed.txt", "not a reading", "too_few_fields")]
    )
    assert_rows_equal(
        targets.latest.read().drop("seq"), [("a", 3.0), ("a ", 2.0), ("b", 6.0)]
    )
    assert_rows_equal(targets.alerts.read(), [(4, "a", 20.0, 1.0), (8, "a", 3.0, 21.0)])


@pytest.mark.parametrize(
    "operator",
    [
        partial(
            late_data.corrected_peaks, lateness=LatenessPolicy(TimeWindows(5), 60, 15)
        ),
        partial(ordered.aggregate_changes, aggregate=Mean()),
        ordered.count_changelog,
        alerts.rise_alerts,
    ],
    ids=["corrected peaks", "mean changes", "count changes", "rise alerts"],
)
def test_stateful_replay_matches_uninterrupted_run(spark, feed, tmp_path, operator):
    replayed_log = BatchLog(spark, str(tmp_path / "redone"))
    baseline_log = BatchLog(spark, str(tmp_path / "unbroken"))
    run_with_batch_replay(
        feed, lambda _: operator(feed.stream(), replayed_log.append, feed.checkpoint)
    )
    operator(feed.stream(), baseline_log.append, str(tmp_path / "other")).finish()
    assert (
        collect_sorted_rows(replayed_log.read())
        == collect_sorted_rows(baseline_log.read())
        != []
    )


def test_cache_and_shuffle_blocks_lost_mid_batch_are_recomputed(
    spark, tiny_slices, feed
):
    def write_and_drop_blocks(batch_df, batch_id):
        feed.sink(batch_df, batch_id)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ordered.count_window_peaks(
        feed.stream(), write_and_drop_blocks, feed.checkpoint
    ) as job:
        for times in (range(13), range(13, 21)):
            feed.land(*[f"a,{time},{-time}" for time in times])
            job.catch_up()
    assert feed.take() == [("a", i + 1, -5.0 * i, 5 * i + 4) for i in range(4)]


def test_open_sessions_and_watermark_survive_restarts(feed):
    for lines in (["a,100,1", "b,160,0"], ["a,99,9", "a,105,2"]):
        feed.land(*lines)
        with watermarked.session_peaks(
            feed.stream(), feed.sink, feed.checkpoint
        ) as job:
            job.catch_up()
    watermarked.session_peaks(feed.stream(), feed.sink, feed.checkpoint).finish()
    assert feed.take() == [("a", 100, 110, 2, 2.0, 105), ("b", 160, 165, 1, 0.0, 160)]


def test_repair_upserts_only_affected_windows_and_is_idempotent(spark, tmp_path):
    df = create_readings_df(
        spark,
        [
            ("a", 0, 5.0),
            ("a", 5, 5.0),
            ("b", 100, 1.0),
            ("a", 1, 7.0),
            ("a", 6, 2.0),
            ("c", 1, 3.0),
        ],
    )
    peaks_table = SnapshotTable(spark, str(tmp_path / "peaks"))
    late_path = str(tmp_path / "late")
    store_window_peaks(
        df, LatenessPolicy(TimeWindows(5), 60, 15), peaks_table, late_path
    )
    assert_rows_equal(
        peaks_table.read(), [("a", 0, 5.0), ("a", 5, 5.0), ("b", 100, 1.0)]
    )
    for version in (0, 0, 1):
        repair_window_peaks(peaks_table, PARQUET.read(spark, late_path), version)
        assert_rows_equal(
            peaks_table.read(),
            [("a", 0, 7.0), ("a", 5, 5.0), ("b", 100, 1.0), ("c", 0, 3.0)],
        )
