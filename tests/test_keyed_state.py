"""Tests that the cost of keyed state updates scales with micro-batch size rather than total key count."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from heatwire.functions.aggregates import Mean
from heatwire.operators.fold import Fold
from heatwire.sinks.files import UpsertLog
from heatwire.streaming import alerts, keyed, ordered
from heatwire.streaming.watermarked import tumbling_stats
from tests.support import assert_rows_equal, create_df, process_batch

SCHEMA = "id string, n bigint"


@pytest.mark.parametrize(
    "start",
    [
        alerts.jump_alerts,
        alerts.arrival_rise_alerts,
        keyed.keys_per_band,
        ordered.count_changelog,
        partial(ordered.aggregate_changes, aggregate=Mean()),
    ],
)
def test_single_row_micro_batch_writes_state_for_one_key(feed, start):
    with start(feed.stream(), feed.sink, feed.checkpoint) as job:
        process_batch(feed, job, *(f"sensor_{i},0,1" for i in range(500)))
        process_batch(feed, job, "sensor_7,1,50")
    version_paths = sorted(Path(feed.checkpoint).glob("remembered/*/version=*"))
    assert [pq.read_table(path).num_rows for path in version_paths] == [500, 1]


def test_compaction_merges_small_versions_and_skips_large_version(spark, tmp_path):
    log = UpsertLog(spark, str(tmp_path), max_versions=3)
    initial_rows = [(f"sensor_{n}", n) for n in range(20_000)]
    changes = [
        initial_rows,
        [("a", 1), ("a", 2)],
        [(None, 3)],
        [("sensor_0", 4)],
        [("a", 5)],
        [(None, 6)],
    ]
    for version, rows in enumerate(changes):
        log.upsert(create_df(spark, rows, SCHEMA).coalesce(1), version)
    log.upsert(create_df(spark, [("repeated version", 0)], SCHEMA), 5)
    assert {path.name for path in tmp_path.iterdir()} == {
        f"version={version}" for version in (0, 3, 4, 5)
    }
    assert [
        pq.read_table(tmp_path / f"version={version}").num_rows for version in (3, 4, 5)
    ] == [4, 1, 2]

    reopened_log = UpsertLog(spark, str(tmp_path))
    lookup_keys_df = create_df(spark, [("a", 0), (None, 0), (None, 0)], SCHEMA)
    assert_rows_equal(
        reopened_log.read(), [("sensor_0", 4), *initial_rows[1:], ("a", 5), (None, 6)]
    )
    assert_rows_equal(
        reopened_log.read(below=4, keys_of=lookup_keys_df),
        [("a", 1), ("a", 2), (None, 3)],
    )


def test_cleared_state_is_not_restored_in_next_batch(feed):
    class CountUntilZero(Fold):
        inputs, state, output = ["temperature"], "n int", "n int"

        def step(self, state, temperature):
            new_state = (state[0] + 1 if state else 1,)
            return new_state if temperature else None, [new_state]

    with ordered.process(
        feed.stream(), feed.sink, feed.checkpoint, CountUntilZero()
    ) as job:
        assert [
            process_batch(feed, job, f"a,0,{value}")[0][-1] for value in (1, 0, 1)
        ] == [1, 2, 1]


def test_out_of_order_file_fails_job_before_emitting(feed, tmp_path):
    feed.land("a,0,1")
    delayed_file = (feed.path / "1.parquet").rename(tmp_path / "held back")
    with keyed.recent_values(feed.stream(), feed.sink, feed.checkpoint, n=2) as job:
        assert process_batch(feed, job, "a,0,2", "a,0,3", "b,0,3") == [
            ("a", [2.0, 3.0]),
            ("b", [3.0]),
        ]
        assert process_batch(feed, job, "a,0,3") == [("a", [3.0, 3.0])]
        delayed_file.rename(feed.path / "1.parquet")
        with pytest.raises(StreamingQueryException, match="seq 1 landed after 5"):
            job.catch_up()
    assert feed.take() == []


def test_out_of_order_file_is_not_dropped_as_late_data(feed, tmp_path):
    feed.land("a,100,1")
    delayed_file = (feed.path / "1.parquet").rename(tmp_path / "held back")
    with tumbling_stats(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, "a,200,2") == []
        delayed_file.rename(feed.path / "1.parquet")
        with pytest.raises(StreamingQueryException, match="seq 1 landed after 2"):
            job.catch_up()
