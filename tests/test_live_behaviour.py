"""Tests for output timing and state eviction in streaming jobs."""

import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import concat_ws

from heatwire.functions.aggregates import TopN
from heatwire.operators.fold import Fold
from heatwire.operators.lateness import LatenessPolicy
from heatwire.operators.windows import TimeWindows
from heatwire.sources.decoding import with_event_time
from heatwire.streaming import (
    alerts,
    event_order,
    keyed,
    late_data,
    ordered,
    wall_clock,
    watermarked,
)
from heatwire.streaming.job import write_stream
from tests.support import finish_stream, process_batch


def get_state_row_count(job):
    return job.queries[-1].lastProgress.stateOperators[0].numRowsTotal


def to_utc_datetime(seconds):
    return datetime.fromtimestamp(seconds, UTC)


def test_window_fires_at_watermark_accepts_late_updates_and_expires(feed):
    late_rows = []
    policy = LatenessPolicy(TimeWindows(5), delay_s=60, allowed_s=15)

    def collect_late_rows(batch_df, batch_id):
        late_rows.extend(batch_df.collect())

    with late_data.corrected_peaks(
        feed.stream(), feed.sink, feed.checkpoint, policy, collect_late_rows
    ) as job:
        assert process_batch(feed, job, "a,100,1", "a,103,5", "b,164,2") == []
        assert process_batch(feed, job, "b,165,2") == [("a", 100, 5.0, 103, 0)]
        assert process_batch(feed, job, "b,179,2") == []
        assert process_batch(feed, job, "a,101,7", "b,180,2", "a,102,9") == [
            ("a", 100, 7.0, 101, 1)
        ]
        assert late_rows == [(8, "a", 102, 9.0, 100, 120)]
        assert {row[0] for row in feed.carried("windows")} == {"b"}
        assert len(finish_stream(feed, job)) == 4


def test_tumbling_window_is_emitted_once_and_evicted(feed):
    with watermarked.tumbling_stats(
        feed.stream(), feed.sink, feed.checkpoint, size_s=7
    ) as job:
        assert process_batch(feed, job, "a,1,1", "b,7,0") == []
        assert process_batch(feed, job, "a,6,3", "b,8,0", "a,5,99") == [
            ("a", 7, 2, 2.0)
        ]
        assert len(feed.carried("windows")) == 1
        assert finish_stream(feed, job) == [("b", 14, 2, 0.0)]


def test_window_job_handles_event_times_outside_timestamp_range(feed):
    with watermarked.tumbling_stats(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, f"a,{-(10**18)},1", f"a,{10**18},2") == [
            ("a", 10 - 10**18, 1, 1.0)
        ]
        assert finish_stream(feed, job) == [("a", 10**18 + 10, 1, 2.0)]


def test_out_of_order_event_merges_two_sessions(feed):
    with watermarked.session_peaks(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, "a,0,1", "a,10,2", "b,65,0") == []
        assert process_batch(feed, job, "a,5,0", "b,76,0") == [("a", 0, 15, 3, 2.0, 5)]
        assert len(feed.carried("sessions")) == 2


def test_inactivity_is_reported_while_sensor_is_still_idle(feed):
    with watermarked.silences(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, "a,0,1", "b,120,1") == []
        assert process_batch(feed, job, "b,121,1") == [("a", 0, 60)]


def test_arrival_windows_close_on_recorded_arrival_time(feed):
    with watermarked.arrival_peaks(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, "a,900,1", arrived_s=14.999) == []
        assert process_batch(feed, job, "a,3,0", arrived_s=14.999) == []
        assert process_batch(feed, job, "b,0,0", arrived_s=15) == [
            ("a", to_utc_datetime(0), 1.0, 3)
        ]
        assert get_state_row_count(job) == 1


def test_with_event_time_accepts_row_exactly_at_out_of_order_bound(feed):
    counts_df = (
        with_event_time(feed.stream(), disorder_s=1).groupBy("event_time").count()
    )
    with write_stream(counts_df, feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, "a,9,0", "a,10,0") == []
        assert process_batch(feed, job, "a,9,0", "a,11,0") == [(to_utc_datetime(9), 2)]


def test_moving_means_wait_for_out_of_order_events(feed):
    with event_order.moving_means(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, "a,10,6") == []
        assert process_batch(feed, job, "a,9,2", "a,8,99") == [(2, "a", 9, 2.0, 1, 2.0)]
        assert process_batch(feed, job, "b,11,0") == [(1, "a", 10, 6.0, 2, 4.0)]


def test_event_time_rise_alert_fires_for_idle_sensor(feed):
    with alerts.rise_alerts(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, "a,0,1", "b,0,1", "c,70,0") == []
        assert process_batch(feed, job, "b,10,0", "c,71,0") == [("a", 0, 10)]
        assert finish_stream(feed, job) == []


def test_arrival_time_rise_alert_fires_for_idle_sensor(feed):
    with alerts.arrival_rise_alerts(
        feed.stream(), feed.sink, feed.checkpoint, interval_s=2.5
    ) as job:
        assert process_batch(feed, job, "a,0,1", "b,0,1") == []
        assert process_batch(feed, job, "b,0,0", arrived_s=2.5) == []
        assert process_batch(feed, job, "c,0,0", arrived_s=2.501) == [
            ("a", to_utc_datetime(0), to_utc_datetime(2.5))
        ]


def test_timers_invoke_callback_as_event_time_advances(feed):
    def register_timers(df):
        return df.where("temperature > 30").selectExpr(
            "id", "explode(array(epoch_s, epoch_s + 5)) AS due_s"
        )

    def on_timer(timers_df):
        return timers_df.select(concat_ws("@", "id", "due_s"))

    with event_order.event_timers(
        feed.stream(), feed.sink, feed.checkpoint, register_timers, on_timer, delay_s=0
    ) as job:
        assert process_batch(feed, job, "a,0,31", "b,5,0") == [("a@0",)]
        assert process_batch(feed, job, "a,5,31", "b,6,0") == [("a@5",)]
        assert finish_stream(feed, job) == [("a@10",)]


def test_duplicates_are_dropped_and_expired_state_is_evicted(feed):
    with late_data.drop_resends(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, "a,0,0.0", "a,0,0", "b,60,1") == [
            (1, "a", 0, 0.0),
            (3, "b", 60, 1.0),
        ]
        assert process_batch(feed, job, "a,0,-0.0", "a,0,2", "b,61,1") == [
            (5, "a", 0, 2.0),
            (6, "b", 61, 1.0),
        ]
        assert {row[0] for row in feed.carried("seen")} == {"b"}


def test_count_window_is_emitted_when_full(feed):
    with ordered.count_window_peaks(
        feed.stream(), feed.sink, feed.checkpoint, size=2
    ) as job:
        assert process_batch(feed, job, "a,1,9") == []
        assert process_batch(feed, job, "a,2,1") == [("a", 1, 9.0, 2)]
        assert process_batch(feed, job, "b,3,1") == []
        assert process_batch(feed, job, "a,4,2", "a,5,1") == [("a", 2, 2.0, 5)]


def test_band_counts_update_when_key_changes_band(feed):
    with keyed.keys_per_band(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert set(process_batch(feed, job, "a,0,-1e-30", "b,0,30")) == {
            (-10.0, 1, 1),
            (30.0, 1, 1),
        }
        assert set(process_batch(feed, job, "a,0,39.9")) == {
            (-10.0, 0, -1),
            (30.0, 2, 1),
        }


def test_keyed_state_emits_only_changed_results(feed):
    top_two_df = keyed.current_aggregate(
        feed.stream(), ["id"], ["temperature"], TopN(2)
    )
    with write_stream(top_two_df, feed.sink, feed.checkpoint, "update") as job:
        assert process_batch(feed, job, "a,0,1", "a,0,3", "a,0,2", "b,0,1") == [
            ("a", 1, 3.0),
            ("a", 2, 2.0),
            ("b", 1, 1.0),
        ]
        assert process_batch(feed, job, "a,0,0", "b,0,0") == [
            ("b", 1, 1.0),
            ("b", 2, 0.0),
        ]


def test_custom_fold_restores_list_and_map_state_after_restart(feed):
    class ReadingHistory(Fold):
        inputs = ("epoch_s", "temperature")
        state = "times array<bigint>, by_time map<bigint, double>"
        output = "n int, replaced double"

        def step(self, state, epoch_s, temperature):
            times, by_time = state or ([], {})
            return ([*times, epoch_s], by_time | {epoch_s: temperature}), [
                (len(times) + 1, by_time.get(epoch_s))
            ]

    with ordered.process(
        feed.stream(), feed.sink, feed.checkpoint, ReadingHistory()
    ) as job:
        assert process_batch(feed, job, "a,7,1.5", "a,8,2") == [
            ("a", 1, 1, None),
            ("a", 2, 2, None),
        ]
    with ordered.process(
        feed.stream(), feed.sink, feed.checkpoint, ReadingHistory()
    ) as job:
        assert process_batch(feed, job, "a,7,3") == [("a", 3, 3, 1.5)]


def test_wall_clock_windows_close_on_idle_feed(feed):
    with wall_clock.window_peaks(
        feed.stream(), feed.sink, feed.checkpoint, size_s=2
    ) as job:
        arrival_time = time.time()
        feed.land("a,7,5", "a,3,1")
        ((sensor, window_start, peak, last_epoch_s),) = finish_stream(feed, job)
    assert (sensor, peak, last_epoch_s) == ("a", 5.0, 3)
    assert (
        arrival_time - 2 < window_start.timestamp() <= time.time() - 2
        and window_start.second % 2 == 0
    )


def test_wall_clock_rise_alerts_fire_on_idle_feed_unless_temperature_drops(feed):
    temperatures_by_sensor = {
        "up": [1],
        "dip": [5, 9, 6],
        "again": [5, 1, 2],
        "later": [1],
        "cold": [-1],
    }
    feed.land(
        *[
            f"{sensor},0,{value}"
            for sensor, values in temperatures_by_sensor.items()
            for value in values
        ]
    )
    with wall_clock.rise_alerts(
        feed.stream(), feed.sink, feed.checkpoint, interval_s=8
    ) as job:
        job.take_input()
        feed.land("later,0,0")
        alert_rows = finish_stream(feed, job)
    assert [sensor for sensor, _, _ in alert_rows] == ["again", "up"]
    assert all(
        armed_at + timedelta(seconds=8) == fired_at <= datetime.now(UTC)
        for _, armed_at, fired_at in alert_rows
    )


@pytest.mark.parametrize(
    "start", [event_order.moving_means, watermarked.tumbling_stats]
)
def test_finished_job_cannot_be_resumed(feed, start):
    start(feed.stream(), feed.sink, feed.checkpoint).finish()
    with pytest.raises(ValueError, match="finished"):
        start(feed.stream(), feed.sink, feed.checkpoint)


def test_stopped_job_cannot_finish(feed):
    job = event_order.moving_means(feed.stream(), feed.sink, feed.checkpoint)
    job.stop()
    with pytest.raises(RuntimeError, match="stopped"):
        job.finish()


def test_checkpoint_is_required(feed):
    with pytest.raises(ValueError, match="checkpoint"):
        write_stream(feed.stream(), feed.sink, "")
