"""Tests for user-defined SQL, reducers and callbacks on streaming input."""

import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from heatwire.functions.aggregates import Mean, register_aggregate
from heatwire.jobs.monitoring import OverheatAlarm
from heatwire.operators.lateness import LatenessPolicy
from heatwire.operators.windows import TimeWindows
from heatwire.plans import state, statements
from heatwire.streaming.late_data import reduced_windows
from heatwire.streaming.process import (
    MAIN_OUTPUT,
    KeyedProcess,
    process_in_event_time,
    process_on_wall_clock,
)
from heatwire.streaming.sql import aggregate_changelog, emit_closed_windows
from tests.support import (
    assert_rows_equal,
    finish_stream,
    process_batch,
    collect_sorted_rows,
    run_sql,
)


class PeriodicTimer(KeyedProcess):
    """Emit a row for each key every ``period`` after its first row, repeating indefinitely."""

    inputs, state, output = (), "is_started boolean", "due bigint"

    def __init__(self, period):
        self.period = period

    def on_row(self, context):
        if not context.state:
            context.state = (True,)
            context.set_timer(context.time + self.period)

    def on_timer(self, context):
        context.emit(context.time)
        context.set_timer(context.time + self.period)


def test_sql_aggregate_retracts_only_changed_results(spark, feed):
    register_aggregate(spark, "my_mean", Mean())
    sql = (
        "SELECT id, my_mean(temperature) AS mean FROM live GROUP BY id HAVING mean < 10"
    )
    start_job = partial(
        aggregate_changelog,
        feed.stream(),
        feed.sink,
        feed.checkpoint,
        "live",
        sql,
        Mean(),
    )
    with start_job() as job:
        assert process_batch(feed, job, "a,0,1", "a,0,3", "b,0,5", "c,0,9") == [
            (*row, True, 1) for row in zip("abc", (2, 5, 9))
        ]
    with start_job() as job:
        expected_changes = [
            ("a", 2.0, False, 2),
            ("a", 4.0, True, 3),
            ("c", 9.0, False, 2),
        ]
        assert process_batch(feed, job, "a,0,8", "b,0,5", "c,0,11") == expected_changes


def test_materialized_changelog_matches_batch_means(spark, awkward_tables):
    actual = collect_sorted_rows(state.user_aggregate_sql_stream(spark, awkward_tables))
    expected = run_sql(
        f"SELECT id, avg(temperature) FROM ({statements.PARSED_READINGS}) GROUP BY id",
        awkward_tables,
    )
    assert_rows_equal([row[:2] for row in actual], collect_sorted_rows(expected))
    assert {n_added - n_retracted for *_, n_added, n_retracted in actual} == {
        1
    } and max(row[3] for row in actual) > 0


def test_sql_windows_are_emitted_once_and_evicted_from_state(feed):
    sql = "SELECT tumble_end(event_time, 7) AS window_end, count(DISTINCT id), median(temperature) FROM live GROUP BY 1"
    with emit_closed_windows(
        feed.stream(), feed.sink, feed.checkpoint, "live", sql, longest_window_s=10
    ) as job:
        assert process_batch(feed, job, "a,1,1", "b,7,0") == []
        assert process_batch(feed, job, "c,6,3", "b,8,0", "d,5,99") == [(7, 2, 2.0)]
        assert process_batch(feed, job, "d,5,99", "b,40,4") == [(14, 1, 0.0)]
        assert len(feed.carried("rows")) == 1
        assert finish_stream(feed, job) == [(42, 1, 4.0)]


def test_window_reducer_receives_rows_in_arrival_order_including_late_rows(feed):
    def append_digit(acc, row):
        return (10 * acc.temperature + row.temperature,)

    late_rows = []
    policy = LatenessPolicy(TimeWindows(15), delay_s=1, allowed_s=60)
    start_job = partial(
        reduced_windows,
        side_output=lambda batch_df, _: late_rows.extend(batch_df.collect()),
    )
    with start_job(
        feed.stream(), feed.sink, feed.checkpoint, policy, append_digit, ["temperature"]
    ) as job:
        assert process_batch(feed, job, "a,9,1", "a,3,2", "b,16,7") == [("a", 0, 12.0)]
        assert process_batch(feed, job, "b,75,8", "a,0,3", "b,76,9", "a,14,4") == [
            ("a", 0, 123.0),
            ("b", 15, 7.0),
        ]
        assert late_rows == [(7, "a", 14, 4.0, 0, 75)]
        assert {row[0] for row in feed.carried("windows")} == {"b"}
        assert finish_stream(feed, job) == [("b", 75, 89.0)]


def test_alarm_state_and_timers_survive_restart(feed):
    cancelled = []
    sinks = {
        MAIN_OUTPUT: feed.sink,
        "cancelled": lambda batch_df, _: cancelled.extend(batch_df.collect()),
    }
    start_job = partial(
        process_in_event_time,
        feed.stream(),
        sinks,
        feed.checkpoint,
        OverheatAlarm(),
        delay_s=5,
    )
    with start_job() as job:
        assert (
            process_batch(
                feed,
                job,
                "brief,0,31",
                "long,0,32",
                "silent,0,33",
                "long,60,40",
                "long,65,50",
            )
            == []
        )
    with start_job() as job:
        raised = [
            ("long", 2, "raised", 0, None, 40.0),
            ("silent", 3, "raised", 0, None, 33.0),
        ]
        assert (
            process_batch(
                feed, job, "brief,60,30", "silent,59,0", "long,70,30", "last,70,35"
            )
            == raised
        )
        assert (
            cancelled == [("brief", 1, "cancelled", 0, 60, 31.0)]
            and feed.carried("timers") == []
        )
        assert finish_stream(feed, job) == [
            ("last", 9, "raised", 70, None, 35.0),
            ("long", 2, "cleared", 0, 70, 50.0),
        ]


def test_recurring_timers_stop_at_end_of_input(feed):
    with process_in_event_time(
        feed.stream(),
        {MAIN_OUTPUT: feed.sink},
        feed.checkpoint,
        PeriodicTimer(10),
        delay_s=0,
    ) as job:
        assert process_batch(feed, job, "a,0,0", "b,25,0") == [("a", 10), ("a", 20)]
        assert finish_stream(feed, job) == [("a", 30), ("b", 35)]


def test_processing_time_timers_fire_on_idle_stream(feed):
    feed.land("a,0,0")
    with process_on_wall_clock(
        feed.stream(), {MAIN_OUTPUT: feed.sink}, feed.checkpoint, PeriodicTimer(1_500)
    ) as job:
        start_time, fired = time.time(), []
        job.wait_for(lambda _: fired.extend(feed.take()) or fired)
    assert fired[0][0] == "a" and start_time < fired[0][1] / 1_000 < time.time()


def test_output_without_sink_fails_job(feed):
    with process_in_event_time(
        feed.stream(),
        {MAIN_OUTPUT: feed.sink},
        feed.checkpoint,
        OverheatAlarm(),
        delay_s=0,
    ) as job:
        with pytest.raises(StreamingQueryException, match="cancelled"):
            process_batch(feed, job, "a,0,31", "a,1,0")
