"""Tests that extreme 64-bit timestamps produce well-defined results in batch and streaming."""

from heatwire.functions.time import EARLIEST, LATEST
from heatwire.operators import lateness, windows
from heatwire.operators.lateness import LatenessPolicy
from heatwire.operators.windows import TimeWindows
from heatwire.streaming import late_data, watermarked
from tests.support import (
    assert_rows_equal,
    finish_stream,
    process_batch,
    create_readings_df,
)

EPOCH_MICROS = 1_743_457_001_000_000
MICROSECOND_LINES = [f"a,{EPOCH_MICROS + offset},1" for offset in (0, 2, 4)]
MIN_TIMESTAMP_LINE = f"x,{EARLIEST},1"


def test_microsecond_timestamps_form_one_session(feed):
    with watermarked.session_peaks(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(
            feed, job, MIN_TIMESTAMP_LINE, MICROSECOND_LINES[0], MICROSECOND_LINES[2]
        ) == [("x", EARLIEST, EARLIEST + 5, 1, 1.0, EARLIEST)]
        assert process_batch(feed, job, MICROSECOND_LINES[1], f"b,{LATEST},1") == [
            ("a", EPOCH_MICROS, EPOCH_MICROS + 9, 3, 1.0, EPOCH_MICROS + 2)
        ]
        assert len(feed.carried("sessions")) == 1
        assert finish_stream(feed, job) == [("b", LATEST, None, 1, 1.0, LATEST)]


def test_microsecond_timestamps_trigger_one_inactivity_alert(feed):
    with watermarked.silences(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, *MICROSECOND_LINES, MIN_TIMESTAMP_LINE) == []
        assert finish_stream(feed, job) == [("a", EPOCH_MICROS + 4, EPOCH_MICROS + 64)]


def test_tumbling_stats_accept_min_timestamp_only_while_window_is_open(feed):
    with watermarked.tumbling_stats(feed.stream(), feed.sink, feed.checkpoint) as job:
        assert process_batch(feed, job, MIN_TIMESTAMP_LINE) == []
        assert process_batch(feed, job, "a,1000,1", MIN_TIMESTAMP_LINE) == [
            ("x", EARLIEST + 8, 1, 1.0)
        ]
        assert finish_stream(feed, job) == [("a", 1010, 1, 1.0)]


def test_corrected_peaks_route_min_timestamp_to_side_output(feed):
    late_rows = []
    policy = LatenessPolicy(TimeWindows(10, slide_s=5), delay_s=1, allowed_s=60)
    feed.land("a,1000,1", MIN_TIMESTAMP_LINE)
    job = late_data.corrected_peaks(
        feed.stream(),
        feed.sink,
        feed.checkpoint,
        policy,
        lambda batch_df, _: late_rows.extend(batch_df.collect()),
    )
    assert finish_stream(feed, job) == [
        ("a", 995, 1.0, 1000, 0),
        ("a", 1000, 1.0, 1000, 0),
    ]
    assert late_rows == [(2, "x", EARLIEST, 1.0, None, 999)] * 2


def test_batch_operators_handle_min_and_max_timestamps(spark):
    readings_df = create_readings_df(
        spark, [("a", 1000, 1.0), ("x", EARLIEST, 2.0), ("z", LATEST, 3.0)]
    )
    firings_df = lateness.compute_window_firings(
        readings_df, LatenessPolicy(TimeWindows(5), 60, 15)
    ).select("id", "window_start")
    assert_rows_equal(firings_df, [("a", 1000), ("z", LATEST - 2)])
    assert_rows_equal(
        lateness.build_tuning_report(readings_df, [5], [1], [15]), [(5, 1, 15, 2, 0, 1)]
    )
    stats_df = windows.compute_window_stats(readings_df, TimeWindows(10)).select(
        "id", "window_end"
    )
    assert_rows_equal(stats_df, [("a", 1010), ("x", EARLIEST + 8), ("z", None)])
    peaks_df = windows.compute_window_peaks(readings_df, TimeWindows(10)).select(
        "id", "window_start"
    )
    assert_rows_equal(peaks_df, [("a", 1000), ("x", None), ("z", LATEST - 7)])
