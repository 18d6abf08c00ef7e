"""Boundary-case tests for reports and jobs, on small inputs with hand-computed expected results."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from heatwire.jobs import exports, ingest, stores, topics
from heatwire.model import RECORD_SCHEMA
from heatwire.operators import alerts, lateness, profiles, routing, windows, words
from heatwire.operators.ranges import compute_normal_ranges, find_out_of_range_rows
from heatwire.operators.resampling import resample
from heatwire.operators.timeline import count
from heatwire.operators.windows import TimeWindows
from heatwire.sinks.files import CSV, PARQUET, BatchLog, SnapshotTable
from heatwire.sinks.stores import FolderStore
from heatwire.sources.topics import FolderTopic
from heatwire.streaming.keyed import last_value_by_period
from heatwire.streaming.ordered import running_aggregates
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    process_batch,
    create_readings_df,
)


def build_records(*offset_payload_pairs):
    return [
        (offset, 0, None, payload, datetime(2025, 1, 1, tzinfo=UTC))
        for offset, payload in offset_payload_pairs
    ]


@pytest.fixture
def topic(tmp_path):
    """Return a topic of synthetic records covering redelivery, a millisecond timestamp, a quoted id and a missing field."""
    records = build_records(
        (1, b"a,1,2"),
        (1, b"a,1,2"),
        (2, b"a,100000000999,3"),
        (3, b'"b,c",1,4'),
        (4, b"a,1"),
    )
    (tmp_path / "topic").mkdir()
    pq.write_table(
        create_arrow_table(records, RECORD_SCHEMA),
        tmp_path / "topic" / "records.parquet",
    )
    return FolderTopic(str(tmp_path / "topic"))


def test_audit_counts_offset_gaps_across_bitmask_boundary(spark):
    records = build_records(
        (62, b"x"), (63, b""), (64, None), (64, None), (66, b"x"), (200, b"x")
    )
    assert_rows_equal(
        profiles.audit_deliveries(create_df(spark, records, RECORD_SCHEMA)),
        [(0, 62, 200, 5, 1, 134, 2, 2)],
    )


def test_rollup_averages_are_weighted_by_row_count(spark):
    df = create_readings_df(
        spark, [("a", -1, 9.0), ("a", 0, 1.0), ("a", 59, 2.0), ("a", 60, 6.0)]
    )
    expected_60s = [
        (60, "a", -60, 1, 9.0, 9.0, 9.0),
        (60, "a", 0, 2, 1.5, 1.0, 2.0),
        (60, "a", 60, 1, 6.0, 6.0, 6.0),
    ]
    expected_120s = [
        (120, "a", -120, 1, 9.0, 9.0, 9.0),
        (120, "a", 0, 3, 3.0, 1.0, 6.0),
    ]
    assert_rows_equal(
        windows.compute_rollups(df, [60, 120]), expected_60s + expected_120s
    )


def test_top_keys_are_distinct_per_window_and_ties_break_by_smaller_id(spark):
    df = create_readings_df(
        spark,
        [("c", 0, 9.0), ("c", 1, 8.0), ("b", 2, 5.0), ("a", 9, 5.0), ("b", 10, 1.0)],
    )
    expected = [(0, 1, "c", 9.0), (0, 2, "a", 5.0), (10, 1, "b", 1.0)]
    assert_rows_equal(windows.top_keys_per_window(df, TimeWindows(10), 2), expected)


def test_reading_at_threshold_ends_episode_and_is_healthy(spark):
    df = create_readings_df(
        spark, [("a", 2, 35.0), ("a", 1, 31.0), ("a", 3, 30.0), ("a", 3, 30.5)]
    )
    assert_rows_equal(
        alerts.find_high_episodes(df),
        [("a", 1, 1, 2, 2, 35.0, 3), ("a", 2, 3, 3, 1, 30.5, None)],
    )
    assert_rows_equal(
        routing.build_status_feed(df).where("seq > 2"),
        [(3, "a", None, "healthy"), (4, "a", 30.5, "warning")],
    )


def test_lookback_covers_one_to_sixty_seconds_preceding(spark):
    df = create_readings_df(
        spark,
        [
            ("a", 39, 99.0),
            ("a", 40, 1.0),
            ("a", 99, 3.0),
            ("b", 99, 50.0),
            ("a", 100, 70.0),
        ],
    )
    lookback_df = alerts.with_lookback(df.where("seq IN (1, 5)"), df, 60)
    assert_rows_equal(
        lookback_df.select("seq", "n_before", "avg_before"), [(1, 0, None), (5, 2, 2.0)]
    )


def test_lateness_and_out_of_order_boundary_cases(spark):
    df = create_readings_df(
        spark, [("a", ts, 0.0) for ts in (5, 4, 6, 4, 15, 15, 0, 16, 4)]
    )
    assert_rows_equal(
        lateness.build_tuning_report(df, [5], [1], [0, 10]),
        [(5, 1, 0, 6, 0, 3), (5, 1, 10, 6, 2, 1)],
    )
    assert_rows_equal(
        lateness.find_out_of_order_rows(df).select("seq", "behind_s"),
        [(2, 1), (4, 2), (7, 15), (9, 12)],
    )


def test_health_report_excludes_invalid_rows_from_statistics(spark):
    rows = [
        ("a", 5, 20.0),
        ("a", 99, float("nan")),
        ("a", 5, 30.0),
        ("a", 4, 43.0),
        ("b", None, 1.0),
        (None, 1, 1.0),
    ]
    expected = [("a", 4, 1, 31.0, 43.0, 1, 1, 1), ("b", 1, 1, None, None, 0, 0, 0)]
    assert_rows_equal(
        profiles.build_health_report(create_readings_df(spark, rows)), expected
    )


def test_word_counts_split_on_spaces_only_and_preserve_case(spark):
    lines = create_df(spark, [("a A a",), ("a\tb a.",)], "line string")
    assert_rows_equal(
        words.word_counts(lines), [("a", 2), ("A", 1), ("a\tb", 1), ("a.", 1)]
    )


def test_normal_range_counts_duplicate_values_and_has_inclusive_bounds(spark):
    history_df = create_readings_df(
        spark,
        [("a", 0, value) for value in (1.0, 2.0, 3.0, 7.0, 7.0)] + [("b", 0, 5.0)],
    )
    live_df = create_readings_df(
        spark,
        [("a", 0, 1.5), ("a", 0, 2.0), ("a", 0, 7.0), ("b", 0, 5.5), ("c", 0, 0.0)],
    )
    flagged_df = find_out_of_range_rows(
        live_df, compute_normal_ranges(history_df, one_in=4)
    ).select("seq", "low", "high", "reason")
    assert_rows_equal(
        flagged_df,
        [(1, 2.0, 7.0, "below"), (4, 5.0, 5.0, "above"), (5, None, None, "no_history")],
    )


def test_resample_interpolates_only_up_to_max_gap(spark):
    df = create_readings_df(
        spark,
        [
            ("a", -5, 0.0),
            ("a", 15, 99.0),
            ("a", 15, 8.0),
            ("a", 36, 1.0),
            ("a", 40, 2.0),
        ],
    )
    assert_rows_equal(
        resample(df, 10, max_gap_s=20),
        [("a", 0, 2.0, True), ("a", 10, 6.0, True), ("a", 40, 2.0, False)],
    )


def test_last_value_by_period_uses_arrival_order_not_event_time(spark):
    df = create_readings_df(
        spark, [("a", 59, 1.0), ("a", 0, 2.0), ("a", 60, 3.0), ("a", -1, 4.0)]
    )
    assert_rows_equal(
        last_value_by_period(df, 60, "start"),
        [("a", -60, 4.0), ("a", 0, 2.0), ("a", 60, 3.0)],
    )


def test_running_count_keeps_state_when_key_is_absent_from_micro_batch(feed):
    stream_df = feed.stream().select("seq", "id")
    with running_aggregates(
        stream_df, feed.sink, feed.checkpoint, ["id"], ["seq"], n=count()
    ) as job:
        assert process_batch(feed, job, "a,0,0", "a,0,0") == [(1, "a", 1), (2, "a", 2)]
        assert process_batch(feed, job, "b,0,0") == [(3, "b", 1)]
        assert process_batch(feed, job, "a,0,0") == [(4, "a", 3)]


def test_feeds_are_merged_and_routed(spark, feed, topic, tmp_path):
    feed.land("a,1,30", "a,99999999999,30.5")
    ingest.merge_feeds(spark, str(feed.path), topic.path, str(tmp_path / "merged"))
    merged_df = PARQUET.read(spark, str(tmp_path / "merged")).select("feed", "epoch_s")
    assert_rows_equal(
        merged_df,
        [("file", 1), ("file", 99_999_999_999), ("topic", 1), ("topic", 100_000_000)],
    )
    side_output = BatchLog(spark, str(tmp_path / "side"))
    ingest.route_feed(
        spark, str(feed.path), feed.sink, side_output.append, feed.checkpoint
    ).finish()
    assert (feed.take(), side_output.read().collect()) == (
        [(2, "a", 99_999_999_999, 30.5)],
        [(1, "a", 1, 30.0)],
    )


def test_text_files_are_archived_and_counted(spark, feed, tmp_path):
    (feed.path / "lines.txt").write_text('a,1,32\n"a",2,1e7\nb,3,1,extra\n')
    exports.archive_as_text(
        spark, str(feed.path), str(tmp_path / "archive"), f"{feed.checkpoint}/archive"
    ).finish()
    expected_lines = [
        "SourceReading(a,1,32.0)",
        'SourceReading("a",2,1.0E7)',
        "SourceReading(b,3,1.0)",
    ]
    assert_rows_equal(spark.read.text(str(tmp_path / "archive")), zip(expected_lines))
    store = FolderStore(spark, str(tmp_path / "store"))
    stores.index_counts(
        spark, str(feed.path), store, f"{feed.checkpoint}/counts"
    ).finish()
    assert [json.loads(entry.value) for entry in store.read(spark).collect()] == [
        {"id": "a", "count": 2}
    ]


def test_topic_is_relayed_archived_and_counted(spark, topic, tmp_path):
    text_topic = FolderTopic(f"{tmp_path}/text")
    csv_topic = FolderTopic(f"{tmp_path}/csv")
    topics.relay_as_text(spark, topic, text_topic, f"{tmp_path}/1").finish()
    expected_payloads = [
        b"SourceReading(a,1,2.0)",
        b"SourceReading(a,100000000999,3.0)",
    ]
    assert_rows_equal(text_topic.read(spark).select("payload"), zip(expected_payloads))
    topics.relay_sensor(spark, topic, csv_topic, "b,c", f"{tmp_path}/2").finish()
    assert_rows_equal(
        csv_topic.read(spark).select("msg_offset", "payload"), [(3, b'"b,c",4.0')]
    )
    topics.archive_sensor(
        spark, topic, f"{tmp_path}/files", "a", f"{tmp_path}/3"
    ).finish()
    assert_rows_equal(
        CSV.read(spark, f"{tmp_path}/files", topics.TEMPERATURE_SCHEMA),
        [("a", 2.0), ("a", 3.0)],
    )
    topics.snapshot_counts(spark, topic, f"{tmp_path}/counts", f"{tmp_path}/4").finish()
    assert_rows_equal(
        SnapshotTable(spark, f"{tmp_path}/counts", CSV, topics.COUNT_SCHEMA).read(),
        [("a", 2), ("b,c", 1)],
    )
