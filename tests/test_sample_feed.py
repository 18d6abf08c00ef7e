"""Tests for the core operators on a small sample feed with known results."""

import pytest
from pyspark.sql.functions import array, col

from heatwire.functions.aggregates import Mean, ReduceAggregate
from heatwire.functions.text import format_reading, scaled_hash
from heatwire.operators import alerts, grouped, lateness, routing, traces, windows
from heatwire.operators.windows import TimeWindows
from heatwire.sources.decoding import parse_readings
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

# The standard sample feed, in arrival order. The last line is out of order and has a duplicate (id, epoch_s).
SAMPLE = """\
sensor_1,1547718199,35.8
sensor_6,1547718201,15.4
sensor_7,1547718202,6.7
sensor_10,1547718205,38.1
sensor_1,1547718206,32
sensor_1,1547718208,36.2
sensor_1,1547718210,29.7
sensor_1,1547718213,30.9
sensor_6,1547718201,11.4"""
T = 1547718000


@pytest.fixture
def sample(spark):
    return parse_readings(
        create_df(spark, enumerate(SAMPLE.splitlines(), 1), "seq bigint, line string")
    )


def filter_sensor_1(df):
    return df.where("id = 'sensor_1'").drop("id")


def test_filters_by_temperature_threshold(sample):
    matching_seqs = [
        [
            seq
            for seq, *_ in collect_sorted_rows(
                routing.keep(sample, routing.is_above(threshold))
            )
        ]
        for threshold in (20, 30, 35)
    ]
    assert matching_seqs == [[1, 4, 5, 6, 7, 8], [1, 4, 5, 6, 8], [1, 4, 6]]


def test_row_is_routed_to_every_tagged_branch(sample):
    branches = routing.Branches(sample, array(routing.classify_level(), col("id")))
    tag_selections = [
        ["high"],
        ["low"],
        ["all"],
        ["high", "low", "all"],
        ["low", "sensor_6"],
        ["low", "low"],
    ]
    assert [branches.select(*tags).count() for tags in tag_selections] == [
        5,
        4,
        0,
        9,
        6,
        8,
    ]


def test_merges_branches_with_different_schemas(sample):
    merged_df = routing.merge(
        sample.where("seq = 1").select("id", "temperature"),
        sample.where("seq = 2").select("id"),
    )
    assert_rows_equal(merged_df, [("sensor_1", 35.8), ("sensor_6", None)])


def test_scalar_and_table_functions(sample):
    hashes_df = sample.select("id", scaled_hash(sample.id, 12)).distinct()
    assert dict(collect_sorted_rows(hashes_df)) == {
        "sensor_1": -2034488560,
        "sensor_6": -2034488500,
        "sensor_7": -2034488488,
        "sensor_10": 1355364656,
    }
    tokens_df = routing.expand(
        sample.where("seq = 4"), routing.split_with_lengths("_"), "id"
    )
    assert_rows_equal(
        tokens_df.select("word", "word_length"), [("sensor", 6), ("10", 2)]
    )
    formatted_df = sample.where("seq = 5").select(
        format_reading(sample.id, sample.epoch_s, sample.temperature)
    )
    assert_rows_equal(formatted_df, [("SourceReading(sensor_1,1547718206,32.0)",)])


def test_aggregates_per_sensor(sample):
    means_df = grouped.aggregate_by_key(sample, ["id"], ["temperature"], Mean())
    assert_rows_equal(
        means_df,
        [
            ("sensor_1", 32.92),
            ("sensor_6", 13.4),
            ("sensor_7", 6.7),
            ("sensor_10", 38.1),
        ],
    )
    assert_rows_equal(
        filter_sensor_1(grouped.extremes(sample)), [(36.2, T + 208, 29.7, T + 210)]
    )
    assert_rows_equal(
        grouped.latest(sample).where("seq > 7"),
        [("sensor_1", 30.9, 8), ("sensor_6", 11.4, 9)],
    )


def test_reducer_receives_whole_records(sample):
    def reduce_max_time_min_temperature(acc, row):
        return max(acc.epoch_s, row.epoch_s), min(acc.temperature, row.temperature)

    aggregate = ReduceAggregate(
        reduce_max_time_min_temperature, "epoch_s bigint, temperature double"
    )
    final_df = grouped.aggregate_by_key(
        sample, ["id"], ["epoch_s", "temperature"], aggregate
    )
    assert_rows_equal(filter_sensor_1(final_df), [(T + 213, 29.7)])
    running_df = traces.running_reduce(
        sample, reduce_max_time_min_temperature, "epoch_s", "temperature"
    )
    assert_rows_equal(
        filter_sensor_1(running_df).where("seq IN (1, 6)"),
        [(1, T + 199, 35.8), (6, T + 208, 32.0)],
    )


def test_moving_average(sample):
    *_, counts, means = zip(*collect_sorted_rows(traces.with_moving_average(sample)))
    assert counts == (1, 1, 1, 1, 2, 3, 3, 3, 2)
    assert means == pytest.approx(
        [35.8, 15.4, 6.7, 38.1, 33.9, 34.666667, 32.633333, 32.266667, 13.4]
    )


def test_boundary_row_belongs_to_next_window(sample):
    stats_df = windows.compute_window_stats(sample, TimeWindows(10))
    assert_rows_equal(
        filter_sensor_1(stats_df),
        [(T + 200, 1, 35.8), (T + 210, 2, 34.1), (T + 220, 2, 30.3)],
    )
    assert_rows_equal(
        stats_df.where("id = 'sensor_6'"), [("sensor_6", T + 210, 2, 13.4)]
    )


def test_windows_with_offset(sample):
    peaks_df = windows.compute_window_peaks(sample, TimeWindows(10, offset_s=7))
    assert_rows_equal(
        filter_sensor_1(peaks_df), [(T + 197, 35.8, T + 206), (T + 207, 36.2, T + 213)]
    )


def test_sliding_session_and_count_windows(sample):
    assert (
        windows.compute_window_peaks(sample, TimeWindows(15, slide_s=5)).count() == 15
    )
    assert_rows_equal(
        filter_sensor_1(windows.compute_session_peaks(sample, gap_s=5)),
        [(T + 199, T + 204, 1, 35.8, T + 199), (T + 206, T + 218, 4, 36.2, T + 213)],
    )
    assert_rows_equal(
        windows.compute_count_window_peaks(sample, size=5),
        [("sensor_1", 1, 36.2, T + 213)],
    )


@pytest.mark.parametrize("delay_s, late", [(60, []), (1, [(9, "late_update")])])
def test_classifies_late_rows(sample, delay_s, late):
    classified_df = lateness.LatenessPolicy(
        TimeWindows(5), delay_s, allowed_s=15
    ).classify(lateness.with_clock(sample))
    assert_rows_equal(
        classified_df.where("timing <> 'on_time'").select("seq", "timing"), late
    )


def test_jump_and_rise_alerts(sample):
    assert alerts.detect_jumps(sample, threshold=10).isEmpty()
    assert_rows_equal(
        alerts.detect_jumps(sample, threshold=5), [(7, "sensor_1", T + 210, 29.7, 36.2)]
    )
    rise_alerts_df = alerts.sustained_rises(sample).drop("armed_s")
    assert_rows_equal(
        rise_alerts_df,
        [("sensor_1", T + 223), ("sensor_7", T + 212), ("sensor_10", T + 215)],
    )
