"""Operator tests on small inputs with hand-computed expected results."""

import pytest

from heatwire.functions.aggregates import TopN, Mean, register_aggregate
from heatwire.functions.user import (
    make_predicate_udf,
    make_scalar_udf,
    make_table_function,
)
from heatwire.model import FieldMapping
from heatwire.operators import alerts, lateness, routing, traces, windows
from heatwire.operators.changelog import build_changelog, build_count_changelog
from heatwire.operators.windows import TimeWindows
from tests.support import assert_rows_equal, create_df, create_readings_df


def test_sliding_windows_with_size_not_a_multiple_of_slide(spark):
    peaks = windows.compute_window_peaks(
        create_readings_df(spark, [("a", -4, 1.0), ("b", -3, 2.0)]),
        TimeWindows(7, slide_s=5),
    )
    assert_rows_equal(
        peaks, [("a", -10, 1.0, -4), ("a", -5, 1.0, -4), ("b", -5, 2.0, -3)]
    )


@pytest.mark.parametrize("size_s, slide_s", [(0, None), (5, 0), (5, 6)])
def test_invalid_window_size_or_slide_is_rejected(size_s, slide_s):
    with pytest.raises(ValueError):
        TimeWindows(size_s, slide_s)


def test_session_can_span_multiple_time_buckets(spark):
    timestamps = [*range(-20_000, 20_001, 5), 20_006]
    sessions = windows.compute_session_peaks(
        create_readings_df(spark, [("a", ts, 1.0) for ts in timestamps]), gap_s=5
    )
    assert_rows_equal(
        sessions,
        [
            ("a", -20_000, 20_005, 8_001, 1.0, 20_000),
            ("a", 20_006, 20_011, 1, 1.0, 20_006),
        ],
    )


def test_operators_accept_custom_column_names(spark):
    trades = create_df(
        spark,
        [(7, 1, 2.0, 10), (7, 3, 9.0, 20)],
        "stock int, at bigint, price double, no bigint",
    )
    peaks = windows.compute_count_window_peaks(
        trades, 2, FieldMapping(key="stock", time="at", value="price", order="no")
    )
    assert peaks.first().asDict() == {
        "stock": 7,
        "window_no": 1,
        "max_price": 9.0,
        "last_at": 3,
    }


def test_jump_threshold_is_exclusive_and_argmax_keeps_first_tie(spark):
    df = create_readings_df(
        spark,
        [
            ("a", 30, 20.0),
            ("a", 10, 30.0),
            ("a", 20, 30.0),
            ("a", 15, 19.5),
            ("b", 5, 99.0),
        ],
    )
    assert_rows_equal(alerts.detect_jumps(df), [(4, "a", 15, 19.5, 30.0)])
    assert_rows_equal(traces.running_argmax(df).where("seq = 4"), [(4, "a", 30.0, 10)])


def test_window_fires_then_updates_on_late_data_until_expired(spark):
    initial_rows = [("a", 100, 1.0), ("a", 103, 5.0), ("b", 165, 2.0), ("a", 101, 7.0)]
    df = create_readings_df(
        spark,
        [
            *initial_rows,
            ("b", 179, 2.0),
            ("a", 104, 3.0),
            ("b", 180, 2.0),
            ("a", 102, 9.0),
        ],
    )
    policy = lateness.LatenessPolicy(TimeWindows(5), delay_s=60, allowed_s=15)
    assert_rows_equal(
        lateness.compute_window_firings(df, policy)
        .where("id = 'a'")
        .drop("id", "window_start"),
        [
            (1, "on_time", 5.0, 103),
            (2, "late_update", 7.0, 101),
            (3, "late_update", 7.0, 104),
        ],
    )
    assert_rows_equal(
        lateness.filter_expired(policy.classify(lateness.with_clock(df))),
        [(8, "a", 102, 9.0, 100, 120)],
    )


def test_sustained_rises(spark):
    readings_by_key = {
        "arms again": [(0, 1.0), (4, 2.0), (11, 3.0)],
        "fall cancels": [(0, 5.0), (6, 4.0), (8, 6.0)],
        "equal changes nothing": [(0, 5.0), (5, 5.0), (20, 5.0)],
        "fall at the deadline": [(0, 5.0), (10, 4.0)],
        "starts below zero": [(0, -3.0)],
    }
    df = create_readings_df(
        spark,
        [(key, *row) for key, readings in readings_by_key.items() for row in readings],
    )
    assert_rows_equal(
        alerts.sustained_rises(df),
        [
            ("arms again", 0, 10),
            ("arms again", 11, 21),
            ("fall cancels", 8, 18),
            ("equal changes nothing", 0, 10),
        ],
    )


def test_nan_is_not_above_threshold(spark):
    assert routing.keep(
        create_readings_df(spark, [("a", 1, float("nan"))]), routing.is_above(30)
    ).isEmpty()


def test_predicate_scalar_and_table_udfs(spark):
    df = create_df(spark, [("ab",), ("ab",), ("c",), ("skip",), (None,)], "id string")
    filtered_df = routing.keep(df, "id <> 'skip' OR id IS NULL")
    assert (
        routing.keep(
            filtered_df, lambda row: make_predicate_udf(lambda text: text < "b")(row.id)
        ).count()
        == 2
    )
    lengths_df = routing.with_derived_column(
        filtered_df, "n", make_scalar_udf(len, "int"), "id"
    )
    assert_rows_equal(lengths_df, [("ab", 2), ("ab", 2), ("c", 1), (None, None)])
    exploded_df = routing.expand(
        filtered_df,
        make_table_function(
            lambda text: ((letter,) for letter in text[1:]), "letter string"
        ),
        "id",
    )
    assert_rows_equal(exploded_df, [("ab", 0, "b"), ("ab", 0, "b")])


def test_registered_aggregate_ignores_nulls(spark):
    register_aggregate(spark, "my_mean", Mean())
    values_sql = "VALUES ('a', 1D), ('a', NULL), ('a', 4D), ('b', NULL) AS t(id, x)"
    assert_rows_equal(
        spark.sql(f"SELECT id, my_mean(x) FROM {values_sql} GROUP BY id"),
        [("a", 2.5), ("b", None)],
    )


def test_changelog_emits_retractions_before_replacements(spark):
    df = create_readings_df(spark, [("a", 0, value) for value in (5.0, 5.0, 1.0, 9.0)])
    assert [row[1:] for row in build_changelog(df, TopN(2)).collect()] == [
        (1, True, 1, 5.0),
        (2, True, 2, 5.0),
        (4, False, 1, 5.0),
        (4, True, 1, 9.0),
    ]


def test_mean_of_constant_values_does_not_drift(spark):
    df = spark.range(300_000).selectExpr(
        "id AS seq", "'a' AS id", "12345.6D AS temperature"
    )
    assert_rows_equal(build_changelog(df, Mean()), [("a", 0, True, 12345.6)])


def test_count_changelog_alternates_retract_and_add_across_ranges(spark):
    counts = create_df(
        spark,
        [("a", 2, 20_000), ("idle", 4, 4)],
        "id string, n_before bigint, n_after bigint",
    )
    changes = (
        build_count_changelog(counts)
        .orderBy("change_no")
        .select("n", "is_add")
        .collect()
    )
    assert changes == [
        change for n in range(3, 20_001) for change in ((n - 1, False), (n, True))
    ]
