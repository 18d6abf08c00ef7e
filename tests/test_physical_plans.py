"""Tests for physical plan properties that affect query performance on a cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest

from heatwire.plans import (
    aggregates,
    alerts,
    fleet,
    lateness,
    routing,
    topics,
    user_functions,
    windows,
    words,
)


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (routing.warm_readings, 0),
        (routing.split_and_union, 0),
        (routing.warning_healthy_status, 0),
        (user_functions.hash_sensor_ids, 0),
        (lateness.watermark_trace, 0),
        (lateness.ascending_time_violations, 0),
        (windows.tumble_stats, 1),
        (windows.sliding_peak, 1),
        (aggregates.top_two_per_sensor, 1),
        (aggregates.moving_average, 1),
        (alerts.jump_alert, 1),
        (topics.topic_delivery_audit, 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, tables, query, shuffles
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(query(spark, tables)), re.MULTILINE
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [name for name in operators if re.search("Python|Arrow|Pandas", name)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    plan = get_physical_plan(routing.warm_readings(spark, tables))
    assert "GreaterThan(temperature,20.0)" in plan and "arrived_at" not in plan


def test_filters_do_not_duplicate_split_expression(spark, tables):
    assert (
        get_physical_plan(routing.filter_hot_readings(spark, tables)).count("split(")
        == 1
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, tables):
    assert re.search(
        r"row_number\(\), 2, Partial",
        get_physical_plan(aggregates.top_two_per_sensor(spark, tables)),
    )


@pytest.mark.parametrize(
    "query",
    [
        words.running_word_count,
        aggregates.running_max_reading,
        aggregates.moving_average_in_sql,
        windows.count_window_peak,
        alerts.jump_alerts_with_context,
        fleet.sensor_health_report,
    ],
)
def test_windows_over_skewed_keys_are_partitioned_by_slice(
    spark, tiny_slices, tables, query
):
    plan = get_physical_plan(query(spark, tables))
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert window_specs and all("_slice" in spec for spec in window_specs)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "query, scans, shuffles",
    [
        (alerts.jump_alert, 2, 3),
        (aggregates.moving_average, 2, 4),
        (alerts.rise_alert, 4, 9),
    ],
)
def test_sliced_plan_has_expected_scans_and_shuffles_and_no_python_udfs(
    spark, tiny_slices, tables, query, scans, shuffles
):
    plan = get_physical_plan(query(spark, tables))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == scans
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Arrow|Pandas", plan)
