"""Tests for queries with no SQL equivalent, using brute-force results, error bounds and holdout accuracy."""

import random
import statistics
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from heatwire.operators.baselines import compute_clipped_baselines
from heatwire.operators.clusters import cluster_points
from heatwire.operators.forecast import backtest
from heatwire.operators.profiles import estimate_active_keys, estimate_quantiles
from heatwire.operators.windows import TimeWindows
from heatwire.plans import aggregates, alerts, fleet, ingest, statements, windows, words
from heatwire.session import MIN_REPLAY_BATCHES, MIN_SLICE_ROWS
from heatwire.streaming.frequent import track_frequent_items
from tests.support import (
    assert_rows_equal,
    create_df,
    create_readings_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["tables", "awkward_tables"])
def any_tables(request, configure):
    configure(MIN_SLICE_ROWS, 20)
    return request.getfixturevalue(request.param)


def load_valid_readings(tables) -> pd.DataFrame:
    return run_sql(f"{statements.VALID_READINGS} ORDER BY seq", tables).to_pandas()


def test_smoothing_matches_pandas_ewm(spark, any_tables):
    readings = load_valid_readings(any_tables)
    smoothed = readings.groupby("id").temperature.transform(
        lambda values: values.ewm(alpha=0.2, adjust=False).mean()
    )
    assert_rows_equal(
        aggregates.smoothed_temperature(spark, any_tables),
        zip(readings.seq, readings.id, smoothed),
    )


def compute_expected_clipped_stats(values):
    inliers, iterations = list(values), 0
    while len(inliers) > 1:
        mean, max_deviation = (
            statistics.fmean(inliers),
            3 * statistics.stdev(inliers) + 1e-9,
        )
        next_inliers = [
            value for value in inliers if abs(value - mean) <= max_deviation
        ]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        statistics.fmean(inliers),
        min(inliers),
        max(inliers),
        iterations,
    )


def test_baselines_match_reference_sigma_clipping(spark, any_tables):
    expected = [
        (sensor, *compute_expected_clipped_stats(values))
        for sensor, values in load_valid_readings(any_tables).groupby("id").temperature
    ]
    assert_rows_equal(fleet.clipped_sensor_baseline(spark, any_tables), expected)


@pytest.mark.parametrize("most_values_in_a_task", [0, 1_000])
def test_baselines_remove_outliers_across_magnitudes(
    spark, configure, tiny_arrow_batches, most_values_in_a_task
):
    configure(MIN_SLICE_ROWS, most_values_in_a_task)
    temperatures_by_sensor = {
        "layers": [20.0, 20.1] * 15 + [1e3, -1e6, 1e9, 1e15],
        "equal": [0.1] * 30,
        "one": [7.0],
    }
    df = create_readings_df(
        spark,
        [
            (sensor, 0, value)
            for sensor, values in temperatures_by_sensor.items()
            for value in values
        ],
    )
    assert_rows_equal(
        compute_clipped_baselines(df),
        [
            (sensor, *compute_expected_clipped_stats(values))
            for sensor, values in temperatures_by_sensor.items()
        ],
    )


def test_clustering_converges(spark, any_tables):
    result = fleet.sensor_clusters(spark, any_tables).toPandas()
    temperatures_by_sensor = load_valid_readings(any_tables).groupby("id").temperature
    avg_steps = temperatures_by_sensor.agg(
        lambda values: values.diff().abs().mean()
    ).fillna(0)
    assert_rows_equal(
        zip(result.id, result.avg_temperature, result.avg_step),
        zip(avg_steps.index, temperatures_by_sensor.mean(), avg_steps),
    )

    points = result[["avg_temperature", "avg_step"]]
    centroids = points.groupby(result.cluster_no).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.avg_temperature.is_monotonic_increasing
    )
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances[np.arange(len(points)), result.cluster_no - 1].sum()
        <= 1.01 * squared_distances.min(axis=1).sum()
    )


@pytest.mark.parametrize("distinct", [[], [0.0], [0.1, 0.7], [-1.0, 0.0, 0.1, 1e6]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    points_df = create_df(spark, [(x, 0.0) for x in distinct] * 7, "x double, y double")
    assert_rows_equal(
        cluster_points(points_df, ["x", "y"], k=4),
        [(x, 0.0, cluster_no) for cluster_no, x in enumerate(distinct, 1)] * 7,
    )


def test_forecast_outperforms_last_value_baseline(spark, tables):
    readings = load_valid_readings(tables)
    readings["repeated"] = readings.groupby("id").temperature.shift()
    holdout = readings[
        (readings.index >= len(readings) * 4 // 5)
        & (readings.groupby("id").cumcount() >= 3)
    ]
    predictions = (
        fleet.next_temperature_forecast(spark, tables).toPandas().sort_values("seq")
    )
    assert list(predictions.seq) == list(holdout.seq) and list(
        predictions.temperature
    ) == list(holdout.temperature)
    error = np.linalg.norm(predictions.predicted - predictions.temperature)
    assert error <= 0.95 * np.linalg.norm(holdout.repeated - holdout.temperature)


def test_forecast_has_no_leakage_from_current_or_future_readings(spark, tiny_slices):
    rng = random.Random(3)
    original_rows = [(rng.choice("ab"), 0, rng.gauss(20, 5)) for _ in range(100)]
    perturbed_rows = original_rows[:89] + [
        (sensor, 0, 1e308) for sensor, _, _ in original_rows[89:]
    ]
    original_df, perturbed_df = (
        backtest(create_readings_df(spark, rows)).select("seq", "predicted")
        for rows in (original_rows, perturbed_rows)
    )
    assert_rows_equal(
        perturbed_df.where("seq <= 90"),
        collect_sorted_rows(original_df.where("seq <= 90")),
    )
    assert np.isfinite(perturbed_df.toPandas().predicted).sum() == 20


def test_no_forecast_without_history(spark):
    assert backtest(create_readings_df(spark, [])).isEmpty()
    assert_rows_equal(
        backtest(
            create_readings_df(
                spark, [("a", 0, value) for value in (1.0, 9.0, 2.0, 3.0)]
            )
        ),
        [(4, "a", 3.0, 2.0)],
    )


def test_active_sensor_estimate_is_exact_at_low_cardinality(spark, any_tables):
    readings = load_valid_readings(any_tables)
    counts_by_minute = readings.groupby(readings.epoch_s // 60 * 60).id.agg(
        ["size", "nunique"]
    )
    assert_rows_equal(
        fleet.approx_active_sensors(spark, any_tables), counts_by_minute.itertuples()
    )


def test_active_sensor_estimate_ignores_duplicates_at_high_cardinality(spark):
    unique_df = spark.range(200_000).selectExpr("string(id) AS id", "0L AS epoch_s")
    duplicated_df = unique_df.union(unique_df.coalesce(1))
    estimate, estimate_with_duplicates = (
        estimate_active_keys(df, TimeWindows(60)).first().approx_keys
        for df in (unique_df, duplicated_df)
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.05)


def assert_rank_error(values, quantile, estimate):
    assert estimate in values
    assert (values < estimate).mean() <= quantile + 0.005 and (
        values <= estimate
    ).mean() >= quantile - 0.005


def test_quantiles_are_within_rank_error_bound(spark, any_tables):
    temperatures_by_sensor = dict(
        list(load_valid_readings(any_tables).groupby("id").temperature)
    )
    estimates = fleet.approx_temperature_quantiles(spark, any_tables).collect()
    assert {row.id: row.n for row in estimates} == {
        sensor: len(values) for sensor, values in temperatures_by_sensor.items()
    }
    for row in estimates:
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert_rank_error(
                temperatures_by_sensor[row.id].to_numpy(), quantile, estimate
            )


def test_skewed_key_quantiles_are_within_rank_error_bound(spark):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "'a' AS id", "sqrt(id) AS temperature"
    )
    assert_rank_error(
        np.sqrt(np.arange(300_000)),
        0.99,
        estimate_quantiles(df, {"p99": 0.99}).first().p99,
    )


def assert_frequent_items(estimates: dict, exact_counts: dict, one_in: int):
    threshold = sum(exact_counts.values()) / one_in
    assert {
        item for item, n in exact_counts.items() if n > threshold
    } <= estimates.keys()
    assert all(
        exact_counts[item] >= threshold / 2
        and abs(n - exact_counts[item]) <= threshold / 2
        for item, n in estimates.items()
    )


def test_frequent_word_counts_are_within_error_bound(spark, any_tables):
    estimates = dict(
        collect_sorted_rows(words.approx_frequent_words_stream(spark, any_tables))
    )
    assert_frequent_items(
        estimates,
        dict(collect_sorted_rows(run_sql(words.WORD_COUNT_SQL, any_tables))),
        one_in=1000,
    )


def test_frequent_items_state_is_bounded(feed):
    exact_counts = Counter()
    batches = [
        ["only"] * 3,
        [f"{n}" for n in range(40) for _ in range(n % 4)] + ["steady"] * 2,
        ["steady"] * 21,
    ]
    with track_frequent_items(
        feed.stream(), "id", feed.sink, feed.checkpoint, one_in=4
    ) as job:
        for items in batches:
            exact_counts.update(items)
            feed.land(*[f"{item},0,0" for item in items])
            job.catch_up()
            assert_frequent_items(dict(feed.take()), exact_counts, one_in=4)
            assert len(feed.carried("summary")) <= 9


def test_wall_clock_windows_cover_entire_feed(spark, awkward_tables):
    peaks_df = windows.window_peak_live_clock(spark, awkward_tables)
    overall_peaks_df = peaks_df.groupBy("id").agg(
        F.max("max_temperature"), max_by("last_epoch_s", "window_start")
    )
    expected_sql = f"SELECT id, {statements.PEAK_AGGS} FROM ({statements.PARSED_READINGS}) GROUP BY id"
    assert_rows_equal(
        overall_peaks_df, collect_sorted_rows(run_sql(expected_sql, awkward_tables))
    )


def test_wall_clock_rise_alerts_fire_when_last_change_is_an_increase(
    spark, configure, tiny_slices, awkward_tables
):
    configure(MIN_REPLAY_BATCHES, 1)
    expected_sql = f"""
        SELECT id FROM (SELECT *, temperature - coalesce(prev_temperature, 0) AS move
                        FROM ({statements.with_previous(statements.PARSED_READINGS)}))
        WHERE move <> 0 GROUP BY id HAVING arg_max(move, seq) > 0"""
    alerts_df = alerts.rise_alert_live_clock(spark, awkward_tables)
    assert_rows_equal(
        alerts_df.select("id"),
        collect_sorted_rows(run_sql(expected_sql, awkward_tables)),
    )


def test_processing_time_is_between_run_start_and_end(spark, awkward_tables):
    started_at = datetime.now(UTC)
    timestamped_rows = collect_sorted_rows(
        ingest.processing_time_table(spark, awkward_tables)
    )
    assert all(started_at <= row[-1] <= datetime.now(UTC) for row in timestamped_rows)
    assert_rows_equal(
        [row[:-1] for row in timestamped_rows],
        collect_sorted_rows(run_sql(ingest.INGESTED_READINGS_SQL, awkward_tables)),
    )
