"""Reports, approximate statistics and models for the sensor fleet in ``readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwire.operators import profiles
from heatwire.operators.baselines import compute_clipped_baselines
from heatwire.operators.clusters import cluster_points
from heatwire.operators.forecast import backtest
from heatwire.operators.routing import reshape
from heatwire.operators.windows import TimeWindows
from heatwire.plans import statements as sql
from heatwire.plans.inputs import read_table, read_valid_readings


def sensor_health_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each sensor's mean and last temperature and its total, invalid, high, jump and out-of-order counts."""
    return profiles.build_health_report(read_table(spark, tables, "readings"))


HEALTH_REPORT_SQL = f"""
    WITH usable AS (
        SELECT *, max(epoch_s) OVER (PARTITION BY id ORDER BY seq) AS newest_s
        FROM ({sql.with_previous(sql.VALID_READINGS)})
    )
    SELECT readings.id, count(*) AS n_rows, count(*) - count(usable.id) AS n_unusable,
           avg(usable.temperature) AS avg_temperature, arg_max(usable.temperature, seq) AS last_temperature,
           count(*) FILTER (usable.temperature > 30) AS n_high,
           count(*) FILTER (abs(usable.temperature - prev_temperature) > 10) AS n_jumps,
           count(*) FILTER (usable.epoch_s < newest_s) AS n_out_of_order
    FROM readings LEFT JOIN usable USING (seq) WHERE readings.id IS NOT NULL GROUP BY readings.id"""


def approx_active_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate distinct count of sensors reporting in each minute."""
    counts_per_minute = profiles.estimate_active_keys(
        read_valid_readings(spark, tables), TimeWindows(60)
    )
    return reshape(
        counts_per_minute,
        "window_start",
        n_readings="n_rows",
        approx_sensors="approx_keys",
    )


def approx_temperature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each sensor's p50, p95 and p99 temperatures, for choosing alert thresholds."""
    return profiles.estimate_quantiles(
        read_valid_readings(spark, tables), {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def clipped_sensor_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's baseline temperature and range after clipping outliers (spikes and fault values)."""
    return compute_clipped_baselines(read_valid_readings(spark, tables), deviations=3)


def sensor_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster sensors by mean temperature and volatility into four groups that can share thresholds."""
    points = profiles.compute_mean_and_volatility(read_valid_readings(spark, tables))
    return cluster_points(points, ["avg_temperature", "avg_step"], k=4)


def next_temperature_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest 20% of readings with temperatures predicted by a model trained on the earlier 80%."""
    return backtest(read_valid_readings(spark, tables), training_percent=80)
