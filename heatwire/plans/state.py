"""Stateful streaming queries keyed by sensor: value, list, map and reducing state, timers and changelogs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, max_by

from heatwire.functions.aggregates import (
    TopN,
    Mean,
    ReduceAggregate,
    register_aggregate,
)
from heatwire.functions.time import try_shift_time
from heatwire.operators.fold import Fold
from heatwire.operators.grouped import extremes
from heatwire.operators.routing import reshape
from heatwire.plans import statements as sql
from heatwire.plans.inputs import Backfill
from heatwire.sinks.files import BatchLog
from heatwire.streaming import event_order, keyed, ordered
from heatwire.streaming.sql import aggregate_changelog


class PreviousTemperatureProcess(Fold):
    """Keeps each sensor's last temperature in state and emits it with the next reading."""

    inputs = ("temperature",)
    state = "remembered double"
    output = "temperature double, prev_temperature double"

    def step(self, state, temperature):
        return (temperature,), [(temperature, state[0] if state else None)]

    def merge(self, earlier, later):
        return later


def previous_temperature_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Add the sensor's previous temperature to each streamed reading, using a custom stateful function."""
    output_log = Backfill(spark, tables).of_readings(
        partial(ordered.process, logic=PreviousTemperatureProcess())
    )
    return output_log.read().select("seq", "id", "temperature", "prev_temperature")


PREVIOUS_TEMPERATURE_SQL = f"""
    SELECT seq, id, temperature, prev_temperature FROM ({sql.with_previous(sql.VALID_READINGS)})"""


def recent_temperatures_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's last five temperatures in arrival order, using list state."""
    output_log = Backfill(spark, tables).of_readings(partial(keyed.recent_values, n=5))
    return reshape(output_log.read_current("id"), "id", temperatures="recent")


RECENT_TEMPERATURES_SQL = f"""
    SELECT id, list_reverse(arg_max(temperature, seq, 5)) AS temperatures FROM ({sql.VALID_READINGS}) GROUP BY id"""


def hourly_last_temperature_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's last-arrived temperature per event-time hour, using map state."""
    last_value_by_hour = partial(
        keyed.last_value_by_period, period_s=3_600, name="hour_start"
    )
    return _replay_updates(spark, tables, last_value_by_hour).read_current(
        "id", "hour_start"
    )


HOURLY_LAST_TEMPERATURE_SQL = f"""
    SELECT id, {sql.floor_to("epoch_s", 3600)} AS hour_start, arg_max(temperature, seq) AS temperature
    FROM ({sql.VALID_READINGS}) GROUP BY ALL"""


def reduce_sensor_state_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's maximum event time and minimum temperature from a stream, using a custom reducer."""

    def reduce_max_time_min_temperature(left, right):
        return max(left.epoch_s, right.epoch_s), min(
            left.temperature, right.temperature
        )

    aggregate = ReduceAggregate(
        reduce_max_time_min_temperature, "epoch_s bigint, temperature double"
    )
    reduce_by_sensor = partial(
        keyed.current_aggregate,
        keys=["id"],
        inputs=["epoch_s", "temperature"],
        aggregate=aggregate,
    )
    latest_df = _replay_updates(spark, tables, reduce_by_sensor).read_current("id")
    return reshape(
        latest_df, "id", max_epoch_s="epoch_s", min_temperature="temperature"
    )


MAX_TIME_MIN_TEMPERATURE_SQL = f"""
    SELECT id, max(epoch_s) AS max_epoch_s, min(temperature) AS min_temperature
    FROM ({sql.VALID_READINGS}) GROUP BY id"""


def sensor_extremes_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's maximum and minimum temperatures and their event times, as last emitted by a stream."""
    return _replay_updates(spark, tables, extremes).read_current("id")


EXTREMES_SQL = f"""
    SELECT id, max(temperature) AS max_temperature, first(epoch_s ORDER BY temperature DESC, seq) AS max_at_s,
           min(temperature) AS min_temperature, first(epoch_s ORDER BY temperature, seq) AS min_at_s
    FROM ({sql.VALID_READINGS}) GROUP BY id"""


def sensors_per_band_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Count the sensors in each ten-degree band, based on their latest reading at the end of the stream."""
    band_counts = (
        Backfill(spark, tables)
        .of_readings(partial(keyed.keys_per_band, width=10.0))
        .read_current("band_low")
    )
    return reshape(band_counts.where(col("n") > 0), "band_low", n_sensors="n")


SENSORS_PER_BAND_SQL = f"""
    SELECT floor(temperature / 10) * 10 AS band_low, count(*) AS n_sensors
    FROM (SELECT arg_max(temperature, seq) AS temperature FROM ({sql.VALID_READINGS}) GROUP BY id) GROUP BY ALL"""


def event_timers_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Register a per-sensor event-time timer for one minute after each reading and return the fired timers."""
    operator = partial(
        event_order.event_timers,
        on_readings=lambda readings: readings.select(
            "id", try_shift_time(readings.epoch_s, 60).alias("due_s")
        ),
        on_timers=lambda timers: reshape(timers, "id", fired_s="due_s"),
        delay_s=60,
    )
    return Backfill(spark, tables).of_readings(operator).read()


FIRED_TIMERS_SQL = f"SELECT DISTINCT id, epoch_s + 60 AS fired_s FROM ({sql.filter_within_delay(sql.VALID_READINGS, 60)})"


def mean_changelog_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the add/retract changelog of each sensor's running mean, using a user-defined aggregate."""
    changelog = Backfill(spark, tables).of_lines(
        partial(ordered.aggregate_changes, aggregate=Mean())
    )
    return reshape(changelog.read(), "seq", "id", "is_add", avg_temperature="mean")


MEAN_CHANGES_SQL = sql.mean_changes(sql.PARSED_READINGS)


def user_aggregate_sql_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run a user-defined aggregate in streaming SQL and return each sensor's final mean and add/retract counts."""
    register_aggregate(spark, "mean_temperature", Mean())
    statement = "SELECT id, mean_temperature(temperature) AS avg_temperature FROM live_readings GROUP BY id"
    operator = partial(
        aggregate_changelog, view="live_readings", sql=statement, aggregate=Mean()
    )
    changelog_df = Backfill(spark, tables).of_lines(operator).read()
    return changelog_df.groupBy("id").agg(
        max_by("avg_temperature", "change_no").alias("avg_temperature"),
        count_if("is_add").alias("n_added"),
        count_if(~col("is_add")).alias("n_retracted"),
    )


def top_two_changelog_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the add/retract changelog of each sensor's top two temperatures, using a user-defined table aggregate."""
    changelog = Backfill(spark, tables).of_lines(
        partial(ordered.aggregate_changes, aggregate=TopN(2))
    )
    return reshape(changelog.read(), "seq", "id", "rank", "is_add", temperature="value")


TOP_TWO_CHANGES_SQL = f"""
    WITH leaders AS (
        SELECT seq, id, max(temperature, 2) OVER (PARTITION BY id ORDER BY seq) AS best FROM ({sql.PARSED_READINGS})
    ), changed AS (
        SELECT seq, id, rank, best[rank] AS added,
               lag(best[rank]) OVER (PARTITION BY id, rank ORDER BY seq) AS retracted
        FROM (SELECT *, unnest([1, 2]) AS rank FROM leaders) QUALIFY added IS DISTINCT FROM retracted
    )
    SELECT seq, id, rank, true AS is_add, added AS temperature FROM changed
    UNION ALL
    SELECT seq, id, rank, false, retracted FROM changed WHERE retracted IS NOT NULL"""


def _replay_updates(
    spark: SparkSession, tables: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> BatchLog:
    """Replay the valid readings through a keyed aggregation and return the log of updated rows."""
    backfill = Backfill(spark, tables)
    return backfill.of_readings(
        lambda readings, *output_args: keyed.write_update_stream(
            aggregate_fn(readings), *output_args
        )
    )
