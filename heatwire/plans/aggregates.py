"""Running, grouped and moving aggregates over the ``readings`` table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from heatwire.functions.aggregates import TopN, Mean, register_aggregate
from heatwire.operators import traces
from heatwire.operators.grouped import accumulate_by_key, aggregate_by_key, top_n_by_key
from heatwire.operators.routing import reshape
from heatwire.operators.timeline import OVERLAP_COL, SLICE_COL, Timeline, running
from heatwire.plans import statements as sql
from heatwire.plans.inputs import Backfill, read_valid_readings
from heatwire.streaming.ordered import running_aggregates

_RUNNING_WINDOW_SQL = "WINDOW so_far AS (PARTITION BY id ORDER BY seq)"


def running_max_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's running maximum temperature and its event time, computed in arrival order."""
    return traces.running_argmax(read_valid_readings(spark, tables))


RUNNING_MAX_SQL = f"""
    SELECT seq, id, max(temperature) OVER so_far AS max_temperature,
           (max((temperature, -seq, epoch_s)) OVER so_far)[3] AS at_epoch_s
    FROM ({sql.VALID_READINGS}) {_RUNNING_WINDOW_SQL}"""


def running_min_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's running minimum temperature and its event time, computed in arrival order."""
    return traces.running_argmin(read_valid_readings(spark, tables))


RUNNING_MIN_SQL = f"""
    SELECT seq, id, min(temperature) OVER so_far AS min_temperature,
           (min((temperature, seq, epoch_s)) OVER so_far)[3] AS at_epoch_s
    FROM ({sql.VALID_READINGS}) {_RUNNING_WINDOW_SQL}"""


def running_min_with_times(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's running minimum temperature with its last-arrived and maximum event times."""
    return _select_min_with_times(
        running(
            read_valid_readings(spark, tables),
            ["id"],
            ["seq"],
            **traces.min_value_max_time_aggs(),
        )
    )


def running_min_with_times_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``running_min_with_times`` on a stream, emitting one row per reading."""
    operator = partial(
        running_aggregates,
        keys=["id"],
        order=["seq"],
        **traces.min_value_max_time_aggs(),
    )
    return _select_min_with_times(Backfill(spark, tables).of_readings(operator).read())


def _select_min_with_times(running_df: DataFrame) -> DataFrame:
    return reshape(
        running_df,
        "seq",
        "id",
        "min_temperature",
        last_epoch_s="epoch_s",
        max_epoch_s="max_epoch_s",
    )


RUNNING_MIN_WITH_TIMES_SQL = f"""
    SELECT seq, id, min(temperature) OVER so_far AS min_temperature, epoch_s AS last_epoch_s,
           max(epoch_s) OVER so_far AS max_epoch_s
    FROM ({sql.VALID_READINGS}) {_RUNNING_WINDOW_SQL}"""


def sensor_count_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's reading count and mean temperature, using a user-defined aggregate in SQL.

    Each task pre-aggregates its own rows, so only accumulators are shuffled and merged.
    """
    readings = read_valid_readings(spark, tables)
    mean = Mean()
    register_aggregate(spark, "mean_temperature", mean)
    statement = "SELECT id, n_rows AS n, mean_temperature(temperature) AS avg_temperature FROM {sensors} GROUP BY id, n"
    return spark.sql(
        statement, sensors=accumulate_by_key(readings, ["id"], "temperature", mean)
    )


COUNT_AND_MEAN_SQL = f"""
    SELECT id, count(*) AS n, avg(temperature) AS avg_temperature FROM ({sql.VALID_READINGS}) GROUP BY id"""


def top_two_per_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's two highest temperatures."""
    return top_n_by_key(
        read_valid_readings(spark, tables), ["id"], [desc("temperature")], 2
    ).select("id", "rank", "temperature")


def top_two_user_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's two highest temperatures, using a user-defined table aggregate."""
    ranked = aggregate_by_key(
        read_valid_readings(spark, tables), ["id"], ["temperature"], TopN(2)
    )
    return reshape(ranked, "id", "rank", temperature="value")


TOP_TWO_SQL = f"""
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY temperature DESC))::INT AS rank, temperature
    FROM ({sql.VALID_READINGS}) QUALIFY rank <= 2"""


def moving_average(spark: SparkSession, tables: str) -> DataFrame:
    """Return the moving count and average over each sensor's last three readings in event-time order."""
    return traces.with_moving_average(
        read_valid_readings(spark, tables), length=3
    ).drop("temperature")


def moving_average_in_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the three-reading moving average with a named SQL window over a view that splits skewed keys."""
    readings = read_valid_readings(spark, tables)
    statement = f"""
        SELECT * EXCEPT ({OVERLAP_COL}) FROM (
            SELECT seq, id, epoch_s, count(*) OVER recent AS n, avg(temperature) OVER recent AS avg_temperature,
                   {OVERLAP_COL}
            FROM {{sliced}}
            WINDOW recent AS (PARTITION BY id, {SLICE_COL} ORDER BY epoch_s, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
        ) WHERE NOT {OVERLAP_COL}"""
    return spark.sql(
        statement,
        sliced=Timeline(readings, ["id"], ["epoch_s", "seq"]).overlapping(readings, 2),
    )


MOVING_AVERAGE_SQL = sql.moving_average(sql.VALID_READINGS)


def smoothed_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Apply exponential smoothing to each sensor's history, using an order-sensitive reducer."""
    return traces.smooth_exponentially(read_valid_readings(spark, tables), weight=0.2)
