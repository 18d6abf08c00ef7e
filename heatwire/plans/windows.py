"""Time, session and count window aggregations over historical data and replayed streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.types import TimestampNTZType

from heatwire.functions.time import utc_seconds
from heatwire.jobs import monitoring
from heatwire.jobs.history import read_rollups, store_rollups
from heatwire.model import FieldMapping, is_usable
from heatwire.operators import windows
from heatwire.operators.resampling import resample
from heatwire.operators.windows import TimeWindows
from heatwire.plans import statements as sql
from heatwire.plans.inputs import (
    RECORDED_TIME_ORDER,
    Backfill,
    read_table,
    read_valid_readings,
)
from heatwire.storage import create_workspace
from heatwire.streaming import ordered, wall_clock, watermarked


def _sessions_sql(source: str) -> str:
    return f"""
        SELECT id, min(epoch_s) AS session_start, max(epoch_s) + 5 AS session_end, count(*) AS n, {sql.PEAK_AGGS}
        FROM (
            SELECT *, count(*) FILTER (pause > 5) OVER (PARTITION BY id ORDER BY epoch_s, seq) AS session_no
            FROM (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s, seq) AS pause
                  FROM ({source}))
        ) GROUP BY id, session_no"""


def tumble_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's peak temperature per 15-second tumbling event-time window."""
    return windows.compute_window_peaks(
        read_valid_readings(spark, tables), TimeWindows(15, offset_s=0)
    )


TUMBLING_PEAKS_SQL = f"""
    SELECT id, {sql.floor_to("epoch_s", 15)} AS window_start, {sql.PEAK_AGGS} FROM ({sql.VALID_READINGS}) GROUP BY ALL"""


def tumble_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's count and mean per 10-second tumbling event-time window."""
    return windows.compute_window_stats(
        read_valid_readings(spark, tables), TimeWindows(10)
    )


def tumble_stats_in_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's count and mean per 10-second tumbling window with Spark SQL."""
    statement = """
        SELECT id, try_add(epoch_s, 10 - pmod(epoch_s, 10)) AS window_end, count(*) AS n,
               avg(temperature) AS avg_temperature
        FROM {readings} GROUP BY id, window_end"""
    return spark.sql(statement, readings=read_valid_readings(spark, tables))


TUMBLING_STATS_SQL = f"""
    SELECT id, {sql.floor_to("epoch_s", 10)} + 10 AS window_end, count(*) AS n, avg(temperature) AS avg_temperature
    FROM ({sql.VALID_READINGS}) GROUP BY ALL"""


def events_daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count and mean of ``events`` per user and UTC day, using a custom field mapping."""
    events_df = read_table(spark, tables, "events")
    fields = FieldMapping(key="user_id", time="ts", value="value")
    to_seconds = (
        utc_seconds
        if events_df.schema["ts"].dataType == TimestampNTZType()
        else unix_seconds
    )
    valid_df = events_df.where(is_usable(fields)).withColumn(
        "ts", to_seconds(col("ts"))
    )
    return windows.compute_window_stats(valid_df, TimeWindows(86_400), fields)


DAILY_EVENT_STATS_SQL = """
    SELECT user_id, epoch(ts::DATE + 1)::BIGINT AS window_end, count(*) AS n, avg(value) AS avg_value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL"""


def sliding_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's peak temperature over 15-second windows that slide every 5 seconds."""
    return windows.compute_window_peaks(
        read_valid_readings(spark, tables), TimeWindows(15, slide_s=5)
    )


SLIDING_PEAKS_SQL = f"""
    SELECT id, {sql.floor_to("epoch_s", 5)} - back AS window_start, {sql.PEAK_AGGS}
    FROM (SELECT *, unnest([0, 5, 10]) AS back FROM ({sql.VALID_READINGS})) GROUP BY ALL"""


def session_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's peak temperature per session window, allowing gaps of up to 5 seconds."""
    return windows.compute_session_peaks(read_valid_readings(spark, tables), gap_s=5)


SESSION_PEAKS_SQL = _sessions_sql(sql.VALID_READINGS)


def count_window_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's peak temperature per count window of five readings, in arrival order."""
    return windows.compute_count_window_peaks(
        read_valid_readings(spark, tables), size=5
    )


def count_window_peak_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Emit a sensor's peak temperature each time a count window of five readings completes."""
    return (
        Backfill(spark, tables)
        .of_readings(partial(ordered.count_window_peaks, size=5))
        .read()
    )


COUNT_WINDOW_PEAKS_SQL = f"""
    SELECT id, window_no, {sql.PEAK_AGGS}
    FROM (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) + 4) // 5 AS window_no
          FROM ({sql.VALID_READINGS}))
    GROUP BY ALL HAVING count(*) = 5"""


def hottest_sensors_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top two sensors by peak temperature in each 10-second window."""
    return windows.top_keys_per_window(
        read_valid_readings(spark, tables), TimeWindows(10), n=2
    )


HOTTEST_SENSORS_SQL = f"""
    SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY max_temperature DESC, id))::INT AS rank,
           id, max_temperature
    FROM (SELECT id, {sql.floor_to("epoch_s", 10)} AS window_start, {sql.PEAK_AGGS}
          FROM ({sql.VALID_READINGS}) GROUP BY ALL)
    QUALIFY rank <= 2"""


def temperature_rollups(spark: SparkSession, tables: str) -> DataFrame:
    """Write each sensor's minute, hour and day rollups to a table and read it back."""
    path = create_workspace(spark).path
    store_rollups(read_valid_readings(spark, tables), path)
    return read_rollups(spark, path)


ROLLUPS_SQL = f"""
    SELECT grain_s, id, {sql.floor_to("epoch_s", "grain_s")} AS window_start, count(*) AS n,
           avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
    FROM (SELECT *, unnest([60, 3600, 86400]) AS grain_s FROM ({sql.VALID_READINGS})) GROUP BY ALL"""


def resample_temperatures(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each sensor's readings to a common 10-second grid, interpolating gaps of up to 60 seconds."""
    return resample(read_valid_readings(spark, tables), step_s=10, max_gap_s=60)


RESAMPLED_TEMPERATURES_SQL = f"""
    WITH points AS (
        SELECT id, epoch_s, arg_max(temperature, seq) AS measured, lead(epoch_s) OVER by_time AS next_s,
               lead(arg_max(temperature, seq)) OVER by_time AS next_measured
        FROM ({sql.VALID_READINGS}) GROUP BY id, epoch_s WINDOW by_time AS (PARTITION BY id ORDER BY epoch_s)
    )
    SELECT id, grid_s, measured + coalesce((next_measured - measured) * (grid_s - epoch_s) / (next_s - epoch_s), 0)
           AS temperature, grid_s > epoch_s AS interpolated
    FROM (SELECT *, unnest(range(epoch_s, if(next_s - epoch_s <= 60, next_s, epoch_s + 1))) AS grid_s FROM points)
    WHERE grid_s % 10 = 0"""


def tumble_stats_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each sensor's count and mean per 10-second window, with a 1-second watermark delay for late data."""
    return (
        Backfill(spark, tables)
        .of_job(partial(monitoring.follow_stats, size_s=10, delay_s=1))
        .read()
    )


ON_TIME_STATS_SQL = f"""
    SELECT id, {sql.floor_to("epoch_s", 10)} + 10 AS window_end, count(*) AS n, avg(temperature) AS avg_temperature
    FROM ({sql.clocked(sql.PARSED_READINGS)}) WHERE clock IS NULL OR clock - 1 < window_end GROUP BY ALL"""


def session_peak_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each sensor's session peaks, with a 60-second watermark delay so late readings can merge sessions."""
    return (
        Backfill(spark, tables)
        .of_readings(partial(watermarked.session_peaks, gap_s=5, delay_s=60))
        .read()
    )


ON_TIME_SESSIONS_SQL = _sessions_sql(sql.filter_within_delay(sql.VALID_READINGS, 60))


def moving_average_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream a three-reading moving average in event-time order, accepting readings up to 1 second out of order."""
    output_log = Backfill(spark, tables).of_job(
        partial(monitoring.follow_moving_means, length=3, delay_s=1)
    )
    return output_log.read().drop("temperature")


ON_TIME_MOVING_AVERAGE_SQL = sql.moving_average(
    sql.filter_within_delay(sql.PARSED_READINGS, 1)
)


def arrival_window_peak_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each sensor's peak temperature per 15-second window of recorded processing time."""
    return (
        Backfill(spark, tables)
        .of_lines(partial(watermarked.arrival_peaks, size_s=15), RECORDED_TIME_ORDER)
        .read()
    )


ARRIVAL_PEAKS_SQL = f"""
    SELECT id, to_timestamp({sql.floor_to("epoch_us(arrived_at)", 15_000_000)} // 1000000) AS window_start, {sql.PEAK_AGGS}
    FROM ({sql.PARSED_READINGS}) GROUP BY ALL"""


def window_peak_live_clock(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each sensor's peak temperature per 15-second wall-clock window. Blocks until the last window closes."""
    return (
        Backfill(spark, tables)
        .of_lines(partial(wall_clock.window_peaks, size_s=15))
        .read()
    )
