"""Alerts for temperature jumps, sustained rises, sensor inactivity and high temperatures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatwire.jobs import monitoring
from heatwire.operators import alerts
from heatwire.plans import statements as sql
from heatwire.plans.inputs import (
    RECORDED_TIME_ORDER,
    Backfill,
    table_path,
    read_valid_readings,
)
from heatwire.sinks import Sink
from heatwire.sinks.files import BatchLog
from heatwire.streaming import alerts as live_alerts
from heatwire.streaming import watermarked
from heatwire.streaming.job import Job
from heatwire.streaming.process import MAIN_OUTPUT, process_in_event_time

_JUMP_COLUMNS = ["seq", "id", "prev_temperature", "temperature"]


def _jumps_sql(source: str) -> str:
    return f"SELECT * FROM ({sql.with_previous(source)}) WHERE abs(temperature - prev_temperature) > 10"


def _rises_sql(source: str, time_col: str, interval: str, suffix: str) -> str:
    """Build the SQL for sustained-rise alerts.

    A timer starts on the first rise after each fall, and again on the first rise after each timer
    expires, until the next fall.
    """
    return f"""
        WITH RECURSIVE moves AS (
            SELECT id, seq, {time_col} AS t,
                   temperature - lag(temperature, 1, 0) OVER (PARTITION BY id ORDER BY {time_col}, seq) AS move
            FROM ({source})
        ), runs AS (
            SELECT *, count(*) FILTER (move < 0) OVER (PARTITION BY id ORDER BY t, seq) AS run FROM moves
        ), armed AS (
            SELECT id, run, min(t) AS t FROM runs WHERE move > 0 GROUP BY ALL
            UNION ALL
            SELECT id, run, min(runs.t) FROM armed JOIN runs USING (id, run)
            WHERE move > 0 AND runs.t > armed.t + {interval} GROUP BY ALL
        )
        SELECT id, t AS armed_{suffix}, t + {interval} AS fired_{suffix} FROM armed
        WHERE NOT EXISTS (
            SELECT 1 FROM runs
            WHERE runs.id = armed.id AND runs.run = armed.run + 1 AND runs.t <= armed.t + {interval})"""


def jump_alert(spark: SparkSession, tables: str) -> DataFrame:
    """Detect changes of more than ten degrees between a sensor's consecutive stored readings, in arrival order."""
    return alerts.detect_jumps(read_valid_readings(spark, tables), threshold=10).select(
        *_JUMP_COLUMNS
    )


JUMPS_SQL = f"SELECT {', '.join(_JUMP_COLUMNS)} FROM ({_jumps_sql(sql.VALID_READINGS)})"


def jump_alert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the jump alerts from a streaming job that is restarted halfway."""
    backfill = Backfill(spark, tables, restart=True)
    return (
        backfill.of_job(partial(monitoring.watch_jumps, threshold=10))
        .read()
        .select(*_JUMP_COLUMNS)
    )


LINE_JUMPS_SQL = (
    f"SELECT {', '.join(_JUMP_COLUMNS)} FROM ({_jumps_sql(sql.PARSED_READINGS)})"
)


def jump_alerts_with_context(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each jump alert with its sensor's reading count and mean over the preceding minute, for triage."""
    readings = read_valid_readings(spark, tables)
    return alerts.with_lookback(
        alerts.detect_jumps(readings).drop("prev_temperature"), readings, span_s=60
    )


JUMPS_WITH_CONTEXT_SQL = f"""
    SELECT jump.seq, jump.id, jump.epoch_s, jump.temperature,
           count(earlier.seq) AS n_before, avg(earlier.temperature) AS avg_before
    FROM ({_jumps_sql(sql.VALID_READINGS)}) jump
    LEFT JOIN ({sql.VALID_READINGS}) earlier
      ON earlier.id = jump.id AND earlier.epoch_s BETWEEN jump.epoch_s - 60 AND jump.epoch_s - 1
    GROUP BY ALL"""


def rise_alert(spark: SparkSession, tables: str) -> DataFrame:
    """Detect rises in stored readings that are not followed by a fall within ten seconds of event time."""
    return alerts.sustained_rises(read_valid_readings(spark, tables), interval_s=10)


RISES_SQL = _rises_sql(sql.VALID_READINGS, "epoch_s", "10", "s")


def rise_alert_event_time_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Detect sustained rises in event time on a stream that is up to a minute out of order."""
    return (
        Backfill(spark, tables)
        .of_readings(partial(live_alerts.rise_alerts, interval_s=10, delay_s=60))
        .read()
    )


ON_TIME_RISES_SQL = _rises_sql(
    sql.filter_within_delay(sql.VALID_READINGS, 60), "epoch_s", "10", "s"
)


def rise_alert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Detect sustained rises on a stream, using each line's recorded processing time."""
    job = partial(monitoring.watch_rises, interval_s=10, clock="arrival")
    return Backfill(spark, tables).of_job(job, RECORDED_TIME_ORDER).read()


ARRIVAL_RISES_SQL = _rises_sql(
    sql.PARSED_READINGS, "arrived_at", "INTERVAL 10 SECOND", "at"
)


def rise_alert_live_clock(spark: SparkSession, tables: str) -> DataFrame:
    """Detect sustained rises using wall-clock time. Blocks until the last ten-second timer has fired."""
    return (
        Backfill(spark, tables)
        .of_job(partial(monitoring.watch_rises, interval_s=10, clock="wall"))
        .read()
    )


def silent_sensor_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Emit an alert whenever a sensor is inactive for a minute of event time."""
    return (
        Backfill(spark, tables)
        .of_readings(partial(watermarked.silences, silence_s=60, delay_s=60))
        .read()
    )


SILENCES_SQL = f"""
    SELECT id, epoch_s AS last_seen_s, epoch_s + 60 AS alert_s FROM ({sql.filter_within_delay(sql.VALID_READINGS, 60)})
    QUALIFY coalesce(lead(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s, seq) > alert_s, true)"""


def high_temperature_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the start, end, peak and recovery time of each run of consecutive readings above 30 degrees."""
    return alerts.find_high_episodes(read_valid_readings(spark, tables), threshold=30)


HIGH_EPISODES_SQL = f"""
    WITH placed AS (
        SELECT *, row_number() OVER by_time AS place, lead(epoch_s) OVER by_time AS next_s
        FROM ({sql.VALID_READINGS}) WINDOW by_time AS (PARTITION BY id ORDER BY epoch_s, seq)
    ), high AS (
        SELECT *, place - row_number() OVER (PARTITION BY id ORDER BY place) AS run FROM placed WHERE temperature > 30
    )
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY run) AS episode_no, min(epoch_s) AS start_s,
           max(epoch_s) AS end_s, count(*) AS n, max(temperature) AS max_temperature,
           arg_max_null(next_s, place) AS recovered_s
    FROM high GROUP BY id, run"""


def overheat_alarm_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return a restarted job's raised and cleared overheating alarms, plus its side output of cancelled alarms."""
    backfill = Backfill(spark, tables, restart=True)
    cancelled_log = BatchLog(spark, backfill.folder / "cancelled")
    alarm = monitoring.OverheatAlarm(threshold=30, patience_s=60)

    def start_alarm_job(readings: DataFrame, sink: Sink, checkpoint: str) -> Job:
        return process_in_event_time(
            readings,
            {MAIN_OUTPUT: sink, "cancelled": cancelled_log.append},
            checkpoint,
            alarm,
            60,
        )

    return backfill.of_readings(start_alarm_job).read().union(cancelled_log.read())


OVERHEAT_ALARMS_SQL = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (temperature <= 30) OVER (
            PARTITION BY id ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
        FROM ({sql.filter_within_delay(sql.VALID_READINGS, 60)})
    ), spells AS (
        SELECT id, first(seq ORDER BY epoch_s, seq) AS opened_seq, opened_s, max(temperature) AS highest,
               max(epoch_s) FILTER (temperature <= 30) AS closed_s,
               max(temperature) FILTER (epoch_s <= opened_s + 60) AS highest_at_deadline
        FROM (SELECT *, min(epoch_s) OVER (PARTITION BY id, spell) AS opened_s FROM numbered)
        GROUP BY id, spell, opened_s HAVING highest > 30
    )
    SELECT id, opened_seq, if(closed_s <= opened_s + 60, 'cancelled', 'cleared') AS kind, opened_s, closed_s,
           highest AS max_temperature
    FROM spells WHERE closed_s IS NOT NULL
    UNION ALL
    SELECT id, opened_seq, 'raised', opened_s, NULL, highest_at_deadline
    FROM spells WHERE closed_s IS NULL OR closed_s > opened_s + 60"""


def out_of_range_alert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return streamed readings outside their sensor's historical p1-p99 range, or whose sensor has no history."""
    job = partial(
        monitoring.watch_ranges, history_path=table_path(tables, "readings"), one_in=100
    )
    return Backfill(spark, tables).of_job(job).read()


OUT_OF_RANGE_SQL = f"""
    WITH ranges AS (
        SELECT id, list_sort(list(temperature))[(count(*) + 99) // 100] AS low,
               list_reverse_sort(list(temperature))[(count(*) + 99) // 100] AS high
        FROM ({sql.VALID_READINGS}) GROUP BY id
    )
    SELECT seq, id, epoch_s, temperature, low, high,
           CASE WHEN low IS NULL THEN 'no_history' WHEN temperature < low THEN 'below' ELSE 'above' END AS reason
    FROM ({sql.PARSED_READINGS}) LEFT JOIN ranges USING (id) WHERE low IS NULL OR temperature NOT BETWEEN low AND high"""
