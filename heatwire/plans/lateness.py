"""Watermarks and late-data handling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatwire.jobs import monitoring
from heatwire.jobs.history import repair_window_peaks, store_window_peaks
from heatwire.operators import lateness
from heatwire.operators.lateness import LatenessPolicy
from heatwire.operators.routing import reshape
from heatwire.operators.windows import TimeWindows
from heatwire.plans import statements as sql
from heatwire.plans.inputs import Backfill, read_valid_readings
from heatwire.sinks.files import PARQUET, BatchLog, SnapshotTable
from heatwire.storage import create_workspace
from heatwire.streaming import late_data

FIVE_SECOND_WINDOWS = LatenessPolicy(TimeWindows(5), delay_s=60, allowed_s=15)
SLIDING_WINDOWS = LatenessPolicy(TimeWindows(15, slide_s=5), delay_s=1, allowed_s=60)


def _five_second_windows_sql(source: str) -> str:
    return f"""
        SELECT *, {sql.floor_to("epoch_s", 5)} AS window_start, clock - 60 AS watermark_s,
               coalesce(watermark_s >= window_start + 5, false) AS is_late,
               coalesce(watermark_s >= window_start + 20, false) AS is_too_late
        FROM ({sql.clocked(source)})"""


def watermark_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return the watermark at each reading's arrival, for delays of one second and one minute."""
    return lateness.trace_watermarks(
        read_valid_readings(spark, tables), delays_s=[1, 60]
    )


WATERMARK_TRACE_SQL = f"""
    SELECT seq, id, epoch_s, clock - 1 AS watermark_1s, clock - 60 AS watermark_60s
    FROM ({sql.clocked(sql.VALID_READINGS)})"""


def ascending_time_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings that arrived out of event-time order."""
    return lateness.find_out_of_order_rows(read_valid_readings(spark, tables))


ORDER_VIOLATIONS_SQL = f"""
    SELECT seq, id, epoch_s, clock - epoch_s AS behind_s
    FROM ({sql.clocked(sql.VALID_READINGS)}) WHERE epoch_s < clock"""


def window_firings(spark: SparkSession, tables: str) -> DataFrame:
    """Return every result that five-second windows would emit for the stored readings, including late updates."""
    return lateness.compute_window_firings(
        read_valid_readings(spark, tables), FIVE_SECOND_WINDOWS
    )


WINDOW_FIRINGS_SQL = f"""
    SELECT id, window_start, row_number() OVER (PARTITION BY id, window_start ORDER BY seq) AS firing_no,
           if(is_late, 'late_update', 'on_time') AS kind, max_temperature, epoch_s AS last_epoch_s
    FROM (
        SELECT *, max(temperature) OVER arrivals AS max_temperature
        FROM ({_five_second_windows_sql(sql.VALID_READINGS)}) WHERE NOT is_too_late
        WINDOW arrivals AS (PARTITION BY id, window_start ORDER BY seq)
        QUALIFY lead(is_late, 1, true) OVER arrivals
    )"""


def lateness_tuning_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count on-time, late and dropped readings for twelve combinations of window size, delay and allowed lateness."""
    readings = read_valid_readings(spark, tables)
    return lateness.build_tuning_report(
        readings, sizes_s=[5, 15], delays_s=[1, 60], allowances_s=[0, 15, 60]
    )


TUNING_REPORT_SQL = f"WITH clocked AS ({sql.clocked(sql.VALID_READINGS)})" + " UNION ALL ".join(
    f"""
    SELECT {size} AS window_s, {delay} AS delay_s, {allowed_lateness} AS lateness_s,
           count(*) FILTER (overdue IS NULL OR overdue < 0) AS n_on_time,
           count(*) FILTER (overdue >= 0 AND overdue < {allowed_lateness}) AS n_late_update,
           count(*) FILTER (overdue >= {allowed_lateness}) AS n_too_late
    FROM (SELECT clock - {delay} - {sql.floor_to("epoch_s", size)} - {size} AS overdue FROM clocked)"""
    for size in (5, 15)
    for delay in (1, 60)
    for allowed_lateness in (0, 15, 60)
)


def repair_windows_with_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Merge readings past the allowed lateness into the stored window peaks and return the affected windows."""
    workspace = create_workspace(spark)
    peaks_table = SnapshotTable(spark, workspace / "peaks")
    store_window_peaks(
        read_valid_readings(spark, tables),
        FIVE_SECOND_WINDOWS,
        peaks_table,
        workspace / "too_late",
    )
    return repair_window_peaks(
        peaks_table, PARQUET.read(spark, workspace / "too_late"), version=0
    )


REPAIRED_WINDOWS_SQL = f"""
    SELECT id, window_start, count(*) FILTER (is_too_late) AS n_late,
           max(temperature) FILTER (NOT is_too_late) AS max_before, max(temperature) AS max_after
    FROM ({_five_second_windows_sql(sql.VALID_READINGS)}) GROUP BY ALL HAVING n_late > 0"""


def window_peak_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last peak a stream emits per sensor and five-second window, including late updates."""
    backfill = Backfill(spark, tables)
    too_late_log = BatchLog(spark, backfill.folder / "too_late")
    job = partial(
        monitoring.follow_peaks,
        too_late=too_late_log.append,
        size_s=5,
        delay_s=60,
        allowed_s=15,
    )
    return backfill.of_job(job).read_current("id", "window_start")


CORRECTED_PEAKS_SQL = f"""
    SELECT id, window_start, {sql.PEAK_AGGS}, count(*) FILTER (is_late) AS late_updates
    FROM ({_five_second_windows_sql(sql.PARSED_READINGS)}) WHERE NOT is_too_late GROUP BY ALL"""


def late_readings_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return a stream's side output of readings that arrived after their five-second window expired."""
    return (
        Backfill(spark, tables)
        .of_lines(partial(late_data.late_rows, lateness=FIVE_SECOND_WINDOWS))
        .read()
    )


TOO_LATE_READINGS_SQL = f"""
    SELECT seq, id, epoch_s, temperature, window_start, watermark_s
    FROM ({_five_second_windows_sql(sql.PARSED_READINGS)}) WHERE is_too_late"""


def sliding_peak_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's last emitted peak per 15-second sliding window, with one minute of allowed lateness."""
    output_log = Backfill(spark, tables).of_readings(
        partial(late_data.corrected_peaks, lateness=SLIDING_WINDOWS)
    )
    return output_log.read_current("id", "window_start").drop("late_updates")


CORRECTED_SLIDING_PEAKS_SQL = f"""
    SELECT id, {sql.floor_to("epoch_s", 5)} - back AS window_start, {sql.PEAK_AGGS}
    FROM (SELECT *, unnest([0, 5, 10]) AS back FROM ({sql.clocked(sql.VALID_READINGS)}))
    WHERE clock IS NULL OR clock - 1 < window_start + 75 GROUP BY ALL"""


def window_reduce_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's final min temperature and max event time per 15-second window, using a custom reducer."""

    def reduce_min_temperature_max_time(earlier, later):
        return min(earlier.temperature, later.temperature), max(
            earlier.epoch_s, later.epoch_s
        )

    backfill = Backfill(spark, tables)
    operator = partial(
        late_data.reduced_windows,
        lateness=LatenessPolicy(TimeWindows(15), delay_s=1, allowed_s=60),
        reducer=reduce_min_temperature_max_time,
        columns=["temperature", "epoch_s"],
        any_order=True,
        side_output=BatchLog(spark, backfill.folder / "too_late").append,
    )
    latest_df = backfill.of_readings(operator).read_current("id", "window_start")
    return reshape(
        latest_df,
        "id",
        "window_start",
        min_temperature="temperature",
        max_epoch_s="epoch_s",
    )


REDUCED_WINDOWS_SQL = f"""
    SELECT id, {sql.floor_to("epoch_s", 15)} AS window_start, min(temperature) AS min_temperature,
           max(epoch_s) AS max_epoch_s
    FROM ({sql.clocked(sql.VALID_READINGS)}) WHERE clock IS NULL OR clock - 1 < window_start + 75 GROUP BY ALL"""


def drop_resends_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate a stream of readings, keeping each in state for a minute of event time."""
    return (
        Backfill(spark, tables)
        .of_readings(partial(late_data.drop_resends, delay_s=60))
        .read()
    )


FIRST_DELIVERIES_SQL = f"""
    SELECT min(seq) AS seq, id, epoch_s, temperature FROM ({sql.filter_within_delay(sql.VALID_READINGS, 60)}) GROUP BY ALL"""
