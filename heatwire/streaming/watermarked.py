"""Windows and sessions that are emitted once, when the watermark closes them, and then evicted from state.

Devices can report arbitrary timestamps, while Spark's watermark covers only part of the 64-bit range and
advances only between micro-batches. The event-time jobs therefore filter rows using the per-row watermark
from :mod:`heatwire.operators.lateness` and keep one state row per open window. Recorded processing time
has neither problem, so it uses Spark's built-in watermark and state store.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)

from heatwire.functions.time import saturating_time_diff, floor_to, try_shift_time
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.lateness import CLOCK_COL, filter_within_delay
from heatwire.operators.windows import (
    TimeWindows,
    as_session_peaks,
    peak_aggs,
    sessionize,
)
from heatwire.sinks import Sink
from heatwire.sinks.files import BatchLog
from heatwire.sources.files import read_parquet_stream
from heatwire.streaming.batches import (
    FINAL_BATCH_ID,
    MicroBatch,
    for_each_batch,
    nulls_like,
)
from heatwire.streaming.job import FINISHED_MARKER, Job, write_stream, open_checkpoint

# Spark's watermark starts at 1970, so shift timestamps far enough that even the earliest date falls after it.
_ORIGIN_S = 100_000_000_000
_END_OF_INPUT_S = 9_000_000_000_000
_INSTANT_COL = "_instant"


def tumbling_stats(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    size_s: int = 10,
    delay_s: int = 1,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each key's count and mean per event-time window once, ``delay_s`` after the window ends."""
    tumbling_windows = TimeWindows(size_s)
    window_end = col("window_end")
    sum_aggs = [F.sum(name).alias(name) for name in ("n", fields.value)]
    mean = (col(fields.value) / col("n")).alias(f"avg_{fields.value}")

    def process_batch(batch: MicroBatch) -> None:
        windowed_df = tumbling_windows.assign(
            batch.clocked(fields), col(fields.time), by_end=True
        )
        is_late = coalesce(
            saturating_time_diff(window_end, col(CLOCK_COL)) >= delay_s, lit(False)
        )
        accepted_df = windowed_df.where(~is_late).select(
            fields.key, window_end, lit(1).alias("n"), fields.value
        )
        totals_df = batch.keep(
            batch.with_carried("windows", accepted_df)
            .groupBy(fields.key, window_end)
            .agg(*sum_aggs)
        )
        is_closed = batch.has_reached(window_end, delay_s)
        sink(
            totals_df.where(is_closed).select(fields.key, window_end, "n", mean),
            batch.id,
        )
        batch.carry("windows", totals_df.where(~is_closed))

    return for_each_batch(
        readings.select(*fields.columns), process_batch, checkpoint, holds_back=True
    )


def session_peaks(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    gap_s: int = 5,
    delay_s: int = 60,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit the peak of each session (rows at most ``gap_s`` apart) once no row within ``delay_s`` can extend it."""
    format_output = partial(as_session_peaks, gap_s=gap_s, fields=fields)
    return _emit_closed_sessions(
        readings, format_output, sink, checkpoint, gap_s, delay_s, fields
    )


def silences(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    silence_s: int = 60,
    delay_s: int = 60,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Alert when a key is inactive for ``silence_s``, detected as the end of a session with that gap."""

    def to_alerts(sessions_df: DataFrame) -> DataFrame:
        last_seen = col("last_s")
        return sessions_df.select(
            fields.key,
            last_seen.alias("last_seen_s"),
            try_shift_time(last_seen, silence_s).alias("alert_s"),
        )

    return _emit_closed_sessions(
        readings, to_alerts, sink, checkpoint, silence_s, delay_s, fields
    )


def arrival_peaks(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    size_s: int = 15,
    arrival: str = "arrived_at",
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each key's peak per window of recorded processing time. That time never decreases, so no row is late.

    Finishing the job injects a sentinel row with a far-future timestamp, which closes all windows.
    """
    spark = readings.sparkSession
    arrival_s = unix_seconds(arrival)
    checkpoint_dir = open_checkpoint(spark, checkpoint)
    shifted_df = readings.withColumn(
        _INSTANT_COL, timestamp_seconds(arrival_s + _ORIGIN_S)
    )
    checkpoint_dir.create("end_marker")
    with_sentinel_df = shifted_df.unionByName(
        read_parquet_stream(
            spark, checkpoint_dir / "end_marker", shifted_df.schema.toDDL()
        )
    )
    grouped = with_sentinel_df.withWatermark(_INSTANT_COL, "0 seconds").groupBy(
        fields.key,
        timestamp_seconds(floor_to(arrival_s, size_s)).alias("window_start"),
        window(
            _INSTANT_COL, f"{size_s} seconds", startTime=f"{_ORIGIN_S % size_s} seconds"
        ),
    )

    def flush_windows() -> None:
        sentinel_df = nulls_like(shifted_df).withColumn(
            _INSTANT_COL, timestamp_seconds(lit(_END_OF_INPUT_S))
        )
        BatchLog(spark, checkpoint_dir / "end_marker").append(
            sentinel_df, FINAL_BATCH_ID
        )
        job.catch_up()
        checkpoint_dir.create(FINISHED_MARKER)

    job = write_stream(grouped.agg(*peak_aggs(fields)).drop("window"), sink, checkpoint)
    return Job(*job.queries, release=flush_windows)


def _emit_closed_sessions(
    readings: DataFrame,
    format_output: Callable[[DataFrame], DataFrame],
    sink: Sink,
    checkpoint: str,
    gap_s: int,
    delay_s: int,
    fields: FieldMapping,
) -> Job:
    def process_batch(batch: MicroBatch) -> None:
        accepted_df = filter_within_delay(batch.clocked(fields), delay_s, fields)
        sessions_df = batch.keep(
            sessionize(accepted_df, gap_s, fields, batch.carried("sessions"))
        )
        # A row exactly ``delay_s`` late is still accepted, so sessions stay open for one extra second.
        is_closed = batch.has_reached(col("last_s"), gap_s + delay_s + 1)
        sink(format_output(sessions_df.where(is_closed)), batch.id)
        batch.carry("sessions", sessions_df.where(~is_closed))

    return for_each_batch(
        readings.select(*fields.columns), process_batch, checkpoint, holds_back=True
    )
