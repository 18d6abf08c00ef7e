"""Jobs driven by wall-clock time. Each row takes the timestamp of the micro-batch that processes it.

These jobs keep firing while the input is idle. Their results depend on when input arrives, so for
reproducible results use the jobs based on recorded processing time or event time.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    isnotnull,
    lit,
    max_by,
    min_by,
    timestamp_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.alerts import RISE_INTERVAL_S, RiseDetector
from heatwire.operators.grouped import keyed_schema
from heatwire.operators.timeline import previous_non_null, running
from heatwire.operators.windows import peak_aggs
from heatwire.sinks import Sink
from heatwire.storage import cached
from heatwire.streaming.batches import MicroBatch, start_two_stage_job
from heatwire.streaming.job import Job, WallClockJob, start

_TRIGGER_INTERVAL = "1 second"


def window_peaks(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    size_s: int = 15,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each key's peak for every ``size_s`` seconds of wall-clock time."""
    # The watermark advances only on new rows, so heartbeats from a rate source close windows while the input is idle.
    heartbeat_df = (
        readings.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
    )
    peaks_df = (
        readings.select(*fields.columns)
        .unionByName(heartbeat_df.select(), allowMissingColumns=True)
        .withColumn("_now", current_timestamp())
        .withWatermark("_now", "0 seconds")
        .groupBy(fields.key, window("_now", f"{size_s} seconds"))
        .agg(*peak_aggs(fields))
        .where(isnotnull(f"max_{fields.value}"))
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    query = _start_tick_query(peaks_df, sink, checkpoint)

    def wait_for_window_close() -> None:
        window_end = pd.Timestamp.now("UTC").ceil(f"{size_s}s")
        job.wait_for(
            lambda progress: pd.Timestamp(progress.eventTime.get("watermark"))
            >= window_end
        )

    job = WallClockJob(query, release=wait_for_window_close)
    return job


def rise_alerts(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval_s: float = RISE_INTERVAL_S,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Alert when a value rises and does not fall within ``interval_s``, using Spark's processing-time timeouts.

    The first stage reduces each key's rows in a micro-batch to its turning points, so the task that
    holds a key's timer receives one row per micro-batch, even for a hot key.
    """
    detector = RiseDetector(int(interval_s * 1000), fields)
    turning_points_schema = keyed_schema(
        readings, [fields.key], "batch_no bigint, turns array<double>"
    )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms, detector_state, fired_deadlines = (
            state.getCurrentProcessingTimeMs(),
            state.getOption,
            [],
        )
        if state.hasTimedOut:
            # Repeating the last value advances time without setting or canceling a deadline.
            values = [detector_state[0]]
        else:
            values = [
                value
                for points in pd.concat(pdfs).sort_values("batch_no").turns
                for value in points.tolist()
            ]
        for value in values:
            detector_state, deadlines = detector.step(detector_state, now_ms, value)
            fired_deadlines += deadlines
        state.update(detector_state)
        if detector_state[1] is not None:
            state.setTimeoutDuration(max(detector_state[1] - now_ms, 1))
        if fired_deadlines:
            yield pd.DataFrame(
                [key + deadline for deadline in fired_deadlines],
                columns=[fields.key, "deadline"],
            )

    def start_timer_stage(
        turning_points_df: DataFrame, on_tick: Callable[[], None]
    ) -> Job:
        deadlines_df = turning_points_df.groupBy(fields.key).applyInPandasWithState(
            update_state,
            keyed_schema(readings, [fields.key], detector.output),
            detector.state,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        alerts_df = deadlines_df.select(
            fields.key,
            timestamp_millis(col("deadline") - detector.interval).alias("armed_at"),
            timestamp_millis("deadline").alias("fired_at"),
        )
        return WallClockJob(
            _start_tick_query(alerts_df, sink, checkpoint, on_tick),
            release=lambda: time.sleep(interval_s),
        )

    input_df = readings.select(fields.order, fields.key, fields.value)
    return start_two_stage_job(
        input_df,
        lambda batch: _get_turning_points(batch, fields),
        turning_points_schema.toDDL(),
        start_timer_stage,
        checkpoint,
    )


def _start_tick_query(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    on_tick: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query with a fixed-interval trigger.

    Most micro-batches are empty and are not written. The first is always written so the sink can create its output.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count() or batch_id == 0:
                sink(batch_df, batch_id)
        on_tick()

    return start(
        stream.sparkSession,
        stream.writeStream.trigger(processingTime=_TRIGGER_INTERVAL).foreachBatch(
            write_batch
        ),
        checkpoint,
    )


def _get_turning_points(batch: MicroBatch, fields: FieldMapping) -> DataFrame:
    """Return each key's first value, the values before and after its last decrease, and its last value.

    When processed at a single timestamp, these set and cancel a deadline exactly as all of the key's rows would.
    """
    value = col(fields.value)
    order = col(fields.order)
    lagged_df = running(
        batch.arrivals(fields.order),
        [fields.key],
        [fields.order],
        _earlier=previous_non_null(value),
    )
    decrease_order = when(value < col("_earlier"), order)
    turning_points = array(
        min_by(value, order),
        max_by("_earlier", decrease_order),
        max_by(value, decrease_order),
        max_by(value, order),
    )
    return lagged_df.groupBy(fields.key).agg(
        lit(batch.id).cast("bigint").alias("batch_no"),
        array_compact(turning_points).alias("turns"),
    )
