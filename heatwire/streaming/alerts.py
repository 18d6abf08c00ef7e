"""Replayable streaming alerts for sudden jumps and sustained rises."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, timestamp_micros, unix_micros

from heatwire.functions.time import MICROS_PER_SECOND
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.alerts import (
    JUMP_THRESHOLD_DEGREES,
    RISE_INTERVAL_S,
    detect_jumps,
    to_rise_alerts,
    find_sustained_rises,
)
from heatwire.operators.grouped import latest
from heatwire.sinks import Sink
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.event_order import release_finalized_rows
from heatwire.streaming.job import Job


def prepend_last_values(
    batch: MicroBatch, readings: DataFrame, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Union a micro-batch's readings with each key's latest reading from earlier batches, and update that state."""
    history_df = batch.with_remembered(
        "last", [fields.key], readings.select(fields.order, fields.key, fields.value)
    )
    batch.remember("last", [fields.key], latest(history_df, fields=fields))
    return history_df


def jump_alerts(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    threshold: float = JUMP_THRESHOLD_DEGREES,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each row whose value differs by more than ``threshold`` from its key's previous value in arrival order."""

    def process_batch(batch: MicroBatch) -> None:
        sink(
            detect_jumps(
                prepend_last_values(batch, batch.arrivals(fields.order), fields),
                threshold,
                fields,
            ),
            batch.id,
        )

    return for_each_batch(
        readings.select(fields.order, fields.key, fields.value),
        process_batch,
        checkpoint,
    )


def rise_alerts(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval_s: int = RISE_INTERVAL_S,
    delay_s: int = 60,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each rise with no decrease within ``interval_s`` of event time, allowing ``delay_s`` of lateness."""

    def process_batch(batch: MicroBatch) -> None:
        rises_df = _find_sustained_rises(
            batch,
            release_finalized_rows(batch, delay_s, fields),
            interval_s,
            delay_s,
            fields,
        )
        sink(to_rise_alerts(rises_df, interval_s, fields), batch.id)

    return for_each_batch(
        readings.select(*fields.columns), process_batch, checkpoint, holds_back=True
    )


def arrival_rise_alerts(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval_s: float = RISE_INTERVAL_S,
    arrival: str = "arrived_at",
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each rise with no decrease within ``interval_s`` of recorded processing time (assumed non-decreasing)."""
    arrival_fields = replace(fields, time="arrived_us")
    interval_us = int(interval_s * MICROS_PER_SECOND)
    armed_at_us = col(arrival_fields.time)
    alert_cols = [
        timestamp_micros(armed_at_us).alias("armed_at"),
        timestamp_micros(armed_at_us + interval_us).alias("fired_at"),
    ]

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.keep(batch.rows)
        batch.move_clock(batch_df.agg(F.max(arrival_fields.time)).first()[0])
        sink(
            _find_sustained_rises(
                batch, batch_df, interval_us, 0, arrival_fields
            ).select(fields.key, *alert_cols),
            batch.id,
        )

    stream = readings.withColumn(arrival_fields.time, unix_micros(arrival)).select(
        *arrival_fields.columns
    )
    return for_each_batch(stream, process_batch, checkpoint, holds_back=True)


def _find_sustained_rises(
    batch: MicroBatch, df: DataFrame, interval: int, delay: int, fields: FieldMapping
) -> DataFrame:
    """Return rises whose deadline passed without a decrease, according to the stream clock shared by all keys."""
    keys = [fields.key]
    last_value = max_by(fields.value, struct(fields.time, fields.order)).alias(
        fields.value
    )
    previous_df = batch.remembered("last", keys, df)
    rises_df = batch.keep(
        find_sustained_rises(
            df, interval, fields, previous_df, batch.carried("pending")
        )
    )
    is_sustained = batch.has_reached(col(fields.time), interval + delay + 1)
    batch.remember("last", keys, df.groupBy(*keys).agg(last_value))
    batch.carry("pending", rises_df.where(~is_sustained))
    return rises_df.where(is_sustained)
