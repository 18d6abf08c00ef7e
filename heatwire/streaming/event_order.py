"""Streaming jobs that buffer out-of-order rows and process them in event-time order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.grouped import top_n_by_key
from heatwire.operators.lateness import filter_within_delay
from heatwire.operators.traces import with_moving_average
from heatwire.sinks import Sink
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.job import Job


def release_finalized_rows(
    batch: MicroBatch, delay_s: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the rows that no future row can precede in (event time, arrival) order. Each is returned once.

    Rows arriving more than ``delay_s`` behind the clock are dropped. Rows not yet final are buffered for a later batch.
    """
    buffered_df = batch.keep(
        batch.with_carried(
            "waiting", filter_within_delay(batch.clocked(fields), delay_s, fields)
        )
    )
    is_finalized = batch.has_reached(col(fields.time), delay_s)
    batch.carry("waiting", buffered_df.where(~is_finalized))
    return buffered_df.where(is_finalized)


def moving_means(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    length: int = 3,
    delay_s: int = 1,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each row once, with the count and mean of its key's last ``length`` rows in event-time order."""

    def process_batch(batch: MicroBatch) -> None:
        finalized_df = release_finalized_rows(batch, delay_s, fields).withColumn(
            "is_new", lit(True)
        )
        history_df = batch.with_remembered("recent", [fields.key], finalized_df)
        sink(
            with_moving_average(history_df, length, fields)
            .where("is_new")
            .drop("is_new"),
            batch.id,
        )
        recent_df = top_n_by_key(
            history_df,
            [fields.key],
            [desc(fields.time), desc(fields.order)],
            length - 1,
        )
        batch.remember(
            "recent",
            [fields.key],
            recent_df.drop("rank").withColumn("is_new", lit(False)),
        )

    return for_each_batch(
        readings.select(*fields.columns), process_batch, checkpoint, holds_back=True
    )


def event_timers(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    on_readings: Callable[[DataFrame], DataFrame],
    on_timers: Callable[[DataFrame], DataFrame],
    delay_s: int = 60,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Register and fire event-time timers using caller-supplied callbacks.

    ``on_readings`` maps rows at most ``delay_s`` behind the clock to timers, which have arbitrary columns
    plus a ``due_s`` no earlier than the row's event time. Identical timers are deduplicated. Once the
    watermark has passed them, ``on_timers`` maps them to the job's output.
    """

    def process_batch(batch: MicroBatch) -> None:
        new_timers_df = on_readings(
            filter_within_delay(batch.clocked(fields), delay_s, fields)
        )
        timers_df = batch.keep(batch.with_carried("timers", new_timers_df).distinct())
        is_due = batch.has_reached(col("due_s"), delay_s + 1)
        sink(on_timers(timers_df.where(is_due)), batch.id)
        batch.carry("timers", timers_df.where(~is_due))

    return for_each_batch(readings, process_batch, checkpoint, holds_back=True)
