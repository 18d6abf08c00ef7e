"""Jobs that compute alerts and windowed aggregates from a stream of numbered lines."""

from __future__ import annotations

from collections import namedtuple
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heatwire.model import READING_FIELDS, READING_SCHEMA, is_usable
from heatwire.operators.alerts import JUMP_THRESHOLD_DEGREES, RISE_INTERVAL_S
from heatwire.operators.lateness import LatenessPolicy
from heatwire.operators.ranges import compute_normal_ranges, find_out_of_range_rows
from heatwire.operators.routing import HIGH_TEMPERATURE
from heatwire.operators.windows import TimeWindows
from heatwire.sinks import Sink
from heatwire.sinks.files import PARQUET
from heatwire.sources.files import read_sensor_stream, read_unordered_sensor_stream
from heatwire.storage import materialize
from heatwire.streaming import alerts, event_order, late_data, wall_clock, watermarked
from heatwire.streaming.job import Job, write_stream
from heatwire.streaming.process import MAIN_OUTPUT, ProcessContext, KeyedProcess

_RISE_ALERTS_BY_CLOCK = {
    "wall": wall_clock.rise_alerts,
    "arrival": alerts.arrival_rise_alerts,
    "event": alerts.rise_alerts,
}
_Spell = namedtuple("_Spell", "opened_seq opened_s max_temperature is_raised")


@dataclass(frozen=True)
class OverheatAlarm(KeyedProcess):
    """Raises an alarm when a sensor stays above ``threshold`` for ``patience_s`` seconds, and clears it on recovery.

    Overheating episodes that end before the alarm is raised are emitted to the ``cancelled`` side output.
    """

    threshold: float = HIGH_TEMPERATURE
    patience_s: int = 60

    inputs = ("seq", "temperature")
    state = (
        "opened_seq bigint, opened_s bigint, max_temperature double, is_raised boolean"
    )
    output = "opened_seq bigint, kind string, opened_s bigint, closed_s bigint, max_temperature double"

    def on_row(self, context: ProcessContext, seq: int, temperature: float) -> None:
        episode = context.state and _Spell(*context.state)
        if temperature > self.threshold and not episode:
            context.state = _Spell(seq, context.time, temperature, False)
            context.set_timer(context.time + self.patience_s)
        elif episode and temperature > episode.max_temperature:
            context.state = episode._replace(max_temperature=temperature)
        elif episode and temperature <= self.threshold:
            context.state = None
            context.cancel_timer(episode.opened_s + self.patience_s)
            kind, output = (
                ("cleared", MAIN_OUTPUT)
                if episode.is_raised
                else ("cancelled", "cancelled")
            )
            context.emit(
                episode.opened_seq,
                kind,
                episode.opened_s,
                context.time,
                episode.max_temperature,
                to=output,
            )

    def on_timer(self, context: ProcessContext) -> None:
        context.state = episode = _Spell(*context.state)._replace(is_raised=True)
        context.emit(
            episode.opened_seq,
            "raised",
            episode.opened_s,
            None,
            episode.max_temperature,
        )


def watch_jumps(
    spark: SparkSession,
    lines_path: str,
    sink: Sink,
    checkpoint: str,
    threshold: float = JUMP_THRESHOLD_DEGREES,
) -> Job:
    """Alert when a sensor's temperature jumps by more than the threshold between consecutive readings."""
    return alerts.jump_alerts(
        read_sensor_stream(spark, lines_path), sink, checkpoint, threshold
    )


def watch_rises(
    spark: SparkSession,
    lines_path: str,
    sink: Sink,
    checkpoint: str,
    interval_s: int = RISE_INTERVAL_S,
    clock: str = "wall",
) -> Job:
    """Alert when the temperature rises and does not fall within the interval, in wall-clock, arrival or event time."""
    if clock not in _RISE_ALERTS_BY_CLOCK:
        raise ValueError(
            f"clock must be one of {', '.join(_RISE_ALERTS_BY_CLOCK)}, not {clock!r}"
        )
    return _RISE_ALERTS_BY_CLOCK[clock](
        read_sensor_stream(spark, lines_path), sink, checkpoint, interval_s
    )


def watch_silences(
    spark: SparkSession,
    lines_path: str,
    sink: Sink,
    checkpoint: str,
    silence_s: int = 60,
    delay_s: int = 60,
) -> Job:
    """Alert when a sensor sends no readings for ``silence_s`` seconds of event time."""
    return watermarked.silences(
        read_sensor_stream(spark, lines_path), sink, checkpoint, silence_s, delay_s
    )


def watch_ranges(
    spark: SparkSession,
    lines_path: str,
    history_path: str,
    sink: Sink,
    checkpoint: str,
    one_in: int = 100,
) -> Job:
    """Alert on readings outside their sensor's historical normal range, or from sensors with no history."""
    normal_ranges = materialize(
        compute_normal_ranges(
            PARQUET.read(spark, history_path, READING_SCHEMA).where(is_usable()), one_in
        )
    )

    # Join each micro-batch as a static DataFrame so that adaptive query execution can split skewed sensor keys.
    def write_alerts(readings: DataFrame, batch_id: int) -> None:
        sink(find_out_of_range_rows(readings, normal_ranges), batch_id)

    return write_stream(
        read_unordered_sensor_stream(spark, lines_path).select(*READING_FIELDS.columns),
        write_alerts,
        checkpoint,
    )


def follow_peaks(
    spark: SparkSession,
    lines_path: str,
    sink: Sink,
    too_late: Sink,
    checkpoint: str,
    size_s: int = 5,
    delay_s: int = 60,
    allowed_s: int = 15,
) -> Job:
    """Emit per-sensor event-time window peaks, updated for late data. Expired readings go to ``too_late``."""
    lateness = LatenessPolicy(TimeWindows(size_s), delay_s, allowed_s)
    return late_data.corrected_peaks(
        read_sensor_stream(spark, lines_path), sink, checkpoint, lateness, too_late
    )


def follow_stats(
    spark: SparkSession,
    lines_path: str,
    sink: Sink,
    checkpoint: str,
    size_s: int = 10,
    delay_s: int = 1,
) -> Job:
    """Emit each sensor's count and mean per tumbling event-time window."""
    return watermarked.tumbling_stats(
        read_sensor_stream(spark, lines_path), sink, checkpoint, size_s, delay_s
    )


def follow_moving_means(
    spark: SparkSession,
    lines_path: str,
    sink: Sink,
    checkpoint: str,
    length: int = 3,
    delay_s: int = 1,
) -> Job:
    """Emit every reading with its sensor's moving average in event-time order."""
    return event_order.moving_means(
        read_sensor_stream(spark, lines_path), sink, checkpoint, length, delay_s
    )
