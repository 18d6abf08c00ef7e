"""User-defined keyed processing with state, timers and side outputs.

The logic runs as a :class:`heatwire.operators.fold.Fold`, so a hot key is split into slices and state is
read and written only for keys with new rows or due timers.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, current_timestamp, lit, unix_millis
from pyspark.sql.types import StructType

from heatwire.functions.time import LATEST, try_shift_time
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.fold import Fold, get_emitted_rows, get_final_states
from heatwire.sinks import Sink
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.event_order import release_finalized_rows
from heatwire.streaming.job import Job, WallClockJob
from heatwire.streaming.ordered import resume_fold

MAIN_OUTPUT = "main"

# Kinds of fold step: an input row, a watermark tick, or the end of the input.
_ROW, _TICK, _END = range(3)


class ProcessContext:
    """Gives a callback access to the key's mutable ``state`` (``None`` if unset), its timers and the outputs.

    ``time`` is the timestamp of the current row, or the due time of the firing timer.
    """

    def __init__(self, state: tuple | None, timers: Sequence[int]):
        self.state = state
        self.time = 0
        self.timers = set(timers)
        self.emissions: list[tuple] = []

    def set_timer(self, due_time: int) -> None:
        """Schedule ``on_timer`` to run after all rows up to and including ``due_time``. Duplicate timers fire once."""
        self.timers.add(min(due_time, LATEST))

    def cancel_timer(self, due_time: int) -> None:
        self.timers.discard(min(due_time, LATEST))

    def emit(self, *row, to: str = MAIN_OUTPUT) -> None:
        self.emissions.append((to, *row))


class KeyedProcess(ABC):
    """Callbacks that share one state per key. They may be run more than once, so they must have no side effects.

    ``inputs`` names the columns passed to :meth:`on_row`. ``state`` and ``output`` are the DDL schemas of
    the state tuple and of the rows sent to all outputs.
    """

    inputs: Sequence[str]
    state: str
    output: str

    @abstractmethod
    def on_row(self, context: ProcessContext, *values) -> None:
        """Handle a key's next row."""

    def on_timer(self, context: ProcessContext) -> None:
        """Handle a timer. At the end of the input all pending timers fire, but any new timers they set do not."""


def process_in_event_time(
    rows: DataFrame,
    outputs: Mapping[str, Sink],
    checkpoint: str,
    logic: KeyedProcess,
    delay_s: int = 60,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Run ``logic`` per key in (time, arrival) order, dropping rows more than ``delay_s`` behind the event-time clock.

    ``outputs`` maps ``MAIN_OUTPUT`` and each side output to a sink, which receives the key and the emitted row.
    """

    def process_batch(batch: MicroBatch) -> None:
        _run(
            batch,
            release_finalized_rows(batch, delay_s, fields),
            outputs,
            logic,
            delay_s,
            fields,
        )

    required_cols = dict.fromkeys(
        [fields.key, fields.time, fields.order, *logic.inputs]
    )
    return for_each_batch(
        rows.select(*required_cols), process_batch, checkpoint, holds_back=True
    )


def process_on_wall_clock(
    rows: DataFrame,
    outputs: Mapping[str, Sink],
    checkpoint: str,
    logic: KeyedProcess,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Run ``logic`` per key in arrival order. Time is the micro-batch timestamp in epoch milliseconds."""
    wall_clock_fields = replace(fields, time="_now_ms")

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = batch.arrivals(fields.order)
        batch.move_clock(incoming_df.agg(F.max(wall_clock_fields.time)).first()[0])
        _run(
            batch,
            incoming_df.dropna(subset=fields.order),
            outputs,
            logic,
            0,
            wall_clock_fields,
        )

    # Empty heartbeat rows from a rate source keep timers firing while the input is idle.
    heartbeat_df = (
        rows.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .select()
    )
    input_df = rows.select(*dict.fromkeys([fields.key, fields.order, *logic.inputs]))
    combined_df = input_df.unionByName(heartbeat_df, allowMissingColumns=True)
    timestamped_df = combined_df.withColumn(
        wall_clock_fields.time, unix_millis(current_timestamp())
    )
    return WallClockJob(
        *for_each_batch(timestamped_df, process_batch, checkpoint).queries
    )


def _run(
    batch: MicroBatch,
    rows: DataFrame,
    outputs: Mapping[str, Sink],
    logic: KeyedProcess,
    delay: int,
    fields: FieldMapping,
) -> None:
    key = fields.key
    timer_fold = _FoldWithTimers(logic, outputs)
    steps_df = rows.withColumns(
        {"_time": col(fields.time), "_order": col(fields.order), "_kind": lit(_ROW)}
    )
    active_keys_df = rows.select(key)
    pending_timers_df = batch.carried("timers")
    if pending_timers_df is not None:
        active_keys_df = active_keys_df.union(
            pending_timers_df.where(batch.has_reached(col("due"), delay + 1)).select(
                key
            )
        )
    # Append a tick that advances each key with new rows or a due timer to the watermark.
    watermark = (
        lit(LATEST)
        if batch.is_final
        else try_shift_time(lit(batch.clock).cast("bigint"), -delay)
    )
    ticks_df = batch.keep(active_keys_df.distinct()).withColumns(
        {
            "_time": watermark,
            "_order": lit(LATEST),
            "_kind": lit(_END if batch.is_final else _TICK),
        }
    )
    folded_df = resume_fold(
        batch,
        steps_df.unionByName(ticks_df, allowMissingColumns=True),
        [key],
        ["_time", "_order"],
        timer_fold,
    )
    for output_name, sink in outputs.items():
        sink(
            get_emitted_rows(folded_df)
            .where(col("_to") == output_name)
            .drop("_time", "_order", "_to"),
            batch.id,
        )
    timers_df = (
        get_final_states(folded_df, [key])
        .select(key, array_min("_timers").alias("due"))
        .dropna(subset="due")
    )
    if pending_timers_df is not None:
        timers_df = timers_df.union(pending_timers_df.join(ticks_df, key, "left_anti"))
    batch.carry("timers", timers_df)


class _FoldWithTimers(Fold):
    """Stores a key's timers alongside its user state. Before each step, timers due earlier fire in time order."""

    def __init__(self, logic: KeyedProcess, outputs: Mapping[str, Sink]):
        self.inputs = ["_kind", "_time", *logic.inputs]
        self.state = f"_timers array<bigint>, _is_set boolean, {logic.state}"
        self.output = f"_to string, {logic.output}"
        self._logic = logic
        self._outputs = set(outputs)
        self._unset = (None,) * len(StructType.fromDDL(logic.state))

    def step(self, state, kind, time, *values):
        context = (
            ProcessContext(state[2:] if state[1] else None, state[0])
            if state
            else ProcessContext(None, ())
        )
        pending_at_end = set(context.timers) if kind == _END else None
        while context.timers and (kind == _END or min(context.timers) < time):
            context.time = min(context.timers)
            context.timers.remove(context.time)
            self._logic.on_timer(context)
            if kind == _END:
                pending_at_end.remove(context.time)
                context.timers &= pending_at_end
        if kind == _ROW:
            context.time = time
            self._logic.on_row(context, *values)
        for output_name, *_ in context.emissions:
            if output_name not in self._outputs:
                raise ValueError(f"no sink was given for the output {output_name!r}")
        if context.state is None and not context.timers:
            return None, context.emissions
        return (
            sorted(context.timers),
            context.state is not None,
            *(context.state or self._unset),
        ), context.emissions
