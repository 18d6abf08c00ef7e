"""Late and duplicate data handling: window corrections, a late-data side output and deduplication.

Spark's output modes either emit early results or allow no corrections. Spark also never exposes the rows
it drops, and its deduplication keeps an arbitrary duplicate within a micro-batch rather than the first.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from heatwire.functions.aggregates import Aggregate
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.fold import Fold, get_final_states, fold
from heatwire.operators.grouped import partial_aggregate, merge_partial_aggregates
from heatwire.operators.lateness import (
    LATE_UPDATE,
    LatenessPolicy,
    filter_accepted,
    filter_expired,
    filter_within_delay,
)
from heatwire.operators.windows import alias_peak_columns, partial_peak_aggs
from heatwire.sinks import Sink
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.job import Job


def corrected_peaks(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    lateness: LatenessPolicy,
    side_output: Sink | None = None,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each key's peak when the watermark reaches a window's end, and again when late rows arrive.

    ``late_updates`` counts the late rows accepted into a window. Once the allowed lateness has passed,
    the window's state is evicted and any further rows for it go to ``side_output``.
    """

    def update_windows(accepted_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        is_late = (col("timing") == LATE_UPDATE).cast("bigint").alias("late_updates")
        partials_df = accepted_df.select(
            *fields.columns, "window_start", is_late, "is_unsent"
        )
        tracking_aggs = [
            F.sum("late_updates").alias("late_updates"),
            F.max("is_unsent").alias("is_unsent"),
        ]
        partials_df = (
            partials_df if state_df is None else partials_df.unionByName(state_df)
        )
        return partials_df.groupBy(fields.key, "window_start").agg(
            *partial_peak_aggs(fields), *tracking_aggs
        )

    input_df = readings.select(*fields.columns)
    result_cols = [*alias_peak_columns(fields), "late_updates"]
    return _start_late_update_job(
        input_df,
        update_windows,
        result_cols,
        sink,
        side_output,
        checkpoint,
        lateness,
        fields,
    )


def reduced_windows(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    lateness: LatenessPolicy,
    reducer: Callable[[tuple, tuple], tuple],
    columns: Sequence[str],
    any_order: bool = False,
    side_output: Sink | None = None,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Like :func:`corrected_peaks`, but apply ``reducer(earlier, later)`` to named tuples of ``columns``.

    Rows are reduced in arrival order. Set ``any_order`` if the reducer is commutative and associative:
    rows are then reduced map-side, and only one record per task and window is shuffled.
    """
    window_keys = [fields.key, "window_start"]
    reduction = _WindowReduction(reducer, readings.select(*columns))

    def update_windows(accepted_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        if not any_order:
            return get_final_states(
                fold(
                    accepted_df,
                    window_keys,
                    [fields.order],
                    _SequentialReduction(reduction),
                    state_df,
                ),
                window_keys,
            )
        partials_df = partial_aggregate(
            accepted_df, window_keys, reduction.inputs, reduction
        )
        return merge_partial_aggregates(
            partials_df if state_df is None else partials_df.unionByName(state_df),
            window_keys,
            reduction,
        )

    input_df = readings.select(
        *dict.fromkeys([fields.order, fields.key, fields.time, *columns])
    )
    return _start_late_update_job(
        input_df,
        update_windows,
        columns,
        sink,
        side_output,
        checkpoint,
        lateness,
        fields,
    )


def late_rows(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    lateness: LatenessPolicy,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit rows that arrived after their window expired, with the window start and the watermark on arrival."""

    def process_batch(batch: MicroBatch) -> None:
        sink(filter_expired(lateness.classify(batch.clocked(fields), fields)), batch.id)

    return for_each_batch(readings.select(*fields.columns), process_batch, checkpoint)


def drop_resends(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    delay_s: int = 60,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Deduplicate on key, time and value, emitting the first occurrence immediately.

    Rows more than ``delay_s`` behind the event-time clock are dropped, so older state can be evicted.
    """

    def process_batch(batch: MicroBatch) -> None:
        accepted_df = filter_within_delay(
            batch.clocked(fields), delay_s, fields
        ).withColumn("is_new", lit(True))
        deduplicated_df = batch.keep(
            batch.with_carried("seen", accepted_df)
            .groupBy(fields.key, fields.time, fields.value)
            .agg(
                F.min(fields.order).alias(fields.order), F.min("is_new").alias("is_new")
            )
        )
        sink(deduplicated_df.where("is_new").select(*fields.columns), batch.id)
        has_expired = batch.has_reached(col(fields.time), delay_s + 1)
        batch.carry(
            "seen", deduplicated_df.where(~has_expired).withColumn("is_new", lit(False))
        )

    return for_each_batch(readings.select(*fields.columns), process_batch, checkpoint)


def _start_late_update_job(
    input_df: DataFrame,
    update_windows: Callable[[DataFrame, DataFrame | None], DataFrame],
    result_cols: Sequence[Column | str],
    sink: Sink,
    side_output: Sink | None,
    checkpoint: str,
    lateness: LatenessPolicy,
    fields: FieldMapping,
) -> Job:
    """Start a windowed job that re-emits results when late rows arrive.

    ``update_windows`` merges accepted rows into the open windows and must set ``is_unsent`` on each
    window that received a row.
    """
    window_start = col("window_start")
    trigger_offset_s = lateness.windows.size_s + lateness.delay_s

    def process_batch(batch: MicroBatch) -> None:
        classified_df = lateness.classify(batch.clocked(fields), fields)
        accepted_df = filter_accepted(classified_df).withColumn("is_unsent", lit(True))
        windows_df = batch.keep(update_windows(accepted_df, batch.carried("windows")))
        has_fired = batch.has_reached(window_start, trigger_offset_s)
        has_expired = batch.has_reached(
            window_start, trigger_offset_s + lateness.allowed_s
        )

        sink(
            windows_df.where(has_fired & col("is_unsent")).select(
                fields.key, window_start, *result_cols
            ),
            batch.id,
        )
        if side_output:
            side_output(filter_expired(classified_df), batch.id)
        batch.carry(
            "windows",
            windows_df.where(~has_expired).withColumn("is_unsent", ~has_fired),
        )

    return for_each_batch(input_df, process_batch, checkpoint, holds_back=True)


class _WindowReduction(Aggregate):
    """A user-defined reduction over the columns of ``records_df``, with a trailing ``is_unsent`` flag."""

    def __init__(self, reducer: Callable[[tuple, tuple], tuple], records_df: DataFrame):
        self.inputs = [*records_df.columns, "is_unsent"]
        self.state = self.output = (
            f"{records_df.schema.toNullable().toDDL()}, is_unsent boolean"
        )
        self._reducer = reducer
        self._record = namedtuple("Record", records_df.columns)

    def start(self, *values):
        return values

    def merge(self, left, right):
        return (
            *self._reducer(
                self._record._make(left[:-1]), self._record._make(right[:-1])
            ),
            left[-1] or right[-1],
        )


class _SequentialReduction(Fold):
    """Applies a reduction as a strict left fold without emitting rows."""

    output = "unused boolean"

    def __init__(self, reduction: _WindowReduction):
        self.inputs = reduction.inputs
        self.state = reduction.state
        self._reduction = reduction

    def step(self, state, *values):
        return values if state is None else self._reduction.merge(state, values), ()
