"""Batch alert detection: sudden jumps, sustained rises and episodes of high values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    sort_array,
    try_element_at,
    when,
)

from heatwire.functions.time import (
    EARLIEST,
    saturating_time_diff,
    floor_div,
    try_shift_time,
)
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.fold import Fold
from heatwire.operators.routing import HIGH_TEMPERATURE, is_above
from heatwire.operators.timeline import (
    SLICE_COL,
    Timeline,
    count,
    previous_non_null,
    running,
    total,
)
from heatwire.storage import materialize

JUMP_THRESHOLD_DEGREES = 10.0
RISE_INTERVAL_S = 10

# Size, in intervals, of each time block scanned for rises that start a timer.
_INTERVALS_PER_BLOCK = 256


def is_jump(value: Column, prev_value: Column, threshold: float) -> Column:
    """Return true when two consecutive values differ by more than the threshold."""
    return F.abs(value - prev_value) > threshold


def detect_jumps(
    rows: DataFrame,
    threshold: float = JUMP_THRESHOLD_DEGREES,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Return rows that jump from their key's previous value in arrival order, added as ``prev_<value>``."""
    value = col(fields.value)
    prev_col = f"prev_{fields.value}"
    lagged_df = running(
        rows, [fields.key], [fields.order], **{prev_col: previous_non_null(value)}
    )
    return lagged_df.where(is_jump(value, col(prev_col), threshold))


def with_lookback(
    alerts: DataFrame,
    rows: DataFrame,
    span_s: int,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Add ``n_before`` and ``avg_before``, computed over the key's rows 1 to ``span_s`` seconds before each alert.

    Rows are pre-aggregated per second, and each alert is joined only to the two ``span_s``-second blocks
    that cover its lookback window. It is compared with at most ``2 * span_s`` aggregates, even for a hot key.
    """
    time = col(fields.time)
    per_second_df = (
        rows.groupBy(col(fields.key).alias("_key"), time.alias("_second"))
        .agg(F.count("*").alias("_n"), F.sum(fields.value).alias("_total"))
        .withColumn("_block", floor_div(col("_second"), span_s))
    )
    alert_block = floor_div(time, span_s)
    exploded_alerts_df = alerts.withColumn(
        "_reached", explode(array(alert_block - 1, alert_block))
    )
    join_condition = (
        (col(fields.key) == col("_key"))
        & (col("_reached") == col("_block"))
        & saturating_time_diff(col("_second"), time).between(1, span_s)
    )
    return (
        exploded_alerts_df.join(per_second_df, join_condition, "left")
        .groupBy(*alerts.columns)
        .agg(
            coalesce(F.sum("_n"), lit(0)).alias("n_before"),
            (F.sum("_total") / F.sum("_n")).alias("avg_before"),
        )
    )


class RiseDetector(Fold):
    """Sets a timer for ``interval`` after a rise and emits its deadline unless the value falls by then.

    Each key's initial value is 0. A row exactly at the deadline is processed before the timer fires.
    This is the per-row implementation for processing-time timers; :func:`find_sustained_rises` is the batch version.
    """

    state = "last_value double, deadline bigint"
    output = "deadline bigint"

    def __init__(self, interval: int, fields: FieldMapping = READING_FIELDS):
        self.inputs = [fields.time, fields.value]
        self.interval = interval

    def step(self, state, time, value):
        last_value, deadline = state or (0.0, None)
        fired_timers = ()
        if deadline is not None and time > deadline:
            fired_timers, deadline = ((deadline,),), None
        if value < last_value:
            deadline = None
        elif value > last_value and deadline is None:
            deadline = time + self.interval
        return (value, deadline), fired_timers


def sustained_rises(
    rows: DataFrame,
    interval_s: int = RISE_INTERVAL_S,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Return alerts for rises with no fall within ``interval_s``, in event time; see :class:`RiseDetector`."""
    return to_rise_alerts(
        find_sustained_rises(rows, interval_s, fields), interval_s, fields
    )


def to_rise_alerts(
    rises: DataFrame, interval: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Convert :func:`find_sustained_rises` output to alerts with the key, ``armed_s`` and ``fired_s``."""
    timer_start = col(fields.time)
    return rises.select(
        fields.key,
        timer_start.alias("armed_s"),
        try_shift_time(timer_start, interval).alias("fired_s"),
    )


def find_sustained_rises(
    rows: DataFrame,
    interval: int,
    fields: FieldMapping = READING_FIELDS,
    last_values: DataFrame | None = None,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Return the key and time of each rise that starts a timer not cancelled by a fall in ``rows``.

    Each key's rows are split into runs at every fall. Only restarting the timer within a run is sequential,
    and it iterates over distinct times, not rows. To resume from an earlier batch, pass each key's
    ``last_values`` and the results that are still ``pending``; those are returned again unless cancelled.
    """
    time = col(fields.time)
    value = col(fields.value)
    timeline = Timeline(rows, [fields.key], [fields.time, fields.order])
    earliest = lit(EARLIEST)
    rows = rows.select(*fields.columns, lit(True).alias("_is_new"))
    if last_values is not None:
        rows = rows.union(
            last_values.select(earliest, fields.key, earliest, value, lit(False))
        )
    prev_value = coalesce("_earlier", lit(0.0))
    lagged_df = timeline.running_sliced(
        timeline.sliced(rows), _earlier=previous_non_null(value)
    )
    changes_df = lagged_df.where(col("_is_new") & (value != prev_value))
    changes_df = changes_df.select(
        fields.order, fields.key, time, (value < prev_value).alias("_falls"), SLICE_COL
    )
    if pending is not None:
        changes_df = changes_df.unionByName(
            timeline.sliced(
                pending.withColumns({fields.order: earliest, "_falls": lit(False)})
            )
        )

    is_fall = col("_falls")
    block = floor_div(time, max(interval, 1) * _INTERVALS_PER_BLOCK)
    numbered_df = timeline.running_sliced(
        changes_df, _run=total(is_fall.cast("int")).before()
    ).fillna({"_run": 0})
    blocks_df = numbered_df.groupBy(SLICE_COL, fields.key, "_run", block).agg(
        sort_array(collect_set(when(~is_fall, time))).alias("_rises"),
        F.max(when(is_fall, time)).alias("_fall"),
    )
    runs_df = blocks_df.groupBy(fields.key, "_run").agg(
        sort_array(collect_list("_rises")).alias("_blocks"),
        F.max("_fall").alias("_fall"),
    )
    timers_df = runs_df.select(
        fields.key,
        "_fall",
        explode(_timer_start_times(col("_blocks"), interval)).alias(fields.time),
    )
    return timers_df.where(
        isnull("_fall") | (saturating_time_diff(time, col("_fall")) > interval)
    ).drop("_fall")


def _timer_start_times(blocks: Column, interval: int) -> Column:
    """Select the first time in sorted blocks, then each time more than ``interval`` after the last one selected.

    Appending copies the array, so times are accumulated per block before being added to the result.
    """
    empty_array = array().cast("array<bigint>")

    def append_block(acc: Column, block: Column) -> Column:
        def append_start_time(block_acc: Column, time: Column) -> Column:
            last_start = coalesce(
                try_element_at(block_acc, lit(-1)), try_element_at(acc, lit(-1))
            )
            return when(
                saturating_time_diff(last_start, time) <= interval, block_acc
            ).otherwise(concat(block_acc, array(time)))

        return concat(acc, aggregate(block, empty_array, append_start_time))

    return aggregate(blocks, empty_array, append_block)


def find_high_episodes(
    rows: DataFrame,
    threshold: float = HIGH_TEMPERATURE,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Return each run of consecutive values above the threshold, in event-time order, with its recovery time.

    Uses gaps-and-islands grouping: a run's rows and the low row that ends it share the same count of preceding low rows.
    """
    time = col(fields.time)
    is_high = is_above(threshold, fields)
    timeline = Timeline(rows, [fields.key], [fields.time, fields.order])
    flagged_df = timeline.running(
        rows,
        _lows=total((~is_high).cast("int")).before(),
        _was_high=previous_non_null(is_high),
    )
    episodes_df = materialize(
        flagged_df.where(is_high | col("_was_high"))
        .groupBy(fields.key, coalesce("_lows", lit(0)).alias("_run"))
        .agg(
            F.min(time).alias(fields.time),
            F.min(when(~col("_was_high").eqNullSafe(True), col(fields.order))).alias(
                fields.order
            ),
            F.max(when(is_high, time)).alias("end_s"),
            count_if(is_high).alias("n"),
            F.max(fields.value).alias(f"max_{fields.value}"),
            F.max(when(~is_high, time)).alias("recovered_s"),
        )
    )
    return timeline.running(episodes_df, episode_no=count()).select(
        fields.key,
        "episode_no",
        time.alias("start_s"),
        "end_s",
        "n",
        f"max_{fields.value}",
        "recovered_s",
    )
