"""Per-row watermarks and late data classification.

A row's watermark is the maximum event time of all earlier arrivals, across all keys, minus a
delay. The first row has no watermark. Unlike Spark's built-in watermark, which advances between
micro-batches, this depends only on the data, so live runs and replays identify the same late rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
)

from heatwire.functions.search import with_step_value
from heatwire.functions.time import (
    saturating_time_diff,
    offset_within_step,
    try_shift_time,
)
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.timeline import Timeline, count, running_max, running
from heatwire.operators.windows import TimeWindows, partial_peak_aggs
from heatwire.session import MAX_CLOCK_STEPS

# Event-time clock: the maximum event time of all earlier arrivals. Null for the first row.
CLOCK_COL = "clock_s"

ON_TIME = "on_time"
LATE_UPDATE = "late_update"
TOO_LATE = "too_late"


@dataclass(frozen=True)
class LatenessPolicy:
    """Watermark delay (``delay_s``) before a window first fires, plus allowed lateness (``allowed_s``) for updates."""

    windows: TimeWindows
    delay_s: int
    allowed_s: int = 0

    def classify(
        self, clock_df: DataFrame, fields: FieldMapping = READING_FIELDS
    ) -> DataFrame:
        """Assign each row to its windows and add ``window_start``, ``watermark_s`` and ``timing``.

        Rows whose window start overflows 64 bits are classified as too late.
        """
        watermark = try_shift_time(col(CLOCK_COL), -self.delay_s)
        window_age = saturating_time_diff(col("window_start"), col(CLOCK_COL))
        fire_after_s = self.windows.size_s + self.delay_s
        timing = (
            when(
                isnull("window_start") | (window_age >= fire_after_s + self.allowed_s),
                TOO_LATE,
            )
            .when(window_age >= fire_after_s, LATE_UPDATE)
            .otherwise(ON_TIME)
        )
        windowed_df = self.windows.assign(clock_df, col(fields.time))
        return (
            windowed_df.withColumn("watermark_s", watermark)
            .withColumn("timing", timing)
            .drop(CLOCK_COL)
        )


def filter_accepted(classified_df: DataFrame) -> DataFrame:
    """Return the classified rows that are on time or within the allowed lateness."""
    return classified_df.where(col("timing") != TOO_LATE)


def filter_expired(classified_df: DataFrame) -> DataFrame:
    """Return the classified rows that arrived after their window expired."""
    return classified_df.where(col("timing") == TOO_LATE).drop("timing")


def filter_within_delay(
    clock_df: DataFrame, delay_s: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the rows that are at most ``delay_s`` behind the event-time clock."""
    return clock_df.where(
        isnull(CLOCK_COL)
        | (saturating_time_diff(col(fields.time), col(CLOCK_COL)) <= delay_s)
    ).drop(CLOCK_COL)


def with_clock(
    df: DataFrame, fields: FieldMapping = READING_FIELDS, start: int | None = None
) -> DataFrame:
    """Add ``CLOCK_COL``, the event-time clock at each row's arrival, with ``start`` as its initial value.

    The clock is a step function of arrival order with at most one step per distinct event time.
    If the number of distinct times is within ``MAX_CLOCK_STEPS``, the steps are broadcast to avoid
    shuffling the rows. Otherwise the clock is computed as a running maximum over timeline slices.
    """
    max_steps = MAX_CLOCK_STEPS.of(df.sparkSession)
    first_arrivals_df = df.groupBy(fields.time).agg(
        F.min(fields.order).alias(fields.order)
    )
    first_arrivals = (
        first_arrivals_df.limit(max_steps + 1).toArrow().sort_by(fields.order)
    )
    arrival_order = first_arrivals[fields.order].to_numpy()
    event_times = first_arrivals[fields.time].to_numpy()

    if len(event_times) > max_steps:
        clock_df = running(
            df,
            [],
            [fields.order],
            **{CLOCK_COL: running_max(col(fields.time)).before()},
        )
    else:
        is_step = event_times == np.maximum.accumulate(event_times)
        clock_df = with_step_value(
            df,
            CLOCK_COL,
            col(fields.order),
            arrival_order[is_step],
            event_times[is_step],
        )
    return clock_df.withColumn(CLOCK_COL, greatest(CLOCK_COL, lit(start)))


def trace_watermarks(
    df: DataFrame, delays_s: Sequence[int], fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the watermark at each row's arrival, with one ``watermark_<delay>s`` column per delay."""
    watermarks = [
        try_shift_time(col(CLOCK_COL), -delay).alias(f"watermark_{delay}s")
        for delay in delays_s
    ]
    return with_clock(df, fields).select(
        fields.order, fields.key, fields.time, *watermarks
    )


def find_out_of_order_rows(
    df: DataFrame, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return out-of-order rows and their event-time lag. A feed without any needs no watermark delay."""
    lag_s = try_subtract(CLOCK_COL, fields.time).alias("behind_s")
    out_of_order_df = with_clock(df, fields).where(col(fields.time) < col(CLOCK_COL))
    return out_of_order_df.select(fields.order, fields.key, fields.time, lag_s)


def compute_window_firings(
    df: DataFrame, lateness: LatenessPolicy, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the peak at each window firing: one for the on-time rows, then one per accepted late row."""
    accepted_df = filter_accepted(lateness.classify(with_clock(df, fields), fields))
    is_late = col("timing") == LATE_UPDATE
    window_keys = [fields.key, "window_start"]
    firings_df = accepted_df.groupBy(
        *window_keys, "timing", when(is_late, col(fields.order))
    ).agg(*partial_peak_aggs(fields))
    # Only late rows cause repeated firings. The watermark never decreases, so they sort after on-time rows.
    timeline = Timeline(accepted_df.where(is_late), window_keys, [fields.order])
    return timeline.running(
        firings_df, firing_no=count(), _peak=running_max(col(fields.value))
    ).select(
        *window_keys,
        "firing_no",
        col("timing").alias("kind"),
        col("_peak").alias(f"max_{fields.value}"),
        col(fields.time).alias(f"last_{fields.time}"),
    )


def build_tuning_report(
    df: DataFrame,
    sizes_s: Sequence[int],
    delays_s: Sequence[int],
    allowances_s: Sequence[int],
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Count on-time, late and dropped rows per combination of tumbling window size, delay and allowed lateness.

    All combinations are evaluated in a single pass over the rows.
    """
    configs = list(product(sizes_s, delays_s, allowances_s))
    cutoffs = {
        (size, wait)
        for size, delay, allowed in configs
        for wait in (delay, delay + allowed)
    }

    def count_late_rows(size: int, wait: int) -> Column:
        event_time = col(fields.time)
        return count_if(
            saturating_time_diff(event_time, col(CLOCK_COL))
            >= size + wait - offset_within_step(event_time, size)
        )

    def build_report_row(size: int, delay: int, allowed: int) -> Column:
        n_late = col(f"missed_{size}_{delay}")
        n_dropped = col(f"missed_{size}_{delay + allowed}")
        return struct(
            lit(size).alias("window_s"),
            lit(delay).alias("delay_s"),
            lit(allowed).alias("lateness_s"),
            (col("n") - n_late).alias("n_on_time"),
            (n_late - n_dropped).alias("n_late_update"),
            n_dropped.alias("n_too_late"),
        )

    late_count_aggs = [
        count_late_rows(size, wait).alias(f"missed_{size}_{wait}")
        for size, wait in sorted(cutoffs)
    ]
    totals_df = with_clock(df, fields).agg(F.count("*").alias("n"), *late_count_aggs)
    return totals_df.select(
        inline(array(*[build_report_row(*config) for config in configs]))
    )
