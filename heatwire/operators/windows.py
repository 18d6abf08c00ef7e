"""Tumbling, sliding, session and count windows over batch DataFrames.

Time windows are aligned to the epoch, with an inclusive start and an exclusive end. Bounds that
overflow 64 bits are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    when,
    xxhash64,
)

from heatwire.functions.time import (
    saturating_time_diff,
    floor_div,
    floor_to,
    offset_within_step,
    try_shift_time,
)
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.grouped import top_n_by_key
from heatwire.operators.timeline import running, total

_CELLS_PER_BLOCK = 1_024


@dataclass(frozen=True)
class TimeWindows:
    """Windows of ``size_s`` seconds that slide by ``slide_s``, or tumbling windows if no slide is given."""

    size_s: int
    slide_s: int | None = None
    offset_s: int = 0

    def __post_init__(self):
        if not 0 < self.step_s <= self.size_s:
            raise ValueError(
                "the size must be positive, and the slide between 1 and the size"
            )

    @property
    def step_s(self) -> int:
        return self.size_s if self.slide_s is None else self.slide_s

    def assign(
        self, df: DataFrame, event_time: Column, by_end: bool = False
    ) -> DataFrame:
        """Add ``window_start`` (or ``window_end`` if ``by_end``), emitting each row once per window that contains it."""
        elapsed_s = offset_within_step(event_time, self.step_s, self.offset_s)
        if self.step_s < self.size_s:
            elapsed_s = explode(
                sequence(elapsed_s, lit(self.size_s - 1), lit(self.step_s))
            )
        bound_col, bound_offset_s = (
            ("window_end", self.size_s) if by_end else ("window_start", 0)
        )
        return df.withColumn(bound_col, elapsed_s).withColumn(
            bound_col, try_shift_time(event_time, bound_offset_s - col(bound_col))
        )


def peak_aggs(fields: FieldMapping = READING_FIELDS) -> list[Column]:
    """Return aggregates for the maximum value and the last arrival's event time, which may come from different rows."""
    return [
        F.max(fields.value).alias(f"max_{fields.value}"),
        max_by(fields.time, fields.order).alias(f"last_{fields.time}"),
    ]


def partial_peak_aggs(fields: FieldMapping = READING_FIELDS) -> list[Column]:
    """Return partial aggregates that keep the input column names and preserve the group's :func:`peak_aggs` result."""
    return [
        F.max(fields.value).alias(fields.value),
        max_by(fields.time, fields.order).alias(fields.time),
        F.max(fields.order).alias(fields.order),
    ]


def alias_peak_columns(fields: FieldMapping = READING_FIELDS) -> list[Column]:
    """Alias the :func:`partial_peak_aggs` columns to the output names of :func:`peak_aggs`."""
    return [
        col(fields.value).alias(f"max_{fields.value}"),
        col(fields.time).alias(f"last_{fields.time}"),
    ]


def count_and_mean_aggs(fields: FieldMapping = READING_FIELDS) -> list[Column]:
    """Return aggregates for the row count and mean value."""
    return [count("*").alias("n"), avg(fields.value).alias(f"avg_{fields.value}")]


def compute_window_peaks(
    df: DataFrame, windows: TimeWindows, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Compute :func:`peak_aggs` per key and non-empty window."""
    return (
        windows.assign(df, col(fields.time))
        .groupBy(fields.key, "window_start")
        .agg(*peak_aggs(fields))
    )


def compute_window_stats(
    df: DataFrame, windows: TimeWindows, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Compute the count and mean per key and non-empty window, identified by ``window_end``."""
    windowed_df = windows.assign(df, col(fields.time), by_end=True)
    return windowed_df.groupBy(fields.key, "window_end").agg(
        *count_and_mean_aggs(fields)
    )


def top_keys_per_window(
    df: DataFrame, windows: TimeWindows, n: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the top ``n`` keys by maximum value in each window, breaking ties by ascending key."""
    max_col = f"max_{fields.value}"
    ranked_df = top_n_by_key(
        compute_window_peaks(df, windows, fields),
        ["window_start"],
        [desc(max_col), asc(fields.key)],
        n,
    )
    return ranked_df.select("window_start", "rank", fields.key, max_col)


def compute_rollups(
    df: DataFrame, grains_s: Sequence[int], fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Compute the count, mean, minimum and maximum per key and window, for each window size in ``grains_s``.

    The rows are aggregated once, at the finest grain, and every grain is rolled up from that result.
    """
    finest_grain_s = min(grains_s)
    if any(grain % finest_grain_s for grain in grains_s):
        raise ValueError("every grain must be a multiple of the finest")
    min_col = f"min_{fields.value}"
    max_col = f"max_{fields.value}"
    base_df = df.groupBy(
        fields.key, floor_to(col(fields.time), finest_grain_s).alias("start")
    ).agg(
        count("*").alias("n"),
        F.sum(fields.value).alias("total"),
        F.min(fields.value).alias(min_col),
        F.max(fields.value).alias(max_col),
    )
    return (
        base_df.withColumn("grain_s", explode(lit(sorted(set(grains_s)))))
        .groupBy(
            "grain_s",
            fields.key,
            floor_to(col("start"), col("grain_s")).alias("window_start"),
        )
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias(f"avg_{fields.value}"),
            F.min(min_col).alias(min_col),
            F.max(max_col).alias(max_col),
        )
    )


def compute_session_peaks(
    df: DataFrame, gap_s: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Compute the row count and :func:`peak_aggs` per key and session, splitting on gaps longer than ``gap_s``."""
    return as_session_peaks(sessionize(df, gap_s, fields), gap_s, fields)


def sessionize(
    df: DataFrame,
    gap_s: int,
    fields: FieldMapping = READING_FIELDS,
    prior_sessions_df: DataFrame | None = None,
) -> DataFrame:
    """Group each key's rows into sessions, merging them with ``prior_sessions_df`` if given.

    Each session has ``session_start``, ``last_s``, ``n`` and the :func:`partial_peak_aggs` columns.
    Three steps keep groups small even for hot keys: rows are pre-aggregated into time buckets (cells)
    too short to contain a session gap, cells are merged within fixed time blocks, and only sessions
    that could cross a block boundary are merged across blocks.
    """
    event_time = col(fields.time)
    session_start = col("session_start")
    cell_s = gap_s + 1
    block_s = cell_s * _CELLS_PER_BLOCK
    cells_df = df.groupBy(fields.key, floor_div(event_time, cell_s)).agg(
        F.min(event_time).alias("session_start"),
        F.max(event_time).alias("last_s"),
        count("*").alias("n"),
        *partial_peak_aggs(fields),
    )
    block_id = floor_div(session_start, block_s)
    block_sessions_df = _merge_intervals(cells_df, block_id, gap_s, fields)
    if prior_sessions_df is not None:
        return _merge_intervals(
            block_sessions_df.unionByName(prior_sessions_df), lit(0), gap_s, fields
        )
    is_interior = (offset_within_step(session_start, block_s) >= gap_s) & (
        offset_within_step(col("last_s"), block_s) + gap_s < block_s
    )
    return _merge_intervals(
        block_sessions_df, when(is_interior, block_id), gap_s, fields
    )


def as_session_peaks(
    spans: DataFrame, gap_s: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Project :func:`sessionize` output to the result schema. A session ends ``gap_s`` after its last row."""
    session_end = try_shift_time(col("last_s"), gap_s).alias("session_end")
    return spans.select(
        fields.key, "session_start", session_end, "n", *alias_peak_columns(fields)
    )


def compute_count_window_peaks(
    df: DataFrame, size: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Compute :func:`peak_aggs` for every ``size`` consecutive arrivals of a key, dropping incomplete windows."""
    return get_full_count_window_peaks(
        aggregate_count_windows(df.withColumn("arrivals", lit(1)), size, fields),
        size,
        fields,
    )


def aggregate_count_windows(
    df: DataFrame, size: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Compute :func:`partial_peak_aggs` and cumulative ``arrivals`` per key and ``window_no``, including incomplete windows.

    Each input row is weighted by its ``arrivals`` value, so a key's last window can be passed back
    in to continue the numbering.
    """
    numbered_df = running(
        df, [fields.key], [fields.order], _place=total(col("arrivals"))
    )
    window_no = floor_div(col("_place") + (size - 1), size).alias("window_no")
    return numbered_df.groupBy(fields.key, window_no).agg(
        F.max("_place").alias("arrivals"), *partial_peak_aggs(fields)
    )


def get_full_count_window_peaks(
    windows_df: DataFrame, size: int, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the peaks of the full windows from :func:`aggregate_count_windows`."""
    is_full = col("arrivals") == col("window_no") * size
    return windows_df.where(is_full).select(
        fields.key, "window_no", *alias_peak_columns(fields)
    )


def _merge_intervals(
    spans: DataFrame, group: Column, gap_s: int, fields: FieldMapping
) -> DataFrame:
    """Merge intervals that overlap or are at most ``gap_s`` apart, within each key and ``group``."""
    partition_cols = ["_hash", fields.key, "_group"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("session_start")
    previous_end = F.max("last_s").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = saturating_time_diff(previous_end, col("session_start")) <= gap_s
    return (
        spans.withColumns({"_hash": xxhash64(fields.key, group), "_group": group})
        .withColumn(
            "_opened", when(is_within_gap, None).otherwise(col("session_start"))
        )
        .withColumn("_start", F.max("_opened").over(window_spec))
        .groupBy(*partition_cols, col("_start").alias("session_start"))
        .agg(
            F.max("last_s").alias("last_s"),
            F.sum("n").alias("n"),
            *partial_peak_aggs(fields),
        )
        .drop("_hash", "_group")
    )
