"""Resampling of irregular measurements to a fixed interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from heatwire.functions.time import saturating_time_diff, offset_within_step
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.grouped import latest
from heatwire.operators.timeline import Timeline, previous_non_null


def resample(
    df: DataFrame,
    step_s: int = 10,
    max_gap_s: int = 60,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Resample each key at multiples of ``step_s`` (``grid_s``), using linear interpolation.

    Rows are deduplicated by key and event time, keeping the last arrival. Gaps longer than
    ``max_gap_s`` are not filled. The ``interpolated`` column flags values that were not measured.
    """
    event_time = col(fields.time)
    value = col(fields.value)
    lookback_s = col("_back")
    deduplicated_df = latest(df, [fields.key, fields.time], fields)
    lagged_df = Timeline(df, [fields.key], [fields.time]).running(
        deduplicated_df,
        _time=previous_non_null(event_time),
        _value=previous_non_null(value),
    )
    # Each row generates the grid times since the previous row. If the gap is too long, only its own time is eligible.
    gap_s = saturating_time_diff(col("_time"), event_time)
    min_lookback_s = offset_within_step(event_time, step_s)
    max_lookback_s = when(gap_s <= max_gap_s, gap_s - 1).otherwise(0)
    lookbacks_s = sequence(min_lookback_s, max_lookback_s, lit(step_s))
    grid_df = lagged_df.where(min_lookback_s <= max_lookback_s).withColumn(
        "_back", explode(lookbacks_s)
    )
    interpolated_value = value + (col("_value") - value) * (lookback_s / gap_s)
    return grid_df.select(
        fields.key,
        (event_time - lookback_s).alias("grid_s"),
        when(lookback_s > 0, interpolated_value).otherwise(value).alias(fields.value),
        (lookback_s > 0).alias("interpolated"),
    )
