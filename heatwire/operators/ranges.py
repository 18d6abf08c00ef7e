"""Per-key normal value ranges and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from heatwire.functions.time import floor_div
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.timeline import running, total
from heatwire.storage import materialize


def compute_normal_ranges(
    df: DataFrame, one_in: int = 100, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the k-th smallest (``low``) and k-th largest (``high``) of each key's n values, for k = ceil(n / ``one_in``).

    Rows are pre-aggregated into value counts, and keys with many distinct values are ranked in slices.
    """
    value = col(fields.value)
    n = col("_n")
    cumulative_count = col("_up_to")
    value_counts_df = materialize(df.groupBy(fields.key, fields.value).count())
    key_counts_df = value_counts_df.groupBy(fields.key).agg(F.sum("count").alias("_n"))
    ranked_df = running(
        value_counts_df, [fields.key], [fields.value], _up_to=total(col("count"))
    ).join(key_counts_df, fields.key)
    k = floor_div(n + (one_in - 1), one_in)
    low, high = (
        F.min(when(cumulative_count >= rank, value)) for rank in (k, n - k + 1)
    )
    # Wrapping the key in a struct forces a separate shuffle for the aggregation, so Spark can still split a skewed join.
    ranges_df = ranked_df.groupBy(struct(fields.key).alias("_key")).agg(
        low.alias("low"), high.alias("high")
    )
    return ranges_df.select("_key.*", "low", "high")


def find_out_of_range_rows(
    df: DataFrame, ranges_df: DataFrame, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return out-of-range rows with a ``reason``: ``below``, ``above``, or ``no_history`` if the key has no range."""
    value = col(fields.value)
    low, high = col("low"), col("high")
    reason = (
        when(low.isNull(), "no_history")
        .when(value < low, "below")
        .when(value > high, "above")
    )
    classified_df = df.join(ranges_df, fields.key, "left").select(
        *fields.columns, "low", "high", reason.alias("reason")
    )
    return classified_df.dropna(subset="reason")
