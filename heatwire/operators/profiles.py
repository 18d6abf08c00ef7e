"""Per-key and per-window profiling statistics for a fleet and its feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    max_by,
    percentile_approx,
    shiftleft,
    shiftright,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from heatwire.model import READING_FIELDS, FieldMapping, is_usable
from heatwire.operators.alerts import JUMP_THRESHOLD_DEGREES, is_jump
from heatwire.operators.routing import HIGH_TEMPERATURE
from heatwire.operators.timeline import running_max, previous_non_null, running
from heatwire.operators.windows import TimeWindows


def build_health_report(
    df: DataFrame,
    high_threshold: float = HIGH_TEMPERATURE,
    jump_threshold: float = JUMP_THRESHOLD_DEGREES,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Summarize unvalidated data per key: row counts, value statistics, jumps and out-of-order rows.

    Unusable rows count toward ``n_rows`` and ``n_unusable`` but are excluded from all other metrics.
    """
    value = col(fields.value)
    event_time = col(fields.time)
    masked_df = df.where(isnotnull(fields.key)).select(
        fields.key,
        fields.order,
        when(is_usable(fields), value).alias(fields.value),
        when(is_usable(fields), event_time).alias(fields.time),
    )
    running_df = running(
        masked_df,
        [fields.key],
        [fields.order],
        _earlier=previous_non_null(value),
        _newest=running_max(event_time),
    )
    return running_df.groupBy(fields.key).agg(
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_unusable"),
        avg(value).alias(f"avg_{fields.value}"),
        max_by(value, when(value.isNotNull(), col(fields.order))).alias(
            f"last_{fields.value}"
        ),
        count_if(value > high_threshold).alias("n_high"),
        count_if(is_jump(value, col("_earlier"), jump_threshold)).alias("n_jumps"),
        count_if(event_time < col("_newest")).alias("n_out_of_order"),
    )


def compute_mean_and_volatility(
    df: DataFrame, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return each key's mean value and ``avg_step``, the mean absolute change between consecutive arrivals."""
    value = col(fields.value)
    lagged_df = running(
        df, [fields.key], [fields.order], _earlier=previous_non_null(value)
    )
    return lagged_df.groupBy(fields.key).agg(
        avg(value).alias(f"avg_{fields.value}"),
        coalesce(avg(F.abs(value - col("_earlier"))), lit(0.0)).alias("avg_step"),
    )


def estimate_active_keys(
    df: DataFrame,
    windows: TimeWindows,
    lg_nom_entries: int = 14,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Return each window's exact row count, ``n_rows``, and approximate distinct key count, ``approx_keys``.

    The theta sketch is exact up to ``2 ** lg_nom_entries`` keys, and beyond that has a relative standard
    error of ``2 ** (-lg_nom_entries / 2)``. Keys are hashed first because the sketch skips empty strings.
    """
    sketch = theta_sketch_agg(xxhash64(fields.key), lg_nom_entries)
    return (
        windows.assign(df, col(fields.time))
        .groupBy("window_start")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_estimate(sketch).alias("approx_keys"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    probabilities: Mapping[str, float],
    rank_error: float = 0.001,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Return each key's exact count ``n`` and one approximate quantile column per entry in ``probabilities``."""
    estimates = percentile_approx(
        fields.value, list(probabilities.values()), int(1 / rank_error)
    )
    quantiles_df = df.groupBy(fields.key).agg(
        count("*").alias("n"), estimates.alias("_estimates")
    )
    return quantiles_df.select(
        fields.key,
        "n",
        *[col("_estimates")[i].alias(name) for i, name in enumerate(probabilities)],
    )


def audit_deliveries(records_df: DataFrame) -> DataFrame:
    """Count redelivered, missing and empty records in each partition of a consumed topic.

    Topics have few partitions, so sorting each one would limit parallelism. Instead, offsets are
    aggregated into 64-bit bitmaps before the shuffle. Each offset whose predecessor is absent
    starts a new contiguous run.
    """
    offset = col("msg_offset")
    word_index = shiftright(offset, 6)
    bit_mask = expr("shiftleft(1L, int(msg_offset & 63))")
    zero_mask = lit(0).cast("bigint")

    def build_entry(
        index: Column, present_mask: Column, successor_mask: Column
    ) -> Column:
        return struct(
            index.alias("word"),
            present_mask.alias("present"),
            successor_mask.alias("follows"),
        )

    entry = build_entry(word_index, bit_mask, shiftleft(bit_mask, 1))
    carry_entry = build_entry(word_index + 1, zero_mask, zero_mask + 1)
    entries_df = records_df.select(
        "partition_no",
        offset,
        (coalesce(length("payload"), lit(0)) == 0).alias("is_empty"),
        inline(when(bit_mask < 0, array(entry, carry_entry)).otherwise(array(entry))),
    )
    bitmaps_df = entries_df.groupBy("partition_no", "word").agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(col("present") != 0).alias("n_rows"),
        bit_or(when(col("is_empty"), col("present")).otherwise(zero_mask)).alias(
            "empty"
        ),
        bit_or("present").alias("present"),
        bit_or("follows").alias("follows"),
    )
    n_records = F.sum(bit_count("present"))
    n_runs = F.sum(bit_count(col("present").bitwiseAND(bitwise_not("follows"))))
    return bitmaps_df.groupBy("partition_no").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        n_records.alias("n_records"),
        (F.sum("n_rows") - n_records).alias("n_redelivered"),
        (F.max("last_offset") - F.min("first_offset") - (n_records - 1)).alias(
            "n_missing"
        ),
        (n_runs - 1).alias("n_gaps"),
        F.sum(bit_count("empty")).alias("n_empty"),
    )
