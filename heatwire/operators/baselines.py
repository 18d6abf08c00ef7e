"""Per-key baselines and normal ranges, computed by iterative sigma clipping."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from heatwire.functions.arrow import Batches, find_group_starts
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.grouped import keyed_schema
from heatwire.session import MIN_SLICE_ROWS
from heatwire.storage import materialize

_RESULT_SCHEMA = "n_kept bigint, n_removed bigint, baseline double, min_kept double, max_kept double, rounds int"
# Prevents floating-point error from clipping values that are all equal.
_TOLERANCE = 1e-9


def compute_clipped_baselines(
    rows: DataFrame, deviations: float = 3.0, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Iteratively remove values more than ``deviations`` sample standard deviations from their key's mean.

    Returns statistics for the remaining values and the number of iterations that removed outliers. Clipping
    runs on per-key histograms. A small histogram is processed in a single task; keys with many
    distinct values use repeated distributed aggregation instead, which keeps group sizes bounded.
    """
    key = fields.key
    histogram = materialize(
        rows.groupBy(key, col(fields.value).alias("value")).agg(F.count("*").alias("n"))
    )
    large_keys_df = (
        histogram.groupBy(key)
        .count()
        .where(col("count") > MIN_SLICE_ROWS.of(rows.sparkSession))
    )
    if large_keys_df.isEmpty():
        return _clip_within_tasks(histogram, key, deviations)
    small_key_baselines_df = _clip_within_tasks(
        histogram.join(large_keys_df, key, "left_anti"), key, deviations
    )
    return small_key_baselines_df.unionByName(
        _clip_across_tasks(
            materialize(histogram.join(large_keys_df, key, "left_semi")),
            key,
            deviations,
        )
    )


def _clip_within_tasks(histogram: DataFrame, key: str, deviations: float) -> DataFrame:
    schema = keyed_schema(histogram, [key], _RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def clip_batch(bins: pa.RecordBatch) -> pa.RecordBatch:
        group_starts = find_group_starts(bins.select([key]))
        results = _sigma_clip(
            bins["value"].to_numpy(), bins["n"].to_numpy(), group_starts, deviations
        )
        return pa.record_batch(
            [bins[key].take(group_starts), *results], schema=arrow_schema
        )

    sorted_df = histogram.repartition(key).sortWithinPartitions(xxhash64(key), key)
    return sorted_df.mapInArrow(
        lambda batches: map(clip_batch, _rebatch_by_key(batches, key)), schema
    )


def _rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Realign sorted batches so that no key spans a batch boundary."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        if last_start := find_group_starts(batch.select([key]))[-1]:
            yield batch.slice(0, last_start)
        buffered = [batch.slice(last_start)]
    yield from buffered


def _sigma_clip(
    values: np.ndarray, weights: np.ndarray, group_starts: np.ndarray, deviations: float
) -> list[np.ndarray]:
    """Apply vectorized sigma clipping to concatenated histograms. Outlier bins are given zero weight."""
    lengths = np.diff(group_starts, append=len(values))
    n_total = np.add.reduceat(weights, group_starts)
    iterations = np.zeros(len(lengths), dtype=np.int32)
    while True:
        n = np.add.reduceat(weights, group_starts)
        mean = np.add.reduceat(weights * values, group_starts) / n
        distance = np.abs(values - mean.repeat(lengths))
        variance = np.add.reduceat(weights * distance**2, group_starts) / np.maximum(
            n - 1, 1
        )
        is_outlier = (weights > 0) & (
            distance > (deviations * np.sqrt(variance) + _TOLERANCE).repeat(lengths)
        )
        if not is_outlier.any():
            break
        iterations += np.logical_or.reduceat(is_outlier, group_starts)
        weights = np.where(is_outlier, 0, weights)
    inliers = np.where(weights > 0, values, np.nan)
    return [
        n,
        n_total - n,
        mean,
        np.fmin.reduceat(inliers, group_starts),
        np.fmax.reduceat(inliers, group_starts),
        iterations,
    ]


def _clip_across_tasks(histogram: DataFrame, key: str, deviations: float) -> DataFrame:
    value = col("value")
    n = col("n")
    baseline = col("baseline")
    variance = F.sum(n * (value - baseline) ** 2) / greatest(F.sum(n) - 1, lit(1))
    has_outliers = greatest(
        col("max_kept") - baseline, baseline - col("min_kept")
    ) > col("reach")

    inliers_df, converged_dfs = histogram, []
    for iteration in count():
        means_df = inliers_df.groupBy(key).agg(
            F.sum(n).alias("n_kept"),
            (F.sum(n * value) / F.sum(n)).alias("baseline"),
            F.min(value).alias("min_kept"),
            F.max(value).alias("max_kept"),
        )
        clip_threshold = (deviations * sqrt(variance) + _TOLERANCE).alias("reach")
        stats_df = materialize(
            inliers_df.join(means_df, key)
            .groupBy(*means_df.columns)
            .agg(clip_threshold)
        )
        converged_dfs.append(
            stats_df.where(~has_outliers).withColumn("rounds", lit(iteration))
        )
        if stats_df.where(has_outliers).isEmpty():
            break
        is_inlier = value.between(col("min_kept"), col("max_kept")) & (
            F.abs(value - baseline) <= col("reach")
        )
        inliers_df = (
            histogram.join(stats_df.where(has_outliers), key)
            .where(is_inlier)
            .select(*histogram.columns)
        )

    counts_df = histogram.groupBy(key).agg(F.sum(n).alias("n"))
    results_df = reduce(DataFrame.unionByName, converged_dfs).join(counts_df, key)
    return results_df.withColumn("n_removed", n - col("n_kept")).drop("n", "reach")
