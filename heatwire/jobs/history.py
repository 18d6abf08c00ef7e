"""Jobs that store historical aggregates and backfill them with late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest
from pyspark.sql.types import StructType

from heatwire.operators.lateness import (
    LatenessPolicy,
    filter_accepted,
    filter_expired,
    with_clock,
)
from heatwire.operators.windows import compute_rollups
from heatwire.sinks.files import PARQUET, SnapshotTable
from heatwire.storage import materialize

DEFAULT_GRAINS_S = (60, 3_600, 86_400)

_ROLLUP_SCHEMA = """
    grain_s int, id string, window_start bigint, n bigint,
    avg_temperature double, min_temperature double, max_temperature double"""
_WINDOW_KEYS = ["id", "window_start"]


def store_rollups(
    readings: DataFrame, table_path: str, grains_s: Sequence[int] = DEFAULT_GRAINS_S
) -> None:
    """Write per-sensor rollups at several time grains, partitioned by grain to allow partition pruning."""
    compute_rollups(readings, grains_s).write.partitionBy("grain_s").parquet(table_path)


def read_rollups(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`store_rollups`."""
    return PARQUET.read(spark, table_path, _ROLLUP_SCHEMA).to(
        StructType.fromDDL(_ROLLUP_SCHEMA)
    )


def store_window_peaks(
    readings: DataFrame, lateness: LatenessPolicy, peaks: SnapshotTable, late_path: str
) -> None:
    """Write window peaks and expired readings to separate outputs, matching a streaming job's final results."""
    classified_df = lateness.classify(with_clock(readings))
    peaks.load(
        filter_accepted(classified_df)
        .groupBy(*_WINDOW_KEYS)
        .agg(F.max("temperature").alias("max_temperature"))
    )
    PARQUET.write(filter_expired(classified_df), late_path)


def repair_window_peaks(
    peaks: SnapshotTable, late_readings: DataFrame, version: int
) -> DataFrame:
    """Merge expired readings into the stored peaks as a new version, and return the affected windows.

    The merge takes a maximum, so it is idempotent. Readings whose window start is outside
    the 64-bit range are skipped.
    """
    by_window = late_readings.dropna(subset="window_start").groupBy(*_WINDOW_KEYS)
    late_stats = by_window.agg(
        count("*").alias("n_late"), F.max("temperature").alias("max_late")
    )
    updates = materialize(
        late_stats.join(peaks.read(below=version), _WINDOW_KEYS, "left").select(
            *_WINDOW_KEYS,
            "n_late",
            col("max_temperature").alias("max_before"),
            greatest("max_temperature", "max_late").alias("max_after"),
        )
    )
    peaks.upsert(
        updates.withColumnRenamed("max_after", "max_temperature"), version, _WINDOW_KEYS
    )
    return updates
