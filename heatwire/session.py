"""SparkSession helpers and the library's session settings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS = Setting("spark.heatwire.minSliceRows", 16_384)
# Maximum number of distinct event times for which watermarks are looked up in a broadcast array.
MAX_CLOCK_STEPS = Setting("spark.heatwire.maxClockSteps", 500_000)
# Bytes of landed files to read per task in each micro-batch.
BATCH_BYTES_PER_TASK = Setting("spark.heatwire.batchBytesPerTask", 2**30)
# Minimum number of micro-batches when replaying a stored table as a stream.
MIN_REPLAY_BATCHES = Setting("spark.heatwire.minReplayBatches", 3)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession that defaults to UTC. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("heatwire")
    if master:
        builder = builder.master(master)
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_current_query_id(spark: SparkSession) -> str | None:
    """Return the streaming query id when called inside ``foreachBatch``. The id is stable across restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
