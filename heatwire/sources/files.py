"""Batch and streaming file sources that read directories recursively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwire.model import LINE_SCHEMA
from heatwire.session import BATCH_BYTES_PER_TASK, get_shuffle_parallelism
from heatwire.sources.decoding import parse_csv, parse_readings


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in a directory into a ``line`` column."""
    return spark.read.schema("line string").text(path, recursiveFileLookup=True)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV files, dropping records that do not match the schema."""
    return parse_csv(read_text(spark, path), schema)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a rate-limited micro-batch, in bytes."""
    return BATCH_BYTES_PER_TASK.of(spark) * get_shuffle_parallelism(spark)


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from text files as they arrive."""
    return read_rate_limited_stream(spark, path, "text", "line string")


def read_rate_limited_stream(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Stream files as they arrive, processing any backlog in size-limited micro-batches, oldest first."""
    options = {
        "maxBytesPerTrigger": get_max_batch_bytes(spark),
        "recursiveFileLookup": True,
    }
    return spark.readStream.load(path, file_format, schema, **options)


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files. Files that arrive together are read in one micro-batch to preserve ordering."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream sequence-numbered lines (``LINE_SCHEMA``). Files must arrive in ``seq`` order."""
    return read_parquet_stream(spark, path, LINE_SCHEMA)


def read_sensor_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream sensor readings parsed from sequence-numbered lines, dropping malformed lines."""
    return parse_readings(read_line_stream(spark, path))


def read_unordered_sensor_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream readings like ``read_sensor_stream``, but rate-limited, for jobs that do not depend on arrival order."""
    return parse_readings(read_rate_limited_stream(spark, path, "parquet", LINE_SCHEMA))
