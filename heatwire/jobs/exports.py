"""Jobs that export sensor readings from raw text files to formats used by downstream tools."""

from __future__ import annotations

from pyspark.sql import SparkSession

from heatwire.functions.text import format_reading
from heatwire.sinks.files import CSV, TEXT
from heatwire.sources.decoding import parse_readings
from heatwire.sources.files import read_text_stream, read_text
from heatwire.streaming.job import Job, start


def export_csv(spark: SparkSession, text_path: str, csv_path: str) -> None:
    """Export readings as headerless CSV files (id, time, temperature) that round-trip losslessly."""
    CSV.write(parse_readings(read_text(spark, text_path)), csv_path)


def archive_as_text(
    spark: SparkSession, text_path: str, archive_path: str, checkpoint: str
) -> Job:
    """Append incoming readings to a text archive exactly once, one per line. Each micro-batch writes new files."""
    readings = parse_readings(read_text_stream(spark, text_path))
    lines = readings.select(
        format_reading(readings.id, readings.epoch_s, readings.temperature).alias(
            "line"
        )
    )
    return Job(start(spark, TEXT.appender(lines, archive_path), checkpoint))
