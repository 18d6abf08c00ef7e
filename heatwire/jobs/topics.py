"""Jobs that consume a topic of sensor messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from heatwire.functions.text import format_csv_record, format_reading
from heatwire.functions.time import in_seconds
from heatwire.model import FRACTIONAL_READING_SCHEMA, READING_SCHEMA
from heatwire.operators.grouped import count_by_key
from heatwire.operators.routing import query_view
from heatwire.sinks import Sink
from heatwire.sinks.files import CSV, SnapshotTable
from heatwire.sources.decoding import parse_readings
from heatwire.sources.topics import BROKER_ORDER, Topic, csv_messages, text_messages
from heatwire.streaming.job import Job, write_stream, start
from heatwire.streaming.ordered import count_changelog
from heatwire.streaming.sql import emit_closed_windows

TEMPERATURE_SCHEMA = "id string, temp double"
COUNT_SCHEMA = "id string, n bigint"


def query_topic(
    spark: SparkSession,
    source: Topic,
    view: str,
    sql: str,
    schema: str = READING_SCHEMA,
    only: Column | str = "true",
    **parameters,
) -> DataFrame:
    """Register a CSV topic as a typed view and return a streaming SQL query over it.

    Spark cannot push filters below the deduplication of redelivered messages, so ``only`` is applied before it.
    """
    records = source.consume(spark, lambda raw: csv_messages(raw, schema).where(only))
    return query_view(records, view, sql, **parameters)


def follow_windows(
    spark: SparkSession,
    source: Topic,
    sql: str,
    sink: Sink,
    checkpoint: str,
    view: str = "readings",
    longest_window_s: int = 60,
    delay_s: int = 1,
) -> Job:
    """Run SQL that groups a CSV topic by ``tumble_end(event_time, seconds) AS window_end`` and emit closed windows."""
    records = source.consume(spark, partial(csv_messages, schema=READING_SCHEMA))
    readings = records.withColumn("epoch_s", in_seconds(col("epoch_s")))
    return emit_closed_windows(
        readings,
        sink,
        checkpoint,
        view,
        sql,
        longest_window_s,
        delay_s,
        order=BROKER_ORDER,
    )


def relay_as_text(
    spark: SparkSession, source: Topic, target: Topic, checkpoint: str
) -> Job:
    """Publish each valid reading from the source topic to the target topic as a text record."""
    readings = source.consume(
        spark, lambda records: parse_readings(text_messages(records))
    )
    message = format_reading(readings.id, readings.epoch_s, readings.temperature)
    return Job(
        start(
            spark, target.publisher(readings.withColumn("message", message)), checkpoint
        )
    )


def relay_sensor(
    spark: SparkSession, source: Topic, target: Topic, sensor: str, checkpoint: str
) -> Job:
    """Publish one sensor's id and temperature from a CSV topic to another CSV topic."""
    messages = _read_sensor_temperatures(spark, source, sensor).withColumn(
        "message", format_csv_record(TEMPERATURE_SCHEMA)
    )
    return Job(start(spark, target.publisher(messages), checkpoint))


def archive_sensor(
    spark: SparkSession, source: Topic, csv_path: str, sensor: str, checkpoint: str
) -> Job:
    """Append one sensor's id and temperature from a CSV topic to a directory of CSV files, exactly once."""
    temperatures = _read_sensor_temperatures(spark, source, sensor).to(
        StructType.fromDDL(TEMPERATURE_SCHEMA)
    )
    return Job(start(spark, CSV.appender(temperatures, csv_path), checkpoint))


def snapshot_counts(
    spark: SparkSession, source: Topic, snapshot_path: str, checkpoint: str
) -> Job:
    """Maintain a CSV snapshot of message counts per sensor. Files cannot be updated, so it is fully overwritten."""
    snapshot = SnapshotTable(spark, snapshot_path, CSV, COUNT_SCHEMA)
    return write_stream(
        count_by_key(source.consume(spark, _parse_sensor_ids)),
        snapshot.replace,
        checkpoint,
        "complete",
    )


def publish_count_changes(
    spark: SparkSession, source: Topic, sink: Sink, checkpoint: str
) -> Job:
    """Emit a changelog of message counts per sensor. Each message retracts the old count and adds the new one."""
    return count_changelog(source.consume(spark, _parse_sensor_ids), sink, checkpoint)


def _parse_sensor_ids(records: DataFrame) -> DataFrame:
    return csv_messages(records, FRACTIONAL_READING_SCHEMA).drop(
        "time_s", "temperature"
    )


def _read_sensor_temperatures(
    spark: SparkSession, source: Topic, sensor: str
) -> DataFrame:
    def decode(records: DataFrame) -> DataFrame:
        readings = csv_messages(records, FRACTIONAL_READING_SCHEMA).where(
            col("id") == sensor
        )
        return readings.drop("time_s").withColumnRenamed("temperature", "temp")

    return source.consume(spark, decode)
