"""Jobs that ingest raw sensor lines into typed tables.

``lines_path`` is a Parquet table or landing directory of numbered lines; see ``LINE_SCHEMA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heatwire.functions.text import decode_utf8
from heatwire.functions.time import in_seconds
from heatwire.model import LINE_SCHEMA, READING_FIELDS, RECORD_SCHEMA
from heatwire.operators.alerts import JUMP_THRESHOLD_DEGREES, detect_jumps
from heatwire.operators.grouped import latest
from heatwire.operators.routing import HIGH_TEMPERATURE, is_above, merge
from heatwire.sinks import Sink
from heatwire.sinks.files import PARQUET, BatchLog, UpsertLog
from heatwire.sources.decoding import find_invalid_lines, parse_readings
from heatwire.sources.files import (
    read_line_stream,
    read_text_stream,
    read_unordered_sensor_stream,
)
from heatwire.sources.topics import POSITION_COLS
from heatwire.streaming.alerts import prepend_last_values
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.job import Job, start
from heatwire.streaming.ordered import number_lines


def number_text_feed(
    spark: SparkSession, text_path: str, lines_path: str, checkpoint: str
) -> Job:
    """Stream text files from a landing directory and assign each line a sequence number."""
    return number_lines(
        read_text_stream(spark, text_path),
        BatchLog(spark, lines_path).append,
        checkpoint,
    )


def load_lines(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> None:
    """Load valid lines into a readings table and quarantine the rest. With ``strict``, invalid lines fail the job."""
    readings = parse_readings(PARQUET.read(spark, lines_path, LINE_SCHEMA), strict)
    PARQUET.write(readings.select(*READING_FIELDS.columns), table_path)
    quarantine_lines(spark, lines_path, quarantine_path)


def quarantine_lines(
    spark: SparkSession, lines_path: str, quarantine_path: str
) -> None:
    """Write unparseable lines to quarantine unchanged, with their source file and rejection reason."""
    PARQUET.write(
        _get_quarantine_rows(PARQUET.read(spark, lines_path, LINE_SCHEMA)),
        quarantine_path,
    )


def merge_feeds(
    spark: SparkSession, lines_path: str, records_path: str, table_path: str
) -> None:
    """Union readings from the file feed and a consumed topic into one table, normalizing times to seconds."""
    lines = PARQUET.read(spark, lines_path, LINE_SCHEMA)
    records = (
        PARQUET.read(spark, records_path, RECORD_SCHEMA)
        .select(*POSITION_COLS, "payload")
        .distinct()
    )
    combined_lines = merge(
        lines.select(lit("file").alias("feed"), "line"),
        records.select(
            lit("topic").alias("feed"), decode_utf8(col("payload")).alias("line")
        ),
    )
    PARQUET.write(
        parse_readings(combined_lines).withColumn(
            "epoch_s", in_seconds(col("epoch_s"))
        ),
        table_path,
    )


def ingest_feed(
    spark: SparkSession, lines_path: str, table_path: str, checkpoint: str
) -> Job:
    """Append streaming readings to a table, with exactly-once semantics across restarts."""
    readings = read_unordered_sensor_stream(spark, lines_path).select(
        *READING_FIELDS.columns
    )
    return Job(start(spark, PARQUET.appender(readings, table_path), checkpoint))


def route_feed(
    spark: SparkSession,
    lines_path: str,
    main: Sink,
    side: Sink,
    checkpoint: str,
    threshold: float = HIGH_TEMPERATURE,
) -> Job:
    """Route streaming readings above the threshold to the main output, and the rest to the side output."""

    def process_batch(batch: MicroBatch) -> None:
        readings = batch.keep(batch.rows)
        main(readings.where(is_above(threshold)), batch.id)
        side(readings.where(~is_above(threshold)), batch.id)

    return for_each_batch(
        read_unordered_sensor_stream(spark, lines_path).select(*READING_FIELDS.columns),
        process_batch,
        checkpoint,
    )


class FanOutTargets:
    """The four sinks of :func:`fan_out`, each in a subdirectory of ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.archive = BatchLog(spark, f"{path}/archive")
        self.latest = UpsertLog(spark, f"{path}/latest")
        self.alerts = BatchLog(spark, f"{path}/alerts")
        self.quarantine = BatchLog(spark, f"{path}/quarantine")


def fan_out(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    checkpoint: str,
    threshold: float = JUMP_THRESHOLD_DEGREES,
) -> Job:
    """Read a line stream once and write to the archive, latest-value, jump alert and quarantine sinks.

    Each sink is idempotent per micro-batch, so the job can safely be interrupted between writes.
    """
    targets = FanOutTargets(spark, output_path)

    def process_batch(batch: MicroBatch) -> None:
        lines = batch.arrivals("seq")
        readings = batch.keep(parse_readings(lines).select(*READING_FIELDS.columns))
        targets.archive.append(readings, batch.id)
        targets.quarantine.append(_get_quarantine_rows(lines), batch.id)
        targets.latest.upsert(latest(readings), batch.id)
        targets.alerts.append(
            detect_jumps(prepend_last_values(batch, readings), threshold), batch.id
        )

    return for_each_batch(
        read_line_stream(spark, lines_path).drop("arrived_at"),
        process_batch,
        checkpoint,
    )


def _get_quarantine_rows(lines: DataFrame) -> DataFrame:
    return find_invalid_lines(lines.select("seq", "file_name", "line"))
