"""Ingestion, parsing and export of the raw ``sensor_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwire.jobs import exports, ingest
from heatwire.model import (
    FRACTIONAL_READING_SCHEMA,
    NUMBERED_READING_SCHEMA,
    READING_FIELDS,
    READING_SCHEMA,
)
from heatwire.plans import statements as sql
from heatwire.plans.inputs import Backfill, table_path, export_text_files
from heatwire.sinks import Sink
from heatwire.sinks.files import CSV, PARQUET, TEXT
from heatwire.sources.decoding import with_event_time, with_processing_time
from heatwire.sources.files import read_csv_table
from heatwire.storage import create_workspace
from heatwire.streaming.job import Job, write_stream


def number_text_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Assign sequence numbers to text file lines in arrival order, restarting the job halfway."""
    backfill = Backfill(spark, tables, restart=True)
    backfill.over_text(
        "sensor_lines",
        lambda path: ingest.number_text_feed(
            spark, path, backfill.output, backfill.checkpoint
        ),
    )
    return backfill.log.read().select("seq", "line")


NUMBERED_LINES_SQL = "SELECT row_number() OVER (ORDER BY sensor_lines.seq) AS seq, line FROM sensor_lines"


def ingest_sensor_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw lines into a typed table and return it. Malformed lines are quarantined separately."""
    workspace = create_workspace(spark)
    ingest.load_lines(
        spark,
        table_path(tables, "sensor_lines"),
        workspace / "readings",
        workspace / "quarantine",
    )
    return PARQUET.read(spark, workspace / "readings", NUMBERED_READING_SCHEMA)


def ingest_feed_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Return the table written by a streaming ingestion job that is restarted halfway."""
    backfill = Backfill(spark, tables, restart=True)
    backfill.over_lines(
        lambda path: ingest.ingest_feed(
            spark, path, backfill.output, backfill.checkpoint
        )
    )
    return PARQUET.read(spark, backfill.output, NUMBERED_READING_SCHEMA)


INGESTED_READINGS_SQL = (
    f"SELECT seq, id, epoch_s, temperature FROM ({sql.PARSED_READINGS})"
)


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine malformed lines for repair and return them with their source file and failure reason."""
    path = create_workspace(spark).path
    ingest.quarantine_lines(spark, table_path(tables, "sensor_lines"), path)
    return PARQUET.read(spark, path)


QUARANTINE_SQL = f"""
    SELECT * FROM (
        SELECT seq, file_name, line, CASE
            WHEN len({sql.split_text("line", ",")}) < 3 THEN 'too_few_fields'
            WHEN {sql.integer("split_part(line, ',', 2)")} IS NULL THEN 'bad_time'
            WHEN {sql.decimal("split_part(line, ',', 3)")} IS NULL THEN 'bad_temperature' END AS reason
        FROM sensor_lines
    ) WHERE reason IS NOT NULL"""


def event_time_table(spark: SparkSession, tables: str) -> DataFrame:
    """Add an event-time column with a one-second watermark delay to a stream of readings."""

    def write_with_event_time(readings: DataFrame, sink: Sink, checkpoint: str) -> Job:
        event_time_df = with_event_time(
            readings.select(*READING_FIELDS.columns),
            time="epoch_s",
            unit="seconds",
            disorder_s=1,
        )
        return write_stream(event_time_df, sink, checkpoint)

    return Backfill(spark, tables).of_lines(write_with_event_time).read()


EVENT_TIME_SQL = f"""
    SELECT seq, id, epoch_s, temperature,
           CASE WHEN epoch_s BETWEEN 0 AND 253402300799 THEN to_timestamp(epoch_s) END AS event_time
    FROM ({sql.PARSED_READINGS})"""


def processing_time_table(spark: SparkSession, tables: str) -> DataFrame:
    """Add the wall-clock processing-time column ``pt`` to a stream of readings."""

    def write_with_processing_time(
        readings: DataFrame, sink: Sink, checkpoint: str
    ) -> Job:
        return write_stream(
            with_processing_time(readings.select(*READING_FIELDS.columns)),
            sink,
            checkpoint,
        )

    return Backfill(spark, tables).of_lines(write_with_processing_time).read()


def csv_table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read headerless CSV files with an explicit schema that allows fractional seconds."""
    return read_csv_table(
        spark,
        export_text_files(spark, tables, "sensor_lines"),
        FRACTIONAL_READING_SCHEMA,
    )


CSV_TABLE_SQL = (
    f"SELECT id, time_s, temperature FROM ({sql.parse_csv_records('sensor_lines')})"
)


def export_readings_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export readings from a directory of text files to CSV and read them back."""
    path = create_workspace(spark).path
    exports.export_csv(spark, export_text_files(spark, tables, "sensor_lines"), path)
    return CSV.read(spark, path, READING_SCHEMA)


EXPORTED_READINGS_SQL = f"SELECT id, epoch_s, temperature FROM ({sql.PARSED_READINGS})"


def rolling_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """Archive readings as text files, restarting the job halfway, and return the archived lines."""
    backfill = Backfill(spark, tables, restart=True)
    backfill.over_text(
        "sensor_lines",
        lambda path: exports.archive_as_text(
            spark, path, backfill.output, backfill.checkpoint
        ),
    )
    return TEXT.read(spark, backfill.output, "line string")


ARCHIVED_TEXT_SQL = f"SELECT {sql.READING_TEXT} AS line FROM ({sql.PARSED_READINGS})"


def merge_file_and_topic_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Union the file and topic readings into one table, normalizing timestamps to seconds."""
    path = create_workspace(spark).path
    ingest.merge_feeds(
        spark,
        table_path(tables, "sensor_lines"),
        table_path(tables, "sensor_topic"),
        path,
    )
    return PARQUET.read(spark, path)


_BOTH_FEEDS = f"(SELECT 'file' AS feed, line FROM sensor_lines UNION ALL SELECT 'topic', line FROM {sql.TOPIC_TEXTS})"
MERGED_FEEDS_SQL = f"""
    SELECT feed, id, if(epoch_s >= 100000000000, epoch_s // 1000, epoch_s) AS epoch_s, temperature
    FROM ({sql.parse_valid_lines(_BOTH_FEEDS)})"""
