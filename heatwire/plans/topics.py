"""Plans that consume, relay and audit ``sensor_topic``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heatwire.jobs import topics
from heatwire.operators.profiles import audit_deliveries
from heatwire.plans import statements as sql
from heatwire.plans.inputs import Backfill, read_table
from heatwire.sinks.files import CSV, SnapshotTable
from heatwire.sources.topics import POSITION_COLS, FolderTopic, Topic, text_messages
from heatwire.streaming.job import Job, write_stream

_SENSOR_ID = "sensor_1"
_CSV_MESSAGES = sql.parse_csv_records(sql.VALID_TOPIC_TEXTS)


def topic_decode_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return the topic's deduplicated records with their payloads decoded as text."""
    backfill = Backfill(spark, tables)

    def start_job(topic: Topic) -> Job:
        return write_stream(
            topic.consume(spark, partial(text_messages, name="message")),
            backfill.log.append,
            backfill.checkpoint,
        )

    backfill.over_topic(start_job)
    return backfill.log.read()


TOPIC_TEXT_SQL = f"SELECT partition_no, msg_offset, appended_at, line AS message FROM {sql.TOPIC_TEXTS}"


def topic_one_sensor_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Register the topic as a typed table and select the temperatures of ``sensor_1`` with streaming SQL."""
    backfill = Backfill(spark, tables)
    statement = "SELECT partition_no, msg_offset, id, temperature FROM topic_readings WHERE id = :sensor"
    sensor_filter = col("id") == _SENSOR_ID

    def start_job(topic: Topic) -> Job:
        result_df = topics.query_topic(
            spark,
            topic,
            "topic_readings",
            statement,
            only=sensor_filter,
            sensor=_SENSOR_ID,
        )
        return write_stream(result_df, backfill.log.append, backfill.checkpoint)

    backfill.over_topic(start_job)
    return backfill.log.read()


TOPIC_ONE_SENSOR_SQL = f"""
    SELECT partition_no, msg_offset, id, temperature
    FROM ({sql.parse_csv_records(sql.VALID_TOPIC_TEXTS, whole_time=True)}) WHERE id = '{_SENSOR_ID}'"""


def topic_window_sql_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's count and mean per 10-second event-time window with streaming SQL over the topic."""
    backfill = Backfill(spark, tables)
    statement = """
        SELECT id, tumble_end(event_time, 10) AS window_end, count(*) AS n, avg(temperature) AS avg_temperature
        FROM timed_readings GROUP BY id, window_end"""

    def start_job(topic: Topic) -> Job:
        return topics.follow_windows(
            spark,
            topic,
            statement,
            backfill.log.append,
            backfill.checkpoint,
            "timed_readings",
            10,
        )

    backfill.over_topic(start_job)
    return backfill.log.read()


TOPIC_WINDOW_STATS_SQL = f"""
    WITH timed AS (
        SELECT id, temperature, if(time_s >= 100000000000, time_s // 1000, time_s) AS epoch_s, max(epoch_s) OVER (
            ORDER BY appended_at, partition_no, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM ({sql.parse_csv_records(sql.VALID_TOPIC_TEXTS, whole_time=True)})
    )
    SELECT id, {sql.floor_to("epoch_s", 10)} + 10 AS window_end, count(*) AS n, avg(temperature) AS avg_temperature
    FROM timed WHERE clock IS NULL OR clock <= window_end GROUP BY ALL"""


def topic_relay_text(spark: SparkSession, tables: str) -> DataFrame:
    """Relay every valid reading as text across a job restart and return the published messages."""
    backfill = Backfill(spark, tables, restart=True)
    target = FolderTopic(backfill.output)
    backfill.over_topic(
        lambda source: topics.relay_as_text(spark, source, target, backfill.checkpoint)
    )
    return _read_published_messages(spark, target)


RELAYED_TEXT_SQL = f"""
    SELECT partition_no, msg_offset, {sql.READING_TEXT} AS message FROM ({sql.parse_valid_lines(sql.TOPIC_TEXTS)})"""


def topic_relay_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Relay the id and temperature of ``sensor_1`` as CSV across a job restart and return the published messages."""
    backfill = Backfill(spark, tables, restart=True)
    target = FolderTopic(backfill.output)
    backfill.over_topic(
        lambda source: topics.relay_sensor(
            spark, source, target, _SENSOR_ID, backfill.checkpoint
        )
    )
    return _read_published_messages(spark, target)


RELAYED_CSV_SQL = f"""
    SELECT partition_no, msg_offset, id || ',' || temperature AS message
    FROM ({_CSV_MESSAGES}) WHERE id = '{_SENSOR_ID}'"""


def topic_to_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Append the id and temperature of ``sensor_1`` to CSV files across a job restart and read them back."""
    backfill = Backfill(spark, tables, restart=True)
    backfill.over_topic(
        lambda source: topics.archive_sensor(
            spark, source, backfill.output, _SENSOR_ID, backfill.checkpoint
        )
    )
    return CSV.read(spark, backfill.output, topics.TEMPERATURE_SCHEMA)


ARCHIVED_SENSOR_SQL = (
    f"SELECT id, temperature AS temp FROM ({_CSV_MESSAGES}) WHERE id = '{_SENSOR_ID}'"
)


def topic_count_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Count messages per sensor across a job restart and return the latest CSV snapshot."""
    backfill = Backfill(spark, tables, restart=True)
    backfill.over_topic(
        lambda source: topics.snapshot_counts(
            spark, source, backfill.output, backfill.checkpoint
        )
    )
    return SnapshotTable(spark, backfill.output, CSV, topics.COUNT_SCHEMA).read()


MESSAGE_COUNTS_SQL = f"SELECT id, count(*) AS n FROM ({_CSV_MESSAGES}) GROUP BY id"


def topic_count_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's message count as a changelog of additions and retractions."""
    backfill = Backfill(spark, tables)
    backfill.over_topic(
        lambda source: topics.publish_count_changes(
            spark, source, backfill.log.append, backfill.checkpoint
        )
    )
    return backfill.log.read().select("id", "n", "is_add")


COUNT_CHANGES_SQL = f"""
    WITH counted AS (SELECT id, row_number() OVER (PARTITION BY id) AS n FROM ({_CSV_MESSAGES}))
    SELECT id, n, true AS is_add FROM counted UNION ALL SELECT id, n - 1, false FROM counted WHERE n > 1"""


def topic_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count redelivered, missing and empty records per partition."""
    return audit_deliveries(read_table(spark, tables, "sensor_topic"))


DELIVERY_AUDIT_SQL = """
    WITH records AS (
        SELECT partition_no, msg_offset, count(*) AS copies, coalesce(max(octet_length(payload)), 0) AS bytes,
               msg_offset - lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) - 1 AS skipped
        FROM sensor_topic GROUP BY partition_no, msg_offset
    )
    SELECT partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS n_records,
           sum(copies - 1)::BIGINT AS n_redelivered, coalesce(sum(skipped), 0)::BIGINT AS n_missing,
           count(*) FILTER (skipped > 0) AS n_gaps, count(*) FILTER (bytes = 0) AS n_empty
    FROM records GROUP BY partition_no"""


def _read_published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    return text_messages(topic.read(spark), "message").select(*POSITION_COLS, "message")
