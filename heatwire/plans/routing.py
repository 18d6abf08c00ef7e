"""Queries that filter, project, split and union readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from heatwire.jobs import ingest
from heatwire.operators.grouped import count_by_key
from heatwire.operators.routing import (
    Branches,
    is_above,
    keep,
    classify_level,
    merge,
    query_view,
    reshape,
    build_status_feed,
)
from heatwire.plans import statements as sql
from heatwire.plans.inputs import (
    Backfill,
    read_parsed_readings,
    export_text_files,
    read_valid_readings,
)
from heatwire.sinks.files import BatchLog
from heatwire.sources.decoding import parse_readings
from heatwire.sources.files import read_text


def one_sensor_view(spark: SparkSession, tables: str) -> DataFrame:
    """Query the temperatures of ``sensor_1`` from a SQL view over text files."""
    readings = parse_readings(
        read_text(spark, export_text_files(spark, tables, "sensor_lines"))
    )
    statement = "SELECT id, temperature FROM sensor_readings WHERE id = :sensor"
    return query_view(
        reshape(readings, "id", "temperature"),
        "sensor_readings",
        statement,
        sensor="sensor_1",
    )


ONE_SENSOR_SQL = (
    f"SELECT id, temperature FROM ({sql.PARSED_READINGS}) WHERE id = 'sensor_1'"
)


def filter_hot_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Filter readings with chained predicates: above 30 degrees, then above 35."""
    return keep(
        read_parsed_readings(spark, tables),
        is_above(30),
        lambda reading: reading.temperature > 35,
    )


HOT_READINGS_SQL = f"SELECT seq, id, epoch_s, temperature FROM ({sql.PARSED_READINGS}) WHERE temperature > 35"


def warm_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings above 20 degrees, with columns renamed for a downstream consumer."""
    return reshape(
        keep(read_valid_readings(spark, tables), is_above(20)),
        "seq",
        "id",
        temp="temperature",
        ts="epoch_s",
    )


WARM_READINGS_SQL = f"""
    SELECT seq, id, temperature AS temp, epoch_s AS ts FROM ({sql.VALID_READINGS}) WHERE temperature > 20"""


def warning_healthy_status(spark: SparkSession, tables: str) -> DataFrame:
    """Label readings as ``warning`` (above 30 degrees) or ``healthy``. Only warnings include the temperature."""
    return build_status_feed(read_valid_readings(spark, tables))


STATUS_FEED_SQL = f"""
    SELECT seq, id, temperature, 'warning' AS status FROM ({sql.VALID_READINGS}) WHERE temperature > 30
    UNION ALL
    SELECT seq, id, NULL, 'healthy' FROM ({sql.VALID_READINGS}) WHERE temperature <= 30"""


def split_and_union(spark: SparkSession, tables: str) -> DataFrame:
    """Union the ``high``, ``low`` and ``all`` branches. No reading is tagged ``all``."""
    return Branches(
        read_parsed_readings(spark, tables), array(classify_level())
    ).select("high", "low", "all")


TAGGED_READINGS_SQL = f"""
    SELECT seq, id, epoch_s, temperature, if(temperature > 30, 'high', 'low') AS tag FROM ({sql.PARSED_READINGS})"""


def route_high_low_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the union of a stream's main output (readings above 30 degrees) and its side output."""
    backfill = Backfill(spark, tables)
    high_log = BatchLog(spark, backfill.folder / "high")
    low_log = BatchLog(spark, backfill.folder / "low")
    backfill.over_lines(
        lambda path: ingest.route_feed(
            spark, path, high_log.append, low_log.append, backfill.checkpoint
        )
    )
    return merge(
        high_log.read().withColumn("route", lit("high")),
        low_log.read().withColumn("route", lit("low")),
    )


ROUTED_READINGS_SQL = f"SELECT * EXCLUDE tag, tag AS route FROM ({TAGGED_READINGS_SQL})"


def fan_out_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize, per sensor, the archive, latest-value table and alerts written by a restarted fan-out job."""
    backfill = Backfill(spark, tables, restart=True)
    backfill.over_lines(
        lambda path: ingest.fan_out(spark, path, backfill.output, backfill.checkpoint)
    )
    targets = ingest.FanOutTargets(spark, backfill.output)
    return (
        count_by_key(targets.archive.read(), "n_archived")
        .join(
            reshape(targets.latest.read(), "id", last_temperature="temperature"),
            "id",
            "left",
        )
        .join(count_by_key(targets.alerts.read(), "n_alerts"), "id", "left")
        .fillna({"n_alerts": 0})
    )


FAN_OUT_SUMMARY_SQL = f"""
    SELECT id, count(*) AS n_archived, arg_max(temperature, seq) AS last_temperature,
           count(*) FILTER (abs(temperature - prev_temperature) > 10) AS n_alerts
    FROM ({sql.with_previous(sql.PARSED_READINGS)}) GROUP BY id"""
