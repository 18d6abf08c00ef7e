"""Streaming jobs that upsert into key-value stores and search indexes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, struct, to_json

from heatwire.functions.text import double_text
from heatwire.model import READING_SCHEMA
from heatwire.operators.grouped import count_by_key, latest
from heatwire.sinks.stores import Store, put_entries
from heatwire.sources.decoding import parse_csv
from heatwire.sources.files import (
    read_sensor_stream,
    read_text_stream,
    read_unordered_sensor_stream,
)
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.job import Job, write_stream


def cache_latest_temperatures(
    spark: SparkSession,
    lines_path: str,
    store: Store,
    checkpoint: str,
    hash_name: str = "sensor_temp",
) -> Job:
    """Cache each sensor's latest temperature, by arrival order, as a string field in a single hash."""

    def write_batch(batch: MicroBatch) -> None:
        entry_cols = [
            col("id").alias("key"),
            double_text(col("temperature")).alias("value"),
        ]
        put_entries(
            latest(batch.arrivals("seq")).select(*entry_cols),
            batch.id,
            store,
            hash_name,
        )

    return for_each_batch(
        read_sensor_stream(spark, lines_path).select("seq", "id", "temperature"),
        write_batch,
        checkpoint,
    )


def index_readings(
    spark: SparkSession,
    lines_path: str,
    store: Store,
    checkpoint: str,
    index: str = "sensor",
) -> Job:
    """Index each reading as a document with three string fields, keyed by ``seq`` so that writes are idempotent."""
    document = struct(
        "id",
        col("epoch_s").cast("string").alias("timestamp"),
        double_text(col("temperature")).alias("temperature"),
    )
    entries = read_unordered_sensor_stream(spark, lines_path).select(
        col("seq").cast("string").alias("key"), to_json(document).alias("value")
    )
    return write_stream(
        entries, partial(put_entries, store=store, collection=index), checkpoint
    )


def index_counts(
    spark: SparkSession,
    csv_path: str,
    store: Store,
    checkpoint: str,
    index: str = "sensor_count",
) -> Job:
    """Upsert one document per sensor with its reading count from a landing directory of headerless CSV files."""
    counts = count_by_key(
        parse_csv(read_text_stream(spark, csv_path), READING_SCHEMA), "count"
    )
    entries = counts.select(
        col("id").alias("key"), to_json(struct("id", "count")).alias("value")
    )
    return write_stream(
        entries,
        partial(put_entries, store=store, collection=index),
        checkpoint,
        "update",
    )
