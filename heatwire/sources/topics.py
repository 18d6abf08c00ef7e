"""Kafka and file-backed message topics, and decoders for their records."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    try_validate_utf8,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatwire.functions.arrow import Batches
from heatwire.functions.text import decode_utf8
from heatwire.functions.time import floor_div
from heatwire.model import RECORD_SCHEMA
from heatwire.sources.decoding import parse_csv
from heatwire.sources.files import get_max_batch_bytes, read_rate_limited_stream

POSITION_COLS = ["partition_no", "msg_offset"]
BROKER_ORDER = ("appended_at", *POSITION_COLS)

# Parses and filters records (``RECORD_SCHEMA``) before any shuffle. Must preserve ``POSITION_COLS``.
Decoder = Callable[[DataFrame], DataFrame]

# Number of consecutive offsets tracked by the delivery bitmap in each state row.
_BLOCK_OFFSETS = 1 << 14
# Conservative record size estimate, used to convert a byte limit into an offset limit.
_RECORD_BYTES = 256
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Topic(Protocol):
    """Interface for consuming and publishing records."""

    def consume(self, spark: SparkSession, decoder: Decoder) -> DataFrame:
        """Return a stream of the topic's decoded records, each delivered once."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of ``message`` strings, each with the ``POSITION_COLS`` of its source record."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Spark tracks offsets itself, so consuming is stateless. Publishing is at-least-once; the source
    record's partition and offset are sent as headers so that consumers can deduplicate.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def consume(self, spark: SparkSession, decoder: Decoder) -> DataFrame:
        offset_options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": get_max_batch_bytes(spark) // _RECORD_BYTES,
        }
        options = {"subscribe": self.name, **offset_options, **self._connection()}
        return decoder(
            from_kafka(spark.readStream.format("kafka").options(**options).load())
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(topic=self.name, **self._connection())
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, such as a consumer dump, which may contain redelivered records.

    Records are deduplicated by partition and offset, however late or out of order the duplicates
    arrive. This requires one bit of state per offset.
    """

    path: str

    def consume(self, spark: SparkSession, decoder: Decoder) -> DataFrame:
        decoded_df = decoder(
            read_rate_limited_stream(spark, self.path, "parquet", RECORD_SCHEMA)
        )
        # Serialize records to JSON so that they pass through pandas without losing nulls, precision or time zones.
        serialized_df = decoded_df.select(
            *POSITION_COLS, to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("record")
        )
        locally_deduped_df = serialized_df.mapInArrow(
            _deduplicate_locally, serialized_df.schema
        )
        blocks_df = locally_deduped_df.withColumn(
            "block", floor_div(col("msg_offset"), _BLOCK_OFFSETS)
        )
        deduped_df = blocks_df.groupBy("partition_no", "block").applyInPandasWithState(
            _deduplicate_offsets,
            "record string",
            "delivered binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return deduped_df.select(
            inline(
                array(from_json("record", decoded_df.schema, _LOSSLESS_JSON_OPTIONS))
            )
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        records = messages.select(
            *POSITION_COLS,
            lit(None).cast("binary").alias("msg_key"),
            col("message").cast("binary").alias("payload"),
            current_timestamp().alias("appended_at"),
        )
        return records.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored records as a batch DataFrame."""
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``RECORD_SCHEMA``."""
    return df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_no"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        col("timestamp").alias("appended_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = [
        struct(
            lit(f"source_{name}").alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in POSITION_COLS
    ]
    return messages.select(
        col("message").alias("value"), array(*headers).alias("headers")
    )


def text_messages(records: DataFrame, name: str = "line") -> DataFrame:
    """Decode each payload as text, replacing invalid UTF-8 with U+FFFD and preserving nulls."""
    return records.select(
        *POSITION_COLS, "appended_at", decode_utf8(col("payload")).alias(name)
    )


def csv_messages(records: DataFrame, schema: str) -> DataFrame:
    """Parse payloads as CSV records, dropping those that are invalid UTF-8 or do not match the schema."""
    text = try_validate_utf8(col("payload").cast("string"))
    return parse_csv(
        records.select(*POSITION_COLS, "appended_at", text.alias("line")), schema
    )


def _deduplicate_locally(batches: Batches) -> Batches:
    """Deduplicate each Arrow batch before the shuffle so that a burst of redeliveries does not overload one task."""
    for batch in batches:
        positions = pa.table(batch.select(POSITION_COLS)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        yield batch.take(
            positions.group_by(POSITION_COLS, use_threads=False)
            .aggregate([("row", "min")])["row_min"]
            .to_numpy()
        )


def _deduplicate_offsets(
    block: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen_bitmap = np.unpackbits(
        np.frombuffer(
            state.get[0] if state.exists else bytes(_BLOCK_OFFSETS // 8), np.uint8
        )
    )
    for chunk in chunks:
        bit_indices, row_indices = np.unique(
            chunk["msg_offset"].to_numpy() % _BLOCK_OFFSETS, return_index=True
        )
        yield chunk[["record"]].take(row_indices[seen_bitmap[bit_indices] == 0])
        seen_bitmap[bit_indices] = 1
    state.update((np.packbits(seen_bitmap).tobytes(),))
