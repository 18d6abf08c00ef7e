"""Sinks for key-value and search stores, written from the executors with one connection per task.

Both kinds of store map a ``key`` to a string ``value`` in a named collection: a field in a hash, or a
JSON document in an index. Writes overwrite existing entries, so replaying a micro-batch is idempotent.
"""

from __future__ import annotations

import http.client
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from itertools import chain
from typing import Protocol
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from heatwire.functions.arrow import Batches, python_values
from heatwire.storage import Folder

# Writes a batch of entries. Called with the collection name, the keys and the values.
Put = Callable[[str, list[str], list[str]], None]


class Store(Protocol):
    """A store that tasks can connect to. Instances are pickled, so they must hold only configuration."""

    def connect(self, batch_id: int) -> AbstractContextManager[Put]:
        """Open a connection for the duration of a ``with`` block."""


def put_entries(
    entries: DataFrame, batch_id: int, store: Store, collection: str
) -> None:
    """Write the ``key`` and ``value`` string columns to the store, one request per Arrow batch. Keys must be unique."""

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            with store.connect(batch_id) as put:
                for batch in chain([first_batch], batches):
                    put(
                        collection,
                        python_values(batch["key"]),
                        python_values(batch["value"]),
                    )
        return iter(())

    entries.select("key", "value").mapInArrow(
        write_partition, "sent bigint"
    ).write.save(format="noop", mode="append")


@dataclass(frozen=True)
class RedisStore:
    """A store backed by Redis hashes. Requires the ``redis`` package on the executors."""

    url: str

    @contextmanager
    def connect(self, batch_id: int) -> Iterator[Put]:
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "RedisStore needs the 'redis' package on every executor"
            ) from error

        with closing(redis.Redis.from_url(self.url)) as client:
            yield lambda name, keys, values: client.hset(
                name, mapping=dict(zip(keys, values))
            )


@dataclass(frozen=True)
class SearchStore:
    """A store backed by Elasticsearch or OpenSearch indexes, written through the bulk API."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 60.0

    @contextmanager
    def connect(self, batch_id: int) -> Iterator[Put]:
        parsed_url = urlsplit(self.url)
        connection_cls = (
            http.client.HTTPSConnection
            if parsed_url.scheme == "https"
            else http.client.HTTPConnection
        )
        headers = {"Content-Type": "application/x-ndjson", **self.headers}

        def put(index: str, ids: list[str], documents: list[str]) -> None:
            actions = (
                json.dumps({"index": {"_index": index, "_id": doc_id}})
                for doc_id in ids
            )
            body = "".join(
                f"{action}\n{document}\n"
                for action, document in zip(actions, documents)
            )
            connection.request(
                "POST", f"{parsed_url.path.rstrip('/')}/_bulk", body.encode(), headers
            )
            response = connection.getresponse()
            response_body = response.read()
            if response.status != 200 or json.loads(response_body)["errors"]:
                raise OSError(
                    f"bulk write to {index!r} failed with status {response.status}: {response_body[:1000]!r}"
                )

        with closing(
            connection_cls(parsed_url.netloc, timeout=self.timeout_s)
        ) as connection:
            yield put


class FolderStore:
    """A file-backed substitute for either store. Each connection writes one Parquet file to a shared folder."""

    _SCHEMA = "collection string, key string, value string, batch bigint"

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        folder.create("writes")
        self._path = folder / "writes"

    @contextmanager
    def connect(self, batch_id: int) -> Iterator[Put]:
        filesystem, folder = pyarrow.fs.FileSystem.from_uri(
            quote(self._path, safe=":/@")
        )
        file_name = f"{uuid.uuid4().hex}.parquet"
        schema = pa.schema(
            {
                "collection": pa.string(),
                "key": pa.string(),
                "value": pa.string(),
                "batch": pa.int64(),
            }
        )

        def put(collection: str, keys: list[str], values: list[str]) -> None:
            writer.write(
                pa.record_batch(
                    [[collection] * len(keys), keys, values, [batch_id] * len(keys)],
                    schema,
                )
            )

        # Readers skip files with an underscore prefix, so a failed task never exposes partial output.
        with pyarrow.parquet.ParquetWriter(
            f"{folder}/_{file_name}", schema, filesystem=filesystem
        ) as writer:
            yield put
        filesystem.move(f"{folder}/_{file_name}", f"{folder}/{file_name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest ``value`` for each ``collection`` and ``key``."""
        writes_df = spark.read.schema(self._SCHEMA).parquet(self._path)
        return writes_df.groupBy("collection", "key").agg(
            max_by("value", "batch").alias("value")
        )
