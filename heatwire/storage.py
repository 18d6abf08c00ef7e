"""Shared storage utilities for temporary directories and atomic writes.

Publishing relies on an atomic directory rename, as Structured Streaming's checkpoints do.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from heatwire.session import get_current_query_id, is_local_mode


class Folder:
    """A directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(self._hadoop_path(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def is_local(self) -> bool:
        return self.path.startswith("file:")

    def create(self, name: str) -> None:
        self._fs.mkdirs(self._entry(name))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._entry(pattern)) or []
        ]

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._entry(src), self._entry(dst)):
            raise OSError(f"could not rename {self / src} to {self / dst}")

    def set_modified(self, name: str, epoch_ms: int) -> None:
        self._fs.setTimes(self._entry(name), epoch_ms, -1)

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def _remove_own(self, name: str) -> None:
        self._fs.delete(self._entry(name), True)


class NumberedFolder(Folder):
    """A directory of write-once entries named ``<label>=<batch_id>``, one per micro-batch.

    If ``retain`` is set, only that many of the most recent entries written by this instance are kept.
    Entries from previous runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, label: str, retain: int | None = None
    ):
        super().__init__(spark, path)
        self._spark = spark
        self._label = label
        self._retain = retain
        self._written: list[str] = []

    def name_of(self, batch_id: int) -> str:
        return f"{self._label}={batch_id}"

    def numbers(self, below: int | None = None) -> list[int]:
        """Return the stored batch IDs in descending order, optionally only those less than ``below``."""
        batch_ids = [
            int(name.partition("=")[2]) for name in self.names(f"{self._label}=*")
        ]
        return sorted(
            (batch_id for batch_id in batch_ids if below is None or batch_id < below),
            reverse=True,
        )

    def newest(self, below: int | None = None) -> str | None:
        """Return the name of the entry with the highest batch ID (less than ``below``, if given)."""
        return next(map(self.name_of, self.numbers(below)), None)

    def keep_only(self, batch_ids: Iterable[int]) -> None:
        """Delete the entries written by this instance, except those for the given batch IDs."""
        self._remove_written(
            set(self._written).difference(map(self.name_of, batch_ids))
        )

    def discard(self, batch_ids: Iterable[int]) -> None:
        """Delete the entries for the given batch IDs that were written by this instance."""
        self._remove_written(
            set(self._written).intersection(map(self.name_of, batch_ids))
        )

    def publish(self, batch_id: int, write: Callable[[str], None]) -> None:
        """Call ``write`` on a hidden staging entry, then commit it unless a previous attempt already committed."""
        self._claim()
        staging_name = f"_draft-{uuid.uuid4().hex}"
        name = self.name_of(batch_id)
        try:
            write(staging_name)
            if not self.has(name):
                self.rename(staging_name, name)
                self._written.append(name)
        finally:
            self._remove_own(staging_name)
        while self._retain and len(self._written) > self._retain:
            self._remove_own(self._written.pop(0))

    def _remove_written(self, names: Iterable[str]) -> None:
        for name in names:
            self._written.remove(name)
            self._remove_own(name)

    def _claim(self) -> None:
        """Reject writes from a second streaming query, whose batch IDs would restart and be mistaken for retries."""
        query_id = get_current_query_id(self._spark)
        if query_id and not self.has(f"_query-{query_id}"):
            if self.names("_query-*"):
                raise ValueError(
                    f"{self.path} is the output of a job with another checkpoint"
                )
            self.create(f"_query-{query_id}")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may leave it unset."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="heatwire-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def create_workspace(spark: SparkSession) -> Folder:
    """Return a new directory in shared storage for results that outlive the call that writes them."""
    return Folder(spark, get_shared_folder(spark) / _unique_name())


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary directory in shared storage and delete it when the context exits."""
    parent = get_shared_folder(spark)
    name = _unique_name()
    parent.create(name)
    try:
        yield Folder(spark, parent / name)
    finally:
        parent._remove_own(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to shared storage and reading back. The result survives executor loss."""
    path = create_workspace(rows.sparkSession).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _unique_name() -> str:
    return f"heatwire-{uuid.uuid4().hex}"
