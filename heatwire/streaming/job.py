"""Start, drain and stop the streaming queries that make up a job."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from heatwire.session import is_local_mode, unless_set
from heatwire.sinks import Sink
from heatwire.storage import Folder

# Marker directory created in the checkpoint once a job has flushed its final results.
FINISHED_MARKER = "finished"

# RocksDB keeps large state off-heap, and changelog checkpointing uploads only each micro-batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint file manager spawns a process for every file rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Readings are narrow, so the row limit already bounds Arrow batch size. A byte limit slows transfers severalfold.
_ARROW_MAX_BYTES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
_POLL_INTERVAL_S = 0.05


class Job:
    """A pipeline of running streaming queries, each feeding the next. Exiting a ``with`` block stops them.

    A stopped job resumes from its checkpoint when restarted. A finished job has been notified of the
    end of its input and has flushed all buffered results.
    """

    def __init__(
        self, *queries: StreamingQuery, release: Callable[[], None] | None = None
    ):
        self.queries = queries
        self._release = release

    def fed_by(self, upstream: Job) -> Job:
        """Return a combined job with the upstream job's queries followed by this job's."""
        return type(self)(*upstream.queries, *self.queries, release=self._release)

    def take_input(self) -> None:
        """Block until the first query has processed all available input."""
        self._drain(self.queries[0])

    def catch_up(self) -> None:
        """Block until all available input has been processed through to the sinks."""
        for query in self.queries:
            self._drain(query)

    def finish(self) -> None:
        """Signal the end of a bounded input: close all open windows, fire all pending timers, and stop."""
        for query in self.queries:
            if not query.isActive:
                raise query.exception() or RuntimeError(
                    "a stopped job must be started again before it can finish"
                )
        self.catch_up()
        if self._release:
            self._release()
            self.catch_up()
        self.stop()

    def wait(self) -> None:
        """Block until any query terminates, and raise its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self.queries):
            pass

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def _drain(self, query: StreamingQuery) -> None:
        query.processAllAvailable()


class WallClockJob(Job):
    """A job whose last query is driven by processing time, so it triggers micro-batches indefinitely."""

    def wait_for(self, condition: Callable[[StreamingQueryProgress], bool]) -> None:
        """Block until the last query terminates or completes a micro-batch that satisfies ``condition``."""
        query = self.queries[-1]
        while not query.awaitTermination(_POLL_INTERVAL_S):
            if (progress := query.lastProgress) and condition(progress):
                return

    def _drain(self, query: StreamingQuery) -> None:
        if query is self.queries[-1]:
            drain_started_at = datetime.now(UTC)
            self.wait_for(
                lambda progress: datetime.fromisoformat(progress.timestamp)
                > drain_started_at
            )
        else:
            super()._drain(query)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a streaming query with ``checkpoint``, a directory in shared storage, as its checkpoint location."""
    conf = _STATE_STORE_CONF | _ARROW_MAX_BYTES_CONF
    if open_checkpoint(spark, checkpoint).is_local:
        conf.update(_LOCAL_CHECKPOINT_CONF)
    if is_local_mode(spark):
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with unless_set(spark, conf):
        return writer.option("checkpointLocation", checkpoint).start()


def open_checkpoint(spark: SparkSession, checkpoint: str) -> Folder:
    """Return a job's checkpoint directory. Raise if the job finished, as resuming would re-emit its final results."""
    if not checkpoint:
        raise ValueError("a streaming job needs a checkpoint location")
    folder = Folder(spark, checkpoint)
    if folder.has(FINISHED_MARKER):
        raise ValueError(
            f"the job at {checkpoint} has finished; start a new one with another checkpoint"
        )
    return folder


def write_stream(
    stream: DataFrame, sink: Sink, checkpoint: str, output_mode: str = "append"
) -> Job:
    """Write a stream to a sink in ``append`` (new rows), ``update`` (changed rows) or ``complete`` (all rows) mode."""
    return Job(
        start(
            stream.sparkSession,
            stream.writeStream.outputMode(output_mode).foreachBatch(sink),
            checkpoint,
        )
    )
