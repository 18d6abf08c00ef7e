"""Stateful streaming jobs built from batch operators and state persisted between micro-batches.

Spark's keyed state sends all of a key's rows in a micro-batch to one task, and its watermark silently
drops late rows. Jobs that must sort a hot key's rows or evaluate lateness per row run the sliced
batch operators in ``foreachBatch`` instead. State is stored as ordinary tables under the checkpoint,
versioned by batch ID, so a retried micro-batch starts from the same state.

There are two kinds of state. ``carry`` overwrites a snapshot of pending items, such as open windows and
timers. ``remember`` upserts permanent per-key state, writing only the keys in the micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from heatwire.functions.time import EARLIEST
from heatwire.model import FieldMapping
from heatwire.operators.lateness import with_clock
from heatwire.sinks.files import StagingLog, SnapshotTable, UpsertLog
from heatwire.sources.files import read_parquet_stream
from heatwire.storage import Folder, NumberedFolder, cached
from heatwire.streaming.job import FINISHED_MARKER, Job, open_checkpoint, start

# ID of the empty micro-batch that marks the end of a bounded input.
FINAL_BATCH_ID = 2**63 - 1


class _CheckpointState:
    """State stored under a job's checkpoint. Each store is opened once so that it can track its own writes."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.table = cache(
            lambda name: SnapshotTable(spark, folder / f"carried/{name}")
        )
        self.by_key = cache(
            lambda name, *keys: UpsertLog(spark, folder / f"remembered/{name}", keys)
        )
        self._numbers = cache(
            lambda name: NumberedFolder(spark, folder / name, "batch", retain=3)
        )

    def number(self, name: str, below: int) -> int | None:
        entry = self._numbers(name).newest(below)
        return int(self._numbers(name).read_text(entry)) if entry else None

    def set_number(self, name: str, value: int, batch_id: int) -> None:
        self._numbers(name).publish(
            batch_id,
            lambda staging_name: self._numbers(name).write_text(
                staging_name, str(value)
            ),
        )


class MicroBatch:
    """The rows of one micro-batch, with access to the state saved by earlier batches.

    ``clock`` is a high-water mark persisted across batches, usually the maximum event time seen.
    """

    def __init__(self, rows: DataFrame, batch_id: int, state: _CheckpointState):
        self.rows = rows
        self.id = batch_id
        self.is_final = batch_id == FINAL_BATCH_ID
        self.clock = state.number("clock", below=batch_id)
        self._saved = state
        self._caches = ExitStack()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse by multiple outputs until the micro-batch ends."""
        return self._caches.enter_context(cached(rows))

    def carried(self, name: str) -> DataFrame | None:
        """Return the named state snapshot from the previous micro-batch, or ``None`` in the first batch."""
        return self._saved.table(name).read(below=self.id)

    def with_carried(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the named state snapshot."""
        state_df = self.carried(name)
        return (
            rows
            if state_df is None
            else rows.unionByName(state_df, allowMissingColumns=True)
        )

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save ``rows`` as the named state snapshot for the next micro-batch."""
        if not self.is_final:
            self._saved.table(name).replace(rows, self.id)

    def remembered(
        self, name: str, keys: Sequence[str], rows: DataFrame
    ) -> DataFrame | None:
        """Return the latest state under ``name`` for the keys in ``rows``, or ``None`` in the first micro-batch."""
        state_df = self._saved.by_key(name, *keys).read(below=self.id, keys_of=rows)
        return None if state_df is None else self.keep(state_df)

    def with_remembered(
        self, name: str, keys: Sequence[str], rows: DataFrame
    ) -> DataFrame:
        """Union ``rows`` with the state stored under ``name`` for their keys."""
        state_df = self.remembered(name, keys, rows)
        return (
            rows
            if state_df is None
            else rows.unionByName(state_df, allowMissingColumns=True)
        )

    def remember(self, name: str, keys: Sequence[str], rows: DataFrame) -> None:
        """Upsert the state for the keys in ``rows``, leaving other keys unchanged."""
        if not self.is_final:
            self._saved.by_key(name, *keys).upsert(rows, self.id)

    def arrivals(self, order: str) -> DataFrame:
        """Cache and return the batch's rows. Raise if any should have arrived in an earlier micro-batch."""
        rows = self.keep(self.rows)
        self._check_turn(order, *rows.agg(F.min(order), F.max(order)).first())
        return rows

    def clocked(self, fields: FieldMapping) -> DataFrame:
        """Return :meth:`arrivals` with the event-time clock at each row's arrival, and advance the stream clock."""
        rows = self.keep(self.rows)
        min_seq, max_seq, max_event_time = rows.agg(
            F.min(fields.order), F.max(fields.order), F.max(fields.time)
        ).first()
        self._check_turn(fields.order, min_seq, max_seq)
        clocked_df = with_clock(rows, fields, start=self.clock)
        self.move_clock(max_event_time)
        return clocked_df

    def move_clock(self, time: int | None) -> None:
        """Advance the stream clock to ``time``. The clock never decreases."""
        if time is not None and (self.clock is None or time > self.clock):
            self.clock = time
            self._saved.set_number("clock", time, self.id)

    def has_reached(self, time: Column, delay: int = 0) -> Column:
        """Return whether the clock is at least ``delay`` past ``time``. Always true in the final batch."""
        if self.is_final or self.clock is None or self.clock - delay < EARLIEST:
            return lit(self.is_final)
        return time.isNotNull() & (time <= self.clock - delay)

    def _check_turn(self, order: str, min_seq: int | None, max_seq: int | None) -> None:
        if max_seq is not None:
            if (
                prev_max_seq := self._saved.number("arrived", below=self.id)
            ) is not None and min_seq <= prev_max_seq:
                raise ValueError(
                    f"{order} {min_seq} landed after {prev_max_seq}; files must land in arrival order"
                )
            self._saved.set_number("arrived", max_seq, self.id)

    def __enter__(self) -> MicroBatch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._caches.close()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    holds_back: bool = False,
) -> Job:
    """Run ``process_batch`` on each micro-batch. With ``holds_back``, a final empty batch flushes buffered results."""
    spark = stream.sparkSession
    folder = open_checkpoint(spark, checkpoint)
    state = _CheckpointState(spark, folder)

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with MicroBatch(rows, batch_id, state) as batch:
            process_batch(batch)

    def flush() -> None:
        run_batch(nulls_like(stream).limit(0), FINAL_BATCH_ID)
        folder.create(FINISHED_MARKER)

    query = start(spark, stream.writeStream.foreachBatch(run_batch), checkpoint)
    return Job(query, release=flush if holds_back else None)


def start_two_stage_job(
    stream: DataFrame,
    prepare_batch: Callable[[MicroBatch], DataFrame],
    staging_schema: str,
    start_downstream: Callable[[DataFrame, Callable[[], None]], Job],
    checkpoint: str,
) -> Job:
    """Transform each micro-batch with batch operators and stream the staged results to a downstream job.

    ``start_downstream`` receives the staged stream and a callback to invoke in each of its micro-batches,
    which cleans up the staged rows it has consumed.
    """
    spark = stream.sparkSession
    folder = open_checkpoint(spark, checkpoint)
    folder.create("prepared")
    staging_log = StagingLog(spark, folder / "prepared")
    staged_stream = read_parquet_stream(spark, folder / "prepared", staging_schema)
    with ExitStack() as on_failure:
        downstream = on_failure.enter_context(
            start_downstream(staged_stream, staging_log.note_read)
        )
        upstream = for_each_batch(
            stream,
            lambda batch: staging_log.append(prepare_batch(batch), batch.id),
            folder / "first_stage",
        )
        on_failure.pop_all()
    return downstream.fed_by(upstream)


def nulls_like(stream: DataFrame) -> DataFrame:
    """Return a batch DataFrame with the stream's columns and a single all-null row."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    ]
    return stream.sparkSession.range(0, 1, numPartitions=1).select(*columns)
