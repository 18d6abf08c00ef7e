"""Replay stored tables through a landing directory to backfill or test a streaming job."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from heatwire.session import MIN_REPLAY_BATCHES, get_shuffle_parallelism
from heatwire.storage import Folder, scratch
from heatwire.streaming.job import Job

_MIN_FILE_ROWS = 10_000
_MAX_FILE_ROWS = 2_000_000


class Replay:
    """A table split into ordered partitions that are moved into the landing directory ``path`` one at a time."""

    def __init__(self, folder: Folder):
        folder.create("landed")
        self.path = folder / "landed"
        self._folder = folder
        self._waiting = sorted(
            folder.names("waiting/part=*"), key=lambda name: int(name.partition("=")[2])
        )

    def land(self) -> bool:
        """Atomically move the next partition into the landing directory. Return False if none was pending."""
        if not self._waiting:
            return False
        partition = self._waiting.pop(0)
        now_ms = time.time_ns() // 1_000_000
        for file_name in self._folder.names(f"waiting/{partition}/part-*"):
            self._folder.set_modified(f"waiting/{partition}/{file_name}", now_ms)
        self._folder.rename(f"waiting/{partition}", f"landed/{partition}")
        return True

    def run(self, start_job: Callable[[], Job], restart: bool = False) -> None:
        """Replay all partitions through the job returned by ``start_job``, then finish the job.

        If ``restart`` is set, the job is stopped halfway and restarted after more input has arrived.
        """
        if restart:
            with start_job() as job:
                for _ in range(len(self._waiting) // 2):
                    self.land()
                    job.take_input()
            self.land()
        with start_job() as job:
            job.take_input()
            while self.land():
                job.take_input()
            job.finish()


def escape_leading_bom(line_col: str) -> Column:
    """Double a byte order mark (BOM) at the start of a text file, because readers strip the first one."""
    bom = chr(0xFEFF)
    is_first_row = monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    return concat(
        when(is_first_row & col(line_col).startswith(bom), bom).otherwise(""), line_col
    ).alias(line_col)


@contextmanager
def replay(
    rows: DataFrame, order: Sequence[str], text: str | None = None
) -> Iterator[Replay]:
    """Stage rows for replay in the given order, as Parquet files or as text files of the ``text`` column.

    Each replay partition has at most one file per task, so larger tables produce more partitions, not larger files.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    num_tasks = get_shuffle_parallelism(spark)
    num_batches = max(
        MIN_REPLAY_BATCHES.of(spark), ceil(row_count / (num_tasks * _MAX_FILE_ROWS))
    )
    files_per_batch = min(
        num_tasks, max(1, row_count // (num_batches * _MIN_FILE_ROWS))
    )
    # Use the scan position as a tiebreaker so that rows with equal sort keys still spread across files.
    indexed_df = rows.withColumn("_place", monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        num_batches * files_per_batch, *order, "_place"
    ).drop("_place")
    output_df = partitioned_df.withColumn(
        "part", (spark_partition_id() / files_per_batch).cast("int")
    )
    file_format = "text" if text else "parquet"
    if text:
        output_df = output_df.sortWithinPartitions("part", *order).select(
            escape_leading_bom(text), "part"
        )
    with scratch(spark) as folder:
        if row_count:
            output_df.write.partitionBy("part").save(folder / "waiting", file_format)
        else:
            # Write one empty file so that the job runs once and creates its outputs.
            output_df.drop("part").write.save(folder / "waiting/part=0", file_format)
        yield Replay(folder)
