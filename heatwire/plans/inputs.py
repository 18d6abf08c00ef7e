"""Input tables for the built-in queries, exposed as DataFrames, text files and replayed streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heatwire.model import (
    LINE_SCHEMA,
    NUMBERED_READING_SCHEMA,
    RECORD_SCHEMA,
    is_usable,
)
from heatwire.sinks import Sink
from heatwire.sinks.files import PARQUET, BatchLog
from heatwire.sources.decoding import parse_readings
from heatwire.sources.files import read_parquet_stream
from heatwire.sources.replay import escape_leading_bom, replay
from heatwire.sources.topics import BROKER_ORDER, FolderTopic
from heatwire.storage import create_workspace
from heatwire.streaming.job import Job

# Read schema for each table; only these columns are loaded.
_TABLE_SCHEMAS = {
    "readings": NUMBERED_READING_SCHEMA,
    "sensor_lines": LINE_SCHEMA,
    "sensor_topic": RECORD_SCHEMA,
    "text_lines": "seq bigint, line string",
}

ARRIVAL_ORDER = ("seq",)
RECORDED_TIME_ORDER = ("arrived_at", "seq")

# A streaming operator takes a stream, a sink and a checkpoint location, and starts a job.
Operator = Callable[[DataFrame, Sink, str], Job]


def table_path(tables: str, name: str) -> str:
    return f"{tables}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return PARQUET.read(spark, table_path(tables, name), _TABLE_SCHEMAS.get(name))


def read_valid_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Read the rows of ``readings`` that have an id, an event time and a finite temperature."""
    return read_table(spark, tables, "readings").where(is_usable())


def read_parsed_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Parse ``sensor_lines`` into readings with sequence numbers, dropping malformed lines."""
    return parse_readings(
        read_table(spark, tables, "sensor_lines").select("seq", "line")
    )


def export_text_files(spark: SparkSession, tables: str, name: str) -> str:
    """Write a table's lines as text files to a new directory and return its path."""
    path = create_workspace(spark).path
    read_table(spark, tables, name).select(escape_leading_bom("line")).write.text(path)
    return path


class Backfill:
    """One run of a streaming job over a whole table, with fresh output and checkpoint locations.

    The ``over_*`` methods let the caller configure the outputs; the ``of_*`` methods write to ``log``
    and return it. With ``restart``, the job is stopped halfway and resumed from its checkpoint.
    """

    def __init__(self, spark: SparkSession, tables: str, restart: bool = False):
        self._spark = spark
        self._tables = tables
        self._restart = restart
        self.folder = create_workspace(spark)
        self.checkpoint = self.folder / "checkpoint"
        self.output = self.folder / "output"
        self.log = BatchLog(spark, self.output)

    def over_lines(
        self, start_job: Callable[[str], Job], order: tuple[str, ...] = ARRIVAL_ORDER
    ) -> None:
        """Run a job on a landing directory of ``sensor_lines`` rows with sequence numbers."""
        self._run("sensor_lines", order, start_job)

    def over_text(self, name: str, start_job: Callable[[str], Job]) -> None:
        """Run a job on a landing directory of text files containing a table's lines."""
        self._run(name, ARRIVAL_ORDER, start_job, text="line")

    def over_topic(self, start_job: Callable[[FolderTopic], Job]) -> None:
        """Run a job on ``sensor_topic``, replayed in broker order."""
        self._run(
            "sensor_topic", BROKER_ORDER, lambda path: start_job(FolderTopic(path))
        )

    def of_job(
        self, job: Callable[..., Job], order: tuple[str, ...] = ARRIVAL_ORDER
    ) -> BatchLog:
        """Run a job that accepts a ``sink`` on a landing directory of ``sensor_lines`` and return its output log."""
        self.over_lines(
            lambda path: job(
                self._spark, path, sink=self.log.append, checkpoint=self.checkpoint
            ),
            order,
        )
        return self.log

    def of_table(
        self, name: str, operator: Operator, order: tuple[str, ...] = ARRIVAL_ORDER
    ) -> BatchLog:
        """Run an operator on a stream of a table's rows and return its output log."""

        def start_job(path: str) -> Job:
            return operator(
                read_parquet_stream(self._spark, path, _TABLE_SCHEMAS[name]),
                self.log.append,
                self.checkpoint,
            )

        self._run(name, order, start_job)
        return self.log

    def of_readings(self, operator: Operator) -> BatchLog:
        """Run an operator on a stream of the valid ``readings`` and return its output log."""
        return self.of_table(
            "readings",
            lambda df, *output_args: operator(df.where(is_usable()), *output_args),
        )

    def of_lines(
        self, operator: Operator, order: tuple[str, ...] = ARRIVAL_ORDER
    ) -> BatchLog:
        """Run an operator on a stream of readings parsed from ``sensor_lines`` and return its output log."""
        return self.of_table(
            "sensor_lines",
            lambda lines, *output_args: operator(parse_readings(lines), *output_args),
            order,
        )

    def _run(
        self,
        name: str,
        order: tuple[str, ...],
        start_job: Callable[[str], Job],
        text: str | None = None,
    ) -> None:
        with replay(read_table(self._spark, self._tables, name), order, text) as feed:
            feed.run(lambda: start_job(feed.path), self._restart)
