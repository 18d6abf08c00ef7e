"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from heatwire.functions.arrow import ddl_to_arrow_struct
from heatwire.model import LINE_SCHEMA, NUMBERED_READING_SCHEMA
from heatwire.sinks.files import SnapshotTable
from heatwire.sources.files import read_sensor_stream


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(list(rows), ddl_to_arrow_struct(schema)))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (id, epoch seconds, temperature) rows, numbered in arrival order and stored in reverse."""
    return create_df(
        spark,
        reversed([(seq, *row) for seq, row in enumerate(rows, 1)]),
        NUMBERED_READING_SCHEMA,
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else _sort_rows(result)
    )
    expected_rows = _sort_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_approx_equal, actual_rows, expected_rows)
    ):
        assert actual_rows == expected_rows, next(
            (
                (a, e)
                for a, e in zip(actual_rows, expected_rows)
                if not _rows_approx_equal(a, e)
            ),
            (actual_rows, expected_rows),
        )


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


class StreamHarness:
    """Streaming test harness with a landing directory for sequence-numbered input lines and an in-memory sink."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.path = base_dir / "landed"
        self.path.mkdir()
        self.checkpoint = str(base_dir / "checkpoint")
        self._spark = spark
        self._seq = count(1)
        self._received: list[tuple] = []

    def stream(self) -> DataFrame:
        return read_sensor_stream(self._spark, str(self.path))

    def land(self, *lines: str, arrived_s: float = 0) -> None:
        rows = [
            (next(self._seq), "feed.txt", line, datetime.fromtimestamp(arrived_s, UTC))
            for line in lines
        ]
        staging_path = self.path / "_landing"
        pq.write_table(create_arrow_table(reversed(rows), LINE_SCHEMA), staging_path)
        staging_path.rename(self.path / f"{rows[0][0]}.parquet")

    def sink(self, batch_df: DataFrame, batch_id: int) -> None:
        self._received += collect_sorted_rows(batch_df)

    def take(self) -> list[tuple]:
        """Return the sorted rows written to the sink since the last call."""
        received, self._received = self._received, []
        return _sort_rows(received)

    def carried(self, name: str) -> list[tuple]:
        return collect_sorted_rows(
            SnapshotTable(self._spark, f"{self.checkpoint}/carried/{name}").read()
        )


def process_batch(feed, job, *lines, arrived_s=0):
    """Write lines to the landing directory, wait for the job to process them and return the emitted rows."""
    feed.land(*lines, arrived_s=arrived_s)
    job.catch_up()
    return feed.take()


def finish_stream(feed, job):
    job.finish()
    return feed.take()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        normalized = [
            value.timestamp() if isinstance(value, datetime) else value for value in row
        ]
        floats = [value for value in row if isinstance(value, float)]
        return [
            (value is not None, 0 if isinstance(raw, float) else value)
            for raw, value in zip(row, normalized)
        ], floats

    return sorted(map(tuple, rows), key=floats_last_key)


def _rows_approx_equal(actual: tuple, wanted: tuple) -> bool:
    return len(actual) == len(wanted) and all(
        (
            math.isclose(a, w, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and w is not None
            else a == w
        )
        for a, w in zip(actual, wanted)
    )
