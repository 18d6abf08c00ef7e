"""Tests for file, database, store and topic connectors. URLs are placeholders; no test opens a network connection."""

import http.client
import json
import sys
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest.mock import MagicMock, call

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from heatwire import storage
from heatwire.jobs.ingest import load_lines
from heatwire.model import READING_SCHEMA, RECORD_SCHEMA
from heatwire.sinks.files import CSV, PARQUET, BatchLog, SnapshotTable
from heatwire.sinks.scratch_table import scratch_table
from heatwire.sinks.stores import RedisStore, SearchStore, put_entries
from heatwire.sources import topics
from heatwire.sources.topics import FolderTopic, from_kafka, text_messages, to_kafka
from heatwire.streaming.job import write_stream
from tests.support import create_arrow_table, assert_rows_equal, create_df

COUNTS_SCHEMA = "id string, num bigint"


@given(
    rows=st.lists(
        st.tuples(
            st.text(), st.integers(-(2**63), 2**63 - 1), st.floats(allow_nan=False)
        ),
        min_size=20,
    )
)
@example(
    rows=[
        (sensor_id, 0, 0.1)
        for sensor_id in ["", " ", '"', '""', "\\", '\\"', "#a", "null", "a,b"]
    ]
)
@example(
    rows=[
        (sensor_id, 0, 0.1)
        for sensor_id in [chr(0xFEFF), chr(0xFFFF), chr(0), "\r", "\n", "\r\n"]
    ]
)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "files")
    CSV.write(create_df(spark, rows, READING_SCHEMA), path)
    assert sorted(CSV.read(spark, path, READING_SCHEMA).collect()) == sorted(rows)


def test_loads_or_quarantines_every_line_without_overwriting(spark, feed, tmp_path):
    feed.land("a,1,2", "a,1", "b,2,3")
    paths = [str(feed.path), str(tmp_path / "table"), str(tmp_path / "quarantine")]
    load_lines(spark, *paths)
    with pytest.raises(Exception, match="already exists"):
        load_lines(spark, *paths)
    assert [
        sorted(row.seq for row in PARQUET.read(spark, path).collect())
        for path in paths[1:]
    ] == [[1, 3], [2]]
    with pytest.raises(Exception, match="too_few_fields"):
        load_lines(
            spark,
            paths[0],
            str(tmp_path / "strict"),
            str(tmp_path / "unused"),
            strict=True,
        )


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        log.append(spark.range(9).selectExpr("1 div (id - 8) AS id"), 0)
    assert list(tmp_path.iterdir()) == []
    log.append(spark.range(2), 0)
    log.append(spark.range(5), 0)
    assert log.read().count() == 2


def test_snapshot_table_expires_only_versions_it_wrote(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(0), 0)
    table = SnapshotTable(spark, str(tmp_path))
    for version in (7, 8, 9, 10):
        table.replace(spark.range(version), version)
    assert {path.name for path in tmp_path.iterdir()} == {
        f"version={version}" for version in (0, 8, 9, 10)
    }
    assert (table.read().count(), table.read(below=10).count()) == (10, 9)


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "local-cluster[2,1,1024]"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)


def test_cluster_requires_scratch_database():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value, mock_spark.sparkContext.master = None, "yarn"
    with pytest.raises(ValueError, match="scratchDatabase"), scratch_table(
        mock_spark, COUNTS_SCHEMA
    ):
        pass


def test_rows_staged_twice_by_task_retry_are_applied_once(spark, monkeypatch):
    original_jdbc = type(spark.range(0).write).jdbc
    monkeypatch.setattr(
        type(spark.range(0).write),
        "jdbc",
        lambda *args: [original_jdbc(*args) for _ in range(2)],
    )
    with scratch_table(spark, COUNTS_SCHEMA, keys=["id"], unique=False) as table:
        table.load(create_df(spark, [("a", 1), ("a", 1), ("b", None)], COUNTS_SCHEMA))
        table.upsert(
            create_df(
                spark, [("a", 2), ("A", 3), ("b ", 4), ("'; --", 5)], COUNTS_SCHEMA
            ),
            0,
        )
        assert_rows_equal(
            table.read(),
            [("a", 2), ("a", 2), ("b", None), ("A", 3), ("b ", 4), ("'; --", 5)],
        )


@pytest.mark.parametrize("unique", [True, False])
def test_upsert_keys_are_sensitive_to_case_and_trailing_spaces(spark, unique):
    sensor_ids = ["a", "a ", "a  ", "A", "", " "]
    with scratch_table(spark, COUNTS_SCHEMA, keys=["id"], unique=unique) as table:
        for batch_id, changes in enumerate(
            [
                [(sensor_id, 1) for sensor_id in sensor_ids],
                list(zip(sensor_ids, range(6))),
            ]
        ):
            table.upsert(create_df(spark, changes, COUNTS_SCHEMA), batch_id)
            assert_rows_equal(table.read(), changes)


def test_batch_rejected_by_database_is_rolled_back(spark):
    with scratch_table(spark, COUNTS_SCHEMA, keys=["id"]) as table:
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            table.append(
                create_df(spark, [("a", 1), ("b", 1), ("b", 2)], COUNTS_SCHEMA), 0
            )
        table.append(create_df(spark, [("c", 1)], COUNTS_SCHEMA), 0)
        assert_rows_equal(table.read(), [("c", 1)])


def test_task_opens_one_connection_and_closes_it_on_failure(spark, tmp_path):
    connection_log = tmp_path / "journal"

    class FailingStore:
        @contextmanager
        def connect(self, batch_id):
            with connection_log.open("a") as file:
                file.write("open ")
                try:
                    yield lambda *entries: 1 / 0
                finally:
                    file.write("close ")

    entries_df = (
        spark.range(0, 8, numPartitions=4)
        .where("id < 2")
        .selectExpr("string(id) AS key", "'' AS value")
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        put_entries(entries_df, 0, FailingStore(), "c")
    assert connection_log.read_text() == "open close "


def test_redis_store_sends_hset_and_closes_connection(monkeypatch):
    mock_redis = MagicMock()
    monkeypatch.setitem(sys.modules, "redis", mock_redis)
    with RedisStore("redis://cache.invalid").connect(0) as put:
        put("h", ["a", "b"], ["1.0", "2.0"])
    assert mock_redis.Redis.from_url().method_calls == [
        call.hset("h", mapping={"a": "1.0", "b": "2.0"}),
        call.close(),
    ]


def test_search_store_sends_bulk_requests_and_raises_on_errors(monkeypatch):
    mock_connection = MagicMock()
    mock_connection.getresponse().status = 200
    mock_connection.getresponse().read.side_effect = [
        b'{"errors": false}',
        b'{"errors": true}',
    ]
    monkeypatch.setattr(
        http.client, "HTTPConnection", MagicMock(return_value=mock_connection)
    )
    with pytest.raises(OSError, match="bulk write"), SearchStore(
        "http://search.invalid/"
    ).connect(0) as put:
        put("i", ['a"'], ['{"n":1}'])
        method, path, body, _ = mock_connection.request.call_args.args
        put("i", ["b"], ['{"n":2}'])
    assert (method, path) == ("POST", "/_bulk")
    assert list(map(json.loads, body.splitlines())) == [
        {"index": {"_index": "i", "_id": 'a"'}},
        {"n": 1},
    ]
    mock_connection.close.assert_called_once()


def test_offsets_are_delivered_exactly_once_despite_reordering_and_restarts(
    spark, feed
):
    def create_record(offset, partition=0, year=2025):
        return (
            offset,
            partition,
            None,
            b'"a",\0',
            datetime(year, 1, 1, microsecond=1, tzinfo=UTC),
        )

    initial_records = [create_record(offset) for offset in range(3_000)]
    future_record = create_record(3_000, year=9000)
    late_record = create_record(0, partition=1, year=1960)
    max_offset_record = create_record(2**63 - 1)
    batches = [
        (initial_records + [create_record(1)] * 20_000, initial_records),
        ([future_record], [future_record]),
    ]
    batches += [
        (
            [
                late_record,
                create_record(7),
                max_offset_record,
                future_record,
                late_record,
            ],
            [late_record, max_offset_record],
        )
    ]
    messages = FolderTopic(str(feed.path)).consume(spark, text_messages)
    for i, (records, expected) in enumerate(batches):
        pq.write_table(
            create_arrow_table(records, RECORD_SCHEMA), feed.path / f"{i}.parquet"
        )
        with write_stream(messages, feed.sink, feed.checkpoint) as job:
            job.catch_up()
            assert job.queries[0].recentProgress[0].stateOperators[0].numRowsTotal <= 3
        assert_rows_equal(
            feed.take(),
            [
                (partition, offset, timestamp, payload.decode())
                for offset, partition, _, payload, timestamp in expected
            ],
        )


def test_redelivered_messages_are_deduplicated_before_shuffle(spark):
    messages = create_arrow_table(
        [(0, 1)] * 5_000 + [(1, 1), (0, 2)], "partition_no bigint, msg_offset bigint"
    )
    assert [
        batch.num_rows for batch in topics._deduplicate_locally(messages.to_batches())
    ] == [3]


def test_converts_rows_from_and_to_kafka_format(spark):
    consumed_df = create_df(
        spark,
        [(None, b"a,1,2", 3, 2**40, datetime(2025, 1, 1, tzinfo=UTC))],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    published_row = to_kafka(text_messages(from_kafka(consumed_df), "message")).first()
    assert published_row == (
        "a,1,2",
        [("source_partition_no", b"3"), ("source_msg_offset", b"1099511627776")],
    )
