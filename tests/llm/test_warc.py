"""Tests for reading and writing WARC archives. All pages, URLs and corrupt files are synthetic."""

import gzip
import io
from hashlib import sha256

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from heatwire.llm.warc_format import (
    WarcError,
    compress_record,
    parse_http_payload,
    read_records,
    serialize_record,
)
from heatwire.llm.warc_source import WarcSource, read_warc, write_warc
from heatwire.llm.web_archive import archive_pages, read_archived_pages
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, id_order
from tests.support import assert_rows_equal, create_df

RECORDS = [
    (
        {"WARC-Type": "resource", "WARC-Target-URI": "http://a.example/é"},
        b"WARC/1.1\r\n\r\n" * 200,
    ),
    ({"WARC-Type": "warcinfo"}, b""),
    (
        {"WARC-Type": "metadata", "WARC-Target-URI": "http://b.example/" + "x" * 3_000},
        bytes(range(256)) * 40,
    ),
]
LAYOUTS = {
    "plain": b"".join,
    "sized members": lambda records: b"".join(
        compress_record(record, 6) for record in records
    ),
    "foreign members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
}


def read_directly(path, filters=(), **options):
    source = WarcSource({"path": str(path), **options})
    reader = source.reader(StructType.fromDDL(source.schema()))
    post_scan_filters = list(reader.pushFilters(list(filters)))
    rows = [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    return [row["record_type"] for row in rows], post_scan_filters


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_any_subset_of_blocks_and_detects_truncation(layout):
    data = LAYOUTS[layout]([serialize_record(*record) for record in RECORDS])
    for indices in ([0, 1, 2], [2], []):
        records = enumerate(read_records(io.BytesIO(data)))
        actual = [
            (headers["warc-type"], read_block() if i in indices else None)
            for i, (headers, read_block) in records
        ]
        assert actual == [
            (headers["WARC-Type"], block if i in indices else None)
            for i, (headers, block) in enumerate(RECORDS)
        ]
    with pytest.raises((WarcError, EOFError)):
        list(read_records(io.BytesIO(data[:-30])))


def test_http_bodies_are_dechunked_and_decompressed():
    compressed = gzip.compress(b"hello")
    headers = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\ncontent-encoding: gzip\r\n\r\n"
    chunks = b"3;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    assert parse_http_payload(headers + chunks) == (404, b"hello")
    assert parse_http_payload(headers + b"stored as it was") == (
        404,
        b"stored as it was",
    )


def test_header_filter_pushdown_skips_blocks_of_non_matching_records(spark, tmp_path):
    members = [
        bytearray(compress_record(serialize_record(*record), 6)) for record in RECORDS
    ]
    members[2][-8:-4] = b"\0\0\0\0"
    (tmp_path / "wrong checksum.warc.gz").write_bytes(b"".join(members))
    uri_column = ("target_uri",)
    payload_filter = datasource.IsNotNull(("payload",))
    uri_filter = datasource.Not(datasource.StringStartsWith(uri_column, "http://b"))
    assert read_directly(tmp_path, [uri_filter, payload_filter]) == (
        ["resource"],
        [payload_filter],
    )
    assert read_directly(tmp_path, [datasource.IsNull(uri_column)])[0] == ["warcinfo"]
    assert (
        read_directly(
            tmp_path, [datasource.Not(datasource.In(("record_type",), ("a", None)))]
        )[0]
        == []
    )
    assert read_directly(tmp_path, payloads="false")[0] == [
        "resource",
        "warcinfo",
        "metadata",
    ]
    assert read_directly(tmp_path, ignoreCorruptFiles="true")[0] == [
        "resource",
        "warcinfo",
    ]
    with pytest.raises(WarcError, match="wrong checksum"):
        read_directly(tmp_path)


def test_file_rollover_partitioned_reads_and_filter_pushdown(spark, tmp_path):
    rows = [
        (
            "resource" if n % 2 else "response",
            f"http://a.example/{n}\r\nX: y",
            b"%d" % n * 90,
        )
        for n in range(40)
    ]
    records_df = create_df(
        spark, rows, "record_type string, target_uri string, payload binary"
    ).coalesce(1)
    write_warc(records_df, str(tmp_path), fileBytes=1_000)
    files = list(tmp_path.iterdir())
    assert len(files) > 4 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )

    filtered_df = read_warc(spark, str(tmp_path)).where(
        "record_type = 'response' AND target_uri LIKE '%/1%'"
    )
    expected = [
        (f"http://a.example/{n}%0D%0AX: y", 200, b"%d" % n * 90)
        for n in range(10, 20, 2)
    ]
    assert_rows_equal(
        filtered_df.select("target_uri", "http_status", "payload"), expected
    )
    assert "Filter (" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert filtered_df.rdd.getNumPartitions() > 1


def test_archive_handles_edge_case_pages_and_revisit_size_threshold(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *enumerate(["é" * 50] * 3 + ["e" * 99] * 2, 100)]
    pages_df = create_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    archive_pages(pages_df, str(tmp_path / "an archive"))
    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(rows, key=lambda row: id_order(row[0])):
        payload = (html or "").encode()
        outcome = (
            ("revisit", first_id_by_payload[payload])
            if len(payload) >= 100 and payload in first_id_by_payload
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                sha256(payload).hexdigest(),
                *outcome,
                "about:blank",
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_rows_equal(
        read_archived_pages(spark, str(tmp_path / "an archive")), expected
    )
