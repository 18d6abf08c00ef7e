"""Test that a large group of identical rows produces complete results without being shuffled to a single task."""

import gzip

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from heatwire.llm.packing import pack_documents
from heatwire.llm.token_files import read_token_files, write_token_files
from heatwire.llm.tokenizing import get_tokenizer_path
from heatwire.llm.web_archive import archive_pages, read_archived_pages
from heatwire.session import unless_set
from tests.llm.samples import generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

NUM_DUPLICATES = 1_200
DUPLICATE_TEXT = generate_text("copied", 40)

parametrize_shared_id = pytest.mark.parametrize("shared_id", [7, None])


@pytest.fixture(autouse=True)
def small_tasks_stay_apart(spark):
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def create_duplicates_df(spark, shared_id, partitions=24):
    df = spark.range(NUM_DUPLICATES, numPartitions=partitions)
    return df.select(
        lit(shared_id).cast("long").alias("doc_id"), lit(DUPLICATE_TEXT).alias("text")
    )


def assert_not_skewed(row_counts):
    assert sum(row_counts) == NUM_DUPLICATES and max(row_counts) <= NUM_DUPLICATES / 2


@parametrize_shared_id
def test_token_files_are_complete_and_not_skewed(spark, tmp_path, shared_id):
    write_token_files(
        create_duplicates_df(spark, shared_id),
        str(tmp_path),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    assert_not_skewed(
        [
            shard.n_docs
            for shard in spark.read.parquet(str(tmp_path / "manifest")).collect()
        ]
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in rows] == [
        (shared_id, n * rows[0].n_tokens) for n in range(NUM_DUPLICATES)
    ]


@parametrize_shared_id
def test_warc_files_are_complete_and_not_skewed(spark, tmp_path, shared_id):
    pages_df = (
        create_duplicates_df(spark, shared_id)
        .toDF("page_id", "html")
        .withColumn("url", lit("http://a.example/"))
    )
    archive_pages(pages_df, str(tmp_path))
    assert_not_skewed(
        [
            gzip.decompress(path.read_bytes()).count(b"WARC-Target-URI")
            for path in tmp_path.iterdir()
        ]
    )
    record_counts_df = (
        read_archived_pages(spark, str(tmp_path))
        .groupBy("record_type", "refers_to", "payload_bytes")
        .count()
    )
    payload_size = len(DUPLICATE_TEXT.encode())
    assert_rows_equal(
        record_counts_df,
        [
            ("response", None, payload_size, 1),
            ("revisit", shared_id, payload_size, NUM_DUPLICATES - 1),
        ],
    )


@parametrize_shared_id
def test_packing_is_independent_of_input_partitioning(spark, shared_id):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    multi_partition_df, single_partition_df = (
        pack_documents(
            create_duplicates_df(spark, shared_id, n),
            tokenizer_path,
            end_id=1,
            capacity=512,
        )
        for n in (24, 1)
    )
    assert_not_skewed(
        [
            size
            for _, size in multi_partition_df.groupBy(spark_partition_id())
            .agg(count("offset"))
            .collect()
        ]
    )
    positions = collect_sorted_rows(multi_partition_df.select("sequence_id", "offset"))
    assert len(set(positions)) == NUM_DUPLICATES
    assert_rows_equal(single_partition_df.select("sequence_id", "offset"), positions)
