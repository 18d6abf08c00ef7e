import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from heatwire.llm.exact_dedup import HashIndex, find_exact_duplicates
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, id_order
from tests.support import assert_rows_equal


def compute_expected_groups(rows):
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    for text, ids in groups.items():
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def test_handles_edge_cases_and_normalizes_whitespace(spark, without_python_tasks):
    whitespace_variants = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        "a b",
        " a b",
        "\n\na b",
        "a b ",
        "A b",
        "a\x1cb",
        "a  b",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(whitespace_variants, 100)]
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(spark, rows)),
        compute_expected_groups(rows),
    )


@pytest.mark.parametrize("hash_bits", [60, 3], ids=["no collisions", "long chains"])
def test_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path, hash_bits):
    rows = [
        (i, "a third of all" if i % 3 == 0 else f"text {i % 250}") for i in range(900)
    ]
    index = HashIndex.build(
        create_documents_df(spark, rows),
        str(tmp_path / "index"),
        bucket_keys=8,
        hash_bits=hash_bits,
    )
    assert_rows_equal(index.members(), compute_expected_groups(rows))

    entries_df = index.entries()
    slots = index.directory().collect()
    assert sorted(slot.slot for slot in slots) == list(
        range(2 ** slots[0].global_depth)
    )
    assert (
        entries_df.groupBy("bucket")
        .agg(count_distinct("hash").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        <= 8
    )
    assert entries_df.agg(F.max("page_copies")).first()[0] < 300 / 2
    if hash_bits == 3:
        assert entries_df.agg(F.max("link")).first()[0] > 5
    else:
        assert len({slot.local_depth for slot in slots}) > 1

    probe_df = create_documents_df(
        spark, [(1000, "text  7"), (1001, "text 250"), (1002, "a third of all")]
    )
    assert_rows_equal(
        HashIndex(spark, index.path).lookup(probe_df),
        [(1000, True, 7), (1001, False, None), (1002, True, 0)],
    )


def test_index_spreads_identical_rows_across_pages_and_tolerates_shuffle_loss(
    spark, tmp_path
):
    rows = [(None, None)] * 400 + [(1, "a")]
    index = HashIndex.build(
        create_documents_df(spark, rows, partitions=16),
        str(tmp_path / "index"),
        bucket_keys=8,
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(index.members(), compute_expected_groups(rows))
    assert index.entries().agg(F.max("page_copies")).first()[0] <= 400 / 2
