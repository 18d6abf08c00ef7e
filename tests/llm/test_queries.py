import pytest

from heatwire.llm import queries
from tests.llm.samples import DOCUMENT_SCHEMA
from tests.support import assert_rows_equal, create_df, collect_sorted_rows, run_sql

EXPECTED_SCHEMAS = {
    queries.line_dedup: "doc_id bigint, n_lines bigint, n_exact bigint, n_near bigint, text string",
    queries.near_dedup: "doc_id bigint, class_id bigint, class_size bigint, kept boolean",
    queries.exact_dedup: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.sentence_piece_ids: "doc_id bigint, n_pieces bigint, ids array<int>, round_trips boolean",
    queries.warc_round_trip: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint",
    queries.license_scan: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double, expression string, terms string",
    queries.quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, distance double",
    queries.suffix_array_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.sequence_packing: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, [], "page_id bigint, url string, html string").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_tables, query):
    result_df = query(spark, empty_tables)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, queries.EQUAL_TEXT_GROUPS_SQL),
        (queries.warc_round_trip, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact dedup", "warc round trip"],
)
def test_results_match_sql(spark, tables, query, statement):
    assert_rows_equal(
        query(spark, tables), collect_sorted_rows(run_sql(statement, tables))
    )
