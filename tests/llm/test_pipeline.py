import pytest

import corpus_pipeline
from heatwire.storage import materialize
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, tables
):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(50)}
    footer = "Made-up footer, as on every page"
    passage = generate_text("passage", 60)
    dirty_texts = {
        100: "too short",
        101: generate_text(101, 200).replace(" ", "$$$ "),
        102: f"{generate_text(102, 90)}\n{footer}",
        103: f"{generate_text(103, 90)}\n{footer}!",
        104: clean_texts[1],
        105: replace_random_words(clean_texts[2], 0, 2),
        106: f"{generate_text(106, 90)}({passage})",
        107: f"{generate_text(107, 90)}[{passage}]",
    }
    expected_changes = [
        {100: None, 101: None},
        {103: generate_text(103, 90), 104: None},
        {105: None},
        {106: f"{generate_text(106, 90)}()", 107: f"{generate_text(107, 90)}[]"},
    ]
    texts = clean_texts | dirty_texts
    docs_df = create_documents_df(spark, texts.items())
    *cleaning_stages, packing_stage = STAGES.values()
    for stage, changes in zip(cleaning_stages, expected_changes, strict=True):
        docs_df = materialize(stage(spark, docs_df, tables))
        texts = {doc_id: text for doc_id, text in (texts | changes).items() if text}
        assert docs_df.dtypes == create_documents_df(spark, []).dtypes
        assert_rows_equal(
            docs_df, collect_sorted_rows(create_documents_df(spark, texts.items()))
        )
    assert {
        piece.doc_id for piece in packing_stage(spark, docs_df, tables).collect()
    } == set(texts)


@pytest.mark.parametrize(
    "stage, survivors",
    [
        ("quality_rules", [3, 4, 5, 7, 8, 9, 10, 11]),
        ("line_dedup", [0, 1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13]),
        ("near_dedup", [0, 2, 3, 5, 7, 9, 10, 11, 12, 13]),
        ("suffix_array_dedup", [0, 1, 2, 5, 6, 9, 10, 11, 12]),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(
    spark, tables, stage, survivors
):
    result_df = STAGES[stage](spark, create_documents_df(spark, EDGE_CASE_ROWS), tables)
    assert result_df.columns[5:] == CONFLICTING_COLUMNS
    assert_rows_equal(
        result_df,
        collect_sorted_rows(
            create_documents_df(spark, [EDGE_CASE_ROWS[i] for i in survivors])
        ),
    )


def test_fully_filtered_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, [(1, None), (2, "short")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/packed"])
    packed_df = spark.read.parquet(f"{tmp_path}/packed")
    assert packed_df.collect() == [] and {
        "doc_id",
        "sequence_id",
        "offset",
        "ids",
    } < set(packed_df.columns)
