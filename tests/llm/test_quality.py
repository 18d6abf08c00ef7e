import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from heatwire.llm import queries
from heatwire.llm.corpus import staging
from heatwire.llm.quality import assess_quality
from heatwire.llm.robust_covariance import (
    RobustCovarianceEstimator,
    chi_square_quantile,
)
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_quality_stats(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_rules_handle_edge_cases_and_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(60)]
    word_lists = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:15] + unique_words[:45],
        unique_words[:15] + unique_words[:44],
        list("aaaa"),
    ]
    texts = [*map(" ".join, word_lists), "a a a", "x\nx\n\n\n \n \nx \nx\r\n<#>|"]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    expected = [compute_expected_quality_stats(*row) for row in rows]
    assert [row[-1] for row in expected[-7:-3]] == [True, False, False, True]
    assert_rows_equal(
        assess_quality(create_documents_df(spark, rows)),
        [(*row, not row[-1], None) for row in expected],
    )


def test_detects_outliers_per_source_with_language_fallback(spark):
    # Synthetic sources: one uppercase, one lowercase, and one too small to fit its own baseline.
    rows = [(doc_id, generate_text(doc_id, 120), "en", None) for doc_id in range(120)]
    rows += [
        (doc_id, generate_text(doc_id, 120).upper(), "en", "headlines")
        for doc_id in range(200, 245)
    ]
    rows += [
        (300, generate_text(300, 120), "en", "headlines"),
        (301, generate_text(301, 120), "en", "small"),
    ]
    rows += [
        (302, generate_text(302, 120).upper(), "en", "small"),
        (303, generate_text(303, 120).upper(), "xx", "small"),
    ]
    rows += [(304, generate_text(304, 120).replace(" ", "### "), "en", None)] * 200
    rejected_df = assess_quality(create_documents_df(spark, rows)).where("NOT kept")
    assert_rows_equal(rejected_df.select("doc_id").distinct(), [(300,), (302,), (304,)])


def test_covariance_estimate_is_robust_to_one_third_contamination(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([5, -5], covariance, 6_000)
    contaminated = np.vstack([clean[:4_000], rng.normal([9, -9], 0.3, (2_000, 2))])
    rows = [
        (name, vector)
        for name, samples in [("clean", clean), ("spoiled", contaminated)]
        for vector in samples.tolist()
    ]
    samples = create_df(
        spark, [*rows, ("too small", [0.0, 0.0])], "group string, vector array<double>"
    )
    with staging(spark) as stage:
        estimates = {
            row.group: row
            for row in RobustCovarianceEstimator([0.01, 0.01])
            .estimates(samples, stage)
            .collect()
        }
    assert set(estimates) == {"clean", "spoiled"}
    for name, estimate in estimates.items():
        whitening_matrix = np.reshape(estimate.whitener, (2, 2))
        estimated_cov = np.linalg.inv(whitening_matrix.T @ whitening_matrix)
        assert estimate.center == pytest.approx([5, -5], abs=0.1)
        assert estimated_cov / (
            1 if name == "clean" else estimated_cov[0, 0]
        ) == pytest.approx(covariance, abs=0.15)


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.975, 7),
        chi_square_quantile(0.5, 2),
    ] == pytest.approx([16.013, 1.386], abs=1e-3)


def test_quality_filter_agrees_with_held_out_labels(spark, tables):
    larger_data_dir = str(Path(tables).with_name("sf0.01"))
    report_df = queries.quality_rules(spark, larger_data_dir)
    rows = (
        queries.read_documents(spark, larger_data_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        report_df.drop("kept", "distance"),
        [compute_expected_quality_stats(*row) for row in rows],
    )
    labeled_df = report_df.where("NOT base_failed").join(
        spark.read.parquet(f"{larger_data_dir}/labels.parquet"), "doc_id"
    )
    retention_by_label = dict(
        labeled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05
