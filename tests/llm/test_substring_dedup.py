import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from heatwire.llm import queries
from heatwire.llm.substring_dedup import remove_repeated_passages
from heatwire.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows_equal


def compute_expected_substring_dedup(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"x" * length
        span_bounds = [
            bound
            for match in re.finditer(b"x+", removal_mask)
            for bound in match.span()
        ]
        yield row[0], len(text), span_bounds, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_dedup_matches_reference(spark, rows, length, **options):
    report_df = remove_repeated_passages(
        create_documents_df(spark, rows), length, **options
    )
    span_bounds_expr = "flatten(transform(spans, span -> array(span.start, span.end)))"
    assert_rows_equal(
        report_df.selectExpr("doc_id", "n_bytes", span_bounds_expr, "kept_bytes"),
        compute_expected_substring_dedup(rows, length),
    )
    return report_df


def test_difference_cover_generates_all_residues():
    assert set(
        (np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER) % PERIOD).ravel()
    ) == set(range(PERIOD))


@pytest.mark.parametrize(
    "data",
    [
        b"a",
        bytes(700),
        b"ab" * 400 + b"\x00" * 70,
        generate_text(1, 90).encode() * 4,
        random.Random(0).randbytes(500),
    ],
    ids=["one byte", "zeros", "periodic", "long ties", "random"],
)
def test_sorts_each_bucket_by_full_suffix(data):
    suffixes = np.random.default_rng(0).permutation(len(data))
    bucket_bounds = np.unique([0, len(data) // 5, len(data) // 2, len(data)])
    expected = [
        sorted(bucket, key=lambda start: data[start:])
        for bucket in np.split(suffixes, bucket_bounds[1:-1])
    ]
    assert np.array_equal(
        SuffixSorter(np.frombuffer(data, np.uint8)).sort(suffixes, bucket_bounds),
        np.hstack(expected),
    )


def test_handles_edge_cases_and_min_length_boundary(spark):
    at_threshold, below_threshold, intra_doc_repeat = (
        f"{generate_text(seed, 60):.{size}}".replace("é", "e")
        for seed, size in enumerate([200, 199, 230])
    )
    texts = [
        f"<{at_threshold}é!",
        f"[{at_threshold}è?",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{intra_doc_repeat}-{intra_doc_repeat}",
        "z" * 200,
        "y" * 201,
    ]
    texts += [at_threshold[:120], at_threshold[120:]]
    report_df = assert_dedup_matches_reference(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, 100)], 200
    )
    partial_utf8_df = report_df.where("doc_id IN (100, 101)").select(
        "kept_bytes", "text"
    )
    assert_rows_equal(partial_utf8_df, [(b"<\xa9!", "<!"), (b"[\xa8?", "[?")])


def test_repartitions_oversized_buckets(spark, tiny_arrow_batches):
    rng = random.Random(0)
    passage = generate_text("everywhere", 30)
    affixes = [generate_text(seed, 12) for seed in range(25)]
    texts = [
        rng.choice(affixes) + passage[rng.randrange(90) :] + rng.choice(affixes)
        for _ in range(25)
    ]
    assert_dedup_matches_reference(
        spark, list(enumerate([*texts, "abc" * 700])), 60, bucket_bytes=300
    )


@pytest.mark.parametrize("length", [1, 9])
def test_deduplicates_short_substrings_over_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab\x00", k=rng.randrange(120))) + chr(70 + i)
        for i in range(30)
    ]
    assert_dedup_matches_reference(spark, list(enumerate(texts)), length)


def test_suffix_array_dedup_query_matches_reference(spark, tables, stored_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(span_bounds) // 2,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, span_bounds, kept_bytes in compute_expected_substring_dedup(
            stored_rows, 200
        )
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, tables), expected)
