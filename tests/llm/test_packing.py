import math
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from heatwire.llm.packing import assemble_sequences, pack_documents
from heatwire.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_patterns,
    fit_pattern_counts,
    plan_packing,
)
from heatwire.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_rows_equal


def build_histogram(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def assert_places_every_piece(plan, histogram):
    packed_counts = np.zeros_like(histogram)
    for pattern, n_sequences in plan.items():
        assert 0 < sum(length * count for length, count in pattern) < len(histogram)
        for length, count in pattern:
            packed_counts[length] += count * n_sequences
    assert np.array_equal(packed_counts, histogram)


@pytest.mark.parametrize(
    "counts", [{}, {1: 10**12}, {10: 3}, {6: 5, 7: 2}, {3: 7, 10: 1, 1: 1}]
)
def test_degenerate_histograms(counts):
    assert_places_every_piece(
        plan_packing(build_histogram(counts, 10)), build_histogram(counts, 10)
    )


def test_plan_packing_outperforms_best_fit_decreasing():
    histogram = build_histogram({4: 600, 3: 1_200}, 10)
    assert (
        plan_packing(histogram).total(),
        pack_best_fit_decreasing(histogram).total(),
    ) == (600, 700)


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    histogram = build_histogram({1: 5, 2: 90, 3: 10, 5: 40, 7: 300, 8: 7}, 10)
    patterns = enumerate_patterns(histogram, 4)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=11)[1:] for pattern in patterns]
    ).T
    pattern_counts = fit_pattern_counts(patterns, histogram)
    gradient = packing_matrix.T @ (
        (packing_matrix @ pattern_counts - histogram[1:]) / np.maximum(histogram[1:], 1)
    )
    assert (patterns.sum(axis=1) == 10).all() and pattern_counts.min() >= 0
    assert (
        gradient.min() > -0.01 and np.abs(gradient[pattern_counts > 0.01]).max() < 0.01
    )


@pytest.mark.parametrize(
    "n_pieces, copies", [(2_000, 1), (200_000, 1), (200_000, 10**6)]
)
def test_packing_is_near_optimal_for_typical_corpus(n_pieces, copies):
    lengths = (
        np.random.default_rng(0).lognormal(6.2, 1, n_pieces).astype(int) % 4096 + 1
    )
    histogram = np.bincount(lengths, minlength=4097) * copies
    plan = plan_packing(histogram)
    assert_places_every_piece(plan, histogram)
    assert plan.total() <= math.ceil(lengths.sum() * copies / 4096 * 1.001) + 1


def test_splits_and_packs_documents_without_gaps(spark, stored_rows):
    capacity = 256
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    rows = [
        *EDGE_CASE_ROWS,
        *stored_rows,
        (8, "a " * 255),
        (9, "a " * 256),
        *((n, "the same length") for n in range(300)),
    ]
    expected_pieces = []
    encode = Tokenizer.from_file(tokenizer_path).encode
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for i, chunk in enumerate(
            np.split(token_ids, range(capacity, len(token_ids), capacity))
        ):
            expected_pieces.append(
                (
                    doc_id,
                    i,
                    i * capacity,
                    len(chunk),
                    zlib.crc32(chunk),
                    chunk.tobytes(),
                )
            )
    packed_df = pack_documents(
        create_documents_df(spark, rows), tokenizer_path, end_id=1, capacity=capacity
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert_rows_equal([(*piece[:5], piece.ids) for piece in pieces], expected_pieces)

    expected_sequences = []
    for i, group in groupby(pieces, lambda piece: piece.sequence_id):
        doc_ids, offsets, lengths, token_ids = zip(
            *((chunk.doc_id, chunk.offset, chunk.length, chunk.ids) for chunk in group)
        )
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
        expected_sequences.append(
            (i, sum(lengths), list(doc_ids), list(offsets), b"".join(token_ids))
        )
    assert_rows_equal(assemble_sequences(packed_df), expected_sequences)
    assert (
        len(expected_sequences)
        <= 1.002 * sum(piece.length for piece in pieces) / capacity + 1
    )
