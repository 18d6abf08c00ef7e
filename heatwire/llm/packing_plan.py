"""Plan sequence packing from a histogram of piece lengths (based on Krell et al. 2021).

Enumerate short patterns that fill a sequence exactly, fit their counts with non-negative least
squares, and round the result. Remaining pieces are packed with best-fit decreasing.
The cost depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# The (length, count) pairs of one sequence, ordered by offset.
Pattern = tuple[tuple[int, int], ...]

_WALKS_PER_LENGTH = 24
_SOLVER_ITERATIONS = 200
# A second fit packs most of the pieces left over from rounding the first.
_FIT_ROUNDS = 2


def plan_packing(histogram: np.ndarray, max_pieces: int = 8) -> Counter[Pattern]:
    """Return the number of sequences per pattern such that every piece is packed exactly once.

    ``histogram[n]`` counts the pieces of length ``n``; its last index is the sequence length.
    ``max_pieces`` only limits the fitted patterns; the best-fit fallback has no such limit.
    """
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for _ in range(_FIT_ROUNDS):
        patterns = enumerate_patterns(remaining, max_pieces)
        plan += _round_pattern_counts(
            patterns, fit_pattern_counts(patterns, remaining), remaining
        )
    return plan + pack_best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray, max_pieces: int) -> np.ndarray:
    """Return zero-padded rows of observed lengths that sum to the sequence length, in descending order.

    Patterns of one or two pieces are listed exhaustively. There are too many longer ones, so each length
    starts a few seeded random walks that sample lengths by frequency, clipping the last step to fit exactly.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return np.zeros((0, max_pieces), np.int64)
    shape = (len(lengths) * _WALKS_PER_LENGTH, max_pieces)
    walks = np.random.default_rng(0).choice(
        len(histogram), shape, p=histogram / histogram.sum()
    )
    walks[:, -1] = capacity
    walks[: len(lengths), 1:] = capacity
    walks[:, 0] = np.tile(lengths, _WALKS_PER_LENGTH)
    walks = np.diff(np.minimum(walks.cumsum(axis=1), capacity), axis=1, prepend=0)
    is_feasible = ((histogram[walks] > 0) | (walks == 0)).all(axis=1) & (
        walks.sum(axis=1) == capacity
    )
    return np.unique(np.sort(walks[is_feasible], axis=1)[:, ::-1], axis=0)[::-1]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the pattern counts ``x >= 0`` that minimise ``sum((A x - histogram) ** 2 / histogram)``.

    ``A`` counts the occurrences of each length in each pattern. The solver is accelerated projected
    gradient descent. Each pattern's step size is the inverse of its row sum in the Hessian, which is
    an upper bound on the curvature.
    """
    pattern_indices, positions = np.nonzero(patterns)
    lengths = patterns[pattern_indices, positions]
    weights = 1 / np.maximum(histogram, 1)

    def compute_gradient(counts: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        residual = (
            np.bincount(lengths, counts[pattern_indices], len(histogram)) - target
        )
        return np.bincount(
            pattern_indices, (weights * residual)[lengths], len(patterns)
        )

    step_size = 1 / compute_gradient(np.ones(len(patterns)), 0)
    counts = lookahead = np.zeros(len(patterns))
    for iteration in range(_SOLVER_ITERATIONS):
        next_counts = np.maximum(
            lookahead - step_size * compute_gradient(lookahead, histogram), 0
        )
        counts, lookahead = next_counts, next_counts + iteration / (iteration + 3) * (
            next_counts - counts
        )
    return counts


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, updating sequences with the same pattern as a batch."""
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(free_space: int, pattern: Pattern, n_sequences: int) -> None:
        if n_sequences:
            if not bins_by_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_space[free_space].append((pattern, n_sequences))

    add_bins(capacity, (), int(histogram.sum()))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_pieces = int(histogram[length])
        while n_pieces:
            best_fit_index = bisect_left(free_spaces, length)
            free_space = free_spaces[best_fit_index]
            pattern, n_sequences = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                del free_spaces[best_fit_index]
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // per_sequence)
            add_bins(free_space, pattern, n_sequences - n_filled)
            add_bins(
                free_space - per_sequence * length,
                (*pattern, (length, per_sequence)),
                n_filled,
            )
            n_pieces -= per_sequence * n_filled
    plan: Counter[Pattern] = Counter()
    for pattern, n_sequences in (
        group for groups in bins_by_space.values() for group in groups if group[0]
    ):
        plan[pattern] += n_sequences
    return plan


def _round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, remaining: np.ndarray
) -> Counter[Pattern]:
    """Round pattern counts, cap them at the available pieces, and subtract those used from ``remaining`` in place.

    Rounding error carries over to the next pattern. Rounding independently would zero out the many
    small counts for rare long pieces, leaving those pieces with nothing to be packed with.
    """
    plan: Counter[Pattern] = Counter()
    rounded = np.diff(np.round(counts.cumsum()), prepend=0)
    for row in np.flatnonzero(rounded):
        pattern = tuple(
            Counter(length for length in patterns[row].tolist() if length).items()
        )
        n_sequences = int(
            min(
                rounded[row],
                *(
                    remaining[length] // per_sequence
                    for length, per_sequence in pattern
                ),
            )
        )
        plan[pattern] += n_sequences
        for length, per_sequence in pattern:
            remaining[length] -= per_sequence * n_sequences
    return plan
