"""Banded bit-parallel edit distance as a Spark expression (Myers 1999; Hyyrö 2003).

The deltas between adjacent cells in a column of the distance matrix are stored as 64-bit vectors
covering the diagonals within ``max_edits`` of the main diagonal. Advancing by one character takes
a few bitwise operations, regardless of string length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    get,
    least,
    length,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)

MAX_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``, or null if either input is null."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS} for the band to fit one word"
        )

    def strip_common_affixes(prefix_len: Column) -> Column:
        reversed_remainders = array(
            *(reverse(substr(text, prefix_len + 1)) for text in (left, right))
        )
        suffix_len = _let(
            reversed_remainders, lambda pair: _common_prefix_length(pair[0], pair[1])
        )
        return _let(
            suffix_len,
            lambda suffix_len: array(
                *(
                    _to_char_array(text, prefix_len, suffix_len)
                    for text in (left, right)
                )
            ),
        )

    trimmed_pair = _let(_common_prefix_length(left, right), strip_common_affixes)
    distance = _let(
        trimmed_pair, lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits)
    )
    length_diff = F.abs(length(left) - length(right))
    return when(length_diff > max_edits, max_edits + 1).when(
        length_diff <= max_edits, distance
    )


def _banded_edit_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Compute the edit distance between two character arrays.

    At matrix column ``j``, bit ``t`` represents row ``j - max_edits + t``.
    """
    band_width = 2 * max_edits + 1
    band_mask = _long_literal((1 << band_width) - 1)
    upper_mask = _long_literal((1 << max_edits) - 1)
    length_diff = F.size(rows) - F.size(columns)
    final_diagonal = call_function(
        "shiftleft", _long_literal(1), length_diff + max_edits
    )

    def advance(state: Column, character: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        matches = (
            get(rows, state["column"] + (bit - max_edits)) == character
            for bit in range(band_width)
        )
        match_mask = _bitwise_or_all(
            *(
                when(is_match, _long_literal(1 << bit)).otherwise(_long_literal(0))
                for bit, is_match in enumerate(matches)
            )
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return _bitwise_or_all(
                (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                    vertical_pos
                ),
                match_mask,
                vertical_neg,
            ).bitwiseAND(band_mask)

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                vertical_neg, bitwise_not(_bitwise_or_all(diagonal_zero, vertical_pos))
            )
            shifted_diagonal_zero = shiftright(diagonal_zero, 1)
            return _make_band_state(
                state["column"] + 1,
                _bitwise_or_all(
                    diagonal_zero.bitwiseAND(vertical_pos),
                    bitwise_not(_bitwise_or_all(shifted_diagonal_zero, horizontal_pos)),
                ).bitwiseAND(band_mask),
                shifted_diagonal_zero.bitwiseAND(horizontal_pos),
                state["edits"]
                + (diagonal_zero.bitwiseAND(final_diagonal) == 0).cast("int"),
            )

        # Distances never decrease along a diagonal, so skip the update once the limit is exceeded.
        next_state = _let(_let(match_mask, compute_diagonal_zero), compute_next_state)
        return when(state["edits"] > max_edits, state).otherwise(next_state)

    initial_state = _make_band_state(
        lit(0), band_mask.bitwiseXOR(upper_mask), upper_mask, F.abs(length_diff)
    )
    return aggregate(columns, initial_state, advance, lambda state: state["edits"])


def _make_band_state(
    column: Column, vertical_pos: Column, vertical_neg: Column, edits: Column
) -> Column:
    return struct(
        column.alias("column"),
        vertical_pos.alias("rises"),
        vertical_neg.alias("falls"),
        edits.alias("edits"),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix by binary search."""
    max_prefix_len = least(length(left), length(right))
    exponents = sequence(log2(max_prefix_len + 1).cast("int"), lit(0), lit(-1))
    strides = transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )

    def extend_prefix(prefix_len: Column, stride: Column) -> Column:
        is_match = substr(left, prefix_len + 1, stride) == substr(
            right, prefix_len + 1, stride
        )
        return when(is_match, prefix_len + stride).otherwise(prefix_len)

    return least(aggregate(strides, lit(0), extend_prefix), max_prefix_len)


def _to_char_array(text: Column, prefix_len: Column, suffix_len: Column) -> Column:
    size = length(text) - prefix_len - suffix_len
    return F.slice(split(substr(text, prefix_len + 1, size), ""), 1, size)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
