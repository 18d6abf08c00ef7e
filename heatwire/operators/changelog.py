"""Append-only changelogs in which each update retracts the old result and then adds the new one.

``is_add`` is false for retractions. Subtracting retractions from additions always gives the current result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
)

from heatwire.functions.aggregates import Aggregate
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.fold import Fold, get_emitted_rows, fold
from heatwire.session import get_shuffle_parallelism

# Maximum number of consecutive counts for one key that a task expands at a time.
_COUNTS_PER_RANGE = 8_192


class ChangelogFold(Fold):
    """Emits the changes that each row makes to the result of a user-defined aggregate."""

    def __init__(self, aggregate: Aggregate, inputs: Sequence[str]):
        self.inputs = inputs
        self.state = aggregate.state
        self.output = f"is_add boolean, {aggregate.output}"
        self.merge = aggregate.merge
        self._aggregate = aggregate

    def step(self, state, *values):
        if state is None:
            new_state = self._aggregate.start(*values)
            retracted, added = [], self._aggregate.rows(new_state)
        else:
            new_state = self._aggregate.add(state, *values)
            retracted, added = self._aggregate.changes(state, new_state, *values)
        return new_state, [(False, *row) for row in retracted] + [
            (True, *row) for row in added
        ]


def build_changelog(
    rows: DataFrame, aggregate: Aggregate, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the changelog of each key's aggregate value. Apply the rows by arrival order, then by ``is_add``."""
    return get_emitted_rows(
        fold(
            rows, [fields.key], [fields.order], ChangelogFold(aggregate, [fields.value])
        )
    )


def build_count_changelog(
    count_updates: DataFrame, key: str = READING_FIELDS.key
) -> DataFrame:
    """Return the changelog that increments each key's count ``n`` from ``n_before`` to ``n_after`` in steps of one.

    The changes depend only on the counts, so source rows are never sorted or shuffled: count ranges
    are distributed across tasks and expanded there. ``change_no`` orders the changes within a key.
    """
    range_starts = sequence(col("n_before") + 1, col("n_after"), lit(_COUNTS_PER_RANGE))
    ranges_df = (
        count_updates.where(col("n_after") > col("n_before"))
        .select(key, "n_after", explode(range_starts).alias("first"))
        .repartition(get_shuffle_parallelism(count_updates.sparkSession), key, "first")
    )
    range_end = least(col("first") + (_COUNTS_PER_RANGE - 1), col("n_after"))
    # Change 2n - 1 adds the count n, and change 2n retracts it.
    change_numbers = sequence(greatest(2 * col("first") - 2, lit(1)), 2 * range_end - 1)
    change_no = col("change_no")
    return ranges_df.select(
        key, explode(change_numbers).alias("change_no")
    ).withColumns(
        {"n": shiftright(change_no + 1, 1), "is_add": change_no.bitwiseAND(1) == 1}
    )
