"""Apply a user-defined stateful function to each key's rows in order.

Rows reach Python as sorted Arrow batches, so a task holds one batch and one state at a time.
Large keys are split into slices that run in parallel, which requires each slice's initial state:

* If states can be merged, one pass over the slices computes the exact initial states.
* Otherwise each slice runs speculatively and is rerun whenever the previous slice's end state differs
  from the assumed one. Logic that depends only on recent rows, such as smoothing, converges in
  a few passes. Logic that depends on the full history is still exact, but advances one slice per pass.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, count, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatwire.functions.arrow import Batches, find_group_starts, iter_row_tuples
from heatwire.operators.timeline import SLICE_COL, Timeline
from heatwire.storage import materialize

_OUTPUT_COLUMN = "_output"
_STATE_COLUMN = "_state"
# After this many passes, stop speculating and run only slices with a known initial state.
_MAX_SPECULATIVE_PASSES = 8

State = tuple | None
# A slice number followed by the values of its key.
Group = tuple
States = dict[Group, State]


class Fold(ABC):
    """Base class for per-row logic with keyed state.

    ``inputs`` names the columns passed to :meth:`step`. ``state`` and ``output`` are the DDL schemas of
    the state and output tuples; arrays are lists and maps are dicts. A row may be processed more
    than once, so the logic must be deterministic and free of side effects.
    """

    inputs: Sequence[str]
    state: str
    output: str
    # Optional: merges the independently computed states of two consecutive row ranges.
    merge: Callable[[tuple, tuple], tuple] | None = None

    def setup(self) -> None:
        """Initialize resources that cannot be pickled. Called once per task, before the first step."""

    @abstractmethod
    def step(self, state: State, *values) -> tuple[State, Iterable[tuple]]:
        """Return the next state and the rows to emit. State is initially ``None``; a ``None`` next state clears it."""


def fold(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    logic: Fold,
    resume: DataFrame | None = None,
) -> DataFrame:
    """Run ``logic`` over each key; read the result with :func:`get_emitted_rows` and :func:`get_final_states`.

    ``resume`` holds the final states of an earlier fold, whose input must entirely precede ``rows``.
    """
    timeline = Timeline(rows, keys, order)
    input_df = rows.select(*dict.fromkeys([*keys, *order, *logic.inputs]))
    input_df = input_df.withColumn(
        _STATE_COLUMN, lit(None).cast(StructType.fromDDL(logic.state))
    )
    if resume is not None:
        state = struct(*StructType.fromDDL(logic.state).names).alias(_STATE_COLUMN)
        input_df = input_df.unionByName(
            resume.select(*keys, state), allowMissingColumns=True
        )
    input_df = timeline.sliced(input_df)

    fold_pass = _FoldPass(input_df, timeline, logic)
    return fold_pass.run(
        input_df,
        (
            _resolve_initial_states(fold_pass, timeline.of_cut_keys(input_df))
            if timeline.is_cut
            else {}
        ),
    )


def get_emitted_rows(folded: DataFrame) -> DataFrame:
    """Return the emitted rows, each with the key and order columns of its source row."""
    return (
        folded.where(isnotnull(_OUTPUT_COLUMN))
        .select("*", f"{_OUTPUT_COLUMN}.*")
        .drop(SLICE_COL, _OUTPUT_COLUMN, _STATE_COLUMN)
    )


def get_final_states(folded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key columns and state fields for each key with a non-null final state."""
    return get_active_states(get_last_states(folded, keys), keys)


def get_last_states(folded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with its last state in a struct column that is null if the state was cleared."""
    return folded.where(isnull(_OUTPUT_COLUMN) & Timeline.is_last_slice()).select(
        *keys, _STATE_COLUMN
    )


def get_active_states(last_states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop cleared states from :func:`get_last_states` output and flatten it to the :func:`get_final_states` schema."""
    return last_states.where(isnotnull(_STATE_COLUMN)).select(
        *keys, f"{_STATE_COLUMN}.*"
    )


class _FoldPass:
    """One pass of a fold over sliced rows."""

    def __init__(self, input_df: DataFrame, timeline: Timeline, logic: Fold):
        self.logic = logic
        self.group = [SLICE_COL, *timeline.keys]
        self.order = timeline.order
        self.schema = (
            input_df.select(*self.group, *self.order)
            .schema.toNullable()
            .add(_OUTPUT_COLUMN, StructType.fromDDL(logic.output))
            .add(_STATE_COLUMN, StructType.fromDDL(logic.state))
        )
        self.arrow_schema = to_arrow_schema(self.schema)

    def run(self, input_df: DataFrame, initial_states: States) -> DataFrame:
        non_null_states = {
            group: state for group, state in initial_states.items() if state is not None
        }
        if non_null_states:
            state_table = pa.Table.from_batches(
                [self._state_batch(non_null_states.items())]
            ).select([*self.group, _STATE_COLUMN])
            input_df = input_df.unionByName(
                input_df.sparkSession.createDataFrame(state_table),
                allowMissingColumns=True,
            )
        sorted_df = input_df.repartition(*self.group).sortWithinPartitions(
            *self.group, isnull(_STATE_COLUMN), *self.order
        )
        return sorted_df.mapInArrow(self._walk, self.schema)

    def end_states(self, input_df: DataFrame, initial_states: States) -> States:
        state_table = (
            self.run(input_df, initial_states)
            .where(isnull(_OUTPUT_COLUMN))
            .select(*self.group, _STATE_COLUMN)
            .toArrow()
        )
        return dict(
            zip(
                iter_row_tuples(state_table.select(self.group).columns),
                _decode_states(state_table[_STATE_COLUMN]),
            )
        )

    def _walk(self, batches: Batches) -> Batches:
        """Apply the fold to sorted groups. A group's first row may hold its initial state instead of input values."""
        self.logic.setup()
        step = self.logic.step
        current_group = state = None
        for batch in batches:
            group_starts = find_group_starts(batch.select(self.group))
            first_rows, is_input_row = (
                batch.take(group_starts),
                batch[_STATE_COLUMN].is_null(),
            )
            groups = zip(
                iter_row_tuples(first_rows.select(self.group).columns),
                _decode_states(first_rows[_STATE_COLUMN]),
            )
            values = iter_row_tuples(
                batch[name].filter(is_input_row) for name in self.logic.inputs
            )

            source_indices = []
            outputs = []
            completed_states = []
            for (group, initial_state), (start, end) in zip(
                groups, pairwise([*group_starts.tolist(), len(batch)])
            ):
                if group != current_group:
                    if current_group is not None:
                        completed_states.append((current_group, state))
                    current_group, state = group, initial_state
                for index, row in zip(
                    range(start if initial_state is None else start + 1, end), values
                ):
                    state, emitted_rows = step(state, *row)
                    for output in emitted_rows:
                        source_indices.append(index)
                        outputs.append(output)
            if outputs:
                yield self._output_batch(batch.take(np.array(source_indices)), outputs)
            if completed_states:
                yield self._state_batch(completed_states)
        if current_group is not None:
            yield self._state_batch([(current_group, state)])

    def _output_batch(
        self, source_rows: pa.RecordBatch, outputs: list[tuple]
    ) -> pa.RecordBatch:
        columns = {name: source_rows[name] for name in [*self.group, *self.order]}
        return self._batch({**columns, _OUTPUT_COLUMN: outputs}, len(outputs))

    def _state_batch(
        self, group_states: Iterable[tuple[Group, State]]
    ) -> pa.RecordBatch:
        groups, states = zip(*group_states)
        return self._batch(
            {**dict(zip(self.group, zip(*groups))), _STATE_COLUMN: states}, len(states)
        )

    def _batch(self, columns: dict, size: int) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(size, field.type))
            for field in self.arrow_schema
        ]
        return pa.record_batch(arrays, schema=self.arrow_schema)


def _decode_states(column: pa.Array) -> list[State]:
    return [
        None if state is None else tuple(state.values())
        for state in column.to_pylist(maps_as_pydicts="strict")
    ]


def _resolve_initial_states(fold_pass: _FoldPass, input_df: DataFrame) -> States:
    """Compute initial states for the slices of the split keys in ``input_df``, at most one per slice boundary."""
    end_states = fold_pass.end_states(input_df, {})
    slices_by_key = defaultdict(list)
    for group in sorted(end_states, key=itemgetter(0)):
        slices_by_key[group[1:]].append(group)

    initial_states = {}
    if fold_pass.logic.merge is not None:
        for slices in slices_by_key.values():
            initial_states.update(
                zip(
                    slices[1:],
                    accumulate(map(end_states.get, slices), fold_pass.logic.merge),
                )
            )
        return initial_states

    for pass_no in count(1):
        limit_per_key = None if pass_no <= _MAX_SPECULATIVE_PASSES else 1
        revised = dict(
            pair
            for slices in slices_by_key.values()
            for pair in islice(
                _revise_initial_states(slices, initial_states, end_states),
                limit_per_key,
            )
        )
        if not revised:
            return initial_states
        if pass_no == _MAX_SPECULATIVE_PASSES + 1:
            # Materialize in slice order so that one slice can be read without scanning the others.
            input_df = materialize(input_df.orderBy(SLICE_COL))
        initial_states.update(revised)
        end_states.update(
            fold_pass.end_states(
                input_df.where(col(SLICE_COL).isin([group[0] for group in revised])),
                revised,
            )
        )


def _revise_initial_states(
    slices: list[Group], initial_states: States, end_states: States
) -> Iterator[tuple[Group, State]]:
    """Yield new initial states for a key's slices that ran from the wrong one. Only the first is guaranteed correct.

    A slice that left its state unchanged, such as a run of equal rows, is assumed to do so again.
    """
    propagated_states = {}
    for prev_slice, next_slice in pairwise(slices):
        expected_state = propagated_states.get(prev_slice, end_states[prev_slice])
        if initial_states.get(next_slice) != expected_state:
            if (
                next_slice in initial_states
                and initial_states[next_slice] == end_states[next_slice]
            ):
                propagated_states[next_slice] = expected_state
            yield next_slice, expected_state
