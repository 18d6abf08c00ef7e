"""User-defined Python aggregates and their SQL registration.

The same definition works for grouped DataFrames, SQL queries, streaming state and changelogs. Every
aggregate can merge two accumulators, which allows a skewed key to be split across many tasks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import namedtuple
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from heatwire.functions.arrow import ddl_to_arrow_struct, iter_row_tuples


class Aggregate(ABC):
    """Base class for mergeable aggregates that produce one or more result rows.

    ``state`` and ``output`` are the DDL schemas of the accumulator tuple and of a result row.
    Accumulators are immutable: methods return new ones and must not modify their arguments.
    """

    state: str
    output: str

    @abstractmethod
    def start(self, *values) -> tuple:
        """Create an accumulator from a single row."""

    @abstractmethod
    def merge(self, left: tuple, right: tuple) -> tuple:
        """Merge two accumulators. Must be associative and commutative."""

    def add(self, state: tuple, *values) -> tuple:
        """Return the accumulator with one row added. Override if this can be cheaper than a merge."""
        return self.merge(state, self.start(*values))

    def of_rows(self, rows: Iterator[tuple]) -> tuple:
        """Build an accumulator from one or more rows. Override to process rows in bulk."""
        state = self.start(*next(rows))
        for values in rows:
            state = self.add(state, *values)
        return state

    def rows(self, state: tuple) -> list[tuple]:
        """Return the result rows. Defaults to the accumulator as a single row."""
        return [state]

    def changes(
        self, before: tuple, after: tuple, *values
    ) -> tuple[list[tuple], list[tuple]]:
        """Return the rows to retract and insert when ``values`` updates the state from ``before`` to ``after``."""
        if before == after:
            return [], []
        old_rows = self.rows(before)
        new_rows = self.rows(after)
        return [row for row in old_rows if row not in new_rows], [
            row for row in new_rows if row not in old_rows
        ]


@dataclass(frozen=True)
class Mean(Aggregate):
    """Arithmetic mean. A value within ``tolerance`` of the mean updates the state but emits no change.

    Stores the mean rather than the sum, whose rounding error would eventually exceed the tolerance on constant input.
    """

    tolerance: float = 1e-9

    state = "mean double, n bigint"
    output = "mean double"

    def start(self, value):
        return value, 1

    def merge(self, left, right):
        n = left[1] + right[1]
        return left[0] + (right[0] - left[0]) * (right[1] / n), n

    def add(self, state, value):
        mean, n = state
        return mean + (value - mean) / (n + 1), n + 1

    def of_rows(self, rows):
        (values,) = zip(*rows)
        return sum(values) / len(values), len(values)

    def rows(self, state):
        return [state[:1]]

    def changes(self, before, after, value):
        return (
            ([], [])
            if abs(value - before[0]) <= self.tolerance
            else (self.rows(before), self.rows(after))
        )


@dataclass(frozen=True)
class TopN(Aggregate):
    """The ``n`` highest values as ranked rows. Duplicate values get separate ranks."""

    n: int = 2

    state = "leaders array<double>"
    output = "rank int, value double"

    def start(self, value):
        return ([value],)

    def merge(self, left, right):
        return (sorted([*left[0], *right[0]], reverse=True)[: self.n],)

    def add(self, state, value):
        is_outside_top_n = len(state[0]) == self.n and value <= state[0][-1]
        return state if is_outside_top_n else self.merge(state, self.start(value))

    def rows(self, state):
        return list(enumerate(state[0], start=1))


class ReduceAggregate(Aggregate):
    """An aggregate defined by a reducer that combines two records, passed as named tuples, into one."""

    def __init__(self, reducer: Callable[[tuple, tuple], tuple], schema: str):
        self.state = self.output = schema
        self._reducer = reducer
        self._record = namedtuple("Record", StructType.fromDDL(schema).names)

    def start(self, *values):
        return values

    def merge(self, left, right):
        return tuple(self._reducer(self._record._make(left), self._record._make(right)))


class CountedAccumulator(Aggregate):
    """Wraps an aggregate to output its partial accumulator followed by the row count, ``n_rows``."""

    def __init__(self, inner: Aggregate):
        self.inner = inner
        self.state = self.output = f"{inner.state}, n_rows bigint"

    def start(self, *values):
        return *self.inner.start(*values), 1

    def merge(self, left, right):
        return *self.inner.merge(left[:-1], right[:-1]), left[-1] + right[-1]

    def of_rows(self, rows):
        rows = list(rows)
        return *self.inner.of_rows(iter(rows)), len(rows)


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate) -> None:
    """Register a single-valued aggregate as a SQL function. Rows containing a null are ignored.

    ``name(x)`` accepts raw values or accumulators from :func:`heatwire.operators.grouped.accumulate_by_key`.
    Spark passes an entire group to a Python aggregate at once, so use accumulators if groups may be large.
    """
    result_type = ddl_to_arrow_struct(aggregate.output)[0].type
    state_fields = ddl_to_arrow_struct(aggregate.state).names

    def finalize(states: Iterator[tuple]) -> pa.Scalar:
        first_state = next(states, None)
        result = (
            None
            if first_state is None
            else aggregate.rows(reduce(aggregate.merge, states, first_state))[0][0]
        )
        return pa.scalar(result, result_type)

    def aggregate_group(*columns: pa.Array) -> pa.Scalar:
        if (
            pa.types.is_struct(columns[0].type)
            and columns[0].type.names == state_fields
        ):
            return finalize(iter_row_tuples(columns[0].drop_null().flatten()))
        return finalize(
            aggregate.start(*values)
            for values in iter_row_tuples(columns)
            if None not in values
        )

    spark.udf.register(
        name,
        arrow_udf(aggregate_group, StructType.fromDDL(aggregate.output)[0].dataType),
    )
