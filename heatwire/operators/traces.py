"""Aggregates that emit one result per input row: running min/max, moving averages and running reductions."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import StructType

from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.fold import Fold, get_emitted_rows, fold
from heatwire.operators.grouped import argmax_struct, argmin_struct
from heatwire.operators.timeline import (
    RunningAggregate,
    Timeline,
    running_max,
    running_min,
    running,
)


def running_argmax(df: DataFrame, fields: FieldMapping = READING_FIELDS) -> DataFrame:
    """Return each key's running maximum and its event time, in arrival order. Ties keep the first arrival."""
    return _running_extreme(df, running_max(argmax_struct(fields)), "max", fields)


def running_argmin(df: DataFrame, fields: FieldMapping = READING_FIELDS) -> DataFrame:
    """Return each key's running minimum and its event time, in arrival order. Ties keep the first arrival."""
    return _running_extreme(df, running_min(argmin_struct(fields)), "min", fields)


def min_value_max_time_aggs(
    fields: FieldMapping = READING_FIELDS,
) -> dict[str, RunningAggregate]:
    """Return running aggregates for a key's minimum value and maximum time, which may come from different rows."""
    return {
        f"min_{fields.value}": running_min(col(fields.value)),
        f"max_{fields.time}": running_max(col(fields.time)),
    }


def with_moving_average(
    df: DataFrame, length: int = 3, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Add the count ``n`` and the mean of each key's last ``length`` rows, in event-time order."""
    timeline = Timeline(df, [fields.key], [fields.time, fields.order])
    return timeline.trailing(
        df, length - 1, n=count("*"), **{f"avg_{fields.value}": avg(fields.value)}
    )


class RunningReduction(Fold):
    """A fold that emits ``reducer(acc, row)`` for each row. A key's first row is emitted as the initial accumulator.

    The reducer receives named tuples with the fields of ``schema``, or scalars if there is only one
    field. It may be order-dependent. If it is ``associative``, the slices of a hot key are reduced
    in parallel in a fixed number of passes.
    """

    def __init__(self, reducer: Callable, schema: str, associative: bool = False):
        self.inputs = StructType.fromDDL(schema).names
        self.state = self.output = schema
        self._reducer = reducer
        self._record = namedtuple("Record", self.inputs)
        self.merge = self.reduce if associative else None

    def reduce(self, acc: tuple, current: tuple) -> tuple:
        if len(current) == 1:
            return (self._reducer(acc[0], current[0]),)
        return self._reducer(self._record._make(acc), self._record._make(current))

    def step(self, state, *values):
        result = values if state is None else self.reduce(state, values)
        return result, (result,)


def running_reduce(
    df: DataFrame,
    reducer: Callable,
    *columns: str,
    associative: bool = False,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Replace ``columns`` with their per-key :class:`RunningReduction`, applying ``reducer`` in arrival order."""
    reduction = RunningReduction(
        reducer, df.select(*columns).schema.toNullable().toDDL(), associative
    )
    return get_emitted_rows(fold(df, [fields.key], [fields.order], reduction))


def smooth_exponentially(
    df: DataFrame, weight: float = 0.2, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return each key's exponential moving average, ``smoothed``, in arrival order with smoothing factor ``weight``."""

    def update_average(acc: float, value: float) -> float:
        return weight * value + (1 - weight) * acc

    smoothed_df = running_reduce(df, update_average, fields.value, fields=fields)
    return smoothed_df.select(
        fields.order, fields.key, col(fields.value).alias("smoothed")
    )


def _running_extreme(
    df: DataFrame, aggregate: RunningAggregate, prefix: str, fields: FieldMapping
) -> DataFrame:
    return running(df, [fields.key], [fields.order], _best=aggregate).select(
        fields.order,
        fields.key,
        col("_best.value").alias(f"{prefix}_{fields.value}"),
        col("_best.time").alias(f"at_{fields.time}"),
    )
