"""Continuously updated per-key results. Functions that return a stream are meant for ``update`` output mode."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from heatwire.functions.aggregates import Aggregate
from heatwire.functions.time import floor_to
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.grouped import (
    partial_aggregate,
    keyed_schema,
    latest,
    top_n_by_key,
)
from heatwire.session import unless_set
from heatwire.sinks import Sink
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.job import Job, write_stream

_IS_RESULT_COL = "_is_result"
# A Python worker buffers two pandas DataFrames per key until an Arrow batch is flushed, so keep batches small.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def current_aggregate(
    stream: DataFrame, keys: Sequence[str], inputs: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Maintain a user-defined aggregate in Spark's state store and emit it for keys whose state changed.

    Rows are pre-aggregated before the shuffle, so even a hot key sends its task only a few partial
    accumulators from each input partition.

    A Python worker buffers the state of every processed key until their output fills an Arrow batch.
    To bound memory use, a key with no results emits a placeholder row, which is then filtered out.
    :func:`write_update_stream` keeps that bound low.
    """
    output_schema = keyed_schema(stream, keys, aggregate.output).add(
        _IS_RESULT_COL, "boolean"
    )
    state_schema = StructType.fromDDL(aggregate.state)
    placeholder_pdf = pd.DataFrame(
        [dict.fromkeys(output_schema.names) | {_IS_RESULT_COL: False}]
    )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        partials = (
            acc
            for pdf in pdfs
            for acc in zip(*[_to_python_list(pdf[name]) for name in state_schema.names])
        )
        old_state = state.getOption
        new_state = (
            reduce(aggregate.merge, partials)
            if old_state is None
            else reduce(aggregate.merge, partials, old_state)
        )
        results = []
        if new_state != old_state:
            state.update(new_state)
            results = [(*key, *row, True) for row in aggregate.rows(new_state)]
        yield (
            pd.DataFrame(results, columns=placeholder_pdf.columns)
            if results
            else placeholder_pdf
        )

    grouped = partial_aggregate(stream, keys, inputs, aggregate).groupBy(*keys)
    updates_df = grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    return updates_df.where(_IS_RESULT_COL).drop(_IS_RESULT_COL)


def write_update_stream(stream: DataFrame, sink: Sink, checkpoint: str) -> Job:
    """Write a per-key result in ``update`` mode, using small Arrow batches unless the session sets a batch size."""
    with unless_set(stream.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return write_stream(stream, sink, checkpoint, "update")


def last_value_by_period(
    stream: DataFrame, period_s: int, name: str, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Return the last value to arrive per key and event-time period, with the period start in column ``name``.

    Each key and period has its own state row, so an update rewrites one entry rather than a whole per-key map.
    """
    bucketed_df = stream.withColumn(name, floor_to(col(fields.time), period_s))
    return latest(bucketed_df, [fields.key, name], fields).drop(fields.order)


def recent_values(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    n: int = 5,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Keep a list of each key's last ``n`` values, oldest first, and emit it as ``recent`` when it changes."""
    ordered_values = sort_array(collect_list(struct(fields.order, fields.value)))[
        fields.value
    ]

    def process_batch(batch: MicroBatch) -> None:
        combined_df = batch.with_remembered(
            "recent", [fields.key], batch.arrivals(fields.order)
        )
        recent_df = batch.keep(
            top_n_by_key(combined_df, [fields.key], [desc(fields.order)], n).drop(
                "rank"
            )
        )
        sink(
            recent_df.groupBy(fields.key).agg(ordered_values.alias("recent")), batch.id
        )
        batch.remember("recent", [fields.key], recent_df)

    return for_each_batch(
        readings.select(fields.order, fields.key, fields.value),
        process_batch,
        checkpoint,
    )


def keys_per_band(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    width: float = 10.0,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Count keys by the band of their latest value, emitting each band whose count changed."""
    band = _band_lower_bound(col(fields.value), width).alias("band_low")

    def process_batch(batch: MicroBatch) -> None:
        latest_df = batch.keep(latest(batch.arrivals(fields.order), fields=fields))
        deltas_df = latest_df.select(band, lit(1).alias("change"))
        if (
            previous_df := batch.remembered("last", [fields.key], latest_df)
        ) is not None:
            deltas_df = deltas_df.union(previous_df.select(band, lit(-1)))
        combined_df = batch.with_carried(
            "bands", deltas_df.withColumn("n", col("change"))
        )
        counts_df = batch.keep(
            combined_df.groupBy("band_low").agg(
                F.sum("n").alias("n"), F.sum("change").alias("change")
            )
        )
        sink(counts_df.where(col("change") != 0), batch.id)
        batch.remember("last", [fields.key], latest_df)
        batch.carry("bands", counts_df.where(col("n") > 0).drop("change"))

    return for_each_batch(
        readings.select(fields.order, fields.key, fields.value),
        process_batch,
        checkpoint,
    )


def _band_lower_bound(value: Column, width: float) -> Column:
    remainder = value % width
    return value - remainder - when(remainder < 0, width).otherwise(0.0)


def _to_python_list(series: pd.Series) -> list:
    return [
        value.tolist() if isinstance(value, np.ndarray) else value
        for value in series.tolist()
    ]
