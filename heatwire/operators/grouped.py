"""Aggregations that return a few rows per key. All use map-side reduction to limit shuffle size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    max_by,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatwire.functions.aggregates import Aggregate, CountedAccumulator
from heatwire.functions.arrow import Batches, iter_row_tuples, python_values
from heatwire.model import READING_FIELDS, FieldMapping

# Input rows per partial aggregation chunk, and result rows per output batch.
_COMBINED_ROWS = 50_000
_RESULT_BATCH_ROWS = 10_000
# A task flushes its accumulators once it has buffered this many keys.
_MAX_BUFFERED_KEYS = 100_000


def count_by_key(
    rows: DataFrame, name: str = "n", fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Count the rows for each key. Supports batch and streaming DataFrames."""
    return rows.groupBy(fields.key).agg(count("*").alias(name))


def latest(
    rows: DataFrame,
    keys: Sequence[str] | None = None,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Return the value and arrival order of each key's latest row. Supports batch and streaming DataFrames."""
    return rows.groupBy(*(keys or [fields.key])).agg(
        max_by(fields.value, fields.order).alias(fields.value),
        F.max(fields.order).alias(fields.order),
    )


def extremes(rows: DataFrame, fields: FieldMapping = READING_FIELDS) -> DataFrame:
    """Return each key's maximum and minimum values with the time each first occurred. Supports streaming."""
    extremes_df = rows.groupBy(fields.key).agg(
        F.max(argmax_struct(fields)).alias("high"),
        F.min(argmin_struct(fields)).alias("low"),
    )
    return extremes_df.select(
        fields.key,
        col("high.value").alias(f"max_{fields.value}"),
        col("high.time").alias("max_at_s"),
        col("low.value").alias(f"min_{fields.value}"),
        col("low.time").alias("min_at_s"),
    )


def argmax_struct(fields: FieldMapping = READING_FIELDS) -> Column:
    """Build a struct with ``value`` and ``time`` for use with ``max``, breaking ties by earliest arrival."""
    return _ranking_struct(bitwise_not(fields.order), fields)


def argmin_struct(fields: FieldMapping = READING_FIELDS) -> Column:
    """Build a struct with ``value`` and ``time`` for use with ``min``, breaking ties by earliest arrival."""
    return _ranking_struct(col(fields.order), fields)


def top_n_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Each task shuffles at most ``n`` rows per key."""
    # Sorting on a hash first avoids string comparisons for most keys.
    rank = row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return rows.withColumn("rank", rank).where(col("rank") <= n)


def partial_aggregate(
    rows: DataFrame, keys: Sequence[str], inputs: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Compute map-side partial accumulators for a user-defined aggregate, returning the keys and state fields.

    A task buffers a bounded number of rows and accumulators, regardless of partition size.
    """
    schema = keyed_schema(rows, keys, aggregate.state)
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(batches: Batches) -> Iterator[tuple]:
        accumulators = {}
        for chunk in _chunks(batches):
            if len(accumulators) >= _MAX_BUFFERED_KEYS:
                yield from (key + state for key, state in accumulators.items())
                accumulators.clear()
            for key, group in _iter_groups(chunk, keys):
                partial_state = aggregate.of_rows(group)
                accumulators[key] = (
                    aggregate.merge(accumulators[key], partial_state)
                    if key in accumulators
                    else partial_state
                )
        yield from (key + state for key, state in accumulators.items())

    input_cols = [col(name).alias(f"_{index}") for index, name in enumerate(inputs)]
    return rows.select(*keys, *input_cols).mapInArrow(
        lambda batches: _to_record_batches(aggregate_partition(batches), arrow_schema),
        schema,
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], inputs: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Apply a user-defined aggregate to the ``inputs`` columns and return the result rows for each key."""
    return merge_partial_aggregates(
        partial_aggregate(rows, keys, inputs, aggregate), keys, aggregate
    )


def accumulate_by_key(
    rows: DataFrame, keys: Sequence[str], value_col: str, aggregate: Aggregate
) -> DataFrame:
    """Pre-aggregate to one row per key so that SQL can call the registered aggregate on keys of any size.

    The column named by ``value_col`` holds the key's accumulator, and ``n_rows`` holds its row count.
    """
    return to_accumulator_rows(
        aggregate_by_key(rows, keys, [value_col], CountedAccumulator(aggregate)),
        keys,
        value_col,
        aggregate,
    )


def to_accumulator_rows(
    counted_states: DataFrame, keys: Sequence[str], value_col: str, aggregate: Aggregate
) -> DataFrame:
    """Convert ``CountedAccumulator(aggregate)`` results to the :func:`accumulate_by_key` output schema."""
    return counted_states.select(
        *keys,
        struct(*StructType.fromDDL(aggregate.state).names).alias(value_col),
        "n_rows",
    )


def merge_partial_aggregates(
    partial_states: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Merge the accumulators from :func:`partial_aggregate` and return the result rows for each key."""
    schema = keyed_schema(partial_states, keys, aggregate.output)
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Batches) -> Iterator[tuple]:
        states = chain.from_iterable(
            _iter_keyed_rows(batch, len(keys)) for batch in batches
        )
        for key, group in groupby(states, itemgetter(0)):
            state = reduce(aggregate.merge, map(itemgetter(1), group))
            yield from (key + row for row in aggregate.rows(state))

    sorted_df = partial_states.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(merge_partition(batches), arrow_schema),
        schema,
    )


def keyed_schema(rows: DataFrame, keys: Sequence[str], fields: str) -> StructType:
    """Build a schema from the key columns of ``rows`` followed by ``fields``, given as a DDL string."""
    return StructType(
        [*rows.select(*keys).schema.toNullable(), *StructType.fromDDL(fields)]
    )


def _ranking_struct(tie_breaker: Column, fields: FieldMapping) -> Column:
    return struct(
        col(fields.value).alias("value"),
        tie_breaker.alias("tie"),
        col(fields.time).alias("time"),
    )


def _chunks(batches: Batches) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of about ``_COMBINED_ROWS`` rows."""
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _COMBINED_ROWS:
            yield pa.Table.from_batches(chunk)
            chunk, num_rows = [], 0
    if chunk:
        yield pa.Table.from_batches(chunk)


def _iter_groups(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield each key with its rows' non-key values. As with ``groupby``, consume each group before the next."""
    indexed_keys = table.select(keys).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )
    row_indices = groups["_row_list"].combine_chunks()
    rows = iter_row_tuples(table.drop_columns(keys).take(row_indices.flatten()).columns)
    for key, size in zip(
        iter_row_tuples(groups.select(keys).columns),
        python_values(row_indices.value_lengths()),
    ):
        yield key, islice(rows, size)


def _iter_keyed_rows(
    batch: pa.RecordBatch, num_key_cols: int
) -> Iterator[tuple[tuple, tuple]]:
    return zip(
        iter_row_tuples(batch.columns[:num_key_cols]),
        iter_row_tuples(batch.columns[num_key_cols:]),
    )


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, _RESULT_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
