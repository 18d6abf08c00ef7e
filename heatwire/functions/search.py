"""Binary search over a small sorted array, for range lookups without a join or shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    shiftright,
    try_element_at,
    when,
)


def constant_array(spark: SparkSession, values: pa.Array) -> Column:
    """Return a constant array column. It is sent to every executor, so the caller must limit its size.

    Unlike a literal, a scalar subquery keeps the values out of the plan string, however often it is referenced.
    """
    table = pa.table({"values": pa.ListArray.from_arrays([0, len(values)], values)})
    return spark.createDataFrame(table).scalar()


def with_rank(
    df: DataFrame,
    name: str,
    sorted_array: Column,
    precedes: Callable[[Column], Column],
    low: Column,
    span: int,
) -> DataFrame:
    """Add the count of ``sorted_array`` elements preceding each row, assumed to be in ``[low, low + span]``."""
    rank = col(name)
    df = df.withColumn(name, low)
    for bit in reversed(range(span.bit_length())):
        candidate = expr(f"{name} + {1 << bit}")
        df = df.withColumn(
            name,
            when(
                precedes(try_element_at(sorted_array, candidate)), candidate
            ).otherwise(rank),
        )
    # The explode blocks predicate pushdown. Without it, a filter on the rank would inline each
    # search step into the next, and the expression would grow exponentially.
    return df.withColumn(name, explode(array(rank)))


def with_step_value(
    df: DataFrame, name: str, key: Column, steps: np.ndarray, values: np.ndarray
) -> DataFrame:
    """Add the value of the last step below ``key``, or null if there is none. ``steps`` must be ascending integers.

    The high bits of ``key`` select a bucket of steps, so evenly distributed steps need only one or two probes.
    """
    if len(steps) == 0:
        return df.withColumn(name, lit(None).cast("bigint"))
    spark = df.sparkSession
    min_step = int(steps[0])
    max_step = int(steps[-1])
    shift = ((max_step - min_step) // (2 * len(steps))).bit_length()
    bucket_sizes = np.bincount((steps >> shift) - (min_step >> shift))
    bucket = shiftright(least(greatest(key, lit(min_step)), lit(max_step)), shift) - (
        min_step >> shift
    )
    low = get(
        constant_array(
            spark, pa.array(bucket_sizes.cumsum() - bucket_sizes, pa.int32())
        ),
        bucket.cast("int"),
    )
    sorted_steps = constant_array(spark, pa.array(steps))
    ranked_df = with_rank(
        df,
        name,
        sorted_steps,
        lambda step: step < key,
        low,
        span=int(bucket_sizes.max()),
    )
    return ranked_df.withColumn(
        name, get(constant_array(spark, pa.array(values)), col(name) - 1)
    )
