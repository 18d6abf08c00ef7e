"""Tests that Python worker memory for user-defined aggregates stays bounded as row and key counts grow."""

import gc
import sys

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heatwire.functions.aggregates import Aggregate, ReduceAggregate
from heatwire.operators.grouped import (
    aggregate_by_key,
    partial_aggregate,
    merge_partial_aggregates,
)
from heatwire.streaming import keyed
from tests.support import process_batch


class PeakObjectCounter(Aggregate):
    """Track the peak number of objects allocated by a worker while aggregating a key's rows."""

    state = output = "n_objects bigint"

    def start(self, value):
        return (sys.getallocatedblocks(),)

    def add(self, state, value):
        return state

    def merge(self, left, right):
        return max(left, right)


class PandasFrameCounter(Aggregate):
    """Report each key's maximum value and, if it is positive, the number of pandas DataFrames in worker memory."""

    state = "highest double"
    output = "highest double, n_frames bigint"

    def start(self, value):
        return (value,)

    def merge(self, left, right):
        return max(left, right)

    def rows(self, state):
        return [
            (
                *state,
                (
                    sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
                    if state[0] > 0
                    else 0
                ),
            )
        ]


def test_worker_memory_does_not_scale_with_partition_size(spark):
    def measure_peak_objects(n_rows):
        df = spark.range(0, n_rows, numPartitions=1).withColumn("key", col("id") % 3)
        return (
            aggregate_by_key(df, ["key"], ["id"], PeakObjectCounter())
            .agg(F.max("n_objects"))
            .first()[0]
        )

    assert measure_peak_objects(1_000_000) - measure_peak_objects(100_000) < 450_000


def test_flushing_partial_aggregates_early_loses_no_rows(spark):
    n_keys = 150_000
    df = spark.range(0, 2 * n_keys + 7, numPartitions=1).withColumn(
        "key", col("id") % n_keys
    )
    sum_aggregate = ReduceAggregate(
        lambda left, right: (left.total + right.total,), "total bigint"
    )
    partials_df = partial_aggregate(df, ["key"], ["id"], sum_aggregate)
    assert partials_df.count() > n_keys
    expected_df = df.groupBy("key").agg(F.sum("id"))
    assert sorted(
        merge_partial_aggregates(partials_df, ["key"], sum_aggregate).collect()
    ) == sorted(expected_df.collect())


def test_worker_releases_memory_for_changed_and_unchanged_keys(spark, feed):
    sensor_ids = [f"sensor_{i}" for i in range(3_000)]
    sampled_ids = set(sensor_ids[::100])
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        max_df = keyed.current_aggregate(
            feed.stream(), ["id"], ["temperature"], PandasFrameCounter()
        )
        job = keyed.write_update_stream(max_df, feed.sink, feed.checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    with job:
        for value, changed_ids in [(1, sensor_ids), (2, sampled_ids)]:
            emitted = process_batch(
                feed,
                job,
                *[f"{key},0,{value * (key in sampled_ids)}" for key in sensor_ids],
            )
            assert [row[:2] for row in emitted] == [
                (key, value * (key in sampled_ids)) for key in sorted(changed_ids)
            ]
            assert max(n_frames for _, _, n_frames in emitted) < 2_500
