"""Approximate frequent items (heavy hitters) of an unbounded stream, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from heatwire.sinks import Sink
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.job import Job


def track_frequent_items(
    stream: DataFrame, item_col: str, sink: Sink, checkpoint: str, one_in: int = 1000
) -> Job:
    """After each micro-batch, emit the frequent non-null items with their estimated count, ``approx_n``.

    Given N total occurrences, every item with a count above ``N / one_in`` is reported, and none below
    half that threshold is. Estimates undercount by at most half the threshold. Uses a Misra-Gries summary
    with ``2 * one_in`` counters, merged with each micro-batch's exact counts (Agarwal et al., "Mergeable
    Summaries", 2012).
    """
    num_counters = 2 * one_in

    def process_batch(batch: MicroBatch) -> None:
        # The null item is a sentinel holding the total count. It sorts first and is never decremented.
        occurrences_df = batch.rows.select(
            explode(array(item_col, lit(None))).alias(item_col), lit(1).alias("n")
        )
        merged_df = (
            batch.with_carried("summary", occurrences_df)
            .groupBy(item_col)
            .agg(F.sum("n").alias("n"))
        )
        top_counts_df = merged_df.orderBy(desc("n"), asc_nulls_first(item_col)).limit(
            num_counters + 2
        )
        aggregated_df = top_counts_df.agg(
            collect_list(struct(item_col, "n")).alias("counters"),
            F.max("n").alias("total"),
            when(count(item_col) > num_counters, F.min("n"))
            .otherwise(0)
            .alias("excess"),
        )
        summary_df = batch.keep(
            aggregated_df.select("total", "excess", inline("counters"))
            .withColumn(
                "n",
                when(isnull(item_col), col("n")).otherwise(col("n") - col("excess")),
            )
            .where(col("n") > 0)
        )
        frequent_df = summary_df.where(
            isnotnull(item_col) & (col("n") * num_counters >= col("total"))
        )
        sink(frequent_df.select(item_col, col("n").alias("approx_n")), batch.id)
        batch.carry("summary", summary_df.select(item_col, "n"))

    return for_each_batch(stream.select(item_col).dropna(), process_batch, checkpoint)
