"""Run user-supplied SQL on a stream when Spark's streaming planner does not support the query.

Spark runs the statement as a batch query in every micro-batch, over a view of the data needed at that point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from heatwire.functions.aggregates import Aggregate, CountedAccumulator
from heatwire.functions.time import try_shift_time
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.grouped import (
    to_accumulator_rows,
    partial_aggregate,
    merge_partial_aggregates,
)
from heatwire.operators.routing import query_view
from heatwire.operators.timeline import running_max, running
from heatwire.sinks import Sink
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.job import Job

_TUMBLE_END_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION tumble_end(
        event STRUCT<epoch_s: BIGINT, watermark_s: BIGINT, longest_s: INT>, size_s INT
    ) RETURNS BIGINT RETURN CASE
        WHEN size_s > event.longest_s THEN raise_error('a window is longer than longest_window_s')
        WHEN event.watermark_s >= try_add(event.epoch_s, size_s - pmod(event.epoch_s, size_s)) THEN NULL
        ELSE try_add(event.epoch_s, size_s - pmod(event.epoch_s, size_s))
    END"""


def aggregate_changelog(
    rows: DataFrame,
    sink: Sink,
    checkpoint: str,
    view: str,
    sql: str,
    aggregate: Aggregate,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit the changelog of ``sql``, which groups ``view`` by key and calls the registered ``aggregate``.

    The view matches :func:`heatwire.operators.grouped.accumulate_by_key`: it has one row per key, so
    use ``n_rows`` to count input rows and filter them upstream. Each micro-batch runs the query on the
    old and new state of its keys and emits the difference. ``is_add`` is false on a retraction,
    and ``change_no`` orders it before the row that replaces it.
    """
    keys = [fields.key]
    counted_aggregate = CountedAccumulator(aggregate)

    def run_query(state_df: DataFrame, weight: int) -> DataFrame:
        result_df = query_view(
            to_accumulator_rows(state_df, keys, fields.value, aggregate), view, sql
        )
        if fields.key not in result_df.columns:
            raise ValueError(f"the statement must group by and return {fields.key}")
        return result_df.withColumn("_weight", lit(weight))

    def process_batch(batch: MicroBatch) -> None:
        partials_df = batch.keep(
            partial_aggregate(batch.rows, keys, [fields.value], counted_aggregate)
        )
        # Deriving from the batch's DataFrame keeps the view in this query's session, isolated from other jobs.
        old_state_df = partials_df.limit(0)
        if (
            saved_state_df := batch.remembered("accumulators", keys, partials_df)
        ) is not None:
            old_state_df = old_state_df.union(saved_state_df)
        new_state_df = batch.keep(
            merge_partial_aggregates(
                partials_df.union(old_state_df), keys, counted_aggregate
            )
        )
        weighted_df = run_query(new_state_df, 1).union(run_query(old_state_df, -1))
        diff_df = (
            weighted_df.groupBy(weighted_df.columns[:-1])
            .agg(F.sum("_weight").alias("_weight"))
            .where("_weight != 0")
        )
        is_add = col("_weight") > 0
        changelog_df = diff_df.withColumns(
            {"is_add": is_add, "change_no": 2 * batch.id + is_add.cast("bigint")}
        )
        sink(changelog_df.drop("_weight"), batch.id)
        batch.remember("accumulators", keys, new_state_df)

    return for_each_batch(
        rows.select(fields.key, fields.value), process_batch, checkpoint
    )


def emit_closed_windows(
    rows: DataFrame,
    sink: Sink,
    checkpoint: str,
    view: str,
    sql: str,
    longest_window_s: int,
    delay_s: int = 1,
    time: str = READING_FIELDS.time,
    order: Sequence[str] = (READING_FIELDS.order,),
) -> Job:
    """Emit each result row of a windowed query once, when the watermark reaches its ``window_end``.

    The query groups ``view`` by ``tumble_end(event_time, seconds) AS window_end`` and may use any
    aggregates. A row that arrives after its window has closed is excluded. Rows are buffered only
    until the watermark is ``longest_window_s`` past their event time.
    """
    rows.sparkSession.sql(_TUMBLE_END_DDL)
    epoch_s = col(time)
    window_end = col("window_end")

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = batch.keep(batch.rows)
        watermark = try_shift_time(greatest("_clock", lit(batch.clock)), -delay_s)
        event_time = struct(
            epoch_s.alias("epoch_s"),
            watermark.alias("watermark_s"),
            lit(longest_window_s).alias("longest_s"),
        )
        with_clock_df = running(
            incoming_df, [], order, _clock=running_max(epoch_s).before()
        )
        buffered_df = batch.keep(
            batch.with_carried(
                "rows",
                with_clock_df.withColumn("event_time", event_time).drop("_clock"),
            )
        )
        was_closed = coalesce(
            try_shift_time(window_end, delay_s) <= lit(batch.clock), lit(False)
        )
        batch.move_clock(incoming_df.agg(F.max(epoch_s)).first()[0])
        is_newly_closed = (
            window_end.isNotNull()
            & batch.has_reached(window_end, delay_s)
            & ~was_closed
        )
        sink(query_view(buffered_df, view, sql).where(is_newly_closed), batch.id)
        batch.carry(
            "rows",
            buffered_df.where(~batch.has_reached(epoch_s, longest_window_s + delay_s)),
        )

    return for_each_batch(rows, process_batch, checkpoint, holds_back=True)
