"""Jobs that process each key's rows in order and emit row-level results.

Micro-batches must come in arrival order, or the job fails; row order within a micro-batch does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from heatwire.functions.aggregates import Aggregate
from heatwire.model import READING_FIELDS, FieldMapping
from heatwire.operators.changelog import ChangelogFold, build_count_changelog
from heatwire.operators.fold import (
    Fold,
    get_emitted_rows,
    fold,
    get_last_states,
    get_active_states,
)
from heatwire.operators.grouped import top_n_by_key
from heatwire.operators.timeline import RunningAggregate, running, total
from heatwire.operators.windows import (
    aggregate_count_windows,
    get_full_count_window_peaks,
)
from heatwire.sinks import Sink
from heatwire.streaming.batches import MicroBatch, for_each_batch
from heatwire.streaming.job import Job


def number_lines(text_df: DataFrame, sink: Sink, checkpoint: str) -> Job:
    """Assign lines from a text file stream the sequence numbers that the other jobs need (``LINE_SCHEMA``).

    ``seq`` starts at 1 and follows file modification time, then path. Only the per-block line counts
    are sorted; each line's number is then derived from its offset within its file block.
    """
    block_keys = ["file_modification_time", "file_path", "file_block_start"]

    def process_batch(batch: MicroBatch) -> None:
        lines_df = batch.keep(
            batch.rows.withColumn("place", monotonically_increasing_id())
        )
        blocks_df = batch.keep(
            lines_df.groupBy(*block_keys).agg(
                count("*").alias("size"), F.max("place").alias("last_place")
            )
        )
        seq_offset = batch.clock or 0
        block_ends_df = running(blocks_df, [], block_keys, end=total(col("size")))
        seq = (seq_offset + col("end") - (col("last_place") - col("place"))).alias(
            "seq"
        )
        sink(
            lines_df.join(block_ends_df, block_keys).select(
                seq, "file_name", "line", "arrived_at"
            ),
            batch.id,
        )
        batch.move_clock(seq_offset + lines_df.count())

    input_df = text_df.select(
        "line", *[f"_metadata.{name}" for name in [*block_keys, "file_name"]]
    )
    return for_each_batch(
        input_df.withColumn("arrived_at", current_timestamp()),
        process_batch,
        checkpoint,
    )


def running_aggregates(
    rows: DataFrame,
    sink: Sink,
    checkpoint: str,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> Job:
    """Emit every row with its key's running aggregates. State is one row of cumulative results per key."""
    rebound_specs = {name: spec.of(col(name)) for name, spec in columns.items()}
    sort_key = struct(*order)

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = batch.arrivals(order[0]).withColumn("_is_new", lit(True))
        combined_df = batch.with_remembered("so_far", keys, incoming_df)
        sink(
            running(combined_df, keys, order, **rebound_specs)
            .where("_is_new")
            .drop("_is_new"),
            batch.id,
        )
        # Take the minimum of each order column so that the state row sorts before later input rows.
        state_aggs = [
            spec.of_group(sort_key).alias(name) for name, spec in rebound_specs.items()
        ]
        min_order_aggs = [F.min(name).alias(name) for name in order]
        batch.remember(
            "so_far", keys, combined_df.groupBy(*keys).agg(*min_order_aggs, *state_aggs)
        )

    return for_each_batch(
        rows.withColumns({name: spec.value for name, spec in columns.items()}),
        process_batch,
        checkpoint,
    )


def resume_fold(
    batch: MicroBatch, rows: DataFrame, keys: list[str], order: list[str], logic: Fold
) -> DataFrame:
    """Fold a micro-batch's rows starting from each key's saved state, then save the updated states."""
    state_df = batch.remembered("states", keys, rows)
    folded_df = batch.keep(
        fold(
            rows,
            keys,
            order,
            logic,
            None if state_df is None else get_active_states(state_df, keys),
        )
    )
    batch.remember("states", keys, get_last_states(folded_df, keys))
    return folded_df


def process(
    rows: DataFrame,
    sink: Sink,
    checkpoint: str,
    logic: Fold,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Apply a user-defined stateful function to each key's rows in arrival order. State never expires."""

    def process_batch(batch: MicroBatch) -> None:
        sink(
            get_emitted_rows(
                resume_fold(
                    batch,
                    batch.arrivals(fields.order),
                    [fields.key],
                    [fields.order],
                    logic,
                )
            ),
            batch.id,
        )

    return for_each_batch(
        rows.select(*dict.fromkeys([fields.key, fields.order, *logic.inputs])),
        process_batch,
        checkpoint,
    )


def aggregate_changes(
    rows: DataFrame,
    sink: Sink,
    checkpoint: str,
    aggregate: Aggregate,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit the changelog of a user-defined aggregate over each key's values, with retractions before additions."""
    return process(
        rows, sink, checkpoint, ChangelogFold(aggregate, [fields.value]), fields
    )


def count_changelog(
    rows: DataFrame, sink: Sink, checkpoint: str, key: str = READING_FIELDS.key
) -> Job:
    """Emit every change to each key's row count; see :func:`heatwire.operators.changelog.build_count_changelog`."""

    def process_batch(batch: MicroBatch) -> None:
        batch_counts_df = batch.keep(
            batch.rows.groupBy(key).agg(
                lit(0).alias("n_before"), count("*").alias("n_after")
            )
        )
        sum_aggs = [F.sum(name).alias(name) for name in ("n_before", "n_after")]
        counts_df = batch.keep(
            batch.with_remembered("counts", [key], batch_counts_df)
            .groupBy(key)
            .agg(*sum_aggs)
        )
        sink(build_count_changelog(counts_df, key), batch.id)
        batch.remember(
            "counts", [key], counts_df.withColumn("n_before", col("n_after"))
        )

    return for_each_batch(rows.select(key), process_batch, checkpoint)


def count_window_peaks(
    readings: DataFrame,
    sink: Sink,
    checkpoint: str,
    size: int = 5,
    fields: FieldMapping = READING_FIELDS,
) -> Job:
    """Emit each key's peak for every full count window of ``size`` rows. State is one row per key."""

    def process_batch(batch: MicroBatch) -> None:
        input_df = batch.arrivals(fields.order).withColumn("arrivals", lit(1))
        input_df = batch.with_remembered("open", [fields.key], input_df)
        windows_df = batch.keep(aggregate_count_windows(input_df, size, fields))
        sink(
            get_full_count_window_peaks(
                windows_df.where(isnotnull(fields.value)), size, fields
            ),
            batch.id,
        )
        # A full window stays in state only for its count, so null its value to avoid emitting it again.
        pending_value = when(
            col("arrivals") < col("window_no") * size, col(fields.value)
        )
        latest_window_df = top_n_by_key(
            windows_df, [fields.key], [desc("window_no")], 1
        ).withColumn(fields.value, pending_value)
        batch.remember("open", [fields.key], latest_window_df.select(*input_df.columns))

    return for_each_batch(readings.select(*fields.columns), process_batch, checkpoint)
