"""Ordered per-key window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sends all of a key's rows to one task. A :class:`Timeline` instead range
partitions each hot key into consecutive slices, evaluates the window within each slice, and passes
each slice the minimal state it needs from earlier ones. Split points come from a sample, but they
only affect load balancing: results are exact for any split points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    max_by,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
)

from heatwire.functions.search import constant_array, with_rank
from heatwire.session import MIN_SLICE_ROWS, get_shuffle_parallelism
from heatwire.storage import cached

# Slice ID. For a split key: positive, unique, ascending, and odd except for the key's last slice.
# For an unsplit key: a negative even hash of the key. Used as the leading sort column because Spark's
# fast prefix comparison covers only eight bytes of the first column, and keys often share that prefix.
SLICE_COL = "_slice"
# True for the copies of preceding rows that ``Timeline.overlapping`` prepends to a slice.
OVERLAP_COL = "_borrowed"

_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 32
# Combining slices takes a second pass over their rows, so only split keys that exceed this many slices.
_MAX_UNSPLIT_SLICES = 4
# Caps the number of split points, which bounds every per-slice table that is collected or broadcast.
_MAX_SPLIT_POINTS = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative per-key aggregate that can be resumed from a partial result."""

    value: Column
    aggregate: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]
    includes_current: bool = True
    needs_order: bool = False

    def before(self) -> RunningAggregate:
        """Return a copy that excludes the current row. Its result is null for a key's first row."""
        return replace(self, includes_current=False)

    def of(self, value: Column) -> RunningAggregate:
        """Return a copy that aggregates a different column."""
        return replace(self, value=value)

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_current else -1
        )
        return self.aggregate(self.value).over(frame)

    def of_group(self, sort_key: Column) -> Column:
        """Return the aggregate's final value for a group ordered by ``sort_key``."""
        if self.needs_order:
            return max_by(self.value, when(self.value.isNotNull(), sort_key))
        return self.aggregate(self.value)


def total(value: Column) -> RunningAggregate:
    """Return a running sum."""
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def count() -> RunningAggregate:
    """Return a running row count."""
    return total(lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(value, F.max, greatest)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        value,
        partial(last, ignorenulls=True),
        lambda acc, x: coalesce(x, acc),
        includes_current=False,
        needs_order=True,
    )


class Timeline:
    """A per-key row ordering, with the split points that divide hot keys into slices.

    The constructor scans ``rows`` once. The instance can then be reused for any DataFrame with the same
    key and order columns, such as a filtered or aggregated form of ``rows``. Without keys, the order is
    global. The order columns must be non-null and together uniquely identify a row within its key.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        split_points = _find_split_points(rows, self.keys, self.order)
        self.is_cut = split_points.num_rows > 0
        if self.is_cut:
            self._n_cuts = split_points.num_rows
            self._cuts = constant_array(
                rows.sparkSession, split_points["position"].combine_chunks()
            )
            self._may_be_cut = _key_hash(self.keys).isin(
                split_points["key_hash"].unique().to_pylist()
            )

    @staticmethod
    def is_last_slice() -> Column:
        return col(SLICE_COL).bitwiseAND(1) == 0

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID as ``SLICE_COL``."""
        unsplit_id = _key_hash(self.keys)
        if not self.is_cut:
            return rows.withColumn(SLICE_COL, unsplit_id)
        sort_key = struct(*self.keys, *self.order)
        rank = col(SLICE_COL)
        # Keys known to be unsplit start the search past the end of the array, which skips all comparisons.
        search_start = when(self._may_be_cut, 0).otherwise(self._n_cuts + 1)
        ranked_df = with_rank(
            rows,
            SLICE_COL,
            self._cuts,
            lambda split_point: split_point <= sort_key,
            search_start,
            self._n_cuts,
        )
        ends_at_split = self._owns(get(self._cuts, rank))
        starts_at_split = self._owns(get(self._cuts, rank - 1))
        slice_id = (
            when(ends_at_split, 2 * rank + 1)
            .when(starts_at_split, 2 * rank)
            .otherwise(unsplit_id)
        )
        return ranked_df.withColumn(SLICE_COL, slice_id)

    def of_cut_keys(self, sliced: DataFrame) -> DataFrame:
        """Return the sliced rows whose key is split. The first predicate can be pushed down to the scan."""
        return sliced.where(self._may_be_cut & (col(SLICE_COL) > 0))

    def running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates, shuffling the rows once."""
        return self.running_sliced(self.sliced(rows), **columns).drop(SLICE_COL)

    def running_sliced(
        self, sliced: DataFrame, **columns: RunningAggregate
    ) -> DataFrame:
        """Like :meth:`running`, but for sliced rows. Keeps ``SLICE_COL`` so the next step can avoid another shuffle."""
        result_df = sliced.withColumns(
            {name: spec.over(self._in_slice()) for name, spec in columns.items()}
        )
        if not self.is_cut:
            return result_df

        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        slice_aggs_df = (
            self.of_cut_keys(sliced)
            .groupBy(SLICE_COL)
            .agg(
                *[spec.of_group(sort_key).alias(name) for name, spec in columns.items()]
            )
        )
        cross_slice_window = self._across_slices()
        prefix_aggs = [
            spec.of(col(name)).before().over(cross_slice_window).alias(name)
            for name, spec in columns.items()
        ]
        prefix_df = slice_aggs_df.select(
            SLICE_COL, struct(*prefix_aggs).alias("_slice_head")
        )
        merged_cols = {
            name: spec.resume(col("_slice_head")[name], col(name))
            for name, spec in columns.items()
        }
        return (
            result_df.join(broadcast(prefix_df), SLICE_COL, "left")
            .withColumns(merged_cols)
            .drop("_slice_head")
        )

    def overlapping(self, rows: DataFrame, preceding: int) -> DataFrame:
        """Add ``SLICE_COL`` and prepend copies of the ``preceding`` rows to each slice, flagged by ``OVERLAP_COL``."""
        sliced = self.sliced(rows)
        base_df = sliced.withColumn(OVERLAP_COL, lit(False))
        if not self.is_cut or preceding == 0:
            return base_df

        desc_window = Window.partitionBy(SLICE_COL).orderBy(*map(desc, self.order))
        tails_df = (
            self.of_cut_keys(sliced)
            .withColumn("_from_end", row_number().over(desc_window))
            .where(col("_from_end") <= preceding)
            .groupBy(SLICE_COL)
            .agg(collect_list(struct(*rows.columns)).alias("_tail"))
            .withColumn(
                "_slice_offset",
                F.sum(F.size("_tail")).over(self._across_slices()) - F.size("_tail"),
            )
        )
        # The previous slice may have too few rows, so copy the tail of every slice within lookback range.
        lookback_window = (
            self._across_slices()
            .orderBy("_slice_offset")
            .rangeBetween(1 - 2 * preceding, -1)
        )
        overlap_df = tails_df.select(
            SLICE_COL,
            flatten(collect_list("_tail").over(lookback_window)).alias("_rows"),
        )
        return base_df.unionByName(
            overlap_df.select(SLICE_COL, inline("_rows"), lit(True).alias(OVERLAP_COL))
        )

    def trailing(
        self, rows: DataFrame, preceding: int, **aggregates: Column
    ) -> DataFrame:
        """Add rolling aggregates over the current row and up to ``preceding`` previous rows."""
        frame = self._in_slice().rowsBetween(-preceding, 0)
        return self._look_back(
            rows,
            preceding,
            {name: column.over(frame) for name, column in aggregates.items()},
        )

    def lagged(self, rows: DataFrame, value: Column, names: Sequence[str]) -> DataFrame:
        """Add one lag column of ``value`` per name, at consecutive offsets starting from 1."""
        lags = {
            name: lag(value, offset).over(self._in_slice())
            for offset, name in enumerate(names, 1)
        }
        return self._look_back(rows, len(names), lags)

    def _look_back(
        self, rows: DataFrame, preceding: int, columns: dict[str, Column]
    ) -> DataFrame:
        return (
            self.overlapping(rows, preceding)
            .withColumns(columns)
            .where(~col(OVERLAP_COL))
            .drop(SLICE_COL, OVERLAP_COL)
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE_COL, *self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        """Return a window over one row per slice: at most ``_MAX_SPLIT_POINTS + 1`` rows per key or global ordering."""
        adjacent_split = get(self._cuts, shiftright(col(SLICE_COL) - 1, 1))
        partition_cols = [adjacent_split[key] for key in self.keys] or [
            col(SLICE_COL) > 0
        ]
        return Window.partitionBy(*partition_cols).orderBy(SLICE_COL)

    def _owns(self, split_point: Column) -> Column:
        return reduce(
            Column.__and__,
            [split_point[key].eqNullSafe(col(key)) for key in self.keys],
            split_point.isNotNull(),
        )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, in the given order."""
    return Timeline(rows, keys, order).running(rows, **columns)


def nth_smallest(rows: DataFrame, column: str, get_index: Callable[[int], int]):
    """Return the exact value at zero-based sorted index ``get_index(row_count)``, or ``None`` if past the end.

    Rows are counted per slice first, so only the slice containing the value is sorted.
    """
    sliced = Timeline(rows, [], [column]).sliced(rows.select(column))
    slice_sizes = sorted(sliced.groupBy(SLICE_COL).count().collect())
    remaining = get_index(sum(size for _, size in slice_sizes))
    for slice_id, size in slice_sizes:
        if remaining < size:
            rank = row_number().over(Window.partitionBy(SLICE_COL).orderBy(column))
            ranked_df = sliced.where(col(SLICE_COL) == slice_id).withColumn(
                "_rank", rank
            )
            return ranked_df.where(col("_rank") == remaining + 1).first()[column]
        remaining -= size
    return None


def _key_hash(keys: list[str]) -> Column:
    return shiftleft(F.hash(lit(0), *keys), 1).bitwiseOR(-(2**31))


def _find_split_points(rows: DataFrame, keys: list[str], order: list[str]) -> pa.Table:
    """Sample ascending (key, order) split points so that no slice greatly exceeds the target size."""
    spark = rows.sparkSession
    min_rows = MIN_SLICE_ROWS.of(spark)
    stride = min(_SAMPLES_PER_SLICE, min_rows)
    target_sample_size = stride * min(
        _SLICES_PER_TASK * get_shuffle_parallelism(spark), _MAX_SPLIT_POINTS // 2
    )

    with cached(
        rows.select(*keys, *order).sample(stride / min_rows, seed=0)
    ) as sample_df:
        sample_size = sample_df.count()
        if sample_size <= stride * _MAX_UNSPLIT_SLICES:
            return pa.table({})
        split_points_df = (
            sample_df.sample(min(1.0, target_sample_size / sample_size), seed=1)
            .withColumn(
                "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .withColumn("_size", F.count("*").over(Window.partitionBy(*keys)))
            .where(
                (col("_place") % stride == 0)
                & (col("_size") > stride * _MAX_UNSPLIT_SLICES)
            )
            .select(
                struct(*keys, *order).alias("position"),
                _key_hash(keys).alias("key_hash"),
            )
        )
        return split_points_df.orderBy("position").limit(_MAX_SPLIT_POINTS).toArrow()
