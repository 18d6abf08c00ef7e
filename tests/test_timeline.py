"""Tests that sliced windows and folds match a single pass over all rows of each key."""

import random
from itertools import accumulate, groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last

from heatwire.operators.alerts import RiseDetector, sustained_rises
from heatwire.operators.fold import Fold, get_emitted_rows, get_final_states, fold
from heatwire.operators.lateness import with_clock
from heatwire.operators.timeline import (
    SLICE_COL,
    Timeline,
    count,
    running_max,
    running_min,
    nth_smallest,
    previous_non_null,
    total,
)
from heatwire.operators.traces import running_reduce
from heatwire.session import MIN_SLICE_ROWS
from tests.support import (
    assert_rows_equal,
    create_df,
    create_readings_df,
    collect_sorted_rows,
)

SCHEMA = "key string, time bigint, seq bigint, value bigint"
ORDER_COLUMNS = ["time", "seq"]


def generate_random_rows(size):
    rng = random.Random(size)
    keys = ["busy"] * 6 + [None, None, "", "quiet"]
    return [
        (rng.choice(keys), rng.randrange(4), seq, rng.choice([None, *range(5)]))
        for seq in range(size)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "kept", ["true", "value = 3"], ids=["all rows", "some slices empty"]
)
def test_sliced_windows_match_unsliced_windows(spark, tiny_slices, keys, kept):
    df = create_df(spark, generate_random_rows(150), SCHEMA)
    value = col("value")
    timeline = Timeline(df, keys, ORDER_COLUMNS)
    filtered_df = df.where(kept)
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert timeline.is_cut

    sliced_df = timeline.running(
        filtered_df,
        a=count(),
        b=total(value),
        c=running_min(value),
        d=running_max(value).before(),
        e=previous_non_null(value),
    )
    running_aggs = [
        aggregate.over(window)
        for aggregate in (F.count("*"), F.sum(value), F.min(value))
    ]
    assert_rows_equal(
        sliced_df,
        collect_sorted_rows(
            filtered_df.select(
                "*",
                *running_aggs,
                F.max(value).over(preceding_window),
                last(value, True).over(preceding_window),
            )
        ),
    )
    assert_rows_equal(
        timeline.trailing(filtered_df, 7, recent=F.sum(value)),
        collect_sorted_rows(
            filtered_df.select("*", F.sum(value).over(window.rowsBetween(-7, 0)))
        ),
    )
    assert_rows_equal(
        timeline.lagged(filtered_df, value, ["a", "b"]),
        collect_sorted_rows(
            filtered_df.select("*", lag(value).over(window), lag(value, 2).over(window))
        ),
    )


def test_skewed_key_with_constant_timestamp_is_split_into_slices(spark, configure):
    configure(MIN_SLICE_ROWS, 1_000)
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS time", "id * id AS seq"
    )
    slice_sizes_df = (
        Timeline(df, ["key"], ORDER_COLUMNS)
        .sliced(df)
        .groupBy("key", SLICE_COL)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 300_000 / 30


@pytest.mark.parametrize("size", [0, 1, 90])
def test_nth_smallest(spark, tiny_slices, size):
    df = spark.range(size).selectExpr("-id * id AS x")
    sorted_values = [*sorted(-n * n for n in range(size)), None]
    for rank in {0, size // 3, size * 4 // 5, size}:
        assert (
            nth_smallest(df, "x", lambda n, rank=rank: rank + n - size)
            == sorted_values[rank]
        )


class Checksum(Fold):
    """Running checksum whose state depends on every previous row and cannot be merged."""

    inputs, state, output = ["seq"], "checksum bigint", "checksum bigint"

    def setup(self):
        self.modulus = 1_000_003

    def step(self, state, seq):
        checksum = ((31 * state[0] + seq) % self.modulus if state else seq,)
        return checksum, [checksum]


class Streak(Fold):
    """Running count that resets on null and otherwise emits `value` rows per input row."""

    inputs, state, output = ["value"], "length bigint", "length bigint"

    def step(self, state, value):
        length = (state[0] + 1 if state else 1,)
        return (None, []) if value is None else (length, [length] * value)


class Total(Fold):
    inputs, state, output = ["seq"], "total bigint", "total bigint"

    def step(self, state, seq):
        state = self.merge(state or (0,), (seq,))
        return state, [state]

    def merge(self, left, right):
        return (left[0] + right[0],)


def compute_expected_fold(rows, logic):
    logic.setup()
    outputs, states = [], []
    for key, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), *row[1:3])), lambda row: row[0]
    ):
        group = list(group)
        inputs = [
            seq if logic.inputs == ["seq"] else value for _, _, seq, value in group
        ]
        steps = list(
            accumulate(
                inputs, lambda acc, value: logic.step(acc[0], value), initial=(None, [])
            )
        )[1:]
        outputs += [
            (*row[:3], *output)
            for row, (_, emitted_rows) in zip(group, steps)
            for output in emitted_rows
        ]
        states += [(key, *steps[-1][0])] if steps[-1][0] else []
    return outputs, states


@pytest.mark.parametrize("logic", [Checksum, Streak, Total])
def test_fold_matches_reference_across_slices_arrow_batches_and_resumes(
    spark, tiny_slices, tiny_arrow_batches, logic
):
    rows = generate_random_rows(130)
    df = create_df(spark, rows, SCHEMA)
    initial_df = fold(df.where("time < 2"), ["key"], ORDER_COLUMNS, logic())
    resumed_df = fold(
        df.where("time >= 2"),
        ["key"],
        ORDER_COLUMNS,
        logic(),
        resume=get_final_states(initial_df, ["key"]),
    )
    expected_outputs, expected_states = compute_expected_fold(rows, logic())
    assert_rows_equal(
        get_emitted_rows(initial_df).union(get_emitted_rows(resumed_df)),
        expected_outputs,
    )
    assert_rows_equal(get_final_states(resumed_df, ["key"]), expected_states)


def test_consecutive_duplicates_do_not_trigger_sequential_fallback(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(
        "heatwire.operators.fold.materialize",
        lambda rows: pytest.fail("guessing was given up"),
    )
    df = create_readings_df(
        spark, [("a", 0, 9.0), *[("a", 5, 3.0)] * 200, ("a", 7, 4.0)]
    )
    assert_rows_equal(
        get_final_states(fold(df, ["id"], ["seq"], RiseDetector(10)), ["id"]),
        [("a", 4.0, 17)],
    )
    assert_rows_equal(sustained_rises(df), [("a", 7, 17)])


def test_monotonic_rise_preserves_alert_timing_across_slices(spark, tiny_slices):
    df = create_readings_df(spark, [("a", time, time + 1.0) for time in range(60)])
    assert_rows_equal(
        sustained_rises(df), [("a", time, time + 10) for time in range(0, 60, 11)]
    )


def coldest_and_newest(rows):
    def reducer(acc, row):
        return max(acc.epoch_s, row.epoch_s), min(acc.temperature, row.temperature)

    return running_reduce(rows, reducer, "epoch_s", "temperature", associative=True)


@pytest.mark.parametrize(
    "operator, expected",
    [
        (sustained_rises, [("a", time, time + 10) for time in range(0, 9_000, 11)]),
        (coldest_and_newest, [("a", time + 1, time, 1.0) for time in range(9_000)]),
    ],
    ids=["rises", "reducer"],
)
def test_job_count_does_not_scale_with_slice_count_for_monotonic_rise(
    spark, configure, operator, expected
):
    df = create_readings_df(spark, [("a", time, time + 1.0) for time in range(9_000)])
    job_counts = []
    for slice_rows in (1_500, 150):
        configure(MIN_SLICE_ROWS, slice_rows)
        spark.sparkContext.setJobGroup(
            job_group := f"{operator.__name__} {slice_rows}", ""
        )
        assert_rows_equal(operator(df), expected)
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )
    assert job_counts[1] <= job_counts[0] + 2


INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1) | st.integers(-40, 40)


@given(times=st.dictionaries(INT64_STRATEGY, INT64_STRATEGY, min_size=20))
@example(times={seq: seq for seq in [-(2**63), *range(50), 2**63 - 1]})
@example(times={seq: seq for seq in [-(2**31), 2**31 - 1]})
@example(times={})
def test_clock_equals_max_prior_event_time_for_any_sequence_numbers(spark, times):
    arrivals = sorted(times.items())
    max_prior_times = [None, *accumulate((time for _, time in arrivals), max)]
    actual_df = with_clock(
        create_df(spark, times.items(), "seq bigint, epoch_s bigint")
    )
    assert_rows_equal(
        actual_df,
        [(*arrival, max_time) for arrival, max_time in zip(arrivals, max_prior_times)],
    )
