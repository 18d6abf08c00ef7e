"""Integer arithmetic on epoch times, independent of the session time zone.

Devices can report any 64-bit time, so these functions never raise on overflow: out-of-range results are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    pmod,
    timestamp_diff,
    timestamp_micros,
    try_add,
    try_subtract,
    when,
)

MICROS_PER_SECOND = 1_000_000
EARLIEST, LATEST = -(2**63), 2**63 - 1

_TICKS_PER_SECOND = {
    "seconds": 1,
    "milliseconds": 1_000,
    "microseconds": MICROS_PER_SECOND,
}
# 10000-01-01 00:00 UTC, the exclusive upper bound of a SQL timestamp.
_MAX_EPOCH_S = 253_402_300_800
# Unit detection threshold: the year 5138 if read as seconds, or 1973 if read as milliseconds.
_MIN_EPOCH_MS = 100_000_000_000


def try_shift_time(time: Column, delta: int | Column) -> Column:
    """Return ``time + delta``, or null on overflow."""
    return try_add(time, lit(delta))


def saturating_time_diff(start: Column, end: Column) -> Column:
    """Return ``end - start``, clamped to the 64-bit range so that comparisons with a duration stay correct."""
    return coalesce(
        try_subtract(end, start), when(end > start, LATEST).when(end < start, EARLIEST)
    )


def offset_within_step(time: Column, step: int | Column, offset: int = 0) -> Column:
    """Return the time elapsed since the most recent ``offset + k * step`` boundary."""
    remainder = pmod(time, lit(step))
    return pmod(remainder - offset, lit(step)) if offset else remainder


def floor_to(time: Column, step: int | Column, offset: int = 0) -> Column:
    """Round ``time`` down to the nearest ``offset + k * step``, including for times before 1970."""
    return try_subtract(time, offset_within_step(time, step, offset))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def to_instant(time: Column, unit: str = "seconds") -> Column:
    """Convert an epoch time to a timestamp, or null if it is before 1970 or after the year 9999."""
    if unit not in _TICKS_PER_SECOND:
        raise ValueError(
            f"unit must be one of {', '.join(_TICKS_PER_SECOND)}, not {unit!r}"
        )
    ticks_per_second = _TICKS_PER_SECOND[unit]
    micros = (time * lit(MICROS_PER_SECOND // ticks_per_second).cast("bigint")).cast(
        "bigint"
    )
    return when(
        (time >= 0) & (time < _MAX_EPOCH_S * ticks_per_second), timestamp_micros(micros)
    )


def utc_seconds(local_time: Column) -> Column:
    """Convert a timestamp without time zone to epoch seconds, interpreting it as UTC."""
    micros = timestamp_diff(
        "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), local_time
    )
    return floor_div(micros, MICROS_PER_SECOND)


def in_seconds(time: Column) -> Column:
    """Normalize an epoch time to seconds. Devices report either seconds or milliseconds."""
    return when(time >= _MIN_EPOCH_MS, floor_div(time, 1_000)).otherwise(time)
