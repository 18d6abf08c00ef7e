"""Record schemas, column mappings and row validity checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

READING_SCHEMA = "id string, epoch_s bigint, temperature double"
FRACTIONAL_READING_SCHEMA = "id string, time_s double, temperature double"
NUMBERED_READING_SCHEMA = f"seq bigint, {READING_SCHEMA}"
LINE_SCHEMA = "seq bigint, file_name string, line string, arrived_at timestamp"
RECORD_SCHEMA = "msg_offset bigint, partition_no bigint, msg_key binary, payload binary, appended_at timestamp"


@dataclass(frozen=True)
class FieldMapping:
    """Names of the key, time, value and order columns in a table of keyed measurements.

    ``time`` is an integer, in epoch seconds unless an operator documents otherwise. ``order`` is a
    unique integer that increases in arrival order; it is required because Spark does not preserve row order.
    Operators derive output column names from these columns, for example ``max_<value>``.
    """

    key: str = "id"
    time: str = "epoch_s"
    value: str = "temperature"
    order: str = "seq"

    @property
    def columns(self) -> list[str]:
        return [self.order, self.key, self.time, self.value]


READING_FIELDS = FieldMapping()


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Uses a range check to allow Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def is_usable(fields: FieldMapping = READING_FIELDS) -> Column:
    """Return true for rows with a non-null key and time and a finite value. The result is never null."""
    value = col(fields.value)
    return (
        isnotnull(fields.key)
        & isnotnull(fields.time)
        & value.isNotNull()
        & is_finite(value)
    )
