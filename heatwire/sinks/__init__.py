"""Output sinks. Every write takes a micro-batch id and is idempotent."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

# Called with a micro-batch DataFrame and its batch id.
Sink = Callable[[DataFrame, int], None]


class AppendTable(Protocol):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int, /) -> None:
        """Append the rows, unless this micro-batch has already been written."""


class KeyedTable(Protocol):
    """A table of current values keyed by sensor id."""

    def upsert(self, changes_df: DataFrame, batch_id: int, /) -> None:
        """Update the rows of existing ids and insert rows for new ids."""
