"""Helpers for processing Arrow batches in tasks and converting them to Python values for UDFs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def find_group_starts(keys: pa.RecordBatch) -> np.ndarray:
    """Return candidate group start indices in a sorted batch: the first row, key changes and null keys."""
    is_boundary = np.zeros(keys.num_rows, dtype=bool)
    is_boundary[:1] = True
    for column in keys.columns:
        is_boundary[1:] |= (
            pc.not_equal(column[1:], column[:-1])
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
    return np.flatnonzero(is_boundary)


def ddl_to_arrow_struct(schema: str) -> pa.StructType:
    """Convert a DDL schema to an Arrow struct type. Requires a SparkSession, so call it on the driver."""
    return to_arrow_type(StructType.fromDDL(schema))


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, going through NumPy where that is lossless and much faster."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_numeric and column.null_count == 0):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def iter_row_tuples(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Iterate over equal-length columns as row tuples."""
    return zip(*map(python_values, columns))
