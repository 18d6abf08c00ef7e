"""Wrap Python functions as Arrow UDFs, for logic that built-in expressions cannot handle.

Sensor columns have low cardinality, so the function is called once per distinct value in each Arrow
batch and must be deterministic. Null inputs return null without calling the function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from heatwire.functions.arrow import ddl_to_arrow_struct, python_values


def make_scalar_udf(func: Callable, return_type: str) -> Callable[[Column], Column]:
    """Create a single-argument UDF with the given SQL return type. It can be passed to ``spark.udf.register``."""
    arrow_type = ddl_to_arrow_struct(f"result {return_type}")[0].type

    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        results = [func(value) for value in python_values(encoded.dictionary)]
        return pa.array(results, arrow_type).take(encoded.indices)

    return arrow_udf(apply, return_type)


def make_predicate_udf(func: Callable[..., bool]) -> Callable[[Column], Column]:
    """Create a boolean UDF from a single-argument predicate."""
    return make_scalar_udf(func, "boolean")


def make_table_function(
    func: Callable[..., Iterable[tuple]], columns: str
) -> Callable[[Column], Column]:
    """Create a UDF that maps a value to an array of zero or more rows with the DDL schema ``columns``."""
    return make_scalar_udf(lambda value: list(func(value)), f"array<struct<{columns}>>")
