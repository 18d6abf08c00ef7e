"""Parse text lines into typed rows. All functions support batch and streaming DataFrames with a ``line`` column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    raise_error,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from heatwire.functions.parsing import (
    split_csv_fields,
    parse_as,
    parse_double,
    parse_long,
    unquote,
)
from heatwire.functions.text import split_text
from heatwire.functions.time import to_instant


def parse_readings(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``id,epoch_s,temperature`` lines into three columns, dropping ``line`` and preserving other columns.

    Lines are split on commas with no quote handling. The id is kept verbatim and extra fields are
    ignored. Malformed lines are dropped, or fail the job if ``strict`` is set.
    """
    is_valid = _is_valid_reading()
    if strict:
        parse_error = raise_error(
            format_string(
                "bad sensor line (%s): %s", _parse_error_reason(), col("line")
            )
        )
        is_valid = when(is_valid, True).otherwise(parse_error)
    return _with_parsed_fields(lines_df).where(is_valid).drop("line")


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the original rows that :func:`parse_readings` rejects, with an added ``reason`` column."""
    return (
        _with_parsed_fields(lines_df)
        .where(~_is_valid_reading())
        .select(*lines_df.columns, _parse_error_reason().alias("reason"))
    )


def parse_csv(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each line as a single RFC 4180 record, replacing ``line`` with the columns in ``schema``.

    Lines with the wrong field count, an empty field or a type mismatch are dropped.
    """
    struct_type = StructType.fromDDL(schema)
    fields = col("_fields")
    parsed_cols = {
        field.name: parse_as(
            nullif(unquote(get(fields, index)), lit("")), field.dataType
        )
        for index, field in enumerate(struct_type)
    }
    split_df = lines_df.withColumn(
        "_fields", split_csv_fields(col("line"), len(struct_type))
    ).drop("line")
    return (
        _evaluate_once(split_df, parsed_cols)
        .drop("_fields")
        .dropna(subset=struct_type.names)
    )


def with_event_time(
    df: DataFrame, time: str = "epoch_s", unit: str = "seconds", disorder_s: int = 1
) -> DataFrame:
    """Add ``event_time`` from an epoch column, with a watermark that tolerates ``disorder_s`` seconds of lateness.

    Spark treats a row exactly at the watermark as late, so the delay is extended by one millisecond.
    """
    timestamped_df = df.withColumn("event_time", to_instant(col(time), unit))
    return timestamped_df.withWatermark(
        "event_time", f"{disorder_s} seconds 1 millisecond"
    )


def with_processing_time(df: DataFrame, name: str = "pt") -> DataFrame:
    """Add a processing-time column. All rows in a micro-batch get the same timestamp."""
    return df.withColumn(name, current_timestamp())


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    fields = col("_fields")
    parsed_cols = {
        "id": fields[0],
        "epoch_s": parse_long(get(fields, 1)),
        "temperature": parse_double(get(fields, 2)),
    }
    return _evaluate_once(
        lines_df.withColumn("_fields", split("line", ",", 4)), parsed_cols
    ).drop("_fields")


def _is_valid_reading() -> Column:
    return isnotnull("epoch_s") & isnotnull("temperature")


def _parse_error_reason() -> Column:
    has_required_fields = size(split_text(col("line"), ",")) >= 3
    field_error = when(isnull("epoch_s"), "bad_time").otherwise("bad_temperature")
    return when(has_required_fields, field_error).otherwise("too_few_fields")


def _evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a generator so that downstream filters do not re-evaluate the parsing expressions."""
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(record)))
