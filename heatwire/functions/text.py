"""String expressions with JVM-compatible splitting, length, hashing and number formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    encode,
    format_string,
    java_method,
    lit,
    make_valid_utf8,
    octet_length,
    rtrim,
    shiftleft,
    shiftright,
    split,
    struct,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

# Spark CSV options that escape quotes by doubling them and preserve whitespace.
RFC_4180_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Text format of a reading in archives and relayed messages: id, epoch seconds, temperature.
READING_TEXT_FORMAT = "SourceReading(%s,%s,%s)"


def split_text(text: Column, separator: str, regex: bool = False) -> Column:
    """Split on ``separator``, keeping leading and interior empty strings but dropping trailing ones.

    Empty input returns one empty string, and input containing only separators returns an empty array.
    """
    pattern = separator if regex else re.escape(separator)
    if len(separator) == 1 and not regex:
        trimmed = rtrim(text, lit(separator))
        return when((trimmed == "") & (text != ""), array()).otherwise(
            split(trimmed, pattern)
        )
    parts = split(text, pattern)
    non_empty_positions = transform(
        parts, lambda part, index: when(part != "", index + 1).otherwise(0)
    )
    return when(text == "", parts).otherwise(
        F.slice(parts, 1, array_max(non_empty_positions))
    )


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Surrogate pairs, such as most emoji, count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def scaled_hash(text: Column, factor: int) -> Column:
    """Return Java's ``String.hashCode`` multiplied by ``factor``, with 32-bit wraparound."""
    hash_code = java_method(lit("java.util.Objects"), lit("hashCode"), text).cast(
        "bigint"
    )
    wrapped = shiftright(shiftleft(hash_code * (factor % 2**32), 32), 32)
    return when(text.isNotNull(), wrapped.cast("int"))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def double_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string: ``32.0``, or ``1.0E7`` for very large or small values.

    Before Java 19, the JVM prints extra digits for some values in scientific notation, such as
    ``1.9999999999999998E23`` for 2e23. Values in that notation use the exact writer in Spark's bundled Jackson.
    """
    shortest = java_method(
        lit("com.fasterxml.jackson.core.io.NumberOutput"),
        lit("toString"),
        value,
        lit(True),
    )
    return when(~F.abs(value).between(1e-3, 1e7), shortest).otherwise(
        value.cast("string")
    )


def format_reading(sensor_id: Column, epoch_s: Column, temperature: Column) -> Column:
    """Format a reading as a single text record."""
    return format_string(
        READING_TEXT_FORMAT, sensor_id, epoch_s, double_text(temperature)
    )


def format_csv_record(schema: str) -> Column:
    """Format the columns in ``schema`` as an RFC 4180 record with minimal quoting and no line terminator."""
    columns = [
        (
            double_text(col(field.name))
            if field.dataType == DoubleType()
            else col(field.name).cast(field.dataType)
        )
        for field in StructType.fromDDL(schema)
    ]
    return to_csv(struct(*columns), RFC_4180_OPTIONS)
