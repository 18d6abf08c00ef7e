"""Strict parsing of numbers and CSV fields. Every function returns null for input that it rejects.

Spark's built-in casts and CSV reader accept ``NaN``, ``1d``, hexadecimal numbers and stray quotes,
all of which indicate corrupt data in a sensor feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from heatwire.model import is_finite

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(is_finite(number) & text.rlike(_DECIMAL_PATTERN), number)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    match data_type:
        case StringType():
            return text
        case LongType():
            return parse_long(text)
        case DoubleType():
            return parse_double(text)
        case _:
            return text.try_cast(data_type)


def split_csv_fields(record: Column, width: int) -> Column:
    """Split a single CSV record of exactly ``width`` fields into an array, preserving quotes."""
    is_valid = record.rlike(r"\A" + ",".join([_CSV_FIELD_PATTERN] * width) + r"\z")
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(
        is_valid,
        when(record.contains('"'), quoted_fields).otherwise(split(record, ",")),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
