"""Tests comparing Spark expressions with plain Python. The malformed lines and bytes are synthetic."""

import csv
import io
import random
import struct
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from heatwire.functions import text
from heatwire.functions.time import floor_div, floor_to, in_seconds, to_instant
from heatwire.model import READING_SCHEMA
from heatwire.sources.decoding import find_invalid_lines, parse_csv, parse_readings
from tests.support import assert_rows_equal, create_df


def evaluate(spark, column_fn, values, sql_type):
    df = create_df(spark, [(value,) for value in values], f"x {sql_type}")
    return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()


def create_lines_df(spark, *lines):
    return create_df(spark, [(line,) for line in lines], "line string")


@pytest.mark.parametrize("separator", ["_", ".", "\\", "__", "😀"])
@given(texts=st.lists(st.text("a_.\\😀", max_size=6), min_size=30))
@example(texts=["a__b__", "_a", "__", "", "___"])
def test_split_drops_only_trailing_empty_tokens(spark, separator, texts):
    def split(value):
        tokens = value.split(separator)
        while value and tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    assert evaluate(
        spark, lambda x: text.split_text(x, separator), texts, "string"
    ) == list(map(split, texts))


def test_split_on_regex(spark):
    assert evaluate(
        spark, lambda x: text.split_text(x, "[-_]", regex=True), ["a-b_-"], "string"
    ) == [["a", "b"]]


@pytest.mark.parametrize("factor", [12, -7, 2**31 - 1])
@given(texts=st.lists(st.text(), min_size=30))
def test_hash_and_length_use_utf16_code_units(spark, factor, texts):
    def compute_hash_and_length(value):
        code_units = [
            unit for (unit,) in struct.iter_unpack(">H", value.encode("utf-16-be"))
        ]
        hash_value = factor * sum(
            unit * 31**power for power, unit in enumerate(reversed(code_units))
        )
        return [(hash_value + 2**31) % 2**32 - 2**31, len(code_units)]

    actual = evaluate(
        spark,
        lambda x: array(text.scaled_hash(x, factor), text.utf16_length(x)),
        texts,
        "string",
    )
    assert actual == list(map(compute_hash_and_length, texts))


def test_doubles_use_jvm_string_format(spark):
    expected = {
        32.0: "32.0",
        -0.0: "-0.0",
        0.001: "0.001",
        0.00099: "9.9E-4",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
    }
    expected |= {
        2e23: "2.0E23",
        -1e-100: "-1.0E-100",
        2.0**-44: "5.684341886080802E-14",
    }
    assert evaluate(spark, text.double_text, expected, "double") == list(
        expected.values()
    )


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    mantissas = [f"{rng.uniform(1, 10):.{rng.randrange(17)}f}" for _ in range(20_000)]
    values = [
        3.3414298161415086e25,
        *[float(f"{mantissa}e{rng.randint(-30, 30)}") for mantissa in mantissas],
    ]
    actual = evaluate(spark, text.double_text, values, "double")
    assert [
        (formatted, value)
        for formatted, value in zip(actual, values)
        if Decimal(formatted) != Decimal(repr(value))
    ] == []


@given(payloads=st.lists(st.binary(max_size=8), min_size=50))
@example(
    payloads=[
        b"",
        b"\xff",
        b"33.5\xb0C",
        b"\xe6\x8e",
        b"\xf0\x9f\x8c,",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ]
)
def test_invalid_utf8_is_replaced(spark, payloads):
    expected = [payload.decode(errors="replace") for payload in payloads]
    assert evaluate(spark, text.decode_utf8, payloads, "binary") == expected


def test_epoch_arithmetic_floors_positive_and_negative_values(spark):
    times = [-16, -15, -1, 0, 2, 3, 2**62 + 1]
    assert evaluate(spark, lambda x: floor_to(x, 15, 3), times, "bigint") == [
        (t - 3) // 15 * 15 + 3 for t in times
    ]
    assert evaluate(spark, lambda x: floor_div(x, 15), times, "bigint") == [
        t // 15 for t in times
    ]
    assert evaluate(spark, in_seconds, [10**11 - 1, 10**11 + 999], "bigint") == [
        10**11 - 1,
        10**8,
    ]


def test_to_instant_returns_null_for_out_of_range_epochs(spark):
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)
    times = [-1, 253402300799, 253402300800, 2**63 - 1]
    assert evaluate(spark, to_instant, times, "bigint") == [
        None,
        max_timestamp,
        None,
        None,
    ]
    assert evaluate(
        spark, lambda x: to_instant(x, "milliseconds"), [253402300799000], "bigint"
    ) == [max_timestamp]
    with pytest.raises(ValueError, match="unit"):
        to_instant(lit(0), "fortnights")


def test_parses_valid_lines(spark):
    expected_by_line = {
        "a,1,2.0,x": ("a", 1, 2.0),
        ", -7 , +.5e1 ": ("", -7, 5.0),
        '"a" ,+007,3.': ('"a" ', 7, 3.0),
        "a,-9223372036854775808,1e-999,": ("a", -(2**63), 0.0),
        "a," + "0" * 30 + "1,2": ("a", 1, 2.0),
    }
    assert_rows_equal(
        parse_readings(create_lines_df(spark, *expected_by_line), strict=True),
        expected_by_line.values(),
    )
    assert find_invalid_lines(create_lines_df(spark, *expected_by_line)).isEmpty()


def test_invalid_lines_report_first_matching_reason(spark):
    lines_by_reason = {
        "too_few_fields": ["", ",,,,", "a,1", "a,x,,"],
        "bad_time": [
            "a,1.5,2",
            "a,,2",
            "a,x,y",
            "a,9223372036854775808,2",
            "a,1 2,3",
            ",,,x",
        ],
        "bad_temperature": [
            "a,1,hot",
            "a,1,NaN",
            "a,1,1e309",
            "a,1,2f",
            "a,1,,x",
            "a,1, ",
            "a,1,2\t",
            "a,1,.",
        ],
    }
    expected = [
        (line, reason) for reason, lines in lines_by_reason.items() for line in lines
    ]
    lines_df = create_lines_df(spark, *[line for line, _ in expected])
    assert_rows_equal(find_invalid_lines(lines_df), expected)
    assert parse_readings(lines_df).isEmpty()


def test_strict_parsing_error_includes_invalid_line(spark):
    with pytest.raises(Exception, match=r"bad_temperature\): b,1,hot"):
        parse_readings(
            create_lines_df(spark, "a,1,2", "b,1,hot"), strict=True
        ).collect()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@given(ids=st.lists(st.text('a", \\\n#é', min_size=1), min_size=30))
@example(ids=['x""' * 20_000])
def test_parses_python_csv_writer_output(spark, quoting, ids):
    def to_csv_record(sensor):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow([sensor, 1, 2.5])
        return buffer.getvalue().removesuffix("\r\n")

    assert_rows_equal(
        parse_csv(create_lines_df(spark, *map(to_csv_record, ids)), READING_SCHEMA),
        [(sensor, 1, 2.5) for sensor in ids],
    )


def test_malformed_csv_records_are_skipped(spark):
    malformed_lines = [
        "a,1",
        "a,1,2,",
        ",1,2",
        '"",1,2',
        "a,1.0,2",
        "a,1,NaN",
        '"a,1,2',
        '"a"b,1,2',
        'a"b,1,2',
        "id,time,temp",
    ]
    assert parse_csv(create_lines_df(spark, *malformed_lines), READING_SCHEMA).isEmpty()


def test_csv_output_uses_minimal_quoting(spark):
    df = create_df(spark, [("a", 32.0), ('b,"c" ', 1e7)], "id string, temp double")
    assert_rows_equal(
        df.select(text.format_csv_record("id string, temp double")),
        [("a,32.0",), ('"b,""c"" ",1.0E7',)],
    )
