"""Plans that apply user-defined scalar, table and aggregate functions."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from heatwire.functions.aggregates import Mean
from heatwire.functions.text import scaled_hash
from heatwire.functions.user import make_scalar_udf, make_table_function
from heatwire.operators.changelog import build_changelog
from heatwire.operators.routing import (
    with_derived_column,
    expand,
    split_with_lengths,
    reshape,
)
from heatwire.plans import statements as sql
from heatwire.plans.inputs import read_parsed_readings, read_valid_readings


def hash_sensor_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Hash each reading's id and multiply the hash by 12, using a parameterised scalar function."""
    return with_derived_column(
        read_parsed_readings(spark, tables).select("seq", "id"),
        "id_hash",
        partial(scaled_hash, factor=12),
        "id",
    )


def hash_sensor_ids_in_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the id hash with a registered Python UDF called from SQL."""

    def hash_id(text: str, factor: int) -> int:
        code_units = memoryview(text.encode("utf-16")).cast("H")[1:]
        return ctypes.c_int32(
            factor * reduce(lambda acc, unit: (31 * acc + unit) % 2**32, code_units, 0)
        ).value

    spark.udf.register("id_hash", make_scalar_udf(partial(hash_id, factor=12), "int"))
    return spark.sql(
        "SELECT seq, id, id_hash(id) AS id_hash FROM {readings}",
        readings=read_parsed_readings(spark, tables),
    )


ID_HASHES_SQL = f"""
    SELECT seq, id, ((12 * hashed + 2147483648) % 4294967296 - 2147483648)::INT AS id_hash
    FROM (
        SELECT seq, id, list_reduce(
            flatten([if(c < 65536, [c], [55232 + c // 1024, 56320 + c % 1024])
                     FOR c IN [unicode(id[i + 1])::BIGINT FOR i IN range(length(id))]]),
            lambda h, unit: (31 * h + unit) % 4294967296, 0::BIGINT) AS hashed
        FROM ({sql.PARSED_READINGS})
    )"""


def split_sensor_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each reading's id into tokens and their lengths, using a table function."""
    return expand(
        read_parsed_readings(spark, tables).select("seq", "id"),
        split_with_lengths(separator="_"),
        "id",
    )


def split_sensor_ids_in_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each id into tokens with a registered Python generator called from a SQL lateral view."""

    def split_id(text: str, separator: str) -> Iterator[tuple[int, str, int]]:
        if (trimmed := text.rstrip(separator)) or not text:
            for pos, word in enumerate(trimmed.split(separator)):
                yield pos, word, len(word.encode("utf-16-le")) // 2

    output_schema = "pos int, word string, word_length int"
    spark.udf.register(
        "id_pieces",
        make_table_function(partial(split_id, separator="_"), output_schema),
    )
    statement = "SELECT seq, id, piece.* FROM {readings} LATERAL VIEW inline(id_pieces(id)) piece"
    return spark.sql(statement, readings=read_parsed_readings(spark, tables))


ID_TOKENS_SQL = rf"""
    SELECT *, length(regexp_replace(word, '[^\x00-\x{{FFFF}}]', '..', 'g'))::INT AS word_length
    FROM (
        SELECT seq, id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
        FROM (SELECT seq, id, {sql.split_text("id", "_")} AS words FROM ({sql.PARSED_READINGS}))
    )"""


def mean_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Build the changelog of each sensor's running mean from historical readings, to bootstrap a consumer."""
    return reshape(
        build_changelog(read_valid_readings(spark, tables), Mean()),
        "seq",
        "id",
        "is_add",
        avg_temperature="mean",
    )


STORED_MEAN_CHANGES_SQL = sql.mean_changes(sql.VALID_READINGS)
