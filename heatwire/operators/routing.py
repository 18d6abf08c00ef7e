"""Stateless filtering, projection and routing for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    isnan,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from heatwire.functions.text import split_text, utf16_length
from heatwire.model import READING_FIELDS, FieldMapping

HIGH_TEMPERATURE = 30.0

Condition = Column | str | Callable[[DataFrame], Column]


def keep(rows: DataFrame, *conditions: Condition) -> DataFrame:
    """Return the rows matching all conditions, each a Column, a SQL expression or a function of the DataFrame."""
    for condition in conditions:
        rows = rows.where(
            condition if isinstance(condition, Column | str) else condition(rows)
        )
    return rows


def is_above(threshold: float, fields: FieldMapping = READING_FIELDS) -> Column:
    """Check whether the value is strictly above the threshold. Excludes NaN, which Spark orders above all numbers."""
    return (col(fields.value) > threshold) & ~isnan(fields.value)


def classify_level(
    threshold: float = HIGH_TEMPERATURE, fields: FieldMapping = READING_FIELDS
) -> Column:
    """Label values above the threshold as ``high`` and all others as ``low``."""
    return when(is_above(threshold, fields), "high").otherwise("low")


def reshape(rows: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select ``columns``, plus renamed columns given as ``new_name="old_name"``."""
    return rows.select(
        *columns,
        *[col(old_name).alias(new_name) for new_name, old_name in aliases.items()],
    )


def query_view(rows: DataFrame, name: str, sql: str, **parameters) -> DataFrame:
    """Register the rows as a temporary view and run a SQL query, binding ``:named`` parameters."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.sql(sql, args=parameters)


def with_derived_column(
    rows: DataFrame, name: str, func: Callable[..., Column], *inputs: str
) -> DataFrame:
    """Add a column computed by applying a scalar function to the ``inputs`` columns."""
    return rows.withColumn(name, func(*map(col, inputs)))


def expand(rows: DataFrame, func: Callable[..., Column], *inputs: str) -> DataFrame:
    """Lateral join each row with a table function that returns an array of structs.

    ``pos`` is the zero-based array index. Rows with a null or empty result are dropped.
    """
    exploded = posexplode(func(*map(col, inputs))).alias("pos", "_produced")
    return rows.select("*", exploded).select("*", "_produced.*").drop("_produced")


def split_with_lengths(separator: str) -> Callable[[Column], Column]:
    """Return a table function that splits text into structs of ``word`` and ``word_length``."""

    def build_word_struct(word: Column) -> Column:
        return struct(word.alias("word"), utf16_length(word).alias("word_length"))

    return lambda text: transform(split_text(text, separator), build_word_struct)


class Branches:
    """A DataFrame split into named branches. ``tags`` is an array column of each row's branch names."""

    def __init__(self, rows: DataFrame, tags: Column):
        self._rows = rows
        self._tags = tags

    def select(self, *names: str) -> DataFrame:
        """Return the union of the named branches in a single scan, with the branch name in ``tag``.

        A row appears once for each selected branch it belongs to. Names that match no rows are ignored.
        """
        candidates_df = self._rows.withColumn("tag", explode(lit(list(names))))
        return candidates_df.where(array_contains(self._tags, col("tag")))


def merge(*branches: DataFrame) -> DataFrame:
    """Union all branches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), branches
    )


def build_status_feed(
    rows: DataFrame,
    threshold: float = HIGH_TEMPERATURE,
    fields: FieldMapping = READING_FIELDS,
) -> DataFrame:
    """Label each row as ``warning`` or ``healthy`` in a single scan. The value is null for healthy rows."""
    is_warning = is_above(threshold, fields)
    return rows.select(
        fields.order,
        fields.key,
        when(is_warning, col(fields.value)).alias(fields.value),
        when(is_warning, "warning").otherwise("healthy").alias("status"),
    )
