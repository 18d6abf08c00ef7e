"""Word counts over a DataFrame with a ``line`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode

from heatwire.functions.text import split_text
from heatwire.operators.timeline import count, running


def explode_words(lines_df: DataFrame) -> DataFrame:
    """Return one ``word`` row per occurrence, splitting only on spaces and preserving case and punctuation."""
    return lines_df.select(explode(_split_line()).alias("word"))


def word_counts(lines_df: DataFrame) -> DataFrame:
    """Count the occurrences of each word as ``n``. Supports batch and streaming DataFrames."""
    return explode_words(lines_df).groupBy("word").agg(F.count("*").alias("n"))


def explode_words_with_position(lines_df: DataFrame, order: str = "seq") -> DataFrame:
    """Return each ``word`` occurrence with its line's arrival order and its position in the line, ``pos``."""
    return lines_df.select(order, posexplode(_split_line()).alias("pos", "word"))


def running_word_counts(lines_df: DataFrame, order: str = "seq") -> DataFrame:
    """Return each word occurrence with that word's running count, ``n``."""
    return running(
        explode_words_with_position(lines_df, order),
        ["word"],
        [order, "pos"],
        n=count(),
    )


def _split_line() -> Column:
    return split_text(col("line"), " ")
