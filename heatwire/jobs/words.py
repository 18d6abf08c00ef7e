"""Word count jobs over directories of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwire.operators.words import word_counts, explode_words
from heatwire.sinks import Sink
from heatwire.sinks.files import PARQUET
from heatwire.sources.files import read_text_stream, read_text
from heatwire.streaming.frequent import track_frequent_items
from heatwire.streaming.job import Job, write_stream


def count_words(spark: SparkSession, text_path: str) -> DataFrame:
    """Count the occurrences of each word in a directory of text files."""
    return word_counts(read_text(spark, text_path))


def store_word_counts(spark: SparkSession, text_path: str, table_path: str) -> None:
    """Write the word counts for a directory of text files to a Parquet table."""
    PARQUET.write(count_words(spark, text_path), table_path)


def follow_word_counts(
    spark: SparkSession, text_path: str, sink: Sink, checkpoint: str
) -> Job:
    """Emit updated word counts as new text files arrive."""
    return write_stream(
        word_counts(read_text_stream(spark, text_path)), sink, checkpoint, "update"
    )


def follow_frequent_words(
    spark: SparkSession, text_path: str, sink: Sink, checkpoint: str, one_in: int = 1000
) -> Job:
    """As new text files arrive, emit the words whose share of all words seen so far exceeds ``1 / one_in``."""
    return track_frequent_items(
        explode_words(read_text_stream(spark, text_path)),
        "word",
        sink,
        checkpoint,
        one_in,
    )
