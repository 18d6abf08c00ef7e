"""Word counts over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwire.jobs.words import count_words, follow_frequent_words, follow_word_counts
from heatwire.operators.timeline import count
from heatwire.operators.words import explode_words_with_position, running_word_counts
from heatwire.plans.inputs import Backfill, read_table, export_text_files
from heatwire.plans.statements import split_text
from heatwire.sinks import Sink
from heatwire.sinks.files import SnapshotTable
from heatwire.streaming.job import Job
from heatwire.streaming.ordered import running_aggregates

_WORD_OCCURRENCES_SQL = f"""
    SELECT seq, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
    FROM (SELECT seq, {split_text("line", " ")} AS words FROM text_lines)"""


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each word in a folder of text files."""
    return count_words(spark, export_text_files(spark, tables, "text_lines"))


def word_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run a streaming word count and return the latest count for each word."""
    backfill = Backfill(spark, tables)
    backfill.over_text(
        "text_lines",
        lambda path: follow_word_counts(
            spark, path, backfill.log.append, backfill.checkpoint
        ),
    )
    return backfill.log.read_current("word")


WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS n FROM ({_WORD_OCCURRENCES_SQL}) GROUP BY word"
)


def running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Return every word occurrence with that word's running count."""
    return running_word_counts(read_table(spark, tables, "text_lines"))


def running_word_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run a streaming word count that emits an updated count per occurrence rather than per micro-batch."""

    def count_occurrences(lines_df: DataFrame, sink: Sink, checkpoint: str) -> Job:
        return running_aggregates(
            explode_words_with_position(lines_df),
            sink,
            checkpoint,
            ["word"],
            ["seq", "pos"],
            n=count(),
        )

    return Backfill(spark, tables).of_table("text_lines", count_occurrences).read()


RUNNING_WORD_COUNT_SQL = f"SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n FROM ({_WORD_OCCURRENCES_SQL})"


def approx_frequent_words_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate which words make up more than 0.1% of a text stream, using 2,000 counters."""
    backfill = Backfill(spark, tables)
    snapshot = SnapshotTable(spark, backfill.output)
    backfill.over_text(
        "text_lines",
        lambda path: follow_frequent_words(
            spark, path, snapshot.replace, backfill.checkpoint
        ),
    )
    return snapshot.read()
