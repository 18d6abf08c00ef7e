"""Shared helpers for keying documents, joining results back to them and staging intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from heatwire.session import unless_set
from heatwire.storage import Folder, scratch

# Non-null composite key that identifies and orders documents, even when ids are null or duplicated.
DOCUMENT_KEY = ["key_id", "key_hash"]

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def key_columns(*extra_hash_cols: Column) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns: the document id, and a hash of the text and any ``extra_hash_cols``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("key_id"),
        xxhash64(isnull("doc_id"), text_or_empty(), *extra_hash_cols).alias("key_hash"),
    ]


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select the input that most tasks expect: ``DOCUMENT_KEY``, ``doc_id`` and the text bytes as ``data``."""
    return documents.select(
        *key_columns(), col("doc_id").cast("long"), to_utf8_bytes().alias("data")
    )


def to_keyed_rows(documents: DataFrame, *extra_hash_cols: Column) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and the full row as a ``document`` struct."""
    return documents.select(
        *key_columns(*extra_hash_cols), struct("*").alias("document")
    )


def with_origin_partition(rows: DataFrame) -> DataFrame:
    """Add the input partition id as ``origin``, a salt that can spread even identical rows across partitions."""
    return rows.withColumn("origin", spark_partition_id())


def shuffle_hash_join(
    texts: DataFrame, annotations: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join text rows to a narrow table of annotations using a shuffle hash join.

    Annotations grow with the corpus, so they are never broadcast. Each task builds a hash table
    from its partition of the annotations, which avoids sorting the texts.
    """
    return texts.join(annotations.hint("shuffle_hash"), on, how)


def apply_text_edits(report: DataFrame) -> DataFrame:
    """Return the original rows from a report's ``document`` struct with its edited ``text`` applied.

    Edited rows have ``n_chars`` updated if that column exists, and are dropped if the new text is
    blank. Unedited rows are returned unchanged, including those with null text.
    """
    is_unchanged = col("text") == text_or_empty("document.text")
    document_schema = report.schema["document"].dataType
    edited = col("document").withField("text", col("text"))
    if "n_chars" in document_schema.names:
        edited = edited.withField(
            "n_chars", length("text").cast(document_schema["n_chars"].dataType)
        )
    output_rows = when(is_unchanged, array("document")).when(
        col("text").rlike(r"\S"), array(edited)
    )
    # Use a generator because a filter would be pushed below the edit, evaluating the edit twice.
    return report.select(inline(output_rows))


class Stage:
    """Materializes a DataFrame by writing it to shared storage and reading it back. See :func:`staging`."""

    def __init__(self, folder: Folder, exit_stack: ExitStack):
        self._folder = folder
        self._at_exit = exit_stack

    def __call__(self, rows: DataFrame) -> DataFrame:
        path = self._folder / uuid.uuid4().hex
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def bucketed(self, rows: DataFrame, key: str) -> DataFrame:
        """Stage rows already partitioned by ``key`` as a bucketed table, so joins on ``key`` do not reshuffle it."""
        spark = rows.sparkSession
        table_name = f"heatwire_{uuid.uuid4().hex}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), max_buckets
        )
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=self._folder / table_name
        )
        self._at_exit.callback(spark.sql, f"DROP TABLE {table_name}")
        return spark.table(table_name)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :class:`Stage` whose intermediate tables are deleted when the context exits.

    Staged tables survive executor loss, so their upstream shuffle files are cleaned up immediately.
    """
    with scratch(spark) as folder, unless_set(
        spark, _SHUFFLE_CLEANUP_CONF
    ), ExitStack() as exit_stack:
        yield Stage(folder, exit_stack)
