"""Archive web pages as WARC with payload deduplication, and list the contents of an archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    isnotnull,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    when,
)

from heatwire.llm.corpus import to_utf8_bytes, staging, with_origin_partition
from heatwire.llm.warc_source import read_warc, write_warc
from heatwire.storage import materialize

_PAGE_ID_HEADER = "Page-ID"
_DIGEST_PREFIX = "sha256:"
# The WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 100) -> None:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is
    written as a response and the rest as revisits that refer to it. Smaller payloads are always responses.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Large pages are not
    truncated. Null ids sort last. Tied ids and duplicate rows each get a record, with exactly one response
    per deduplicated payload. Extra columns are ignored, and empty input produces an empty directory.
    """
    payloads = pages.select(
        col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    with staging(pages.sparkSession) as stage:
        by_digest = payloads.where(length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        duplicates = stage(
            by_digest.agg(
                F.min("page_id").alias("first_id"), count("*").alias("n")
            ).where("n > 1")
        )
        joined_df = payloads.join(duplicates, "digest", "left")
        has_min_id = isnotnull("n") & col("page_id").eqNullSafe(col("first_id"))
        other_pages = joined_df.where(~has_min_id).withColumn("revisit", isnotnull("n"))
        write_warc(
            _to_warc_records(
                other_pages.unionByName(_break_ties(joined_df.where(has_min_id)))
            ),
            path,
        )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page.

    Columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Size and SHA-256 are computed from the stored payload. A revisit inherits them from the original
    response, whose ``page_id`` is given in ``refers_to``. Only the headers of revisits are read.
    """
    page_cols = [
        col("headers")[_PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        col("target_uri").alias("url"),
    ]
    payload_cols = [
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    raw_responses = read_warc(spark, path).where("record_type = 'response'")
    responses = materialize(
        raw_responses.select(*page_cols, *payload_cols, "record_type", "record_id")
    )
    originals = responses.groupBy("record_id", "payload_bytes", "payload_digest")
    revisits = read_warc(spark, path, payloads=False).where("record_type = 'revisit'")
    revisits = revisits.select(
        *page_cols, "record_type", col("refers_to").alias("record_id")
    )
    resolved_revisits = revisits.join(
        originals.agg(F.min("page_id").alias("refers_to")), "record_id", "left"
    )
    pages = resolved_revisits.unionByName(responses, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _break_ties(candidates: DataFrame) -> DataFrame:
    """Mark all but one of the rows tied for a payload's smallest id as ``revisit``.

    Rows are ranked within each source partition, and only the first from each is ranked globally.
    This avoids skew when many duplicates have the same id or a null id.
    """
    is_duplicate = (
        row_number().over(Window.partitionBy("digest", "origin").orderBy("url")) > 1
    )
    locally_ranked_df = with_origin_partition(candidates).withColumn(
        "origin", when(is_duplicate, col("origin"))
    )
    return locally_ranked_df.withColumn(
        "revisit", isnotnull("origin") | is_duplicate
    ).drop("origin")


def _to_warc_records(pages: DataFrame) -> DataFrame:
    is_revisit = col("revisit")
    response_id = _record_id(col("digest"))
    headers = {
        _PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    return pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(~is_revisit & isnotnull("n"), response_id).alias("record_id"),
        when(is_revisit, response_id).alias("refers_to"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        concat(lit(_DIGEST_PREFIX), "digest").alias("payload_digest"),
        create_map(
            *(part for name, value in headers.items() for part in (lit(name), value))
        ).alias("headers"),
        lit("text/html; charset=utf-8").alias("payload_type"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(digest: Column) -> Column:
    """Derive a version 8 UUID from the payload digest, so a response and its revisits compute the same id."""
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
