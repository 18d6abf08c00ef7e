"""Queries that run each operator with its production parameters on a full table from a Parquet directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, crc32, lit, sha2, size

from heatwire.llm.exact_dedup import find_exact_duplicates
from heatwire.llm.licenses import scan_licenses
from heatwire.llm.line_dedup import dedup_lines
from heatwire.llm.near_dedup import cluster_near_duplicates
from heatwire.llm.packing import pack_documents
from heatwire.llm.quality import assess_quality
from heatwire.llm.sentence_pieces import encode_documents
from heatwire.llm.substring_dedup import remove_repeated_passages
from heatwire.llm.token_files import read_token_files, write_token_files
from heatwire.llm.tokenizing import get_tokenizer_path
from heatwire.llm.web_archive import archive_pages, read_archived_pages
from heatwire.storage import create_workspace


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ``documents`` table from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, tables)).drop("document")


def near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and weighted Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_documents(spark, tables))


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose texts match after collapsing whitespace, and flag the one to keep per group."""
    return find_exact_duplicates(read_documents(spark, tables))


EQUAL_TEXT_GROUPS_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normal WINDOW copies AS (PARTITION BY text)
"""


def sentence_piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    return encode_documents(
        read_documents(spark, tables), get_tokenizer_path("piece_bpe_32k.model")
    )


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files, using revisit records for duplicate payloads, and read the records back."""
    path = create_workspace(spark).path
    archive_pages(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archived_pages(spark, path).drop("url")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id, payload_bytes >= 100
        AND row_number() OVER (PARTITION BY payload_digest ORDER BY page_id NULLS LAST) > 1 AS revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
       if(revisit, first_id, NULL) AS refers_to
FROM ranked
"""


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each document's license notices and identifier tags, and derive the resulting license terms."""
    return scan_licenses(read_documents(spark, tables))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's word and repetition counts, and apply the base quality rules and outlier check."""
    return assess_quality(read_documents(spark, tables))


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 200-byte substrings, and hash the remainder."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_documents(spark, tables)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to flat files of byte-level BPE ids, and return each one's offset, length and checksum."""
    path = create_workspace(spark).path
    write_token_files(
        read_documents(spark, tables),
        path,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position of each document chunk within packed 4096-token training sequences."""
    return pack_for_training(read_documents(spark, tables)).drop("ids")


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences using the word-level BPE vocabulary."""
    return pack_documents(
        documents, get_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096
    )
