"""Exact deduplication using an extendible hash index on shared storage. No Python code runs on executors.

The leading bits of a text's hash select a directory slot, which points to a bucket covering a hash
range. The directory doubles until no bucket holds too many distinct hashes. Duplicates share a hash
and cannot be split this way, so a bucket with too many rows spreads them over overflow pages. Each
task processes a range of buckets, chains texts with the same hash, and compares them byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    conv,
    count,
    dense_rank,
    explode,
    expr,
    first,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from heatwire.llm.corpus import Stage, staging, text_or_empty
from heatwire.session import get_shuffle_parallelism
from heatwire.storage import create_workspace

# Caps the broadcast directory at about a million slots. Beyond this depth, buckets use overflow pages.
MAX_DEPTH = 20
_HASH_BITS = 60


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored under ``path`` as a ``directory`` table and an ``entries`` table with one row per document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        bucket_keys: int = 1024,
        hash_bits: int = _HASH_BITS,
    ) -> HashIndex:
        """Index all documents. Fewer ``hash_bits`` lengthen the collision chains but do not affect results."""
        index = cls(documents.sparkSession, path)
        hashed = _hash_documents(documents, hash_bits)
        with staging(index.spark) as stage:
            directory, depth = _grow_directory(hashed, bucket_keys, stage)
            metadata_cols = {"global_depth": lit(depth), "hash_bits": lit(hash_bits)}
            directory.withColumns(metadata_cols).write.parquet(f"{path}/directory")
            with_slot = hashed.withColumn(
                "slot", shiftright("hash", _HASH_BITS - depth)
            )
            _assign_chain_positions(
                with_slot.join(broadcast(directory), "slot", "left")
            ).write.parquet(f"{path}/entries")
        return index

    def directory(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/directory")

    def entries(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/entries")

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row."""
        entries = self.entries()
        join_keys = ["hash", "page", "link"]
        # Use only a text's first row on each page, which limits its window to one row per indexing task.
        text_window = Window.partitionBy("hash", "text")
        cross_page_stats = entries.where(
            (col("pages") > 1) & col("first_on_page")
        ).select(
            *join_keys,
            F.min("page_keep_id").over(text_window).alias("keep_id"),
            F.sum("page_copies").over(text_window).alias("copies"),
            first("page")
            .over(text_window.orderBy(asc_nulls_last("page_keep_id"), "page"))
            .alias("keep_page"),
        )
        return entries.join(cross_page_stats, join_keys, "left").select(
            "doc_id",
            coalesce("keep_id", "page_keep_id").alias("keep_id"),
            coalesce("copies", "page_copies").alias("group_size"),
            (
                col("first_on_page") & (col("page") == coalesce("keep_page", "page"))
            ).alias("kept"),
            "text_sha256",
        )

    def lookup(self, documents: DataFrame) -> DataFrame:
        """Return each new document's ``doc_id``, whether its text is ``indexed`` and, if so, its ``keep_id``."""
        entries_by_text = self.entries().where("first_on_page").groupBy("hash", "text")
        indexed_texts = entries_by_text.agg(
            F.min("page_keep_id").alias("keep_id"), count("*").alias("pages")
        )
        joined = _hash_documents(documents, self.directory().first().hash_bits).join(
            indexed_texts, ["hash", "text"], "left"
        )
        return joined.select("doc_id", isnotnull("pages").alias("indexed"), "keep_id")


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group duplicate texts and mark the smallest ``doc_id`` in each group as kept. Return ``HashIndex.members``.

    Null and empty texts form one group, and texts are compared in full regardless of length. Exactly
    one row per group is kept, even with duplicate rows or ids. A null id is kept only if its group has
    no non-null id. Extra columns are ignored, and an empty input produces no rows.
    """
    return HashIndex.build(
        documents, create_workspace(documents.sparkSession).path
    ).members()


def _hash_documents(documents: DataFrame, hash_bits: int) -> DataFrame:
    # Skip single spaces: they are already normalized, and matching them would cost one replacement per word.
    normalized_text = regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " ")
    digests = documents.select("doc_id", normalized_text.alias("text")).withColumn(
        "text_sha256", sha2("text", 256)
    )
    hash_prefix = conv(substring("text_sha256", 1, _HASH_BITS // 4), 16, 10).cast(
        "long"
    )
    return digests.withColumn(
        "hash", hash_prefix.bitwiseAND(-1 << (_HASH_BITS - hash_bits))
    )


def _grow_directory(
    hashed: DataFrame, bucket_keys: int, stage: Stage
) -> tuple[DataFrame, int]:
    """Build the directory (``slot``, ``local_depth``, ``bucket``, ``pages``) and return it with its global depth."""
    by_prefix = (
        hashed.groupBy("hash")
        .count()
        .groupBy(shiftright("hash", _HASH_BITS - MAX_DEPTH).alias("cell"))
    )
    prefix_counts = stage(
        by_prefix.agg(count("*").alias("keys"), F.sum("count").alias("rows"))
    )
    min_buckets = (prefix_counts.agg(F.sum("keys")).first()[0] or 0) // bucket_keys
    depth = min(max(min_buckets.bit_length() - 1, 0), MAX_DEPTH)
    slots = hashed.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    needs_split = col("keys") > bucket_keys
    while True:
        slots = slots.withColumn("bucket", _bucket_range_start(depth))
        with_bucket = prefix_counts.withColumn(
            "slot", shiftright("cell", MAX_DEPTH - depth)
        ).join(broadcast(slots), "slot")
        bucket_sizes = with_bucket.groupBy("bucket").agg(
            F.sum("keys").alias("keys"), F.sum("rows").alias("rows")
        )
        directory = stage(
            slots.join(broadcast(bucket_sizes), "bucket", "left").fillna(0)
        )
        if depth == MAX_DEPTH or directory.where(needs_split).isEmpty():
            break
        child_slots = explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot")
        slots = directory.select(
            child_slots,
            (col("local_depth") + needs_split.cast("int")).alias("local_depth"),
        )
        depth += 1
    num_pages = least(
        floor(col("rows") / (2 * bucket_keys)) + 1,
        lit(get_shuffle_parallelism(hashed.sparkSession)),
    )
    return (
        directory.select("slot", "local_depth", "bucket", num_pages.alias("pages")),
        depth,
    )


def _bucket_range_start(depth: int) -> Column:
    """Return a slot's bucket id: its range start in ``MAX_DEPTH`` bits, which is stable as the directory doubles."""
    return expr(
        f"shiftleft(shiftright(slot, {depth} - local_depth), {MAX_DEPTH} - local_depth)"
    )


def _assign_chain_positions(entries: DataFrame) -> DataFrame:
    """Repartition by bucket and page, then number each hash's distinct texts within a page as ``link``."""
    num_partitions = get_shuffle_parallelism(entries.sparkSession)
    # Salt with the input partition id so that even identical rows can be spread across pages.
    with_page = entries.withColumn(
        "page", pmod(xxhash64("doc_id", "hash", spark_partition_id()), "pages")
    )
    partition_id = pmod(
        shiftright(col("bucket") * num_partitions, MAX_DEPTH) + col("page"),
        lit(num_partitions),
    ).cast("int")
    partitioned = with_page.withColumn("owner", partition_id).repartitionById(
        num_partitions, "owner"
    )
    chain_keys = ["hash", "owner", "page"]
    text_window = Window.partitionBy(*chain_keys, "text").orderBy(
        asc_nulls_last("doc_id")
    )
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_page_stats = partitioned.withColumns(
        {
            "first_on_page": row_number().over(text_window) == 1,
            "page_keep_id": F.min("doc_id").over(unbounded_window),
            "page_copies": count("*").over(unbounded_window),
        }
    )
    ranked = with_page_stats.withColumn(
        "link", dense_rank().over(Window.partitionBy(*chain_keys).orderBy("text"))
    )
    return ranked.withColumn("text", when(col("first_on_page"), col("text"))).drop(
        "slot", "local_depth", "owner"
    )
