"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. Texts that agree on a band of consistent weighted samples share
an LSH bucket, and a cluster is a connected component of the in-bucket pairs whose exact weighted Jaccard
similarity meets the threshold. Buckets are neither capped nor expanded into all pairs:

1. Compare each text with one pivot, the most central text in its buckets. This links most of a
   near-duplicate cluster of any size in linear time.
2. In buckets that still span several clusters, prune texts with too little overlap with other clusters.
3. Compare the remaining texts within bucket shards, which links clusters that have no central text.
4. In multi-shard buckets, compare texts still outside the largest cluster with the whole bucket,
   in size-bounded tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    first,
    inline,
    isnull,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from heatwire.functions.arrow import Batches
from heatwire.llm.blocks import BLOCK_BYTES, iter_text_blocks
from heatwire.llm.components import connected_components
from heatwire.llm.corpus import (
    DOCUMENT_KEY,
    Stage,
    shuffle_hash_join,
    key_columns,
    to_keyed_rows,
    staging,
    text_or_empty,
)
from heatwire.llm.shingles import TfIdfWeighting, fit_tfidf_weighting
from heatwire.llm.similarity_links import compute_overlap_bounds, verify_candidate_pairs
from heatwire.llm.weighted_sampling import compute_band_hashes, compute_weighted_minhash
from heatwire.storage import materialize


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, a pair becomes a candidate with probability 0.9993 at a similarity of 0.8, and
    0.99999 at 0.85. Shingles in at most ``rare_texts`` distinct texts, or a ``rare_share`` fraction of them,
    get the maximum IDF weight. ``shard_texts`` and ``tile_bytes`` only affect performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 6
    rare_texts: int = 32
    rare_share: float = 0.002
    shard_texts: int = 256
    tile_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        counts = (
            self.shingle_words,
            self.bands,
            self.samples_per_band,
            self.rare_texts,
            self.shard_texts,
        )
        if min(*counts, self.tile_bytes) < 1:
            raise ValueError("counts and sizes must be positive")


def cluster_near_duplicates(
    documents: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` (its row count),
    and ``kept`` (true for its first document).

    Null and empty texts form one cluster, other texts without words match only exact duplicates, and
    long texts are never truncated. Null ids sort last, so ``class_id`` is null only if every id in the
    cluster is null. Rows with the same id and text are one document and get the same result. Extra
    columns are ignored, and empty input returns no rows.
    """
    keyed = documents.select(
        "doc_id", struct(*key_columns()).alias("key"), _digest(text_or_empty())
    )
    clustered = keyed.join(
        _cluster_distinct_texts(documents, matching), "digest", "left"
    )
    return clustered.select(
        "doc_id", "class_id", "class_size", (col("key") == col("keeper")).alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return only the first row of each ``cluster_near_duplicates`` cluster, with all input columns."""
    canonical_keys = (
        _cluster_distinct_texts(documents, matching)
        .where("first = keeper")
        .select("keeper.*")
    )
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(isnull("document.text"))
    )
    deduplicated = (
        to_keyed_rows(documents).withColumn("repeat", row_number).where("repeat = 1")
    )
    return deduplicated.join(canonical_keys, DOCUMENT_KEY, "left_semi").select(
        "document.*"
    )


def _cluster_distinct_texts(
    documents: DataFrame, matching: NearDedupConfig
) -> DataFrame:
    """Return each distinct text's ``digest``, ``first`` document key, and its cluster's canonical key (``keeper``)."""
    by_digest = documents.groupBy(_digest(text_or_empty())).agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first(text_or_empty()).alias("text"),
    )
    distinct_texts = by_digest.select(
        monotonically_increasing_id().alias("node"),
        struct(*key_columns()).alias("first"),
        make_valid_utf8("text").cast("binary").alias("data"),
        *("digest", "doc_id", "copies"),
    )
    with staging(documents.sparkSession) as stage:
        texts = stage.bucketed(distinct_texts, "digest")
        labelled = stage(
            _with_labels(
                texts.drop("data"), _label_similar_texts(texts, matching, stage)
            )
        )
        clusters = labelled.groupBy("label").agg(
            F.min("doc_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min("first").alias("keeper"),
        )
        clustered = labelled.join(stage(clusters), "label")
        return materialize(
            clustered.select("digest", "first", "keeper", "class_id", "class_size")
        )


def _label_similar_texts(
    texts: DataFrame, matching: NearDedupConfig, stage: Stage
) -> DataFrame:
    weighting = fit_tfidf_weighting(
        texts, matching.shingle_words, matching.rare_texts, matching.rare_share
    )
    members = _find_candidate_buckets(texts, weighting, matching, stage)
    candidate_keys = texts.select("node", "digest").join(
        members.select("node").distinct(), "node"
    )
    joined = shuffle_hash_join(
        texts.select("digest", "data"), candidate_keys, "digest"
    ).select("node", "data")
    candidate_texts = stage.bucketed(joined.repartition("node"), "node")

    def find_edges(groups: DataFrame) -> DataFrame:
        return verify_candidate_pairs(
            stage(groups),
            candidate_texts,
            weighting,
            matching.threshold,
            matching.tile_bytes,
            stage,
        )

    labels = connected_components(find_edges(_group_by_pivot(members, stage)), stage)
    labelled = stage(_with_labels(members, labels))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("label") != F.max("label")).alias("mixed"))
        .where("mixed")
    )
    unresolved = stage(labelled.join(stage(mixed_buckets), "bucket", "left_semi"))
    unresolved_texts = shuffle_hash_join(
        candidate_texts, unresolved.select("node", "label").distinct(), "node"
    )
    with_bounds = stage(
        unresolved.join(
            compute_overlap_bounds(
                unresolved_texts, weighting, matching.threshold, stage
            ),
            "node",
        )
    )

    shard_id = pmod(
        xxhash64("bucket", "node"), ceil(col("size") / matching.shard_texts)
    )
    shards = with_bounds.withColumn("bucket", xxhash64("bucket", shard_id))
    labels = connected_components(
        find_edges(_build_cross_cluster_groups(shards, stage)).union(labels), stage
    )
    large_buckets = with_bounds.where(col("size") > matching.shard_texts).drop("label")
    if large_buckets.isEmpty():
        return labels
    return connected_components(
        find_edges(
            _build_cross_cluster_groups(
                stage(_with_labels(large_buckets, labels)), stage
            )
        ).union(labels),
        stage,
    )


def _find_candidate_buckets(
    texts: DataFrame, weighting: TfIdfWeighting, matching: NearDedupConfig, stage: Stage
) -> DataFrame:
    """Return ``node``, ``n_bytes``, ``bucket`` and bucket ``size`` for LSH buckets with more than one text."""

    def assign_buckets(batches: Batches) -> Batches:
        for block, data in iter_text_blocks(batches, BLOCK_BYTES // 2):
            shingles, weights = weighting.vectors(data)
            signatures = compute_weighted_minhash(
                shingles, weights, matching.bands * matching.samples_per_band
            )
            row_indices = np.repeat(np.flatnonzero(shingles.lengths), matching.bands)
            buckets = compute_band_hashes(signatures, matching.bands).ravel()
            yield pa.record_batch(
                {
                    "node": block["node"].take(row_indices),
                    "n_bytes": data.lengths[row_indices],
                    "bucket": buckets,
                }
            )

    members = stage(
        texts.select("node", "data").mapInArrow(
            assign_buckets, "node long, n_bytes long, bucket long"
        )
    )
    shared_buckets = stage(
        members.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    return stage(members.join(shared_buckets, "bucket"))


def _group_by_pivot(members: DataFrame, stage: Stage) -> DataFrame:
    """Group each text with its pivot: the text in its buckets that has the largest total bucket size."""
    centrality = members.groupBy("node", "n_bytes").agg(F.sum("size").alias("company"))
    candidates = members.join(
        centrality.select("node", struct("company", "node", "n_bytes").alias("pivot")),
        "node",
    )
    bucket_pivots = stage(
        candidates.groupBy("bucket").agg(F.max("pivot").alias("pivot"))
    )
    text_pivots = (
        members.join(bucket_pivots, "bucket")
        .groupBy("node", "n_bytes")
        .agg(F.max("pivot").alias("pivot"))
    )
    endpoints = inline(
        array(struct("node", "n_bytes"), struct("pivot.node", "pivot.n_bytes"))
    )
    pivot_groups = (
        text_pivots.where("node != pivot.node")
        .select(col("pivot.node").alias("group"), endpoints)
        .distinct()
    )
    return pivot_groups.withColumns(
        {"label": col("node"), "probe": col("node") == col("group")}
    )


def _build_cross_cluster_groups(members: DataFrame, stage: Stage) -> DataFrame:
    """Build one comparison group per bucket, marking texts outside its largest cluster as probes.

    Texts whose overlap bound rules out any match in the bucket are pruned.
    """
    cluster_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("n"), F.min("weight").alias("lightest")
    )
    largest_cluster = F.max(struct("n", "label"))["label"].alias("main")
    bucket_stats = stage(
        cluster_stats.groupBy("bucket").agg(
            largest_cluster, F.min("lightest").alias("lightest")
        )
    )
    candidates = members.join(bucket_stats, "bucket").where("reach >= lightest")
    return candidates.selectExpr(
        "bucket AS group", "node", "label", "n_bytes", "label != main AS probe"
    )


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")
