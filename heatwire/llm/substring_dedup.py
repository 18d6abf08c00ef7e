"""Remove long duplicate substrings using a bucketed suffix array.

1. Partition suffixes into buckets by content, as runs that contain hashes but no text.
2. Skip sorting for single-run buckets. Count duplicate segments and keep one representative of each.
3. Fetch the text of the remaining segments. Each task ranks a difference-cover sample of its
   segments, sorts their suffixes one bucket at a time and compares adjacent suffixes.
4. Recursively repartition buckets that are too large for one task, using longer n-grams.

Neither the corpus nor its suffix array is ever collected, and per-task memory is independent of their size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from heatwire.functions.arrow import Batches
from heatwire.llm.blocks import (
    RaggedArray,
    iter_bounded_spans,
    iter_group_blocks,
    concat_ranges,
)
from heatwire.llm.corpus import (
    DOCUMENT_KEY,
    Stage,
    shuffle_hash_join,
    to_utf8_bytes,
    to_keyed_bytes,
    to_keyed_rows,
    staging,
    text_or_empty,
)
from heatwire.llm.suffix_array import SuffixSorter
from heatwire.llm.suffix_buckets import build_suffix_runs
from heatwire.session import get_shuffle_parallelism
from heatwire.storage import materialize

_SEGMENT_KEYS = ["bucket", "segment"]
# N-gram length at each partitioning level, as a fraction of the minimum passage length.
_GRAM_LENGTH_RATIOS = (0.32, 0.92, 1.0)
_SUFFIXES_PER_SORT = 1 << 15


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 200, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the input.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All are
    removed, including the first. Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans``
    (the maximal removed byte ranges as ``start`` and ``end``), ``kept_bytes``, ``text`` (the kept bytes
    decoded, dropping characters split by a span boundary) and the input row as ``document``.
    ``bucket_bytes`` limits the amount of text sorted per bucket and does not affect the result.

    Nothing is removed from null, empty or too-short texts; long texts are searched in full. Ids do not affect
    matching and may be null or non-unique, and duplicate rows count as duplicate text. Extra columns
    appear only in ``document``, and empty input produces empty output.
    """
    if not 1 <= min_bytes <= 1 << 20:
        raise ValueError("min_bytes must be from 1 to 2**20")
    gram_lengths = sorted(
        {max(1, round(ratio * min_bytes)) for ratio in _GRAM_LENGTH_RATIOS}
    )
    with staging(documents.sparkSession) as stage:
        texts = to_keyed_bytes(documents).drop("doc_id")
        spans = materialize(
            _merge_duplicate_spans(
                _find_duplicate_suffix_runs(
                    texts, min_bytes, gram_lengths, bucket_bytes, stage
                ),
                min_bytes,
            )
        )
    joined = shuffle_hash_join(
        to_keyed_rows(documents), spans, DOCUMENT_KEY, "left"
    ).withColumn("data", to_utf8_bytes("document.text"))
    remove_spans_udf = arrow_udf(_remove_spans, "kept_bytes binary, text string")
    deduplicated = joined.withColumn(
        "rest", remove_spans_udf(when(isnotnull("spans"), col("data")), "spans")
    )
    return deduplicated.select(
        "document.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce("rest.kept_bytes", "data").alias("kept_bytes"),
        coalesce("rest.text", text_or_empty("document.text")).alias("text"),
        "document",
    )


def _find_duplicate_suffix_runs(
    texts: DataFrame,
    length: int,
    gram_lengths: list[int],
    bucket_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Find runs (``DOCUMENT_KEY``, ``start``, ``n_suffixes``) of suffixes with a duplicated ``length``-byte prefix."""
    runs = stage(build_suffix_runs(texts, length, gram_lengths[0]))
    bucket_stats = runs.groupBy("bucket").agg(
        F.sum("anchors").alias("all_anchors"),
        ((F.min("segment") != F.max("segment")) | (count("*") == 1)).alias(
            "needs_sort"
        ),
        (
            (F.sum(col("n_suffixes") + length) > bucket_bytes)
            & lit(len(gram_lengths) > 1)
        ).alias("too_large"),
    )
    candidates = stage(
        runs.join(stage(bucket_stats.where("all_anchors > 1")), "bucket").drop(
            "anchors", "all_anchors"
        )
    )
    segments = stage(_fetch_segments(texts, candidates.where("needs_sort"), length))

    duplicate_segments = segments.where("copies > 1").select(
        *_SEGMENT_KEYS, lit(0), F.length("data") - length + 1
    )
    matches = _sort_buckets(segments.where("NOT too_large"), length).union(
        duplicate_segments
    )
    oversized = (
        segments.where("too_large")
        .select(*_SEGMENT_KEYS, "data")
        .toDF(*DOCUMENT_KEY, "data")
    )
    if not oversized.isEmpty():
        matches = matches.union(
            _find_duplicate_suffix_runs(
                oversized, length, gram_lengths[1:], bucket_bytes, stage
            )
        )

    matched_runs = candidates.where("needs_sort").join(stage(matches), _SEGMENT_KEYS)
    identical_runs = candidates.where("NOT needs_sort").select(
        *DOCUMENT_KEY, "start", "n_suffixes"
    )
    return identical_runs.union(
        matched_runs.select(*DOCUMENT_KEY, col("start") + col("first"), "n_repeated")
    )


def _fetch_segments(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Fetch each distinct segment's ``data`` from its first run, along with its occurrence count (``copies``)."""
    first_runs = runs.groupBy(*_SEGMENT_KEYS, "too_large").agg(
        count("*").alias("copies"),
        F.min(struct(*DOCUMENT_KEY, "start", "n_suffixes")).alias("run"),
    )
    request = struct(
        *_SEGMENT_KEYS, "too_large", "copies", "run.start", "run.n_suffixes"
    )
    requests = first_runs.groupBy("run.key_id", "run.key_hash").agg(
        collect_list(request).alias("requests")
    )

    def extract_segment(request: Column) -> Column:
        data = substring(
            "data", request["start"] + 1, request["n_suffixes"] + length - 1
        )
        return request.withField("data", data).dropFields("start", "n_suffixes")

    return (
        shuffle_hash_join(texts, requests, DOCUMENT_KEY)
        .select(inline(transform("requests", extract_segment)))
        .distinct()
    )


def _sort_buckets(segments: DataFrame, length: int) -> DataFrame:
    """Sort each bucket's suffixes and return per-segment runs (``first``, ``n_repeated``) with duplicate prefixes."""

    def find_duplicate_runs(batches: Batches) -> Batches:
        for block, data, bucket_bounds in iter_group_blocks(batches, ["bucket"]):
            counts = data.lengths - length + 1
            suffixes = RaggedArray.with_lengths(
                concat_ranges(data.offsets[:-1], counts), counts
            )
            is_duplicate = _neighbour_prefix_match_mask(
                data.values, suffixes.values, suffixes.offsets[bucket_bounds], length
            )
            duplicates = suffixes.where(is_duplicate[suffixes.values])
            is_run_start = np.diff(duplicates.values, prepend=-2) != 1
            is_run_start[duplicates.firsts] = True
            row_indices = duplicates.owners()[is_run_start]
            yield pa.record_batch(
                {
                    "bucket": block["bucket"].take(row_indices),
                    "segment": block["segment"].take(row_indices),
                    "first": (
                        duplicates.values[is_run_start] - data.offsets[row_indices]
                    ).astype(np.int32),
                    "n_repeated": np.diff(
                        np.flatnonzero(is_run_start), append=len(is_run_start)
                    ).astype(np.int32),
                }
            )

    partitioned = segments.select(*_SEGMENT_KEYS, "data").repartition(
        get_shuffle_parallelism(segments.sparkSession), "bucket"
    )
    by_bucket = partitioned.sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(
        find_duplicate_runs, "bucket long, segment long, first int, n_repeated int"
    )


def _neighbour_prefix_match_mask(
    data: np.ndarray, suffixes: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Flag positions whose ``length``-byte prefix matches that of the previous or next suffix in sorted order."""
    sorter = SuffixSorter(data)
    is_duplicate = np.zeros(len(data), bool)
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    # Batch small buckets into one call; each bucket is still sorted independently.
    for first, end in iter_bounded_spans(bounds, _SUFFIXES_PER_SORT):
        order = sorter.sort(
            suffixes[bounds[first] : bounds[end]],
            bounds[first : end + 1] - bounds[first],
        )
        for start in range(0, len(order), _SUFFIXES_PER_SORT):
            chunk = order[start : start + _SUFFIXES_PER_SORT + 1]
            sorted_prefixes = prefixes[chunk]
            matches = np.flatnonzero(sorted_prefixes[1:] == sorted_prefixes[:-1])
            is_duplicate[chunk[matches]] = is_duplicate[chunk[matches + 1]] = True
    return is_duplicate


def _merge_duplicate_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge each text's duplicate suffix runs into maximal byte ``spans``."""
    span = struct(
        "start", (col("start") + col("n_suffixes") + (length - 1)).alias("end")
    )
    spans_df = runs.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set(span)).alias("spans")
    )
    return spans_df.withColumn(
        "spans",
        arrow_udf(_merge_adjacent_spans, "array<struct<start int, end int>>")("spans"),
    )


def _merge_adjacent_spans(covered: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy() for field in covered.flatten().flatten())
    rows = RaggedArray.with_lengths(starts, covered.value_lengths().to_numpy())
    row_offsets = rows.owners() << 32
    running_max_end = np.maximum.accumulate(row_offsets + ends)
    is_span_start = row_offsets + starts > np.append(-1, running_max_end)[:-1]
    merged_ends = (running_max_end - row_offsets)[np.roll(is_span_start, -1)].astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], merged_ends], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        pa.array(rows.where(is_span_start).offsets, pa.int32()), spans
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(data: bytes, row_spans: list[dict]) -> tuple[bytes, str]:
        bounds = [
            0,
            *(offset for span in row_spans for offset in span.values()),
            len(data),
        ]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return b"".join(parts), "".join(part.decode(errors="ignore") for part in parts)

    results = [
        row_spans and remove_from_text(data, row_spans)
        for data, row_spans in zip(texts.to_pylist(), spans.to_pylist())
    ]
    return pa.array(
        results, pa.struct([("kept_bytes", pa.binary()), ("text", pa.string())])
    )
