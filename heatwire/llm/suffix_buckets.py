"""Partition suffixes so that those with the same first ``length`` bytes share a bucket.

A suffix's bucket is its minimizer: the smallest hash of any byte n-gram within its first ``length``
bytes. Adjacent suffixes usually share a minimizer, so a run of them can be shuffled as a single text
segment. Longer n-grams give smaller buckets and shorter runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from heatwire.functions.arrow import Batches
from heatwire.llm.blocks import RaggedArray, iter_text_blocks

_RUN_SCHEMA = "key_id long, key_hash long, start int, n_suffixes int, bucket long, segment long, anchors int"
_CHUNK_SIZE = 1 << 15
_MAX_RUN_LENGTH = 512
_POSITION_MASK = (1 << 24) - 1


def build_suffix_runs(texts: DataFrame, length: int, ngram_size: int) -> DataFrame:
    """Group the suffixes of ``data`` that have at least ``length`` bytes into runs that share a bucket.

    Returns one row per run with the text's key, ``start``, ``n_suffixes``, ``bucket``, ``segment`` (a hash
    of the bytes spanned by the suffixes' prefixes) and ``anchors``. ``anchors`` is 1 if all suffixes in the
    run share one minimizer position, which guarantees that their prefixes are distinct, and 2 otherwise.
    """

    def assign_buckets(batches: Batches) -> Batches:
        for block, data in iter_text_blocks(batches):
            if chunks := list(_iter_runs(data, length, ngram_size)):
                row_indices, starts, counts, buckets, anchors = map(
                    np.concatenate, zip(*chunks)
                )
                raw, spans = data.values.tobytes(), zip(
                    starts.tolist(), (starts + counts + length - 1).tolist()
                )
                segment_hashes = np.array(
                    [xxh3_64_intdigest(raw[start:end]) for start, end in spans],
                    np.uint64,
                )
                yield pa.record_batch(
                    {
                        "key_id": block["key_id"].take(row_indices),
                        "key_hash": block["key_hash"].take(row_indices),
                        "start": (starts - data.offsets[row_indices]).astype(np.int32),
                        "n_suffixes": counts.astype(np.int32),
                        "bucket": buckets.view(np.int64),
                        "segment": segment_hashes.view(np.int64),
                        "anchors": anchors.astype(np.int32),
                    }
                )

    return texts.mapInArrow(assign_buckets, _RUN_SCHEMA)


def _iter_runs(
    texts: RaggedArray, length: int, ngram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a block's suffix runs in chunks that fit the CPU cache. Runs also end at chunk boundaries."""
    start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    text_bounds = np.union1d(texts.offsets, start_limits)
    for offset in range(0, len(texts.values) - length + 1, _CHUNK_SIZE):
        hashes = _gram_hashes(
            texts.values[offset : offset + _CHUNK_SIZE + length - 1], ngram_size
        )
        minimizer_pos = _find_minimizer_positions(hashes, length - ngram_size + 1)
        pos_changes = np.flatnonzero(minimizer_pos[1:] != minimizer_pos[:-1]) + 1
        bucket_changes = pos_changes[
            hashes[minimizer_pos[pos_changes]] != hashes[minimizer_pos[pos_changes - 1]]
        ]
        local_bounds = (
            text_bounds[
                slice(
                    *np.searchsorted(text_bounds, [offset, offset + len(minimizer_pos)])
                )
            ]
            - offset
        )
        run_bounds = _split_long_runs(
            np.concatenate([[0, len(minimizer_pos)], bucket_changes, local_bounds])
        )
        row_indices = (
            np.searchsorted(texts.offsets, offset + run_bounds[:-1], "right") - 1
        )
        is_valid = offset + run_bounds[:-1] < start_limits[row_indices]
        starts = run_bounds[:-1][is_valid]
        ends = run_bounds[1:][is_valid]
        is_multi_anchor = minimizer_pos[starts] != minimizer_pos[ends - 1]
        yield row_indices[is_valid], offset + starts, ends - starts, hashes[
            minimizer_pos[starts]
        ], 1 + is_multi_anchor


def _split_long_runs(bounds: np.ndarray) -> np.ndarray:
    """Sort and deduplicate run boundaries, adding splits inside the long runs that periodic text produces."""
    bounds = np.sort(bounds)
    bounds = bounds[np.diff(bounds, prepend=-1) > 0]
    long_runs = np.flatnonzero(np.diff(bounds) > _MAX_RUN_LENGTH)
    splits = [
        np.arange(bounds[run] + _MAX_RUN_LENGTH, bounds[run + 1], _MAX_RUN_LENGTH)
        for run in long_runs
    ]
    return np.sort(np.concatenate([bounds, *splits]))


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes by repeatedly doubling the hashed width."""
    width = 8 if ngram_size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < ngram_size:
        shift = min(width, ngram_size - width)
        hashes = _mix_hashes(hashes[:-shift] + width) + hashes[shift:]
        width += shift
    return _mix_hashes(hashes)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= 0x9E3779B97F4A7C15
    values ^= values >> 29
    return values


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing only the high bits."""
    packed = hashes & ~np.uint64(_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < window_size:
        shift = min(width, window_size - width)
        packed = np.minimum(packed[:-shift], packed[shift:])
        width += shift
    return (packed & _POSITION_MASK).view(np.int64)
