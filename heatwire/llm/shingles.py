"""TF-IDF vectorization of texts over hashed word shingles."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from heatwire.functions.arrow import Batches
from heatwire.llm.blocks import (
    RaggedArray,
    concat_ranges,
    splitmix64,
    split_words,
    iter_text_blocks,
)

# Leading hash bits that select a shingle's counter cell. There are at most half as many common shingles as cells.
_CELL_BITS = 20
_NUM_STRIPES = 256


@dataclass(frozen=True)
class TfIdfWeighting:
    """TF-IDF weights ``(1 + ln tf) * idf``, with ``idf = 1 + ln(n_texts / max(df, floor))`` scaled to at most 1.

    The document frequency floor gives all rare shingles the same IDF. Without it, duplicated shingles
    would be down-weighted, while shingles introduced by an edit would get the highest weight.

    ``common`` holds the sorted shingles above the floor, their exact document frequencies, and a mask of
    the cells that contain them. There are fewer than 2**19 such shingles, regardless of corpus size.
    """

    width: int
    n_texts: int
    floor: float
    common: Broadcast

    def vectors(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's distinct shingles in ascending order, along with their weights."""
        shingles, counts = count_shingles(texts, self.width)
        weights = np.ones(len(counts))
        weights[counts > 1] += np.log(counts[counts > 1])
        common, doc_freqs, common_cell_mask = self.common.value
        candidates = np.flatnonzero(common_cell_mask[_cell_index(shingles.values)])
        indices = np.minimum(
            np.searchsorted(common, shingles.values[candidates]), len(common) - 1
        )
        is_common = common[indices] == shingles.values[candidates]
        max_idf = 1 + math.log(max(self.n_texts / self.floor, 1))
        weights[candidates[is_common]] *= (
            1 + np.log(self.n_texts / doc_freqs[indices[is_common]])
        ) / max_idf
        return shingles, weights


def fit_tfidf_weighting(
    texts: DataFrame, width: int, floor_count: int, floor_fraction: float
) -> TfIdfWeighting:
    """Fit TF-IDF weights on the ``data`` column, computing only the document frequencies that affect them.

    The first pass counts shingles per cell, giving an upper bound on each frequency. The second computes exact
    counts for shingles in cells above the floor. This covers every text while shuffling few shingles.
    """
    n_texts = texts.count()
    data_df = texts.select("data")
    cell_counts = _count_cells(data_df, width)
    floor = max(floor_count, floor_fraction * n_texts, 2 * float(cell_counts.mean()))
    hot_cell_mask = texts.sparkSession.sparkContext.broadcast(cell_counts > floor)

    def count_candidates(batches: Batches) -> Batches:
        for _, block in iter_text_blocks(batches):
            shingles = count_shingles(block, width)[0].values
            candidates, counts = np.unique(
                shingles[hot_cell_mask.value[_cell_index(shingles)]], return_counts=True
            )
            yield pa.record_batch({"shingle": candidates.view(np.int64), "n": counts})

    counts_df = (
        data_df.mapInArrow(count_candidates, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    table = counts_df.where(col("n") > floor).toArrow()
    common = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    common_cell_mask = np.bincount(_cell_index(common), minlength=len(cell_counts)) > 0
    common_bc = texts.sparkSession.sparkContext.broadcast(
        (common[order], table["n"].to_numpy()[order], common_cell_mask)
    )
    return TfIdfWeighting(width, n_texts, floor, common_bc)


def count_shingles(texts: RaggedArray, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, along with their term frequencies.

    Words are split on ASCII whitespace and lowercased. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    words, vocab = split_words(texts)
    lowercased = (
        pc.utf8_lower(vocab.cast(pa.string()))
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
    )
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    padded_hashes = np.zeros(
        len(words.values) + (width - 1) * (len(words) + 1), np.uint64
    )
    padded_hashes[concat_ranges(starts, words.lengths)] = word_hashes[words.values]
    window_hashes = padded_hashes[: len(padded_hashes) - width + 1].copy()
    for shift in range(1, width):
        window_hashes *= 0x9E3779B97F4A7C15
        window_hashes += padded_hashes[shift : shift + len(window_hashes)]
    n_shingles = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingles = RaggedArray.with_lengths(
        splitmix64(window_hashes[concat_ranges(starts, n_shingles)]), n_shingles
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_run_start = np.ones(len(shingles.values), bool)
    is_run_start[1:] = shingles.values[1:] != shingles.values[:-1]
    is_run_start[shingles.firsts] = True
    return shingles.where(is_run_start), np.diff(
        np.flatnonzero(is_run_start), append=len(is_run_start)
    )


def _count_cells(data_df: DataFrame, width: int) -> np.ndarray:
    """Count (text, shingle) pairs per cell. Per-task counts are merged in stripes of contiguous cells."""

    def count_partition(batches: Batches) -> Batches:
        cell_counts = np.zeros(1 << _CELL_BITS, np.int64)
        for _, block in iter_text_blocks(batches):
            np.add.at(
                cell_counts, _cell_index(count_shingles(block, width)[0].values), 1
            )
        yield _to_stripes(cell_counts)

    def merge_counts(batches: Batches) -> Batches:
        yield _to_stripes(_sum_stripes(batches))

    schema = "stripe long, counts binary"
    totals_df = (
        data_df.mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
    )
    return _sum_stripes(totals_df.toArrow().to_batches())


def _to_stripes(cell_counts: np.ndarray) -> pa.RecordBatch:
    stripes = cell_counts.reshape(_NUM_STRIPES, -1)
    nonzero = np.flatnonzero(stripes.any(axis=1))
    return pa.record_batch(
        {
            "stripe": nonzero,
            "counts": pa.array([stripes[i].tobytes() for i in nonzero], pa.binary()),
        }
    )


def _sum_stripes(batches: Batches) -> np.ndarray:
    stripes = np.zeros((_NUM_STRIPES, (1 << _CELL_BITS) // _NUM_STRIPES), np.int64)
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            stripes[stripe] += np.frombuffer(counts.as_buffer(), np.int64)
    return stripes.ravel()


def _cell_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _CELL_BITS)).view(np.int64)
