"""Verify groups of candidate texts by their exact weighted Jaccard similarity, without emitting all pairs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from heatwire.functions.arrow import Batches
from heatwire.llm.blocks import (
    RaggedArray,
    iter_group_blocks,
    concat_ranges,
    iter_text_blocks,
)
from heatwire.llm.components import find_component_roots
from heatwire.llm.corpus import Stage, shuffle_hash_join
from heatwire.llm.shingles import TfIdfWeighting
from heatwire.session import get_shuffle_parallelism

# Minimum size assumed per text, so the byte limit also caps the number of texts in a tile.
_MIN_BYTES = 1 << 10
# Tolerance that prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_FACTOR = 1 - 1e-9


def verify_candidate_pairs(
    groups: DataFrame,
    texts: DataFrame,
    weighting: TfIdfWeighting,
    threshold: float,
    tile_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Return edges (``left``, ``right``) between the labels of similar texts.

    ``groups`` has columns ``group``, ``node``, ``label``, ``n_bytes`` and ``probe``. Each probe is compared
    with every node in its group. Large groups are split into tiles with about ``tile_bytes`` each of
    probes and target nodes. Each tile emits a spanning forest connecting its similar labels.
    """
    size = greatest("n_bytes", lit(_MIN_BYTES))
    grids = groups.groupBy("group").agg(
        least(
            ceil(F.sum(size * col("probe").cast("int")) / tile_bytes), count_if("probe")
        ).alias("rows"),
        least(ceil(F.sum(size) / tile_bytes), count("*")).alias("columns"),
        (F.min("label") != F.max("label")).alias("undecided"),
    )
    candidates = groups.join(stage(grids.where("undecided AND rows > 0")), "group")
    tile_row, tile_column = (pmod(xxhash64("node"), dim) for dim in ("rows", "columns"))
    all_rows, all_columns = (
        explode(sequence(lit(0), col(dim) - 1)) for dim in ("rows", "columns")
    )
    probes = candidates.where("probe").select(
        "node", "label", "group", tile_row, all_columns, lit(True)
    )
    targets = candidates.select(
        "node", "label", "group", all_rows, tile_column, lit(False)
    )
    tile_keys = ["group", "row", "column"]
    tiles = shuffle_hash_join(
        texts, probes.union(targets).toDF("node", "label", *tile_keys, "probe"), "node"
    )

    def verify_tiles(batches: Batches) -> Batches:
        for block, data, bounds in iter_group_blocks(batches, tile_keys):
            labels = block["label"].to_numpy()
            is_probe = block["probe"].to_numpy(zero_copy_only=False)
            vectors = _ShingleVectors(*weighting.vectors(data))
            pairs = [np.zeros((2, 0), np.int64)]
            for rows in (np.arange(start, end) for start, end in pairwise(bounds)):
                pairs += vectors.similar(
                    rows[is_probe[rows]], rows[~is_probe[rows]], threshold
                )
            nodes, roots = find_component_roots(*labels[np.hstack(pairs)])
            yield pa.record_batch(
                {"left": roots[nodes != roots], "right": nodes[nodes != roots]}
            )

    partitioned = tiles.repartition(
        get_shuffle_parallelism(groups.sparkSession), *tile_keys
    ).sortWithinPartitions(tile_keys)
    return partitioned.mapInArrow(verify_tiles, "left long, right long")


def compute_overlap_bounds(
    texts: DataFrame, weighting: TfIdfWeighting, threshold: float, stage: Stage
) -> DataFrame:
    """Return ``weight`` and ``reach`` for ``texts`` (``node``, ``label``, ``data``) that could match across labels.

    Only shingles shared by at least two labels can contribute to an overlap, and a similarity of
    ``threshold`` requires an overlap of ``threshold / (1 + threshold)`` times the combined weight.
    This gives ``reach``, an upper bound on the weight of a matching text. Texts that only share a
    passage with many others are pruned here, in time linear in the number of texts.
    """

    def build_postings(batches: Batches) -> Batches:
        for block, data in iter_text_blocks(batches):
            shingles, weights = weighting.vectors(data)
            row_indices = shingles.owners()
            yield pa.record_batch(
                {
                    "node": block["node"].take(row_indices),
                    "label": block["label"].take(row_indices),
                    "weight": shingles.sums(weights)[row_indices],
                    "shingle": shingles.values.view(np.int64),
                    "part": weights,
                }
            )

    postings = stage(
        texts.mapInArrow(
            build_postings,
            "node long, label long, weight double, shingle long, part double",
        )
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("label") != F.max("label")).alias("shared"))
        .where("shared")
    )
    by_text = postings.join(stage(shared_shingles), "shingle", "left_semi").groupBy(
        "node", "weight"
    )
    overlaps = by_text.agg((F.sum("part") / _ROUNDING_FACTOR).alias("most"))
    max_match_weight = col("most") * (1 + threshold) / threshold - col("weight")
    return overlaps.where(col("most") >= threshold * col("weight")).select(
        "node", "weight", max_match_weight.alias("reach")
    )


class _ShingleVectors:
    """Sparse weighted shingle vectors for a block of texts."""

    def __init__(self, shingles: RaggedArray, weights: np.ndarray):
        self._shingles = shingles
        self._weights = RaggedArray(weights, shingles.offsets)
        self._totals = shingles.sums(weights)

    def similar(
        self, probes: np.ndarray, targets: np.ndarray, threshold: float
    ) -> list[np.ndarray]:
        """Return the similar (probe, target) row pairs for each probe, using an inverted index of the targets."""
        postings = self._shingles.take(targets)
        order = np.argsort(postings.values)
        index = postings.values[order]
        target_indices = postings.owners()[order]
        weights = self._weights.take(targets).values[order]
        pairs = []
        for probe in probes:
            starts, ends = (
                np.searchsorted(index, self._shingles[probe], side)
                for side in ("left", "right")
            )
            hits = concat_ranges(starts, ends - starts)
            min_weights = np.minimum(
                weights[hits], np.repeat(self._weights[probe], ends - starts)
            )
            overlaps = np.bincount(target_indices[hits], min_weights, len(targets))
            unions = self._totals[probe] + self._totals[targets] - overlaps
            matches = targets[overlaps >= threshold * _ROUNDING_FACTOR * unions]
            pairs.append(np.stack([np.full(len(matches), probe), matches]))
        return pairs
