"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from heatwire.functions.arrow import Batches
from heatwire.llm.corpus import Stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each ``node`` in the edge list (``left``, ``right``) a ``label``: its component's representative node.

    Each round of randomised contraction (Bögeholz et al. 2020) merges every node into the neighbour
    with the smallest hash, which shrinks the graph by a constant factor regardless of topology. Once
    at most ``edges_per_task`` edges remain, a single task labels the contracted graph in memory.
    """
    edges, round_mappings = stage(edges), []
    while edges.count() > edges_per_task:
        endpoints = explode(array("left", "right"))
        neighbours = edges.withColumn("node", endpoints).select(
            "node", endpoints.alias("label")
        )
        label_hash = xxhash64(lit(len(round_mappings)), "label")
        mapping = stage(
            neighbours.groupBy("node").agg(min_by("label", label_hash).alias("label"))
        )
        for side in ("left", "right"):
            edges = (
                edges.join(mapping.toDF(side, "label"), side)
                .drop(side)
                .withColumnRenamed("label", side)
            )
        remaining_edges = edges.where("left != right").select(
            least("left", "right"), greatest("left", "right")
        )
        edges = stage(remaining_edges.toDF("left", "right").distinct())
        round_mappings.append(mapping)
    labels = stage(
        edges.coalesce(1).mapInArrow(_label_components_locally, "node long, label long")
    )
    for mapping in reversed(round_mappings):
        resolved = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = stage(
            resolved.select("node", coalesce("final", "label").alias("label"))
        )
    return labels


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _label_components_locally(batches: Batches) -> Batches:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_component_roots(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "label": roots})
