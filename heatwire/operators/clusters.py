"""K-means clustering that runs to convergence and never returns an empty cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    get,
    lit,
    log,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from heatwire.storage import cached, materialize

Point = Sequence[float]


def cluster_points(
    points: DataFrame, feature_cols: Sequence[str], k: int, tolerance: float = 0.002
) -> DataFrame:
    """Add ``cluster_no`` for ``k`` clusters (at most one per distinct point), numbered from 1 by ascending centroid.

    Each iteration is one aggregation that returns at most ``k`` rows. While there are fewer than ``k`` clusters,
    it also samples a new centroid weighted by squared distance, as in k-means++. The clustering has
    converged when another iteration's relative cost reduction is within ``tolerance``.
    """
    points = materialize(points)
    centroids: list[Point] = [[0.0] * len(feature_cols)]
    with cached(points.select(*feature_cols)) as features_df:
        clusters = _collect_cluster_stats(features_df, feature_cols, centroids)
        while clusters:
            means = [
                cluster.mean if cluster.is_spread else cluster.drawn
                for cluster in clusters
            ]
            splittable = [
                cluster
                for cluster in clusters
                if cluster.is_spread and cluster.cost > 0
            ]
            new_centroids = (
                [max(splittable, key=lambda cluster: cluster.lot).drawn]
                if splittable and len(clusters) < k
                else []
            )
            next_clusters = _collect_cluster_stats(
                features_df, feature_cols, means + new_centroids
            )
            if not new_centroids and not _total_cost(clusters) > (
                1 + tolerance
            ) * _total_cost(next_clusters):
                break
            centroids, clusters = means + new_centroids, next_clusters

    labels = [0] * len(centroids)
    for label, cluster in enumerate(
        sorted(clusters, key=lambda cluster: cluster.mean), start=1
    ):
        labels[cluster.centre] = label
    return points.withColumn(
        "cluster_no",
        get(lit(labels), _nearest_centroid(feature_cols, centroids)["centre"]),
    )


def _collect_cluster_stats(
    points: DataFrame, feature_cols: Sequence[str], centroids: list[Point]
) -> list[Row]:
    point = array(*feature_cols)
    distance = col("_nearest.distance")
    # Dividing by an exponential variate and taking the maximum samples a point weighted by squared distance.
    uniform = (
        shiftrightunsigned(xxhash64(point, lit(len(centroids))), 32) + 0.5
    ) / 2**32
    sampling_score = distance / -log(uniform)
    stats_df = (
        points.withColumn("_nearest", _nearest_centroid(feature_cols, centroids))
        .groupBy("_nearest.centre")
        .agg(
            array(*map(avg, feature_cols)).alias("mean"),
            F.sum(distance).alias("cost"),
            (
                array(*map(F.min, feature_cols)) != array(*map(F.max, feature_cols))
            ).alias("is_spread"),
            array(*[max_by(feature, sampling_score) for feature in feature_cols]).alias(
                "drawn"
            ),
            F.max(sampling_score).alias("lot"),
        )
    )
    return sorted(stats_df.collect())


def _nearest_centroid(feature_cols: Sequence[str], centroids: list[Point]) -> Column:
    def build_candidate(index: int, centroid: Point) -> Column:
        diffs = [
            col(feature) - coordinate
            for feature, coordinate in zip(feature_cols, centroid)
        ]
        return struct(
            sum(diff * diff for diff in diffs).alias("distance"),
            lit(index).alias("centre"),
        )

    return array_min(
        array(
            *[
                build_candidate(index, centroid)
                for index, centroid in enumerate(centroids)
            ]
        )
    )


def _total_cost(clusters: list[Row]) -> float:
    return sum(cluster.cost for cluster in clusters)
