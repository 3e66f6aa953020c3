"""K-means clustering of flows; the distance to the nearest centroid is an anomaly signal.

MLlib's k-means initialisation depends on the partitioning, and its result may contain empty
clusters. Here candidates are sampled from all rows by hash, weighted by squared distance, as in
Bahmani et al., "Scalable K-Means++" (2012). Several initialisations are built from them, and the
one with the lowest cost over all rows is refined by aggregation. As a result, runs are
reproducible, no cluster is empty, and a small but distant group of flows gets its own centroid.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import seeded_hash
from flowsieve.schemas import VOLUME_MEASURES

SEEDING_PASSES = 4
CANDIDATES_PER_CLUSTER = 4
NUM_INITS = 8
INIT_ITERATIONS = 25

# Converged once updating the centroids would reduce the cost by no more than this fraction.
TOLERANCE = 0.005


def fit_centroids(
    flows: DataFrame,
    num_clusters: int = 8,
    features: Sequence[str] = VOLUME_MEASURES,
    seed: int = 42,
) -> np.ndarray:
    """Return `num_clusters` centroids, one per row, or fewer if too few points are distinct."""
    centroids = _select_initial_centroids(flows, num_clusters, features, seed)
    while len(centroids):
        stats = _summarise_clusters(flows, centroids, features)
        means = np.array([cluster.mean for cluster in stats])
        sq_shifts = (
            (means - centroids[[cluster.cluster_no for cluster in stats]]) ** 2
        ).sum(axis=1)
        gain = sq_shifts @ [cluster.members for cluster in stats]
        cost = sum(cluster.cost for cluster in stats)
        max_distance, farthest_point = max(cluster.farthest for cluster in stats)

        if len(stats) < num_clusters and max_distance > 0:
            active_centroids = centroids[[cluster.cluster_no for cluster in stats]]
            centroids = np.vstack([active_centroids, farthest_point])
        elif len(stats) < len(centroids):
            centroids = centroids[[cluster.cluster_no for cluster in stats]]
        elif (
            gain <= TOLERANCE * cost
            or cost == 0
            or np.array_equal(_round_means(means), centroids)
        ):
            break
        else:
            centroids = _round_means(means)
    return centroids


def assign_nearest_centroid(
    flows: DataFrame, centroids: np.ndarray, features: Sequence[str] = VOLUME_MEASURES
) -> DataFrame:
    """Add `cluster_no` and the Euclidean `centre_distance`, breaking ties by lowest cluster."""

    def squared_distance_sql(centroid: list[float]) -> str:
        diffs = (f"({name} - {value!r}D)" for name, value in zip(features, centroid))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances_sql = f"array({', '.join(map(squared_distance_sql, centroids.tolist()))})"
    return flows.withColumn(
        "distances", F.expr(distances_sql).cast("array<double>")
    ).selectExpr(
        *flows.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
        "sqrt(array_min(distances)) AS centre_distance",
    )


def _round_means(means: np.ndarray) -> np.ndarray:
    """Round off the low-order bits, which depend on the summation order across tasks."""
    mantissa, exponent = np.frexp(means)
    return np.ldexp(np.rint(mantissa * 2**32), exponent - 32)


def _summarise_clusters(
    flows: DataFrame, centroids: np.ndarray, features: Sequence[str]
) -> list:
    """Collect the size, mean, cost and farthest point of each non-empty cluster."""
    summary = (
        assign_nearest_centroid(flows.select(*features), centroids, features)
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("members"),
            F.array(*map(F.avg, features)).alias("mean"),
            F.expr("sum(centre_distance * centre_distance) AS cost"),
            F.max(F.struct("centre_distance", F.array(*features))).alias("farthest"),
        )
    )
    return sorted(summary.collect())


def _select_initial_centroids(
    flows: DataFrame, num_clusters: int, features: Sequence[str], seed: int
) -> np.ndarray:
    points = flows.select("row_id", F.array(*features).alias("point"))
    candidates = np.empty((0, len(features)))
    for pass_no in range(SEEDING_PASSES):
        sample_size = CANDIDATES_PER_CLUSTER * num_clusters
        sampled = _sample_by_squared_distance(
            points, candidates, sample_size, seed + pass_no
        )
        candidates = np.unique(np.vstack([candidates, *sampled]), axis=0)
    if len(candidates) <= num_clusters:
        return candidates

    counts = dict(
        _compute_nearest_distances(points, [candidates])
        .groupBy("nearest")
        .count()
        .collect()
    )
    weights = np.array([counts.get(i, 0) for i in range(len(candidates))])
    inits = [
        _cluster_candidates(
            candidates, weights, num_clusters, np.random.default_rng([seed, i])
        )
        for i in range(NUM_INITS)
    ]
    costs = dict(
        _compute_nearest_distances(points, inits)
        .groupBy("option")
        .agg(F.sum("gap"))
        .collect()
    )
    return inits[
        np.argmin(_round_means(np.array([costs[i] for i in range(NUM_INITS)])))
    ]


def _sample_by_squared_distance(
    points: DataFrame, centroids: np.ndarray, sample_size: int, seed: int
) -> list:
    """Sample points, weighted by their squared distance to the nearest centroid.

    Each point gets an exponential sort key with its weight as the rate; the smallest are selected.
    """
    weighted = (
        _compute_nearest_distances(points, [centroids])
        if len(centroids)
        else points.withColumn("gap", F.lit(1.0))
    )
    uniform = F.shiftrightunsigned(seeded_hash(seed, "row_id"), 11) / 2.0**53
    ranked = weighted.where("gap > 0").orderBy(
        -F.log1p(-uniform) / F.col("gap"), "row_id"
    )
    return [row.point for row in ranked.select("point").take(sample_size)]


def _compute_nearest_distances(
    points: DataFrame, centroid_sets: Sequence[np.ndarray]
) -> DataFrame:
    """Find each point's `nearest` centroid and squared distance (`gap`) per set (`option`)."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for set_idx, centroids in enumerate(centroid_sets):
                sq_dists = _squared_distances(vectors, centroids)
                results = [
                    np.full(len(vectors), set_idx),
                    sq_dists.argmin(axis=0),
                    sq_dists.min(axis=0),
                ]
                yield pa.record_batch([*batch.columns, *results], column_names)

    column_names = ["row_id", "point", "option", "nearest", "gap"]
    return points.mapInArrow(
        assign_batches,
        "row_id long, point array<double>, option long, nearest long, gap double",
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with one row per centroid and one column per point."""
    return sum((p - c[:, None]) ** 2 for p, c in zip(points.T, centroids.T))


def _cluster_candidates(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ seeding (Arthur and Vassilvitskii, 2007), then Lloyd's algorithm."""
    centroids = np.empty((0, points.shape[1]))
    seeding_weights = weights
    while len(centroids) < num_clusters and seeding_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=seeding_weights / seeding_weights.sum())]
        )
        seeding_weights = weights * _squared_distances(points, centroids).min(axis=0)

    for _ in range(INIT_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=0)
        counts = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, weights * values) for values in points.T]
        )
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids
