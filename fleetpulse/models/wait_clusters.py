"""K-means clustering of servers by their distribution of wait types.

A single k-means run can converge to a poor local optimum, so many k-means++ restarts run in parallel,
sharing one Spark job per iteration. Tasks compute server-to-centroid distances as matrix operations, and only
per-centroid sums are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from fleetpulse.cluster import checkpoint

NUM_RESTARTS = 48

# A run has converged when an iteration reduces its sum of squared distances by less than this fraction.
TOLERANCE = 0.005

# Shares are summed as fixed-point integers at this scale, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**40

# Maps a batch of profiles, their shares matrix and their squared centroid distances to output columns.
_BatchDistanceFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict]


def build_wait_profiles(waits: DataFrame) -> DataFrame:
    """Return each server's ``waits`` count, ``top_wait_type`` and ``shares``, a vector of fractions per wait type."""
    wait_counts = (
        waits.where("wait_type IS NOT NULL")
        .groupBy("server", "wait_type")
        .agg(expr("count(*) AS n"))
    )
    server_stats = checkpoint(
        wait_counts.groupBy("server").agg(
            expr("sum(n) AS waits"),
            expr("min(struct(-n, wait_type)).wait_type AS top_wait_type"),
            expr("map_from_entries(collect_list(struct(wait_type, n))) AS counts"),
        )
    )
    wait_types = sorted(
        name
        for (name,) in server_stats.selectExpr("explode(map_keys(counts))")
        .distinct()
        .collect()
    )
    shares = "transform(types, type -> coalesce(counts[type], 0) / waits) AS shares"
    with_types = server_stats.withColumn("types", lit(wait_types).cast("ARRAY<STRING>"))
    return checkpoint(with_types.selectExpr("server", "waits", "top_wait_type", shares))


def cluster_servers(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster ``build_wait_profiles`` output, replacing ``shares`` with ``cluster_id`` and ``distance`` to the cluster mean.

    Clusters are numbered by their smallest server name. Fewer are returned only if there are too few distinct profiles.
    """
    if num_clusters < 1:
        raise ValueError("there must be at least one group")
    initial_centroids = _init_centroids(profiles, num_clusters)
    if not initial_centroids.size:
        return profiles.selectExpr(
            "* EXCEPT (shares)", "0L AS cluster_id", "0D AS distance"
        )
    centroids, means = _select_best_run(profiles, initial_centroids)

    def assign_clusters(
        batch: pa.RecordBatch, shares: np.ndarray, sq_distances: np.ndarray
    ) -> dict:
        labels = sq_distances[0].argmin(axis=0)
        offsets = (
            np.rint(shares * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE - means[labels]
        )
        passthrough_columns = {
            name: batch[name] for name in ("server", "waits", "top_wait_type")
        }
        return passthrough_columns | {
            "cluster": labels,
            "distance": np.linalg.norm(offsets, axis=1),
        }

    schema = "server STRING, waits BIGINT, top_wait_type STRING, cluster BIGINT, distance DOUBLE"
    assignments = _map_centroid_distances(
        profiles, centroids[None], assign_clusters, schema
    )
    min_server_by_cluster = dict(
        assignments.groupBy("cluster").agg(F.min("server")).collect()
    )
    cluster_id = (
        array_position(
            lit(sorted(min_server_by_cluster, key=min_server_by_cluster.get)),
            col("cluster"),
        )
        - 1
    )
    return assignments.select(
        "server", "waits", "top_wait_type", cluster_id.alias("cluster_id"), "distance"
    )


def _map_centroid_distances(
    profiles: DataFrame, centroids: np.ndarray, batch_fn: _BatchDistanceFn, schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of profiles, passing squared distances indexed by run, cluster and profile."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = batch["shares"].flatten().to_numpy().reshape(len(batch), -1)
            sq_distances = np.empty((*centroids.shape[:2], len(batch)))
            for centroid_idx in np.ndindex(centroids.shape[:2]):
                sq_distances[centroid_idx] = np.square(
                    shares - centroids[centroid_idx]
                ).sum(axis=1)
            yield pa.record_batch(batch_fn(batch, shares, sq_distances))

    return profiles.mapInArrow(process_batches, schema)


def _init_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Return k-means++ centroids indexed by run, cluster and wait type, sampling profiles weighted by squared distance."""

    def sample_candidates(
        batch: pa.RecordBatch, shares: np.ndarray, sq_distances: np.ndarray
    ) -> dict:
        exponential_draws = -np.log(
            batch["draws"].flatten().to_numpy().reshape(-1, NUM_RESTARTS).T
        )
        scores = (
            sq_distances.min(axis=1) if sq_distances.size else 1
        ) / exponential_draws
        return {
            "run": np.arange(NUM_RESTARTS),
            "score": scores.max(axis=1),
            "shares": shares[scores.argmax(axis=1)].tolist(),
        }

    centroids = np.empty((NUM_RESTARTS, 0, 0))
    for cluster_idx in range(num_clusters):
        uniform_draw = f"(pmod(xxhash64(server, run, {cluster_idx}), 1000000007) + 0.5D) / 1000000007"
        candidates = profiles.selectExpr(
            "shares",
            f"transform(sequence(0, {NUM_RESTARTS - 1}), run -> {uniform_draw}) AS draws",
        )
        sampled = (
            _map_centroid_distances(
                candidates,
                centroids,
                sample_candidates,
                "run BIGINT, score DOUBLE, shares ARRAY<DOUBLE>",
            )
            .where("score > 0")
            .groupBy("run")
            .agg(expr("max(struct(score, shares)).shares"))
            .collect()
        )
        if not sampled:
            break
        new_centroids = np.array([[shares] for _, shares in sorted(sampled)])
        centroids = (
            np.concatenate([centroids, new_centroids], axis=1)
            if cluster_idx
            else new_centroids
        )
    return centroids


def _select_best_run(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate all runs to convergence and return the lowest-cost centroids with no empty cluster, and their cluster means."""
    best_cost, best_result = np.inf, None
    previous_costs = np.full(len(centroids), np.inf)
    while True:
        means, costs = _compute_cluster_means(profiles, centroids)
        best_run = costs.argmin()
        if costs[best_run] < best_cost:
            best_cost = costs[best_run]
            best_result = (centroids[best_run], means[best_run])
        is_improving = costs < previous_costs * (1 - TOLERANCE)
        if not is_improving.any():
            return best_result
        centroids = means[is_improving]
        previous_costs = costs[is_improving]


def _compute_cluster_means(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's mean and each run's sum of squared distances, which is infinite if a cluster is empty."""
    num_runs, num_clusters, _ = centroids.shape

    def compute_partial_sums(
        _: pa.RecordBatch, shares: np.ndarray, sq_distances: np.ndarray
    ) -> dict:
        terms = np.column_stack(
            [np.ones(len(shares)), np.square(shares).sum(axis=1), shares]
        )
        is_member = (
            sq_distances.argmin(axis=1, keepdims=True)
            == np.arange(num_clusters)[:, None]
        )
        sums = is_member @ np.rint(terms * _FIXED_POINT_SCALE).astype(np.int64)
        return {"place": np.arange(sums.size), "total": sums.ravel()}

    partial_sums = _map_centroid_distances(
        profiles.select("shares"),
        centroids,
        compute_partial_sums,
        "place BIGINT, total BIGINT",
    )
    totals = (
        partial_sums.groupBy("place")
        .agg(expr("double(sum(CAST(total AS DECIMAL(19, 0))))"))
        .collect()
    )
    sums = (
        np.array([total for _, total in sorted(totals)]).reshape(
            num_runs, num_clusters, -1
        )
        / _FIXED_POINT_SCALE
    )
    cluster_sizes = sums[..., 0]
    sums_of_squares = sums[..., 1]
    share_sums = sums[..., 2:]
    means = share_sums / np.maximum(cluster_sizes, 1)[..., None]
    costs = np.maximum(
        (sums_of_squares - (means * share_sums).sum(axis=2)).sum(axis=1), 0
    )
    return means, np.where(cluster_sizes.all(axis=1), costs, np.inf)
