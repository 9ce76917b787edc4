"""K-means clustering of system fingerprints to identify contamination types."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.models.profiles import NUM_AXES
from aquatally.models.vectors import (
    ConvergenceError,
    map_rows,
    squared_distances,
    sum_over_batches,
)
from aquatally.workspace import materialize


class Clustering(NamedTuple):
    """A k-means fit. Points are assigned to the nearest centre; ``means`` are the cluster means."""

    centres: np.ndarray
    means: np.ndarray

    def place(self, points: np.ndarray) -> np.ndarray:
        """Return each point's cluster id and its distance from that cluster's mean."""
        labels = squared_distances(points, self.centres).argmin(1)
        return np.column_stack(
            [labels, np.linalg.norm(points - self.means[labels], axis=1)]
        )


def cluster_fingerprints(fingerprints: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each system a ``cluster_id`` and compute its ``distance`` from the cluster mean."""
    systems = materialize(fingerprints)
    clustering = fit_k_means(systems.select("fingerprint"), num_clusters)
    return systems.withColumn(
        "placed", map_rows(clustering.place, "fingerprint")
    ).selectExpr(
        "pwsid",
        "total_peak",
        "bigint(placed[0]) AS cluster_id",
        "placed[1] AS distance",
    )


def fit_k_means(
    points: DataFrame,
    num_clusters: int,
    num_runs: int = 16,
    tolerance: float = 1e-4,
    max_passes: int = 1_000,
) -> Clustering:
    """Fit a column of vectors with several simultaneous runs of Lloyd's algorithm; return the best.

    Every pass scans all points. Initial centres are distinct points sampled by hash, so unlike
    MLlib's random initialisation, the result does not depend on partitioning. Stops when updating
    the best run's centres would give a relative cost reduction below ``tolerance``.
    """
    centres = _init_centres(points, num_clusters, num_runs)
    if not centres.size:
        return Clustering(centres, centres)
    for _ in range(max_passes):
        sizes, costs, means = _compute_cluster_stats(points, centres)
        best_run = np.lexsort((costs.sum(1).astype(np.float32), (sizes == 0).sum(1)))[0]
        clustering = Clustering(centres[best_run], means[best_run])
        cost_reduction = sizes[best_run] @ np.square(
            means[best_run] - centres[best_run]
        ).sum(1)
        if cost_reduction <= tolerance * costs[best_run].sum():
            break
        centres = means
    else:
        raise ConvergenceError(f"The clusters did not settle in {max_passes} passes.")
    order = np.lexsort(clustering.means.round(9).T)
    return Clustering(clustering.centres[order], clustering.means[order])


def _init_centres(points: DataFrame, num_clusters: int, num_runs: int) -> np.ndarray:
    (vector_col,) = points.columns
    sampled = (
        points.distinct()
        .orderBy(F.xxhash64(vector_col), vector_col)
        .take(num_runs * num_clusters)
    )
    candidates = np.array([row[vector_col] for row in sampled]).reshape(-1, NUM_AXES)
    rng = np.random.default_rng(0)
    num_centres = min(num_clusters, len(candidates))
    return np.array(
        [rng.choice(candidates, num_centres, replace=False) for _ in range(num_runs)]
    )


def _compute_cluster_stats(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the size, cost and mean per run and cluster. Empty clusters keep their centres."""
    num_runs, num_clusters, _ = centres.shape

    def compute_partial_sums(batch: np.ndarray) -> np.ndarray:
        distances = squared_distances(batch, centres.reshape(-1, NUM_AXES))
        labels = distances.reshape(len(batch), num_runs, num_clusters).argmin(2)
        one_hot = np.eye(num_clusters)[labels].reshape(distances.shape)
        return np.column_stack(
            [one_hot.sum(0), (one_hot * distances).sum(0), one_hot.T @ batch]
        )

    totals = sum_over_batches(points, compute_partial_sums).reshape(
        num_runs, num_clusters, -1
    )
    sizes = totals[..., :1]
    means = np.divide(totals[..., 2:], sizes, out=centres.copy(), where=sizes > 0)
    return totals[..., 0], totals[..., 1], means
