"""Deterministic distributed k-means, independent of how the points are partitioned.

The algorithm starts with one cluster and, each time Lloyd's algorithm converges, splits the cluster
and axis with the largest squared error. Each iteration is a single aggregation, using decimals so
that the result does not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Convergence threshold: the minimum relative reduction in squared error per iteration.
_MIN_GAIN = 0.02


def fit_centres(
    points: DataFrame, axes: Sequence[str], weight_col: str, clusters: int
) -> np.ndarray:
    """Fit ``clusters`` centroids, one per row, or fewer if there are too few distinct points."""
    centroids = np.zeros((1, len(axes)))
    total_error = np.inf
    while True:
        centroids, squared_errors = _compute_cluster_stats(
            points, axes, weight_col, centroids
        )
        converged = (
            len(centroids) <= 1 or squared_errors.sum() >= (1 - _MIN_GAIN) * total_error
        )
        total_error = squared_errors.sum()
        if not converged:
            continue
        if len(centroids) >= clusters or squared_errors.max(initial=0) < 1e-12:
            return centroids
        cluster, axis = np.unravel_index(squared_errors.argmax(), squared_errors.shape)
        centroids = np.vstack([centroids, centroids[cluster]])
        total_error = np.inf
        centroids[[cluster, -1], axis] += [-1e-6, 1e-6]


def nearest_centre(axes: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    distances = ", ".join(
        " + ".join(
            f"pow({axis} - {value!r}D, 2)" for axis, value in zip(axes, centroid)
        )
        for centroid in centroids.tolist()
    )
    distances = f"array({distances or 0})"
    return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _compute_cluster_stats(
    points: DataFrame, axes: Sequence[str], weight_col: str, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weighted mean and sum of squared errors per non-empty cluster and axis."""
    terms = ["1", *axes, *(f"{axis} * {axis}" for axis in axes)]
    sum_exprs = ", ".join(
        f"double(sum(cast({weight_col} * {term} AS decimal(28, 16))))" for term in terms
    )
    has_variance_exprs = ", ".join(
        f"double(min({axis}) < max({axis}))" for axis in axes
    )
    cluster_sums = (
        points.groupBy(nearest_centre(axes, centroids).alias("cluster"))
        .agg(F.expr(f"array({sum_exprs}, {has_variance_exprs}) AS sums"))
        .toArrow()
        .sort_by("cluster")["sums"]
    )
    stats = np.array(cluster_sums.to_pylist()).reshape(-1, 1 + 3 * len(axes))
    weights, (linear_sums, square_sums, has_variance) = stats[:, :1], np.hsplit(
        stats[:, 1:], 3
    )
    return (
        linear_sums / weights,
        np.maximum(square_sums - linear_sums**2 / weights, 0) * has_variance,
    )
