"""In-memory weighted k-means for bounded inputs, such as a table summary or candidate centres."""

import numpy as np

from farpoint.functions.arrays import distinct_rows
from farpoint.functions.nearest import find_nearest

# Stop once updating the centres reduces the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 5e-4


def fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `min(k, distinct points)` centres and return them with each cluster's total weight."""
    points, weights = distinct_rows(points, weights)
    if len(points) <= k:
        return points, weights
    centers = _init_kmeans_plus_plus(points, weights, k, np.random.default_rng(seed))
    for iteration in range(max_iter + 1):
        labels, distances = find_nearest(points, centers)
        cluster_weights = np.bincount(labels, weights, len(centers))
        residuals = (points - centers[labels]).T
        sums = np.column_stack(
            [
                np.bincount(labels, weights * axis, len(cluster_weights))
                for axis in residuals
            ]
        )
        shift = sums / np.where(cluster_weights > 0, cluster_weights, 1)[:, None]
        gain = cluster_weights @ np.square(shift).sum(1)
        if (
            iteration == max_iter
            or gain <= CONVERGENCE_TOLERANCE * (weights * distances).sum()
        ):
            break
        centers = centers + shift
    return centers, cluster_weights


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    axes = points.T.copy()
    n_trials = 2 + int(np.log(k))
    center_indices = []
    distances = np.full(len(points), np.inf)
    cum_weights = weights.cumsum()
    while len(center_indices) < k and cum_weights[-1] > 0:
        candidates = cum_weights.searchsorted(
            (1 - rng.random(n_trials)) * cum_weights[-1]
        )
        trial_dists = np.minimum(
            sum(np.square(axis - axis[candidates, None]) for axis in axes), distances
        )
        best = (trial_dists * weights).sum(1).argmin()
        center_indices.append(candidates[best])
        distances = trial_dists[best]
        cum_weights = (weights * distances).cumsum()
    return points[center_indices]
