"""Nearest-center search for a block of points that is queried repeatedly.

The block is sorted once so that each run of consecutive points has a small bounding box
(Leutenegger et al., "STR", 1997). Each search then prunes the centers that cannot be nearest
anywhere in a run's box (Kanungo et al., "An Efficient k-Means Clustering Algorithm", 2002).
"""

import math

import numpy as np

from farpoint.functions.nearest import SearchResult, find_nearest

RUN_POINTS = 64

# Bounding boxes prune poorly above MAX_DIMS, and tiled search is cheaper above MAX_TARGETS.
MAX_DIMS = 3
MAX_TARGETS = 512


def in_compact_runs(points: np.ndarray) -> np.ndarray:
    """Apply Sort-Tile-Recursive ordering: sort by the first axis, each slab by the second, etc."""
    num_points, dims = points.shape
    if dims > MAX_DIMS or num_points <= RUN_POINTS:
        return points
    points = points.copy()
    slabs_per_axis = math.ceil((num_points / RUN_POINTS) ** (1 / dims))
    for axis in range(dims):
        slab_size = RUN_POINTS * slabs_per_axis ** (dims - axis)
        for slab in np.split(points, range(slab_size, num_points, slab_size)):
            slab[:] = slab.take(slab[:, axis].argsort(), 0)
    return points


def find_nearest_in_runs(points: np.ndarray, targets: np.ndarray) -> SearchResult:
    """Return the same result as `find_nearest`, faster for points sorted by `in_compact_runs`."""
    num_points, dims = points.shape
    if (
        dims > MAX_DIMS
        or num_points <= RUN_POINTS
        or not 0 < len(targets) <= MAX_TARGETS
    ):
        return find_nearest(points, targets)
    padded = np.pad(points, ((0, -num_points % RUN_POINTS), (0, 0)), "edge")
    runs = padded.T.copy().reshape(dims, -1, RUN_POINTS)
    with np.errstate(over="ignore", invalid="ignore"):
        indices, distances = _scan_candidates(
            runs, targets.T, _build_candidate_mask(runs, targets.T)
        )
    return indices.ravel()[:num_points], distances.ravel()[:num_points]


def _build_candidate_mask(runs: np.ndarray, target_axes: np.ndarray) -> np.ndarray:
    """Return a mask of the targets that could be nearest within each run's bounding box.

    The bounds use the same floating-point rounding as the distances, so they hold exactly.
    """
    lower_bounds = upper_bounds = 0.0
    for run_axis, target_axis in zip(runs, target_axes):
        below = run_axis.min(1)[:, None] - target_axis
        above = target_axis - run_axis.max(1)[:, None]
        upper_bounds += np.square(np.minimum(below, above))
        lower_bounds += np.square(
            np.maximum(below, above, out=below).clip(0, out=below), out=below
        )
    return ~(lower_bounds > upper_bounds.min(1)[:, None])


def _scan_candidates(
    runs: np.ndarray, target_axes: np.ndarray, is_candidate: np.ndarray
) -> SearchResult:
    """Find each point's nearest candidate, evaluating one candidate per run in each iteration."""
    counts = is_candidate.sum(1)
    candidates = np.flatnonzero(is_candidate) % is_candidate.shape[1]
    order = np.argsort(-counts)
    runs = runs.take(order, 1)
    offsets = (counts.cumsum() - counts)[order]
    indices = np.repeat(candidates[offsets, None], RUN_POINTS, 1)
    min_distances = np.full(indices.shape, np.inf)
    for rank in range(counts.max()):
        num_active = np.count_nonzero(counts > rank)
        target_indices = candidates[offsets[:num_active, None] + rank]
        distances = np.square(
            runs[:, :num_active] - target_axes[:, target_indices]
        ).sum(0)
        np.copyto(
            indices[:num_active],
            target_indices,
            where=distances < min_distances[:num_active],
        )
        np.minimum(
            min_distances[:num_active], distances, out=min_distances[:num_active]
        )
    inverse_order = order.argsort()
    return indices.take(inverse_order, 0), min_distances.take(inverse_order, 0)
