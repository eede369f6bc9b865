"""Nearest-neighbor search for one batch of points.

A search returns two matrices with one row per point, sorted nearest first: target indices and
squared distances. Ties are broken by the lowest target index, and a point's result does not depend
on the other points in its batch.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np

from farpoint.functions.arrays import first_occurrence_indices, group_indices_by_value
from farpoint.functions.tiling import Tiling, samples_per_tile

# Number of distances computed per chunk, sized to fit in the CPU cache.
BLOCK_CELLS = 65_536

# Minimum dimensionality at which a matrix product is cheaper than per-axis subtraction.
PRODUCT_DIMS = 4

# Number of targets per axis up to which a brute-force scan is cheaper than tiling.
SCAN_TARGETS_PER_AXIS = 64

# Number of points up to which a brute-force scan is faster than planning tiles.
SCAN_POINTS = 512

_TAKEN = 2**63 - 1

SearchResult = tuple[np.ndarray, np.ndarray]


def find_nearest(points: np.ndarray, targets: np.ndarray) -> SearchResult:
    """Return each point's nearest target index and squared distance as 1-D arrays."""
    indices, distances = find_k_nearest(points, targets, 1)
    return indices.ravel(), distances.ravel()


def find_k_nearest(
    points: np.ndarray, targets: np.ndarray, count: int, slack: float = 1.0
) -> SearchResult:
    """Find each point's `count` nearest targets, or all of them if there are fewer.

    The search is exact when `slack` is 1. A larger value skips tiles whose squared distance from
    the point exceeds `1 / slack` times that of the last neighbor found in the point's own tile.
    """
    count = min(count, len(targets))
    if not len(points) or not count:
        return np.empty((len(points), count), np.int64), np.empty((len(points), count))
    with np.errstate(over="ignore", invalid="ignore"):
        if len(targets) <= 2 * SCAN_TARGETS_PER_AXIS * targets.shape[1]:
            return _scan(points, targets, count)
        return _search_tiles(points, targets, count, slack)


def k_nearest_distances(
    points: np.ndarray,
    targets: np.ndarray,
    count: int,
    candidates: np.ndarray | None = None,
) -> np.ndarray:
    """Return only the squared distances from `find_k_nearest`.

    If given, `candidates` holds the target indices to search for each point.
    """
    if (
        not len(points)
        or not len(targets)
        or (candidates is None and len(points) > SCAN_POINTS)
    ):
        return find_k_nearest(points, targets, count)[1]
    target_axes = targets.T.copy()
    width = len(targets) if candidates is None else candidates.shape[1]
    candidate_axes = (
        repeat(target_axes)
        if candidates is None
        else (target_axes.take(chunk, 1) for chunk in _iter_chunks(candidates, width))
    )
    with np.errstate(over="ignore", invalid="ignore"):
        matrices = map(_distances, _iter_chunks(points, width), candidate_axes)
        return np.concatenate(
            [np.sort(matrix)[:, :count].copy() for matrix in matrices]
        )


def find_k_nearest_unstable(
    points: np.ndarray, targets: np.ndarray, count: int
) -> SearchResult:
    """Search like `find_k_nearest`, but break ties arbitrarily. Faster for a large `count`."""
    if not len(points) or not (count := min(count, len(targets))):
        return find_k_nearest(points, targets, count)
    target_axes, indices = targets.T.copy(), []
    with np.errstate(over="ignore", invalid="ignore"):
        for chunk in _iter_chunks(points, len(targets)):
            indices.append(
                _distances(chunk, target_axes).argpartition(count - 1)[:, :count].copy()
            )
        distances = _distances(
            points, target_axes.take(indices := np.concatenate(indices), 1)
        )
    order = distances.argsort()
    return np.take_along_axis(indices, order, 1), np.take_along_axis(
        distances, order, 1
    )


def _search_tiles(
    points: np.ndarray, targets: np.ndarray, count: int, slack: float
) -> SearchResult:
    tile_size = SCAN_TARGETS_PER_AXIS * targets.shape[1]
    tiling = Tiling.plan(
        targets[:: max(1, tile_size // samples_per_tile(count))], count
    )
    targets_by_tile = {
        tile: (
            rows[first_occurrence_indices(targets[rows], count)]
            if len(rows) > 2 * tile_size
            else rows
        )
        for tile, rows in group_indices_by_value(tiling.home(targets))
    }

    def scan_tile(rows: np.ndarray, tile: int) -> SearchResult:
        local_indices, tile_distances = _scan(
            points.take(rows, 0), targets.take(targets_by_tile[tile], 0), count
        )
        return targets_by_tile[tile][local_indices], tile_distances

    indices = np.empty((len(points), count), np.int64)
    distances = np.empty((len(points), count))
    for tile, rows in group_indices_by_value(tiling.home(points)):
        indices[rows], distances[rows] = scan_tile(rows, tile)

    query_rows, nearby_tiles = tiling.nearby(points, distances[:, -1] / slack)
    for tile, pair_indices in group_indices_by_value(nearby_tiles):
        rows = query_rows[pair_indices]
        candidates, candidate_distances = scan_tile(rows, tile)
        can_improve = candidate_distances[:, 0] <= distances[rows, -1]
        rows, candidates, candidate_distances = (
            rows[can_improve],
            candidates[can_improve],
            candidate_distances[can_improve],
        )
        candidates = np.hstack([indices[rows], candidates])
        candidate_distances = np.hstack([distances[rows], candidate_distances])
        order = np.lexsort((candidates, candidate_distances))[:, :count]
        indices[rows] = np.take_along_axis(candidates, order, 1)
        distances[rows] = np.take_along_axis(candidate_distances, order, 1)
    return indices, distances


def _scan(points: np.ndarray, targets: np.ndarray, count: int) -> SearchResult:
    if points.shape[1] >= PRODUCT_DIMS and len(targets) > count:
        return _scan_by_product(points, targets, count)
    return _scan_directly(points, targets, count)


def _scan_directly(points: np.ndarray, targets: np.ndarray, count: int) -> SearchResult:
    target_axes = targets.T.copy()
    return _select_k_smallest(
        (
            _distances(chunk, target_axes)
            for chunk in _iter_chunks(points, len(targets))
        ),
        count,
    )


def _scan_by_product(
    points: np.ndarray, targets: np.ndarray, count: int
) -> SearchResult:
    """Select neighbors by `|p|^2 - 2 p.t + |t|^2`; scan directly where rounding could matter."""
    shifted_points = points - targets[0]
    shifted_targets = targets - targets[0]
    point_sq_norms = np.square(shifted_points).sum(1)
    target_sq_norms = np.square(shifted_targets).sum(1)
    error_bound = 1e-14 * points.shape[1] * (point_sq_norms + target_sq_norms.max())
    # Adding the error bound keeps every estimate non-negative.
    left = np.column_stack(
        [shifted_points, point_sq_norms + error_bound, np.ones_like(point_sq_norms)]
    )
    right = np.vstack(
        [-2 * shifted_targets.T, np.ones_like(target_sq_norms), target_sq_norms]
    )
    indices, estimates = _select_k_smallest(
        (chunk @ right for chunk in _iter_chunks(left, len(targets))), count + 1
    )

    indices = np.sort(indices[:, :count])
    distances = _distances(points, targets.T.take(indices, 1))
    order = distances.argsort(kind="stable")
    indices = np.take_along_axis(indices, order, 1)
    distances = np.take_along_axis(distances, order, 1)

    is_ambiguous = ~(estimates[:, count] - estimates[:, count - 1] > error_bound)
    if is_ambiguous.any():
        indices[is_ambiguous], distances[is_ambiguous] = _scan_directly(
            points[is_ambiguous], targets, count
        )
    return indices, distances


def _iter_chunks(points: np.ndarray, width: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, BLOCK_CELLS // width)
    return (
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    )


def _distances(points: np.ndarray, target_axes: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances, summing in axis order to match the SQL expression."""
    total = None
    for point_axis, target_axis in zip(points.T, target_axes):
        sq_diff = point_axis[:, None] - target_axis
        sq_diff *= sq_diff
        total = sq_diff if total is None else np.add(total, sq_diff, out=total)
    return total


def _select_k_smallest(matrices: Iterator[np.ndarray], count: int) -> SearchResult:
    """Return the indices and values of each row's `count` smallest entries. Mutates the inputs."""
    all_columns, all_values = [], []
    for matrix in matrices:
        # Non-negative doubles sort like their bit patterns, and integers compare twice as fast.
        bits = matrix.view(np.int64)
        rows = np.arange(len(matrix))
        columns, values = np.empty((2, len(rows), count), np.int64)
        for rank in range(count):
            columns[:, rank] = column = bits.argmin(1)
            values[:, rank] = bits[rows, column]
            bits[rows, column] = _TAKEN
        all_columns.append(columns)
        all_values.append(values)
    return np.concatenate(all_columns), np.concatenate(all_values).view(np.float64)
