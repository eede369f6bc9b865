"""Neighborhood search including ties, and per-tile local outlier factor (LOF) metrics."""

import numpy as np

from farpoint.functions.nearest import SearchResult, find_k_nearest

# A distance within this multiple of the radius counts as a tie with it.
TIE_RATIO = 1.000001

# The last finalized metric of a position. Each stage requires the previous one for all neighbors.
NOTHING, RADIUS, REACH, FACTOR = range(4)

# Extra neighbors fetched by the initial search, enough to cover most ties.
_EXTRA_NEIGHBORS = 2

# Parallel arrays of point indices, neighbor indices and Euclidean distances.
NeighborPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_neighbors_in_radius(
    points: np.ndarray, targets: np.ndarray, radii: np.ndarray, num_neighbors: int
) -> NeighborPairs:
    """Pair each point with all targets within its radius, excluding any at the same coordinates.

    `targets` must be distinct. `radii` may be upper bounds; each is tightened if `num_neighbors`
    of these targets are closer.
    """
    knn_result = find_k_nearest(points, targets, num_neighbors + 1 + _EXTRA_NEIGHBORS)
    if len(targets) > num_neighbors:
        radii = np.minimum(radii, np.sqrt(knn_result[1][:, num_neighbors]))
    return _expand_neighbor_search(points, targets, radii, knn_result)


def compute_tile_metrics(
    points: np.ndarray, sq_edge_distances: np.ndarray, num_neighbors: int
) -> dict[str, np.ndarray]:
    """Compute LOF metrics within a tile, given each point's squared distance to the tile edge.

    `known` indicates which metrics no other tile can change; a `radius` that is not final is an
    upper bound. `is_first` marks one point per distinct position, and `is_needed` marks points with
    non-final metrics and their neighbors. An undefined `lof` is NaN.
    """
    unique_points, first_indices, inverse = np.unique(points + 0.0, True, True, axis=0)
    knn_result = find_k_nearest(
        unique_points, unique_points, num_neighbors + 1 + _EXTRA_NEIGHBORS
    )
    radii = np.sqrt(knn_result[1][:, : num_neighbors + 1][:, -1])
    rows, neighbors, distances = _expand_neighbor_search(
        unique_points, unique_points, radii, knn_result
    )

    def sum_per_point(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, len(unique_points))

    with np.errstate(divide="ignore", invalid="ignore"):
        mean_reachability = (
            sum_per_point(np.maximum(distances, radii[neighbors])) / sum_per_point()
        )
        densities = np.where(mean_reachability > 0, 1 / mean_reachability, 0)[neighbors]
        lof = mean_reachability * (
            sum_per_point(densities) / sum_per_point(densities > 0)
        )

    stages = np.where(
        TIE_RATIO * radii < np.sqrt(sq_edge_distances[first_indices]), RADIUS, NOTHING
    )
    for stage in (RADIUS, REACH):
        stages += (stages == stage) & (sum_per_point(stages[neighbors] < stage) == 0)
    is_needed = stages < FACTOR
    is_needed[neighbors[is_needed[rows]]] = True

    metrics = {
        "radius": radii,
        "n_neighbors": sum_per_point(),
        "reach": mean_reachability,
        "lof": lof,
    }
    metrics |= {"known": stages, "is_needed": is_needed}
    is_first = first_indices[inverse] == np.arange(len(points))
    return {name: values[inverse] for name, values in metrics.items()} | {
        "is_first": is_first
    }


def _expand_neighbor_search(
    points: np.ndarray,
    targets: np.ndarray,
    radii: np.ndarray,
    initial_result: SearchResult,
) -> NeighborPairs:
    """Expand an initial k-NN search until it covers every target within each point's radius."""
    rows, (indices, sq_distances), batches = np.arange(len(points)), initial_result, []
    while len(rows) or not batches:
        distances = np.sqrt(sq_distances)
        is_neighbor = distances <= TIE_RATIO * radii[rows, None]
        is_incomplete = is_neighbor.all(1) & (indices.shape[1] < len(targets))
        zero_rows, ranks = np.nonzero(sq_distances == 0)
        is_neighbor[zero_rows, ranks] = (
            points[rows[zero_rows]] != targets[indices[zero_rows, ranks]]
        ).any(1)
        is_neighbor[is_incomplete] = False
        batches.append(
            (
                rows.repeat(is_neighbor.sum(1)),
                indices[is_neighbor],
                distances[is_neighbor],
            )
        )
        rows = rows[is_incomplete]
        indices, sq_distances = find_k_nearest(
            points[rows], targets, 4 * indices.shape[1]
        )
    return tuple(map(np.concatenate, zip(*batches)))
