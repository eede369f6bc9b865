"""Exact k-nearest-neighbour distances to a small, fixed set of targets, reusable across batches.

The space is partitioned once into cells about the size of the spacing between targets. Each cell
stores a shortlist of the targets nearest to its anchor, a reference point inside the cell. A query
point is compared only with its cell's shortlist if the triangle inequality rules out all other
targets, and falls back to a full search otherwise.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from farpoint.functions.arrays import first_occurrence_indices
from farpoint.functions.nearest import (
    find_k_nearest,
    k_nearest_distances,
    find_k_nearest_unstable,
)
from farpoint.functions.tiling import Tiling, samples_per_tile

# Limits on the number of targets sampled to build the cells, and on the candidates per cell.
MAX_OUTLINE = 4_096
MAX_SHORTLIST_SIZE = 256

# Tolerances, set well above a distance's relative error and any distance whose square underflows.
_MARGIN = 1e-9
_TINY = 1e-150


@dataclass(frozen=True, eq=False)
class Shortlists:
    """A spatial index shared by several target sets, mapping tiles to cells and cells to anchors."""

    tiling: Tiling
    cells: np.ndarray
    anchors: np.ndarray
    sets: tuple["_Listed", ...]

    @classmethod
    def plan(cls, target_sets: Sequence[np.ndarray], k: int) -> "Shortlists":
        """Build an index for finding the `k` nearest targets in each target set."""
        sample = np.unique(np.vstack(target_sets), axis=0)
        sample = np.random.default_rng(0).permutation(sample)[:MAX_OUTLINE]
        # Interpolate towards each target's neighbours to generate enough points to fill a tile.
        neighbors = sample[find_k_nearest(sample, sample, samples_per_tile(1))[0]]
        points = (sample[:, None] * 0.6 + neighbors * 0.4).reshape(-1, sample.shape[1])
        points = points if len(points) else np.zeros((1, sample.shape[1]))
        tiling = Tiling.plan(points, 1)
        tiles, cell_ids = np.unique(tiling.home(points), return_inverse=True)
        sums = np.column_stack([np.bincount(cell_ids, axis) for axis in points.T])
        anchors = sums / np.bincount(cell_ids)[:, None]
        shortlists = tuple(
            _Listed.around(anchors, targets, k) for targets in target_sets
        )
        return cls(
            tiling, tiles.searchsorted(np.arange(len(tiling.axis))), anchors, shortlists
        )

    def distances(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each target set, the same squared distances as `find_k_nearest`."""
        cell_ids = self.cells[self.tiling.home(points)]
        anchor_dists = np.linalg.norm(points - self.anchors[cell_ids], axis=1)
        return (
            shortlists.distances(points, cell_ids, anchor_dists)
            for shortlists in self.sets
        )


@dataclass(frozen=True, eq=False)
class _Listed:
    """Per-cell candidate `lists` for one target set.

    `horizons[size]` is a lower bound on the distance from each anchor to any target outside its
    first `size` candidates.
    """

    targets: np.ndarray
    count: int
    lists: np.ndarray
    horizons: dict[int, np.ndarray]

    @classmethod
    def around(cls, anchors: np.ndarray, targets: np.ndarray, k: int) -> "_Listed":
        targets, base_size = targets[first_occurrence_indices(targets, k)], 3 * k + 5
        sizes = [
            size
            for size in (base_size, 4 * base_size)
            if size < min(len(targets), MAX_SHORTLIST_SIZE)
        ]
        candidates, sq_dists = find_k_nearest_unstable(
            anchors, targets, max(sizes, default=-1) + 1
        )
        lower_bounds = {
            size: np.sqrt(sq_dists[:, size]) * (1 - _MARGIN) - _TINY for size in sizes
        }
        candidates = candidates.astype(np.min_scalar_type(len(targets)))
        return cls(targets, min(k, len(targets)), candidates, lower_bounds)

    def distances(
        self, points: np.ndarray, cell_ids: np.ndarray, anchor_dists: np.ndarray
    ) -> np.ndarray:
        sq_dists = np.empty((len(points), self.count))
        rows = np.arange(len(points))
        for size, lower_bounds in self.horizons.items():
            candidates = self.lists[cell_ids[rows], :size]
            sq_dists[rows] = best = k_nearest_distances(
                points[rows], self.targets, self.count, candidates
            )
            rows = rows[
                ~(
                    np.sqrt(best[:, -1]) + anchor_dists[rows]
                    < lower_bounds[cell_ids[rows]]
                )
            ]
        sq_dists[rows] = k_nearest_distances(points[rows], self.targets, self.count)
        return sq_dists
