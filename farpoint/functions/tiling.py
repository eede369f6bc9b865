"""Spatial partitioning into tiles with similar point counts, used as a shuffle key."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from farpoint.functions.arrays import distinct_rows

_TILE = -1


def samples_per_tile(least: int) -> int:
    """Return the sample capacity of a tile whose minimum size is `least`."""
    return 4 * least + 12


@dataclass(frozen=True, eq=False)
class Tiling:
    """A k-d tree whose leaves are the tiles.

    Node `i` routes values up to `cut[i]` on `axis[i]` to node `child[i]` and larger values to node
    `child[i] + 1`. Dense regions get smaller tiles, so hot spots do not cause skew.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def plan(cls, sample: np.ndarray, least: int) -> "Tiling":
        """Bisect a sample until each tile has between `least` and `samples_per_tile` points."""
        max_size = samples_per_tile(least)
        nodes = []
        queue = deque([distinct_rows(sample, np.ones(len(sample)))[0]])
        while queue:
            points = queue.popleft()
            axis, threshold = (
                _choose_split(points, least) if len(points) > max_size else (_TILE, 0.0)
            )
            nodes.append((axis, threshold, len(nodes) + len(queue) + 1))
            if axis != _TILE:
                queue += [
                    points[points[:, axis] <= threshold],
                    points[points[:, axis] > threshold],
                ]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the tile that contains each point."""
        return self.home_and_depth(points)[0]

    def home_and_depth(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's tile and its squared distance to that tile's nearest boundary."""
        nodes = np.zeros(len(points), np.int64)
        sq_dists = np.full(len(points), np.inf)
        for rows, _, offsets in self._descend(points, nodes):
            sq_dists[rows] = np.minimum(sq_dists[rows], offsets * offsets)
        return nodes, sq_dists

    def nearby(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's row index with every tile within its squared radius, except its own."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        # Per-axis squared distance from each point to the bounding box of its starting node.
        box_dists = np.zeros(points.shape)
        matches = []
        while len(rows):
            far_branches = [(rows[:0], nodes[:0], box_dists[:0])]
            for active, parents, offsets in self._descend(points[rows], nodes):
                in_range = np.flatnonzero(offsets * offsets <= sq_radii[rows[active]])
                active = active[in_range]
                parents = parents[in_range]
                offsets = offsets[in_range]
                far_nodes = self.child[parents] + (offsets <= 0)
                far_dists = box_dists[active]
                far_dists[np.arange(len(parents)), self.axis[parents]] = (
                    offsets * offsets
                )
                mask = far_dists.cumsum(1)[:, -1] <= sq_radii[rows[active]]
                far_branches.append(
                    (rows[active[mask]], far_nodes[mask], far_dists[mask])
                )
            matches.append(np.stack([rows, nodes]))
            rows, nodes, box_dists = map(np.concatenate, zip(*far_branches))
        return tuple(np.hstack([np.empty((2, 0), np.int64), *matches[1:]]))

    def _descend(
        self, points: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the tree down to a leaf for each point, updating `nodes` in place.

        Each step yields the active rows, the nodes visited and the signed offsets from the splits.
        """
        rows = np.arange(len(points))
        while len(rows := rows[self.axis[nodes[rows]] != _TILE]):
            parents = nodes[rows]
            offsets = points[rows, self.axis[parents]] - self.cut[parents]
            nodes[rows] = self.child[parents] + (offsets > 0)
            yield rows, parents, offsets


def _choose_split(points: np.ndarray, least: int) -> tuple[int, float]:
    """Choose a split near the median of the highest-variance axis, never between equal values."""
    for axis in np.argsort(-points.std(0)):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(np.diff(values)) + 1
        candidates = candidates[
            (candidates >= least) & (candidates <= len(values) - least)
        ]
        if len(candidates):
            split_index = candidates[np.abs(candidates - len(values) / 2).argmin()]
            lower, upper = values[split_index - 1 : split_index + 1]
            midpoint = lower / 2 + upper / 2
            return axis, midpoint if lower <= midpoint < upper else lower
    return _TILE, 0.0
