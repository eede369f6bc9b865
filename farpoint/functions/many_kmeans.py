"""K-means vectorized over many groups, with each group's result independent of the others.

All points are stored in one matrix, aligned with a sorted `groups` array of group indices. Centers
are indexed as `[group, cluster, axis]`; groups with fewer centers are right-padded with infinity.
`Draw`, `Candidates` and `Totals` can be computed per partition and merged without changing the
result. Initial centers are sampled from all points (Bahmani et al., "Scalable K-Means++", 2012).
"""

from dataclasses import dataclass

import numpy as np

from farpoint.defaults import MAX_ITER
from farpoint.functions import totals
from farpoint.functions.arrays import group_indices_by_value
from farpoint.functions.draws import hash_points_to_uniform
from farpoint.functions.nearest import BLOCK_CELLS

# Number of sampling passes over a group, and candidates sampled per center in each pass.
PASSES = 3
OVERSAMPLING = 4

# Number of candidates evaluated for each initial center.
TRIALS = 3

# A group has converged once updating its centers would reduce its cost by at most this fraction.
CONVERGENCE_TOLERANCE = 5e-4

# Maximum group size for which sums are exact and order-independent.
_MAX_ROWS = 2**40


@dataclass(frozen=True, eq=False)
class Draw:
    """A sampling pass: `known` candidates, shaped like centers, and the top-priority new points."""

    known: np.ndarray
    groups: np.ndarray
    priorities: np.ndarray
    points: np.ndarray
    k: int

    @classmethod
    def of(
        cls,
        points: np.ndarray,
        groups: np.ndarray,
        uniforms: np.ndarray,
        candidates: np.ndarray,
        k: int,
    ) -> "Draw":
        """Sample points weighted by squared distance to `candidates`, or uniformly if empty."""
        priorities = (
            assign(points, groups, candidates)[1] if candidates.size else 1.0
        ) / uniforms
        is_new = priorities > 0
        return cls(
            candidates, groups[is_new], priorities[is_new], points[is_new], k
        )._thinned()

    def merge(self, other: "Draw") -> "Draw":
        names = "groups", "priorities", "points"
        columns = (
            np.concatenate([getattr(self, name), getattr(other, name)])
            for name in names
        )
        return Draw(self.known, *columns, self.k)._thinned()

    def extended(self) -> np.ndarray:
        """Return each group's existing candidates with the newly sampled ones appended."""
        indices = _count_centers(self.known)[self.groups] + _rank_within_groups(
            self.groups
        )
        pad_width = max(0, indices.max(initial=-1) + 1 - self.known.shape[1])
        candidates = np.pad(
            self.known, [(0, 0), (0, pad_width), (0, 0)], constant_values=np.inf
        )
        candidates[self.groups, indices] = self.points
        return candidates

    def _thinned(self) -> "Draw":
        # Deduplicate by highest priority, so each duplicate raises a point's selection probability.
        order = np.lexsort((-self.priorities, *self.points.T, self.groups))
        dedup_keys = np.column_stack([self.groups, self.points])[order]
        order = order[np.diff(dedup_keys, axis=0, prepend=-1).any(1)]
        order = order[np.lexsort((-self.priorities[order], self.groups[order]))]
        selected = order[
            _rank_within_groups(self.groups[order]) < OVERSAMPLING * self.k
        ]
        return Draw(
            self.known,
            self.groups[selected],
            self.priorities[selected],
            self.points[selected],
            self.k,
        )


@dataclass(frozen=True, eq=False)
class Candidates:
    """Sampled candidates, shaped like centers and weighted by the number of assigned points."""

    points: np.ndarray
    weights: np.ndarray
    k: int

    @classmethod
    def of(
        cls, points: np.ndarray, groups: np.ndarray, candidates: np.ndarray, k: int
    ) -> "Candidates":
        weights = np.zeros(candidates.shape[:2])
        np.add.at(weights, (groups, assign(points, groups, candidates)[0]), 1)
        return cls(candidates, weights, k)

    def merge(self, other: "Candidates") -> "Candidates":
        return Candidates(self.points, self.weights + other.weights, self.k)

    def start(self, seed: int) -> np.ndarray:
        """Select `min(k, distinct points)` initial centers per group."""
        centers = self.points[:, : self.k].copy()
        counts = _count_centers(self.points)
        # Bucket groups by candidate count and pad each bucket with zero-weight candidates.
        groups_to_reduce = np.flatnonzero(counts > self.k)
        for _, bucket in group_indices_by_value(
            np.log2(counts[groups_to_reduce]).astype(int)
        ):
            groups = groups_to_reduce[bucket]
            width = counts[groups].max()
            points = np.nan_to_num(self.points[groups, :width], posinf=0.0)
            centers[groups] = _init_kmeans_plus_plus(
                points, self.weights[groups, :width], self.k, seed
            )
        return centers


@dataclass(frozen=True, eq=False)
class Totals:
    """Centers with per-cluster score moments and summed point offsets, flattened across groups."""

    centers: np.ndarray
    moments: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, points: np.ndarray, groups: np.ndarray, centers: np.ndarray
    ) -> "Totals":
        labels, scores = assign(points, groups, centers)
        flat_labels = groups * centers.shape[1] + labels
        num_clusters = len(centers) * centers.shape[1]
        offsets = totals.exact_sums(
            flat_labels, points - centers[groups, labels], num_clusters, _MAX_ROWS
        )
        return cls(
            centers,
            totals.compute_score_moments(flat_labels, scores, num_clusters),
            offsets,
        )

    def merge(self, other: "Totals") -> "Totals":
        moments = totals.merge_moments(self.moments, other.moments)
        return Totals(self.centers, moments, self.offsets + other.offsets)

    def step(self, is_first_iteration: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the next centers and a mask of updated groups. Converged groups are unchanged.

        Initial centers are individual points, so the first iteration always updates them.
        """
        sizes, means = self.moments[[totals.SIZE, totals.MEAN]].reshape(
            2, len(self.centers), -1
        )
        shift = (
            self.offsets.sum(0).reshape(self.centers.shape)
            / np.maximum(sizes, 1)[..., None]
        )
        is_updated = (sizes * np.square(shift).sum(2)).sum(
            1
        ) > CONVERGENCE_TOLERANCE * (sizes * means).sum(1)
        is_updated |= is_first_iteration
        return self.centers + shift * is_updated[:, None, None], is_updated


def derive_pass_uniforms(
    points: np.ndarray, uniforms: np.ndarray, pass_index: int
) -> np.ndarray:
    """Derive an independent uniform value in (0, 1] for a pass from each point's random value."""
    return hash_points_to_uniform(np.column_stack([uniforms, points]), pass_index)


def init_group_centers(
    points: np.ndarray, groups: np.ndarray, uniforms: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Sample and weight candidates from all points in each group, then select initial centers."""
    candidates = np.empty((groups[-1] + 1, 0, points.shape[1]))
    for pass_index in range(PASSES):
        candidates = Draw.of(
            points,
            groups,
            derive_pass_uniforms(points, uniforms, pass_index),
            candidates,
            k,
        ).extended()
    return Candidates.of(points, groups, candidates, k).start(seed)


def fit_groups(
    points: np.ndarray, groups: np.ndarray, initial_centers: np.ndarray
) -> Totals:
    """Run Lloyd's algorithm on each group until it converges, for at most `MAX_ITER` iterations."""
    centers = initial_centers
    active_rows = np.arange(len(points))
    for iteration in range(MAX_ITER):
        centers, is_updated = Totals.of(
            points[active_rows], groups[active_rows], centers
        ).step(iteration == 0)
        if not len(active_rows := active_rows[is_updated[groups[active_rows]]]):
            break
    return Totals.of(points, groups, centers)


def assign(
    points: np.ndarray, groups: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center in its group, and the squared distance."""
    labels = np.empty(len(points), np.int32)
    scores = np.empty(len(points))
    center_axes = centers.transpose(2, 0, 1).copy()
    chunk_size = max(1, BLOCK_CELLS // centers.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(points), chunk_size)
    ):
        pairs = zip(points[chunk].T, center_axes)
        distances = sum(
            np.square(point_axis[:, None] - center_axis[groups[chunk]])
            for point_axis, center_axis in pairs
        )
        labels[chunk], scores[chunk] = distances.argmin(1), distances.min(1)
    return labels, scores


def _count_centers(centers: np.ndarray) -> np.ndarray:
    return np.isfinite(centers[..., 0]).sum(1)


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    return np.arange(len(groups)) - groups.searchsorted(groups)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on `points[group, candidate, axis]`."""
    groups = np.arange(len(points))
    axes = points.transpose(2, 0, 1).copy()
    centers = []
    distances = np.full(weights.shape, np.inf)
    cum_weights = weights.cumsum(1)
    for uniforms in 1 - np.random.default_rng(seed).random((k, TRIALS)):
        trial_indices = (
            cum_weights[:, None] < (cum_weights[:, -1:] * uniforms)[..., None]
        ).sum(2)
        deltas = (
            axis[:, None] - axis[groups[:, None], trial_indices, None] for axis in axes
        )
        trial_distances = np.minimum(sum(map(np.square, deltas)), distances[:, None])
        # Unlike a plain sum, a cumulative sum is not affected by the padding.
        trial_cum_weights = (trial_distances * weights[:, None]).cumsum(2)
        best_trial = trial_cum_weights[..., -1].argmin(1)
        centers.append(points[groups, trial_indices[groups, best_trial]])
        distances = trial_distances[groups, best_trial]
        cum_weights = trial_cum_weights[groups, best_trial]
    return np.stack(centers, axis=1)
