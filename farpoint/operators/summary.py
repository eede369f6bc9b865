"""Coreset construction: a bounded set of weighted points that approximates a table for k-means."""

import zlib
from dataclasses import dataclass

import numpy as np

from farpoint.functions.arrays import distinct_rows
from farpoint.functions.nearest import find_nearest
from farpoint.functions.small_kmeans import fit_local_kmeans
from farpoint.operators.blocks import PointBlocks

# Each sample is 1% of the points, clamped to these limits.
MIN_SAMPLE_ROWS = 2_500
MAX_SAMPLE_ROWS = 25_000


def build_coreset(
    blocks: PointBlocks, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct points and their weights for fitting `k` centres.

    A uniform sample gives provisional centres. A second sample, weighted by distance from those
    centres, captures remote clusters that account for much of the cost. More are drawn only while
    duplicates leave fewer than `k` distinct points. Each sampled point is weighted by the inverse
    of its inclusion probability summed over all samples.
    """
    sample_size = min(max(blocks.count // 100, MIN_SAMPLE_ROWS), MAX_SAMPLE_ROWS)
    samples, centers = [], None
    while True:
        samples.append(
            _draw_priority_sample(blocks, centers, sample_size, (seed, len(samples)))
        )
        sampled_points = np.vstack([sample.points for sample in samples])
        points, weights = distinct_rows(
            sampled_points, 1 / sum(sample.chance(sampled_points) for sample in samples)
        )
        is_exhausted = len(samples[-1].points) < sample_size
        if is_exhausted or (len(samples) > 1 and len(points) >= k):
            return points, weights
        centers, _ = fit_local_kmeans(points, weights, k, seed, max_iter=0)


@dataclass(frozen=True, eq=False)
class _PrioritySample:
    """Points whose priority (importance divided by a uniform random value) exceeds `threshold`."""

    points: np.ndarray
    bulk: np.ndarray | None
    threshold: float

    def chance(self, points: np.ndarray) -> np.ndarray:
        importance = _importance(points, self.bulk)
        return (
            np.minimum(1, importance / self.threshold)
            if self.threshold
            else np.sign(importance)
        )


def _draw_priority_sample(
    blocks: PointBlocks, centers: np.ndarray | None, size: int, seeds: tuple
) -> _PrioritySample:
    """Draw up to `size` points in one pass by priority sampling (Duffield, Lund, Thorup, 2007)."""

    def top_by_priority(*batches: np.ndarray) -> np.ndarray:
        """Return the top `size + 1` rows; each row is a priority followed by coordinates."""
        rows = np.vstack(batches)
        return (
            rows[np.argpartition(-rows[:, 0], size)[: size + 1]]
            if len(rows) > size
            else rows
        )

    def sample_block(points: np.ndarray) -> np.ndarray:
        # Seed with the block's checksum so it gets the same random values in any task.
        random_values = 1 - np.random.default_rng([*seeds, zlib.crc32(points)]).random(
            len(points)
        )
        priorities = _importance(points, centers) / random_values
        return top_by_priority(np.column_stack([priorities, points])[priorities > 0])

    rows = blocks.fold(sample_block, top_by_priority)
    rows = rows[np.argsort(-rows[:, 0])]
    return _PrioritySample(
        rows[:size, 1:], centers, threshold=rows[size, 0] if len(rows) > size else 0.0
    )


def _importance(points: np.ndarray, centers: np.ndarray | None) -> np.ndarray:
    return np.ones(len(points)) if centers is None else find_nearest(points, centers)[1]
