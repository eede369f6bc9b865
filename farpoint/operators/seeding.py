"""k-means centre initialisation over all points (Bahmani et al., "Scalable K-Means++", 2012)."""

from collections.abc import Sequence
from functools import partial

import numpy as np

from farpoint.functions.draws import hash_points_to_uniform
from farpoint.functions.runs import find_nearest_in_runs
from farpoint.functions.small_kmeans import fit_local_kmeans
from farpoint.operators.blocks import PointBlocks

# Number of sampling passes, and candidates sampled per centre in each pass.
PASSES = 3
OVERSAMPLING_FACTOR = 4

_CANDIDATE_ITERATIONS = 30


def sample_initial_centers(
    blocks: PointBlocks, runs: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Return `min(k, distinct points)` centres for each `(k, seed)` run, sharing passes across runs.

    Each pass samples points in proportion to their distance from the existing candidates. A final
    pass weights each candidate by the number of points nearest to it, and local k-means reduces them
    to `k`. The result depends only on the points and the seed, not on row order or partitioning.
    """
    candidates = [np.empty((0, blocks.dims))] * len(runs)
    sample_sizes = [OVERSAMPLING_FACTOR * k for k, _ in runs]
    for pass_index in range(PASSES):
        samples = _sample_candidates(
            blocks,
            candidates,
            sample_sizes,
            [PASSES * seed + pass_index for _, seed in runs],
        )
        candidates = list(map(np.vstack, zip(candidates, samples)))
        if all(len(sample) < size for sample, size in zip(samples, sample_sizes)):
            break

    def count_assignments(points: np.ndarray) -> list[np.ndarray]:
        assignments = (
            (find_nearest_in_runs(points, centers)[0], len(centers))
            for centers in candidates
        )
        return [np.bincount(indices, minlength=size) for indices, size in assignments]

    weights = blocks.fold(count_assignments, lambda a, b: list(map(np.add, a, b)))
    return [
        fit_local_kmeans(run_candidates, run_weights, k, seed, _CANDIDATE_ITERATIONS)[0]
        for run_candidates, run_weights, (k, seed) in zip(candidates, weights, runs)
    ]


def _sample_candidates(
    blocks: PointBlocks,
    candidates: list[np.ndarray],
    sample_sizes: list[int],
    seeds: list[int],
) -> list[np.ndarray]:
    """Priority-sample new points for each run, up to its sample size; duplicates share a priority."""

    def top_by_priority(size: int, *batches: np.ndarray) -> np.ndarray:
        rows = np.vstack(batches)
        return rows[np.unique(rows[:, 0], return_index=True)[1][-size:]]

    def with_priorities(
        points: np.ndarray, centers: np.ndarray, seed: int
    ) -> np.ndarray:
        distances = find_nearest_in_runs(points, centers)[1] if len(centers) else 1.0
        priorities = distances / hash_points_to_uniform(points, seed)
        return np.column_stack([priorities, points])[priorities > 0]

    def sample_block(points: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                top_by_priority,
                sample_sizes,
                map(partial(with_priorities, points), candidates, seeds),
            )
        )

    samples = blocks.fold(
        sample_block, lambda a, b: list(map(top_by_priority, sample_sizes, a, b))
    )
    return [rows[:, 1:] for rows in samples]
