"""Distributed k-means over the full dataset. Tasks emit only per-cluster totals on each pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from farpoint.defaults import MAX_ITER, METHOD, SEED
from farpoint.functions import totals
from farpoint.functions.arrays import to_matrix
from farpoint.functions.draws import portable_digest
from farpoint.functions.runs import find_nearest_in_runs
from farpoint.functions.small_kmeans import fit_local_kmeans
from farpoint.operators.blocks import PointBlocks, cached_blocks
from farpoint.operators.centers import Centers
from farpoint.operators.scaling import ScaledPoints
from farpoint.operators.seeding import sample_initial_centers
from farpoint.operators.summary import build_coreset
from farpoint.sources.stored import Journal

METHODS = ("lloyd", "summary", "mllib")

# A fit has converged when updating its centres would reduce the cost by at most this fraction.
# Unlike a distance tolerance, this still works when an extreme value compresses the scaled data.
COST_TOLERANCE = 1e-5

# Refinement has converged when no centre moves by more than this squared distance.
CENTER_SHIFT_TOLERANCE = 1e-8

# Iterating on the coreset needs no pass over the full dataset, so this limit can be high.
SUMMARY_MAX_ITER = 50

Totals = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Clustering:
    """Cluster centres and per-cluster statistics from one assignment pass."""

    centers: Centers
    moments: np.ndarray
    shift: np.ndarray

    @classmethod
    def of(cls, centers: Centers, cluster_totals: Totals) -> "Clustering":
        moments, offsets = cluster_totals
        return cls(
            centers,
            moments,
            offsets.sum(0) / np.maximum(moments[totals.SIZE], 1)[:, None],
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.moments[totals.SIZE].astype(np.int64)

    @property
    def costs(self) -> np.ndarray:
        return self.moments[totals.SIZE] * self.moments[totals.MEAN]

    @property
    def means(self) -> Centers:
        """The centres updated to their cluster means; empty clusters keep their centre."""
        return self.centers.moved_to(self.centers.positions + self.shift)

    @property
    def largest_move(self) -> float:
        """The maximum squared distance from a centre to its cluster mean."""
        return float(np.square(self.shift).sum(1).max(initial=0))

    @property
    def gain(self) -> float:
        """The cost reduction from updating the centres to their cluster means."""
        return float(self.sizes @ np.square(self.shift).sum(1))

    def statistics(self) -> pa.Table:
        """Return each cluster's `center`, `size`, `cost`, `score_mean` and `score_std`."""
        mean, std = totals.mean_and_std(self.moments)
        scores = {"cost": self.costs, "score_mean": mean, "score_std": std}
        return self.centers.table(
            center=self.centers.positions, size=self.sizes, **scores
        )


def compute_cluster_totals(
    points: np.ndarray,
    positions: np.ndarray,
    total_count: int,
    thresholds: np.ndarray | None = None,
) -> Totals:
    """Return a block's per-cluster score moments and offset sums; `total_count` spans all blocks."""
    assignments, scores = find_nearest_in_runs(points, positions)
    if thresholds is not None:
        is_inlier = ~(scores > thresholds[assignments])
        points = points[is_inlier]
        assignments = assignments[is_inlier]
        scores = scores[is_inlier]
    offsets = totals.exact_sums(
        assignments,
        points - positions.take(assignments, 0),
        len(positions),
        total_count,
    )
    return totals.compute_score_moments(assignments, scores, len(positions)), offsets


def merge_totals(first: list[Totals], second: list[Totals]) -> list[Totals]:
    """Merge the `compute_cluster_totals` results of two blocks for the same list of models."""
    return [
        (totals.merge_moments(a[0], b[0]), a[1] + b[1]) for a, b in zip(first, second)
    ]


def measure(
    blocks: PointBlocks, centers: Centers, thresholds: np.ndarray | None = None
) -> Clustering:
    """Compute cluster statistics in one pass, excluding points above their cluster's threshold."""
    return evaluate_models(blocks, [centers], thresholds)[0]


def evaluate_models(
    blocks: PointBlocks, models: Sequence[Centers], thresholds: np.ndarray | None = None
) -> list[Clustering]:
    """Compute the same statistics as `measure` for several sets of centres in a single pass."""
    all_positions = [centers.positions for centers in models]
    total_count = blocks.count

    def summarise_block(points: np.ndarray) -> list[Totals]:
        return [
            compute_cluster_totals(points, positions, total_count, thresholds)
            for positions in all_positions
        ]

    return list(map(Clustering.of, models, blocks.fold(summarise_block, merge_totals)))


def fit_kmeans(
    points: ScaledPoints,
    k: int,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    method: str = METHOD,
) -> Clustering:
    """Fit `k` centres, or one per distinct point if there are fewer.

    `lloyd` iterates over all points and gives the same centres regardless of partitioning. The
    other methods do not: `summary` approximates the fit from a weighted sample in three passes,
    and `mllib` delegates to Spark ML.
    """
    if method not in METHODS:
        raise ValueError(f"unknown k-means method {method!r}")
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    with cached_blocks(points) as blocks:
        if method == "mllib" and blocks.count and k > 1:
            return measure(blocks, _fit_mllib_centers(points, k, seed, max_iter))
        if method == "summary":
            centers, _ = fit_local_kmeans(
                *build_coreset(blocks, k, seed), k, seed, SUMMARY_MAX_ITER
            )
            return measure(blocks, Centers.numbered(centers))
        return fit_blocks(blocks, [(k, seed)], max_iter)[0]


def fit_blocks(
    blocks: PointBlocks, runs: Sequence[tuple[int, int]], max_iter: int = MAX_ITER
) -> list[Clustering]:
    """Fit one model per `(k, seed)` pair. Unconverged models share each pass over the data."""
    fits = evaluate_models(
        blocks, list(map(Centers.numbered, sample_initial_centers(blocks, runs)))
    )
    unconverged = range(len(fits))
    for _ in range(max_iter):
        for index, fit in zip(
            unconverged, evaluate_models(blocks, [fits[i].means for i in unconverged])
        ):
            fits[index] = fit
        if not (
            unconverged := [
                i
                for i in unconverged
                if fits[i].gain > COST_TOLERANCE * fits[i].costs.sum()
            ]
        ):
            break
    return fits


def init_centers_by_hash(
    points: ScaledPoints, id_col: str, k: int, seed: int = SEED
) -> Centers:
    """Use the `k` points with the lowest id hashes as initial centres, regardless of row order."""
    digest = portable_digest(id_col, "init", seed).alias("digest")
    hashed = points.rows.select(digest, id_col, "scaled")
    sample = hashed.orderBy("digest", id_col).limit(k).toArrow()
    return Centers.numbered(to_matrix(sample["scaled"], points.bounds.dims))


def refine_centers(
    points: ScaledPoints,
    initial_centers: Centers,
    max_iter: int = MAX_ITER,
    trim_factor: float | None = None,
    journal: Journal | None = None,
) -> tuple[Clustering, int]:
    """Run Lloyd's algorithm from `initial_centers`; return the clustering and iteration count.

    Means use exact summation, so the centres do not depend on partitioning. With `trim_factor`,
    each mean excludes the points that the sigma rule flags at that factor. With `journal`, the
    centres are saved after each iteration, and an interrupted run resumes from the latest entry.
    """
    run_config = {
        "bounds": points.bounds.to_record(),
        "start": initial_centers.to_record(),
        "trim": trim_factor,
    }
    state = {
        "run": run_config,
        "centers": initial_centers.to_record(),
        "iterations": 0,
        "settled": False,
    }
    state = (journal and journal.latest()) or state
    if state["run"] != run_config:
        raise ValueError("the journal belongs to a run with other points or settings")

    centers = Centers.from_record(state["centers"], initial_centers.dims)
    iterations = state["iterations"]
    converged = state["settled"]
    with cached_blocks(points) as blocks:
        while iterations < max_iter and not converged:
            means = _run_lloyd_step(blocks, centers, trim_factor)
            shifts = np.square(means.positions - centers.positions).sum(1)
            centers, iterations, converged = (
                means,
                iterations + 1,
                not (shifts > CENTER_SHIFT_TOLERANCE).any(),
            )
            if journal:
                progress = {"iterations": iterations, "settled": converged}
                journal.append(
                    {"run": run_config, "centers": centers.to_record(), **progress}
                )
        return measure(blocks, centers), iterations


def _run_lloyd_step(
    blocks: PointBlocks, centers: Centers, trim_factor: float | None
) -> Centers:
    clustering = measure(blocks, centers)
    if trim_factor is None:
        return clustering.means
    mean, std = totals.mean_and_std(clustering.moments)
    return measure(blocks, centers, mean + trim_factor * std).means


def _fit_mllib_centers(
    points: ScaledPoints, k: int, seed: int, max_iter: int
) -> Centers:
    vectors = points.rows.select(array_to_vector("scaled").alias("features"))
    # The block solver fails on single-row input. `tol` is an absolute distance, so a non-zero value
    # would stop the fit immediately when the points span a tiny range.
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, solver="row").fit(vectors)
    return Centers.numbered(np.array(model.clusterCenters()))
