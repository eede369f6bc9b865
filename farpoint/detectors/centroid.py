"""Centroid detector: flags points that are unusually far from their cluster center."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farpoint.defaults import (
    CENTROID_K,
    METHOD,
    NEIGHBOR_K,
    RATIO_FACTOR,
    SEED,
    SIGMA_FACTOR,
    SMALL_CLUSTER_DIVISOR,
)
from farpoint.detectors.calibrated import Detector, serialize_thresholds
from farpoint.functions.rules import RULES
from farpoint.operators.centers import Centers, assign_clusters, with_center
from farpoint.operators.kmeans import fit_kmeans
from farpoint.operators.lookup import broadcast_lookup, collect_or_raise
from farpoint.operators.micro_clusters import Census, assign_with_reassignment
from farpoint.operators.scaling import Bounds, ScaledPoints
from farpoint.operators.statistics import (
    BY_CLUSTER,
    flag,
    flag_by_limits,
    flag_mean_ratio,
    flag_sigma,
    compute_score_statistics,
)


def detect_centroid_outliers(
    points: ScaledPoints,
    k: int = CENTROID_K,
    factor: float = SIGMA_FACTOR,
    rule: str = "sigma",
    seed: int = SEED,
    method: str = METHOD,
) -> DataFrame:
    """Fit `k` centers and flag outliers by distance, using the `sigma` or `ratio` rule.

    Misses a distant group of outliers that gets its own center; the neighbor detector handles that
    case. Statistics are reused from the fit's final pass, so the result needs only one more scan.
    """
    threshold = RULES[rule](factor)
    clustering = fit_kmeans(points, k, seed, method=method)
    statistics = clustering.statistics().drop_columns(["size", "cost"])
    scored_df = assign_clusters(points.rows, clustering.centers)
    return flag(broadcast_lookup(scored_df, statistics, BY_CLUSTER), threshold)


def detect_reassigned_centroid_outliers(
    points: ScaledPoints,
    k: int = NEIGHBOR_K,
    factor: float = RATIO_FACTOR,
    seed: int = SEED,
    method: str = METHOD,
    divisor: int = SMALL_CLUSTER_DIVISOR,
) -> DataFrame:
    """Fit k-means, reassign micro-cluster points and flag outliers by distance to the final center.

    A micro-cluster is smaller than the average cluster size divided by `divisor`.
    """
    clustering = fit_kmeans(points, k, seed, method=method)
    centers = clustering.centers
    reassigned_df = assign_with_reassignment(
        points.rows, Census.of(centers, clustering.sizes, k, divisor)
    )
    flagged_df = with_center(flag_mean_ratio(reassigned_df, factor), centers)
    return with_center(flagged_df, centers, "initial_cluster_id", "initial_center")


def judge_by_centroid(
    points: ScaledPoints, centers: Centers, factor: float = SIGMA_FACTOR
) -> DataFrame:
    """Apply the sigma rule to distances from the given centers, in two scans with no row shuffle."""
    return flag_sigma(assign_clusters(points.rows, centers), factor)


@dataclass(frozen=True, eq=False)
class CentroidDetector(Detector):
    """Fitted scaling bounds, centers and per-slot thresholds.

    The threshold is NaN for clusters with fewer than two training points.
    """

    bounds: Bounds
    centers: Centers
    limits: np.ndarray

    @classmethod
    def calibrate(
        cls, train_points: ScaledPoints, centers: Centers, factor: float = SIGMA_FACTOR
    ) -> "CentroidDetector":
        """Compute thresholds from the training points' distances to the given centers."""
        statistics = compute_score_statistics(
            assign_clusters(train_points.rows, centers)
        )
        return cls.of(
            train_points.bounds,
            centers,
            collect_or_raise(statistics, "clusters"),
            factor,
        )

    @classmethod
    def fit(
        cls,
        train_points: ScaledPoints,
        k: int = CENTROID_K,
        factor: float = SIGMA_FACTOR,
        seed: int = SEED,
        method: str = METHOD,
    ) -> "CentroidDetector":
        """Fit both the centers and the thresholds on the training points."""
        clustering = fit_kmeans(train_points, k, seed, method=method)
        return cls.of(
            train_points.bounds, clustering.centers, clustering.statistics(), factor
        )

    @classmethod
    def of(
        cls,
        bounds: Bounds,
        centers: Centers,
        statistics: pa.Table,
        factor: float = SIGMA_FACTOR,
    ) -> "CentroidDetector":
        """Build a detector with thresholds derived from precomputed score statistics."""
        mean, std = (
            centers.by_slot(statistics, f"score_{stat}", np.nan)
            for stat in ("mean", "std")
        )
        return cls(bounds, centers, mean + std * factor)

    def judge(self, df: DataFrame) -> DataFrame:
        scored_df = assign_clusters(self.bounds.scale(df), self.centers)
        return flag_by_limits(scored_df, self.centers, self.limits)

    def to_record(self) -> dict:
        return {
            "bounds": self.bounds.to_record(),
            "centers": self.centers.to_record(),
            "limits": serialize_thresholds(self.limits),
        }

    @classmethod
    def from_record(cls, record: dict) -> "CentroidDetector":
        bounds = Bounds.from_record(record["bounds"])
        centers = Centers.from_record(record["centers"], bounds.dims)
        return cls(bounds, centers, np.array(record["limits"], float))
