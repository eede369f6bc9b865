"""K-nearest-neighbor (k-NN) detector that flags points unusually far from a reference set.

The reference set is a small sample of each cluster or a supplied set of landmarks. Points in
micro-clusters are reassigned to the nearest other cluster, so small isolated clusters are detected.
"""

import uuid
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.defaults import (
    FIRST_RANK,
    LAST_RANK,
    METHOD,
    NEIGHBOR_K,
    SAMPLES_PER_CLUSTER,
    RATIO_FACTOR,
    SEED,
    SMALL_CLUSTER_DIVISOR,
)
from farpoint.detectors.calibrated import Detector, serialize_thresholds
from farpoint.functions.draws import quick_draw
from farpoint.operators.centers import Centers, count_members, with_center
from farpoint.operators.kmeans import fit_kmeans
from farpoint.operators.lookup import (
    broadcast_lookup,
    collect_or_raise,
    collect_if_within_limit,
)
from farpoint.operators.micro_clusters import Census, assign_with_reassignment
from farpoint.operators.neighbors import (
    find_neighbors_by_broadcast,
    knn_score,
    with_cluster_knn_score,
    find_nearest_neighbors,
    with_neighbor_score,
)
from farpoint.operators.sampling import (
    is_sampled,
    stratified_sample,
    with_sampling_keys,
)
from farpoint.operators.scaling import Bounds, ScaledPoints
from farpoint.operators.statistics import (
    BY_CLUSTER,
    flag_by_limits,
    flag_mean_ratio,
    compute_score_statistics,
)
from farpoint.operators.tiled_search import as_targets, find_neighbors_by_tile
from farpoint.sources.workspace import checkpoint, create_scratch_folder


def detect_sample_knn_outliers(
    points: ScaledPoints,
    id_col: str,
    k: int = NEIGHBOR_K,
    factor: float = RATIO_FACTOR,
    per_cluster: int = SAMPLES_PER_CLUSTER,
    seed: int = SEED,
    method: str = METHOD,
    divisor: int = SMALL_CLUSTER_DIVISOR,
    first_rank: int = FIRST_RANK,
    last_rank: int = LAST_RANK,
    draw_col: str | None = None,
) -> DataFrame:
    """Fit `k` centers, flag outliers with `score_against_sample` and add `initial_center`.

    A micro-cluster is smaller than the average cluster size divided by `divisor`. Sampling uses a
    hash of `draw_col`, which defaults to `id_col`.
    """
    clustering = fit_kmeans(points, k, seed, method=method)
    census = Census.of(clustering.centers, clustering.sizes, k, divisor)
    random_value = quick_draw(draw_col or id_col, seed)
    scoring_args = (per_cluster, first_rank, last_rank)
    flagged_df = score_against_sample(
        points, census, id_col, random_value, factor, *scoring_args
    )
    return with_center(
        flagged_df, census.centers, "initial_cluster_id", "initial_center"
    )


def score_against_sample(
    points: ScaledPoints,
    census: Census,
    id_col: str,
    random_value: Column,
    factor: float = RATIO_FACTOR,
    per_cluster: int = SAMPLES_PER_CLUSTER,
    first_rank: int = FIRST_RANK,
    last_rank: int = LAST_RANK,
) -> DataFrame:
    """Score and flag points against a sample of about `per_cluster` points per cluster.

    The score is the mean distance to the neighbors ranked `first_rank` through `last_rank`.
    Sampled points are marked in `is_sample`. The sample is usually small, but a nearly empty
    cluster is sampled in full, including all points reassigned to it, so the neighbor search
    checks the sample size.
    """
    if not 1 <= first_rank <= last_rank:
        raise ValueError(
            f"the ranks must rise from 1 or more, not {first_rank} to {last_rank}"
        )
    assigned_df = assign_with_reassignment(points.rows, census)
    sample_df = as_targets(
        stratified_sample(assigned_df, census, random_value, per_cluster), id_col
    )
    neighbors_df = find_nearest_neighbors(
        points.spread(), sample_df, id_col, points.bounds.dims, last_rank
    )
    df = with_sampling_keys(
        assign_with_reassignment(neighbors_df, census), census, random_value
    )
    # Only points at distance 0 from the sample can be in it, so skip the sampling check otherwise.
    df = df.withColumn(
        "is_sample", F.expr("get(distances, 0) <=> 0") & is_sampled(per_cluster)
    )
    skip = first_rank - 1
    return _flag_outliers(
        with_neighbor_score(df.drop("ticket"), skip, last_rank - skip), factor
    )


def judge_by_landmarks(
    points: ScaledPoints,
    centers: Centers,
    landmarks: DataFrame,
    id_col: str,
    factor: float = RATIO_FACTOR,
) -> DataFrame:
    """Score and flag points against all `landmarks`, a DataFrame of `target_id` and `scaled`."""
    df = assign_with_reassignment(points.spread(), Census.take(points.rows, centers))
    return _flag_outliers(knn_score(df, landmarks, id_col, centers.dims), factor)


def score_within_clusters(
    points: ScaledPoints,
    centers: Centers,
    landmarks: DataFrame,
    id_col: str,
    factor: float = RATIO_FACTOR,
) -> DataFrame:
    """Score and flag each point against the landmarks in its cluster, counted in `n_landmarks`."""
    census = Census.take(points.rows, centers)
    df, landmarks = (
        assign_with_reassignment(input_df, census)
        for input_df in (points.spread(), landmarks)
    )
    flagged_df = _flag_outliers(
        with_cluster_knn_score(df, landmarks, id_col, centers), factor
    )
    landmark_counts = centers.table(n_landmarks=count_members(landmarks, centers))
    return broadcast_lookup(flagged_df, landmark_counts, BY_CLUSTER)


def _flag_outliers(scored_df: DataFrame, factor: float) -> DataFrame:
    """Apply the ratio rule, checkpointing the scores as they are costly and are read twice."""
    return flag_mean_ratio(checkpoint(scored_df.drop("scaled")), factor)


@dataclass(frozen=True, eq=False)
class NeighborDetector(Detector):
    """A k-NN detector calibrated by scoring historical data against landmarks.

    Stores the scaling bounds, micro-clusters and per-cluster thresholds. Landmark sets too large to
    broadcast are stored as Parquet, in which case `landmarks` holds the path.
    """

    bounds: Bounds
    census: Census
    landmarks: pa.Table | str
    limits: np.ndarray

    @classmethod
    def calibrate(
        cls,
        history: ScaledPoints,
        centers: Centers,
        landmarks: DataFrame,
        factor: float = RATIO_FACTOR,
    ) -> "NeighborDetector":
        """Compute thresholds by scoring `history` against the target points in `landmarks`."""
        census = Census.take(history.rows, centers)
        landmarks = landmarks.select("target_id", "scaled")
        if (targets := collect_if_within_limit(landmarks)) is None:
            targets = _write_landmarks(
                landmarks, create_scratch_folder(landmarks.sparkSession, "targets")
            )
        scored_df = _score(history.keep().spread(), census, targets)
        statistics = collect_or_raise(compute_score_statistics(scored_df), "clusters")
        thresholds = centers.by_slot(statistics, "score_mean", np.nan) * factor
        return cls(history.bounds, census, targets, thresholds)

    @property
    def judges_streams(self) -> bool:
        return isinstance(self.landmarks, pa.Table)

    def judge(self, df: DataFrame) -> DataFrame:
        scored_df = _score(self.bounds.scale(df), self.census, self.landmarks)
        return flag_by_limits(scored_df, self.census.centers, self.limits)

    def save(self, spark: SparkSession, path: str) -> None:
        landmarks = self.landmarks
        if not self.judges_streams:
            landmarks = _write_landmarks(spark.read.parquet(landmarks), path)
        Detector.save(replace(self, landmarks=landmarks), spark, path)

    def to_record(self) -> dict:
        return {
            "bounds": self.bounds.to_record(),
            "centers": self.census.centers.to_record(),
            "sizes": self.census.sizes.tolist(),
            "min_size": self.census.min_size,
            "landmarks": (
                self.landmarks.to_pydict() if self.judges_streams else self.landmarks
            ),
            "limits": serialize_thresholds(self.limits),
        }

    @classmethod
    def from_record(cls, record: dict) -> "NeighborDetector":
        bounds = Bounds.from_record(record["bounds"])
        centers = Centers.from_record(record["centers"], bounds.dims)
        census = Census(centers, np.array(record["sizes"]), record["min_size"])
        landmarks = record["landmarks"]
        landmarks = landmarks if isinstance(landmarks, str) else pa.table(landmarks)
        return cls(bounds, census, landmarks, np.array(record["limits"], float))


def _write_landmarks(landmarks: DataFrame, folder: str) -> str:
    path = f"{folder}/landmarks-{uuid.uuid4().hex}"
    landmarks.write.parquet(path)
    return path


def _score(df: DataFrame, census: Census, landmarks: pa.Table | str) -> DataFrame:
    df = assign_with_reassignment(df, census)
    dims = census.centers.dims
    if isinstance(landmarks, pa.Table):
        return with_neighbor_score(find_neighbors_by_broadcast(df, landmarks, dims))
    df = df.withColumn("_row", F.monotonically_increasing_id())
    targets_df = df.sparkSession.read.parquet(landmarks)
    return with_neighbor_score(
        find_neighbors_by_tile(df, targets_df, "_row", dims, LAST_RANK).drop("_row")
    )
