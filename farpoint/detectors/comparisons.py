"""Detector comparisons and parameter sweeps on the same dataset."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.defaults import (
    CENTROID_K,
    LAST_RANK,
    NEIGHBOR_K,
    SAMPLES_PER_CLUSTER,
    RATIO_FACTOR,
    SEED,
)
from farpoint.detectors.centroid import CentroidDetector
from farpoint.detectors.neighbor import judge_by_landmarks, score_against_sample
from farpoint.functions.draws import quick_draw
from farpoint.functions.rules import exceeds_threshold, sigma_limit
from farpoint.operators.blocks import cached_blocks
from farpoint.operators.centers import Centers, assign_clusters_per_model
from farpoint.operators.kmeans import Clustering, fit_blocks
from farpoint.operators.lookup import broadcast_lookup, collect_or_raise
from farpoint.operators.micro_clusters import Census, assign_with_reassignment
from farpoint.operators.neighbors import with_knn_scores
from farpoint.operators.sampling import with_sampling_keys
from farpoint.operators.scaling import ScaledPoints
from farpoint.operators.statistics import flag_sigma
from farpoint.operators.tiled_search import as_targets
from farpoint.sources.workspace import checkpoint


class SamplingConfig(NamedTuple):
    """The clusters and random sampling expression for one run of the neighbor detector."""

    census: Census
    draw: Column


def score_with_both_detectors(
    points: ScaledPoints,
    centroid_centers: Centers,
    neighbor_centers: Centers,
    landmarks: DataFrame,
    id_col: str,
) -> DataFrame:
    """Return each point's `features`, `centroid_score`, `knn_score`, `by_centroid` and `by_knn`."""
    points = points.keep(id_col, "features")
    knn_df = judge_by_landmarks(points, neighbor_centers, landmarks, id_col)
    detector = CentroidDetector.calibrate(points, centroid_centers)
    return _add_centroid_prediction(knn_df, detector, id_col)


def detect_with_both_detectors(
    points: ScaledPoints,
    id_col: str,
    centroid_k: int = CENTROID_K,
    neighbor_k: int = NEIGHBOR_K,
    seed: int = SEED,
    draw_col: str | None = None,
) -> DataFrame:
    """Like `score_with_both_detectors`, but fit each detector and use a sample as landmarks."""
    points = points.keep(
        id_col, "features", F.col(draw_col or id_col).alias("_draw_key")
    )
    centroid_fit, neighbor_fit = _fit_models(
        points, [(centroid_k, seed), (neighbor_k, seed)]
    )
    cluster_summary = Census.of(neighbor_fit.centers, neighbor_fit.sizes, neighbor_k)
    knn_df = score_against_sample(
        points, cluster_summary, id_col, quick_draw("_draw_key", seed)
    )
    detector = CentroidDetector.of(
        points.bounds, centroid_fit.centers, centroid_fit.statistics()
    )
    return _add_centroid_prediction(knn_df, detector, id_col)


def score_with_models(points: ScaledPoints, models: dict[str, Centers]) -> DataFrame:
    """Run the centroid detector with each named model; return one row per point and `model`."""
    scored_df = assign_clusters_per_model(points.rows, models, "model")
    return flag_sigma(scored_df, keys=["model", "cluster_id"])


def sweep_k(
    points: ScaledPoints, k_values: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Fit once per `k`; return each cluster's `center`, `size`, `cost` and `n_outliers`."""
    spark = points.rows.sparkSession
    keys = ["k", "cluster_id"]
    fits = dict(zip(k_values, _fit_models(points, [(k, seed) for k in k_values])))
    cluster_stats = pa.concat_tables(
        fit.statistics().append_column(
            "k", pa.array([k] * len(fit.centers), pa.int32())
        )
        for k, fit in fits.items()
    )
    scored_df = assign_clusters_per_model(
        points.rows, {k: fit.centers for k, fit in fits.items()}, "k"
    )
    outliers_df = broadcast_lookup(scored_df, cluster_stats, keys).filter(
        exceeds_threshold(sigma_limit())
    )
    counts_df = spark.createDataFrame(cluster_stats).join(
        outliers_df.groupBy(*keys).count(), keys, "left"
    )
    n_outliers = F.zeroifnull("count").alias("n_outliers")
    return counts_df.select(*keys, "center", "size", "cost", n_outliers)


def sweep_neighbor_params(
    points: ScaledPoints,
    id_col: str,
    sampling_configs: Sequence[SamplingConfig],
    sample_sizes: Sequence[int] = (SAMPLES_PER_CLUSTER,),
    last_ranks: Sequence[int] = (LAST_RANK,),
    factor: float = RATIO_FACTOR,
) -> DataFrame:
    """Run the neighbor detector for every combination of sampling config, sample size and last rank.

    Adds `flags`, with one entry per combination in that order. All runs share the same scans, and
    one row per point is checkpointed, without scores. Also adds the sampling key `ticket_<n>` for
    each config, numbered from 0.
    """
    df = points.spread()
    config_ids = range(len(sampling_configs))
    for config_id, (cluster_summary, draw) in enumerate(sampling_configs):
        df = with_sampling_keys(
            assign_with_reassignment(df, cluster_summary), cluster_summary, draw
        )
        renames = {
            "cluster_id": f"cluster_{config_id}",
            "ticket": f"ticket_{config_id}",
        }
        df = df.drop("initial_cluster_id", "score").withColumnsRenamed(renames)
    df = checkpoint(df)

    sample_filters = [
        F.col(f"ticket_{config_id}") < size
        for config_id, size in product(config_ids, sample_sizes)
    ]
    sampled_df = df.filter(F.greatest(*sample_filters, F.lit(False)))
    sampled_df = sampled_df.select(
        "*", F.posexplode(F.array(*sample_filters)).alias("target_set", "_is_in")
    )
    targets = as_targets(sampled_df.filter("_is_in"), id_col, "target_set")
    df = with_knn_scores(
        df, targets, len(sample_filters), id_col, points.bounds.dims, last_ranks
    )

    runs_per_config = len(sample_sizes) * len(last_ranks)
    score_cols = [
        F.slice("scores", config_id * runs_per_config + 1, runs_per_config).alias("own")
        for config_id in config_ids
    ]
    assignments = (
        F.struct(F.col(f"cluster_{n}").alias("cluster_id"), score_cols[n])
        for n in config_ids
    )
    assignments = df.select(F.posexplode(F.array(*assignments))).select("pos", "col.*")
    means = (F.avg(F.col("own")[run]).alias(str(run)) for run in range(runs_per_config))
    means = collect_or_raise(
        assignments.groupBy("pos", "cluster_id").agg(*means), "clusters"
    )

    for config_id, (cluster_summary, _) in enumerate(sampling_configs):
        config_means, join_key = (
            means.filter(means["pos"].to_numpy() == config_id),
            f"cluster_{config_id}",
        )
        means_by_slot = [
            cluster_summary.centers.by_slot(config_means, str(run), np.nan)
            for run in range(runs_per_config)
        ]
        thresholds = cluster_summary.centers.table(
            limits=np.column_stack(means_by_slot) * factor
        )
        df = broadcast_lookup(
            df, thresholds.rename_columns([join_key, f"limits_{config_id}"]), [join_key]
        )
    # A missing threshold is NaN, which no score exceeds.
    thresholds = F.concat(*(f"limits_{config_id}" for config_id in config_ids))
    flags = F.zip_with(
        "scores",
        thresholds,
        lambda score, threshold: F.coalesce(score > threshold, F.lit(False)),
    )
    passthrough_cols = [name for name in points.rows.columns if name != "scaled"]
    sampling_key_cols = (f"ticket_{config_id}" for config_id in config_ids)
    return df.select(*passthrough_cols, *sampling_key_cols, flags.alias("flags"))


def sweep_sample_sizes(
    points: ScaledPoints,
    centers: Centers,
    id_col: str,
    draw: Column,
    sample_sizes: Sequence[int],
    factor: float = RATIO_FACTOR,
) -> DataFrame:
    """Run the neighbor detector at each sample size, reusing cluster assignments and random draws.

    Returns one row per point, with its sampling key (`ticket`) and an `outlier_at_<size>` flag for
    each size.
    """
    config = SamplingConfig(Census.take(points.rows, centers), draw)
    df = sweep_neighbor_params(
        points.keep(id_col), id_col, [config], sample_sizes, factor=factor
    )
    flags = (
        F.col("flags")[run].alias(f"outlier_at_{size}")
        for run, size in enumerate(sample_sizes)
    )
    return df.select(id_col, F.col("ticket_0").alias("ticket"), *flags)


def count_flags_over_seeds(
    points: ScaledPoints, id_col: str, seeds: Sequence[int], k: int = NEIGHBOR_K
) -> DataFrame:
    """Run the neighbor detector with a new fit and sample per seed, sharing scans across runs.

    Returns every point with its `features` and `n_flagged`.
    """
    fits = _fit_models(points, [(k, seed) for seed in seeds])
    sampling_configs = [
        SamplingConfig(Census.of(fit.centers, fit.sizes, k), quick_draw(id_col, seed))
        for fit, seed in zip(fits, seeds)
    ]
    df = sweep_neighbor_params(
        points.keep(id_col, "features"), id_col, sampling_configs
    )
    n_flagged = F.size(F.array_remove("flags", False)).alias("n_flagged")
    return df.select(id_col, "features", n_flagged)


def _add_centroid_prediction(
    knn_df: DataFrame, detector: CentroidDetector, id_col: str
) -> DataFrame:
    """Apply the centroid detector directly to the kNN output to avoid joining their results."""
    knn_df = knn_df.selectExpr(
        id_col, "features", "score knn_score", "is_outlier by_knn"
    )
    prediction_exprs = (
        "score centroid_score",
        "knn_score",
        "is_outlier by_centroid",
        "by_knn",
    )
    return detector.judge(knn_df).selectExpr(id_col, "features", *prediction_exprs)


def _fit_models(
    points: ScaledPoints, runs: Sequence[tuple[int, int]]
) -> list[Clustering]:
    # Multiple fits benefit from all cores even on a small table; partitioning doesn't affect results.
    with cached_blocks(ScaledPoints(points.keep().spread(), points.bounds)) as blocks:
        return fit_blocks(blocks, runs)
