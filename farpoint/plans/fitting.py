"""Queries that fit or refine cluster centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.defaults import CENTROID_K, NEIGHBOR_K, SIGMA_FACTOR
from farpoint.detectors.centroid import CentroidDetector
from farpoint.detectors.comparisons import sweep_k
from farpoint.operators.kmeans import (
    Clustering,
    fit_kmeans,
    init_centers_by_hash,
    refine_centers,
)
from farpoint.plans import inputs
from farpoint.sources.stored import Journal
from farpoint.sources.workspace import create_scratch_folder

SWEPT_KS = (50, 70, 100)

_CLUSTER_COLUMNS = ("cluster_id", "center_x", "center_y", "size")


def kmeans_fit(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit 50 centres and save them with the scaling bounds as a detector for scoring new points."""
    points = inputs.points(spark, data_dir)
    clustering = fit_kmeans(points, CENTROID_K)
    detector = CentroidDetector.of(
        points.bounds, clustering.centers, clustering.statistics()
    )
    detector.save(spark, model_path or create_scratch_folder(spark, "model"))
    return _build_cluster_summary(spark, clustering).select(*_CLUSTER_COLUMNS, "cost")


def kmeans_fit_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 centres with Spark MLlib's k-means, as a baseline for `kmeans_fit`."""
    clustering = fit_kmeans(inputs.points(spark, data_dir), CENTROID_K, method="mllib")
    return _build_cluster_summary(spark, clustering).select(*_CLUSTER_COLUMNS, "cost")


def approx_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 70 centres on a small weighted summary, then evaluate them on all points."""
    clustering = fit_kmeans(
        inputs.points(spark, data_dir), NEIGHBOR_K, method="summary"
    )
    return _build_cluster_summary(spark, clustering).select(*_CLUSTER_COLUMNS, "cost")


def kmeans_fit_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 centres to the vectors, with the same result on any Spark cluster.

    Returns one row per centre and dimension.
    """
    vectors = inputs.load_scaled_vectors(spark, data_dir)
    clustering, iterations = refine_centers(
        vectors, init_centers_by_hash(vectors, "vector_id", CENTROID_K)
    )
    coordinates = F.posexplode("center").alias("dim", "center")
    clusters_df = spark.createDataFrame(clustering.statistics())
    return clusters_df.select(
        "cluster_id", coordinates, "size", F.lit(iterations).alias("rounds")
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, progress_path: str | None = None
) -> DataFrame:
    """Refine precomputed centres on the points. An interrupted run resumes from `progress_path`."""
    journal = Journal(
        spark, progress_path or create_scratch_folder(spark, "warm-start")
    )
    initial_centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    clustering, iterations = refine_centers(
        inputs.points(spark, data_dir), initial_centers, journal=journal
    )
    return _build_cluster_summary(spark, clustering).select(
        *_CLUSTER_COLUMNS, F.lit(iterations).alias("rounds")
    )


def kmeans_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine precomputed centres, excluding outliers so that they do not bias the centres."""
    points = inputs.points(spark, data_dir)
    initial_centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    clustering, _ = refine_centers(points, initial_centers, trim_factor=SIGMA_FACTOR)
    flagged_df = CentroidDetector.of(
        points.bounds, clustering.centers, clustering.statistics()
    ).judge(points.rows)
    outlier_counts_df = flagged_df.filter("is_outlier").groupBy("cluster_id").count()
    clusters_df = _build_cluster_summary(spark, clustering).join(
        outlier_counts_df, "cluster_id", "left"
    )
    return clusters_df.select(
        *_CLUSTER_COLUMNS, F.zeroifnull("count").alias("n_outliers")
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50, 70 and 100 centres and return per-cluster costs and outlier counts for tuning k."""
    clusters_df = inputs.with_center_coordinates(
        sweep_k(inputs.points(spark, data_dir), SWEPT_KS)
    )
    return clusters_df.select("k", *_CLUSTER_COLUMNS, "cost", "n_outliers")


def _build_cluster_summary(spark: SparkSession, clustering: Clustering) -> DataFrame:
    return inputs.with_center_coordinates(
        spark.createDataFrame(clustering.statistics())
    )
