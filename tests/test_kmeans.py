import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from farpoint import Centers, CentroidDetector, ScaledPoints, fit_kmeans
from farpoint.operators import blocks
from farpoint.operators.centers import assign_clusters
from farpoint.operators.diagnostics import silhouette_by_cluster
from farpoint.operators.kmeans import (
    METHODS,
    fit_blocks,
    init_centers_by_hash,
    refine_centers,
)
from farpoint.operators.seeding import sample_initial_centers
from farpoint.operators.summary import build_coreset
from farpoint.plans import fitting, inputs
from farpoint.sources.stored import Journal
from tests import brute_force as brute
from tests.frames import make_scaled_points, collect_column, collect_sorted
from tests.stopping import InjectedFailure, inject_failure_at_call

POINTS = np.random.default_rng(0).random((2_000, 3)) ** 2


def test_assignment_and_silhouette_match_spark_ml(spark):
    df = make_scaled_points(spark, POINTS).rows
    features_df = df.withColumn("features", array_to_vector("scaled"))
    model = KMeans(k=8, seed=1, maxIter=3).fit(features_df)
    centers = Centers.numbered(model.clusterCenters())
    predictions_df = model.transform(features_df)
    assert collect_column(assign_clusters(df, centers), "cluster_id") == collect_column(
        predictions_df, "prediction"
    )
    silhouette = silhouette_by_cluster(df, centers).first().overall
    assert silhouette == pytest.approx(ClusteringEvaluator().evaluate(predictions_df))


def test_refined_centers_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(blocks, "COLLECTED_SUMMARIES", 3)
    points = make_scaled_points(spark, POINTS)
    results = []
    for num_partitions in (1, 3, 17):
        repartitioned = ScaledPoints(
            points.rows.repartition(num_partitions), points.bounds
        )
        results.append(
            refine_centers(
                repartitioned,
                init_centers_by_hash(repartitioned, "id", k=6),
                max_iter=3,
            )[0].centers
        )
    assert results[0].to_record() == results[1].to_record() == results[2].to_record()


def test_interrupted_refinement_resumes_with_same_result(spark, tmp_path, monkeypatch):
    points = make_scaled_points(spark, POINTS)
    initial_centers = Centers.numbered(POINTS[:5])
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure_at_call(patch, Journal, "append", 3)
        refine_centers(
            points, initial_centers, max_iter=5, journal=Journal(spark, tmp_path)
        )
    assert len(list(tmp_path.glob("*.json"))) == 2

    resumed, iterations = refine_centers(
        points, initial_centers, max_iter=5, journal=Journal(spark, tmp_path)
    )
    assert iterations == len(list(tmp_path.glob("*.json"))) == 5
    assert (
        resumed.centers.to_record()
        == refine_centers(points, initial_centers, max_iter=5)[0].centers.to_record()
    )
    with pytest.raises(ValueError, match="other points or settings"):
        refine_centers(
            points, Centers.numbered(POINTS[:4]), journal=Journal(spark, tmp_path)
        )


def test_cache_eviction_does_not_change_fit(spark):
    points = make_scaled_points(spark, np.random.default_rng(2).random((20_000, 2)))
    with blocks.cached_blocks(points) as packed:
        baseline = fit_blocks(packed, [(10, 1)])[0].centers
        packed.blocks.unpersist(blocking=True)
        assert (
            fit_blocks(packed, [(10, 1)])[0].centers.to_record() == baseline.to_record()
        )


def test_fit_matches_full_batch_lloyd_from_same_initial_centers(spark):
    positions = np.random.default_rng(3).random((60_000, 2))
    points = make_scaled_points(spark, positions)
    with blocks.cached_blocks(points) as packed:
        (initial_centers,) = sample_initial_centers(packed, [(30, 1)])
    expected, iterations = brute.lloyd(positions, initial_centers)
    assert iterations == 20
    brute.assert_close(fit_kmeans(points, k=30).centers.positions, expected)


def test_batched_fits_match_individual_fits(spark):
    runs = [(1, 1), (4, 2), (9, 1)]
    with blocks.cached_blocks(make_scaled_points(spark, POINTS)) as packed:
        for run, fit in zip(runs, fit_blocks(packed, runs, max_iter=3)):
            assert (
                fit.centers.to_record()
                == fit_blocks(packed, [run], 3)[0].centers.to_record()
            )


@pytest.mark.parametrize("method", METHODS)
def test_fit_converges_on_tightly_concentrated_points(spark, method):
    positions = np.vstack(
        [np.random.default_rng(4).random((3_000, 2)) / 1e4, [1.0, 1.0]]
    )
    fit = fit_kmeans(make_scaled_points(spark, positions), k=10, method=method)
    assert (
        brute.recentering_gain(positions, fit.centers.positions)
        <= 0.02 * fit.costs.sum()
    )
    assert fit.costs.sum() <= 1.5 * brute.converged_cost(positions, 10)


def test_coreset_is_small_and_retains_outliers(spark):
    inliers = np.random.default_rng(0).random((100_000, 2)) / 1e4
    outliers = [[1.0, 1.0], [0.0, 1.0]]
    with blocks.cached_blocks(
        make_scaled_points(spark, [*inliers, *outliers])
    ) as packed:
        points, weights = build_coreset(packed, k=10, seed=1)
    assert len(points) <= 5_000
    assert weights.sum() == pytest.approx(100_002, rel=0.05)
    assert all(position in points.tolist() for position in outliers)


def test_rare_positions_get_centers_despite_heavy_duplication(spark):
    duplicates = np.repeat([[0.0, 0.0], [1.0, 1.0]], 60_000, axis=0)
    unique_points = POINTS[:30, :2]
    fit = fit_kmeans(make_scaled_points(spark, [*duplicates, *unique_points]), k=40)
    assert len(fit.centers) == 32
    assert fit.costs.sum() == 0


@pytest.mark.parametrize("method", METHODS)
def test_single_point_is_its_own_center(spark, method):
    fit = fit_kmeans(make_scaled_points(spark, [(0.5, 0.25)]), k=50, method=method)
    assert fit.centers.positions.tolist() == [[0.5, 0.25]]


def test_fit_is_deterministic_and_releases_cache(spark):
    points = make_scaled_points(spark, np.random.default_rng(1).random((20_000, 2)))
    num_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    baseline, same_seed, different_seed = (
        fit_kmeans(points, 10, seed).centers.to_record() for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_before


def test_saved_model_assignments_match_fitted_model(spark, skewed_dir, tmp_path):
    fitted = collect_sorted(
        fitting.kmeans_fit(spark, skewed_dir, str(tmp_path)), "cluster_id"
    )
    loaded = CentroidDetector.load(spark, str(tmp_path))
    scored_df = loaded.judge(inputs.points(spark, skewed_dir).rows)
    expected_ids, _ = brute.assign(
        brute.points(skewed_dir)[1], brute.plane(fitted, "center_")
    )
    assert_array_equal(collect_sorted(scored_df, "point_id").cluster_id, expected_ids)


@pytest.mark.parametrize("settings", [{"k": 0}, {"k": 3, "method": "other"}])
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        fit_kmeans(make_scaled_points(spark, POINTS), **settings)
