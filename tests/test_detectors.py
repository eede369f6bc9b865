from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import farpoint
from farpoint import Centers, scale_columns
from farpoint.detectors.comparisons import SamplingConfig, sweep_neighbor_params
from farpoint.detectors.neighbor import score_against_sample
from farpoint.functions.arrays import to_list_array
from farpoint.functions.draws import portable_draw, quick_draw
from farpoint.operators import grouped_kmeans, labels, lookup
from farpoint.operators.micro_clusters import Census
from farpoint.operators.tiled_search import as_targets
from farpoint.plans import tables
from farpoint.sources.tables import read_table
from farpoint.sources.workspace import get_shared_folder
from tests import brute_force as brute
from tests.frames import (
    make_scaled_points,
    collect_column,
    collect_outlier_ids,
    make_points_df,
    collect_sorted,
)

CLUSTER_CENTERS = np.array(list(product([20, 80], repeat=2)))
GRID_OFFSETS = np.array(list(product(np.arange(-5, 5.5, 0.5), repeat=2)))
INLIERS = np.vstack([center + GRID_OFFSETS for center in CLUSTER_CENTERS])
ISOLATED_OUTLIERS = list(product([0, 100], repeat=2))
MICRO_CLUSTER = [(50, 45), (50.5, 45), (50, 45.5)]

# Injected outliers come first: ids 0 to 3 are isolated, and 4 to 6 form the micro-cluster.
ALL_POINTS = np.vstack([ISOLATED_OUTLIERS, MICRO_CLUSTER, INLIERS])
SCALED_CENTERS = Centers.numbered(np.vstack([CLUSTER_CENTERS, MICRO_CLUSTER[0]]) / 100)


def test_centroid_detector_flags_isolated_points_but_not_micro_cluster_with_own_center(
    spark,
):
    points = scale_columns(make_points_df(spark, ALL_POINTS))
    assert collect_outlier_ids(
        farpoint.judge_by_centroid(points, SCALED_CENTERS)
    ) == set(range(4))


@pytest.mark.parametrize("draw", [portable_draw, quick_draw])
def test_neighbor_detector_flags_isolated_points_and_micro_cluster(spark, draw):
    points = scale_columns(make_points_df(spark, ALL_POINTS))
    census = Census.take(points.rows, SCALED_CENTERS)
    assert collect_outlier_ids(
        score_against_sample(points, census, "id", draw("id"))
    ) == set(range(7))


def test_detectors_flag_injected_outliers_with_fitted_centers(spark):
    points = scale_columns(make_points_df(spark, ALL_POINTS))
    assert collect_outlier_ids(farpoint.detect_centroid_outliers(points, k=4)) == set(
        range(7)
    )
    assert collect_outlier_ids(
        farpoint.detect_reassigned_centroid_outliers(points, k=5)
    ) == set(range(7))
    assert collect_outlier_ids(
        farpoint.detect_sample_knn_outliers(points, "id", k=5)
    ) == set(range(7))


def test_detector_save_load_round_trip(spark, tmp_path):
    points = scale_columns(make_points_df(spark, ALL_POINTS))
    targets_df = as_targets(points.rows.filter("id % 10 = 9"), "id")
    for detector, num_outliers in [
        (farpoint.CentroidDetector.calibrate(points, SCALED_CENTERS), 4),
        (farpoint.NeighborDetector.calibrate(points, SCALED_CENTERS, targets_df), 7),
    ]:
        detector.save(spark, str(tmp_path))
        loaded = type(detector).load(spark, str(tmp_path))
        assert loaded.to_record() == detector.to_record()
        assert collect_outlier_ids(loaded.judge(points.rows)) == set(
            range(num_outliers)
        )
    with pytest.raises(FileNotFoundError):
        farpoint.CentroidDetector.load(spark, str(tmp_path))


def test_larger_threshold_factor_flags_subset(spark):
    points = scale_columns(make_points_df(spark, ALL_POINTS))
    loose_ids, strict_ids = (
        collect_outlier_ids(farpoint.judge_by_centroid(points, SCALED_CENTERS, f))
        for f in (0.5, 5)
    )
    assert strict_ids < loose_ids


def test_supports_high_dimensional_float32_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 64)).astype(np.float32)
    vectors[17] += 8
    df = spark.createDataFrame(
        pa.table({"id": np.arange(600), "features": to_list_array(vectors)})
    )
    points = farpoint.scale_vectors(df, dims=64)
    assert collect_outlier_ids(
        farpoint.detect_sample_knn_outliers(points, "id", k=3)
    ) == {17}


def test_accepts_any_numeric_features_and_preserves_other_columns(spark):
    feature_exprs = (
        "int(id % 7) a",
        "cast(id % 5 AS decimal(9, 2)) b",
        "float(if(id = 3, 900, id % 3)) c",
    )
    passthrough_exprs = "map('n', id) size", "concat('row ', id) name"
    points = scale_columns(
        spark.range(500).selectExpr("id", *feature_exprs, *passthrough_exprs),
        ["a", "b", "c"],
    )
    for flagged_df in (
        farpoint.detect_centroid_outliers(points, k=1),
        farpoint.detect_sample_knn_outliers(points, "name", k=1),
    ):
        assert collect_outlier_ids(flagged_df) == {3}
        assert collect_column(flagged_df, "size") == collect_column(points.rows, "size")


def test_sources_too_large_for_one_task_are_fitted_in_slices(
    spark, skewed_dir, monkeypatch
):
    monkeypatch.setattr(grouped_kmeans, "SLICE_ROWS", 180)
    monkeypatch.setattr(grouped_kmeans, "MERGED_SLICES", 3)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 2)
    result_df = tables.detect_outliers_per_source(spark, skewed_dir)
    brute.assert_fitted_per_source(collect_sorted(result_df, "point_id"), skewed_dir)


def test_per_source_fit_is_independent_of_slicing_and_other_sources(spark, monkeypatch):
    rng = np.random.default_rng(0)
    df = make_points_df(
        spark, np.vstack([rng.standard_t(4, (3_000, 2)), rng.random((2_000, 2))])
    )
    df = df.withColumn(
        "source", F.expr("if(id < 3000, 0, if(id < 4500, 1, 2 + id % 9))")
    )
    settings_df = spark.createDataFrame([], "source long, k int, factor double")

    def collect_first_source_results(input_df):
        flagged_df = farpoint.detect_outliers_per_group(
            input_df, settings_df, "id", "source", k=5
        )
        return (
            flagged_df.filter("source = 0")
            .select("id", "center", "is_outlier")
            .sort("id")
            .collect()
        )

    baseline = collect_first_source_results(df.filter("source = 0"))
    assert any(row.is_outlier for row in baseline)
    assert collect_first_source_results(df.repartition(3)) == baseline
    monkeypatch.setattr(grouped_kmeans, "SLICE_ROWS", 700)
    assert collect_first_source_results(df) == baseline


@pytest.mark.parametrize("slice_rows", [grouped_kmeans.SLICE_ROWS, 9_000])
def test_large_source_fit_converges_despite_extreme_value(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(grouped_kmeans, "SLICE_ROWS", slice_rows)
    blobs = CLUSTER_CENTERS[:, None] + np.random.default_rng(0).normal(
        size=(4, 10_000, 2)
    )
    positions = np.vstack([*blobs / 100, (9_999, 9_999)])
    settings_df = spark.range(1, 6, 4).selectExpr("id source", "id k", "5d factor")
    df = make_points_df(spark, positions).crossJoin(settings_df.select("source"))
    result = collect_sorted(
        farpoint.detect_outliers_per_group(df, settings_df, "id", "source"), "id"
    )

    scaled = brute.scale(positions)
    for source, clusters in {
        1: [scaled],
        5: np.split(scaled, range(10_000, 40_001, 10_000)),
    }.items():
        means = np.vstack(
            [
                np.broadcast_to(cluster.mean(axis=0), cluster.shape)
                for cluster in clusters
            ]
        )
        centers = np.stack(result.center[result.source == source].tolist())
        np.testing.assert_allclose(centers, means, rtol=1e-9)


def test_seeded_detection_is_independent_of_partitioning(spark, skewed_dir):
    df = read_table(spark, skewed_dir, "points")
    results = []
    for num_partitions in (1, 3, 17):
        points = scale_columns(
            df.withColumnRenamed("point_id", "id").repartition(num_partitions)
        )
        results.append(
            collect_outlier_ids(farpoint.detect_sample_knn_outliers(points, "id", k=8))
        )
    assert results[0] and results[0] == results[1] == results[2]


def test_divisor_sample_size_and_ranks_are_configurable(spark):
    points = scale_columns(make_points_df(spark, ALL_POINTS))
    settings = {"divisor": 1_000, "per_cluster": 10, "first_rank": 3, "last_rank": 9}
    result = collect_sorted(
        farpoint.detect_sample_knn_outliers(points, "id", k=5, **settings), "id"
    )
    sorted_distances = np.sort(
        brute.distances(ALL_POINTS / 100, ALL_POINTS[result.is_sample] / 100)
    )
    brute.assert_close(result.score, sorted_distances[:, 2:9].mean(axis=1))
    assert result.is_sample.sum() < 80 and result.cluster_id.equals(
        result.initial_cluster_id
    )
    reassigned_df = farpoint.detect_reassigned_centroid_outliers(points, k=5, divisor=1)
    assert reassigned_df.filter("cluster_id != initial_cluster_id").count()


def test_score_uses_assigned_center_even_if_another_is_nearer(spark):
    df = make_scaled_points(spark, [(0.2, 0.3)]).rows.withColumn("cluster_id", F.lit(3))
    assert collect_column(farpoint.score_by_center(df, SCALED_CENTERS), "score") == [
        pytest.approx(0.61)
    ]


def test_lof_neighbors_include_all_ties_at_radius(spark):
    angles = np.linspace(0, 2 * np.pi, 60, endpoint=False)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    points = make_scaled_points(spark, [(0, 0), (0, 0), *ring])
    result = collect_sorted(
        farpoint.local_outlier_factors(points, "id", neighbors=3), "id"
    )
    assert result.n_neighbors.tolist() == [60, 60] + [4] * 60
    brute.assert_close(result.lof, [1 / result.radius[2]] * 2 + [1] * 60)


def test_parameter_sweep_does_not_materialize_scores(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    points = make_scaled_points(spark, np.random.default_rng(0).random((8_000, 2)))
    census = Census.take(points.rows, SCALED_CENTERS)
    existing_paths = set(shared_dir.rglob("*"))
    sampling_configs = [
        SamplingConfig(census, quick_draw("id", seed)) for seed in range(3)
    ]
    sweep_df = sweep_neighbor_params(
        points, "id", sampling_configs, (15, 30, 60), (3, 5, 9)
    )
    stored_bytes = sum(
        path.stat().st_size for path in set(shared_dir.rglob("*")) - existing_paths
    )
    assert (
        sweep_df.filter("size(flags) = 27").count() == 8_000
        and stored_bytes < 160 * 8_000
    )


def test_held_out_labels_do_not_leak_into_probabilities(spark):
    df = spark.range(1, 600).selectExpr("id", "id point_id", "id / 1000 score")
    label = F.expr("id + 7919 * id % 200 > 500")

    def predict_probabilities(label):
        labeled_df = df.withColumn("label", label).withColumn(
            "is_train", labels.is_training_row()
        )
        return collect_column(
            labels.with_probability(labeled_df, ["score"]), "probability"
        )

    baseline = predict_probabilities(label)
    brute.assert_close(predict_probabilities(label != F.expr("id % 5 = 0")), baseline)
    assert baseline == sorted(baseline) and baseline[0] < 0.01 and baseline[-1] > 0.9
