from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from farpoint import ScaledPoints, local_outlier_factors
from farpoint.operators import lookup, tile_map, tiled_search
from farpoint.operators.neighbors import (
    APPROXIMATE_SLACK,
    knn_score,
    find_neighbors_excluding_self,
)
from farpoint.operators.tiled_search import as_targets
from farpoint.plans import neighbor_scores
from farpoint.sources.workspace import get_shared_folder
from tests import brute_force as brute
from tests.comparing import assert_same_rows, run_sql
from tests.frames import make_scaled_points, collect_column, collect_sorted
from tests.made_up import generate_skewed_positions
from tests.reading import rows_read


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tile_map, "rows_per_tile", lambda num_targets: 50)


@pytest.mark.parametrize(
    ("sample", "point", "score"),
    [
        pytest.param([0, 1, 2, 3, 4, 5], 0, 7.5, id="ranks two to five"),
        pytest.param([0, 1, 2, 3, 4, 5], -1, 13.5, id="the nearest is always skipped"),
        pytest.param([0, 0, 1, 2, 3], 0, 3.5, id="only one copy is skipped"),
        pytest.param([0, 1, 2], 0, 2.5, id="short sample"),
        pytest.param([0], 0, None, id="nothing is left"),
        pytest.param([], 0, None, id="no sample"),
    ],
)
def test_knn_score(spark, sample, point, score):
    targets_df = as_targets(
        make_scaled_points(spark, np.reshape(sample, (-1, 1))).rows, "id"
    )
    scored_df = knn_score(
        make_scaled_points(spark, [[point]]).rows, targets_df, "id", dims=1
    )
    assert collect_column(scored_df, "score") == [score]


def test_single_point_has_no_neighbors_and_null_score(spark):
    assert find_neighbors_excluding_self(
        make_scaled_points(spark, [(1, 1)]), "id"
    ).collect() == [(0, [], None)]


@pytest.mark.parametrize("size", [3_000, 24_000])
def test_tile_size_and_driver_sample_stay_bounded_as_table_grows(
    spark, monkeypatch, size
):
    monkeypatch.setattr(tile_map, "MAX_TILE_ROWS", 100)
    monkeypatch.setattr(tile_map, "FANOUT", 8)
    df = make_scaled_points(spark, np.random.default_rng(0).normal(size=(size, 2))).rows
    tiles = tile_map.TileMap.plan(as_targets(df, "id"), size, dims=2, least=5)
    assert len(tiles.first.axis) < 4 * 8
    row_counts = [
        count
        for _, count in tile_map.count_rows_per_tile(tiles.place(df, "id")).collect()
    ]
    assert sum(row_counts) == size and 5 <= min(row_counts) and max(row_counts) <= 200


@pytest.mark.parametrize(
    "fanout", [tile_map.FANOUT, 8], ids=["one level", "two levels"]
)
def test_tiled_join_is_exact_with_skew_and_outliers(
    spark, small_tiles, monkeypatch, fanout
):
    monkeypatch.setattr(tile_map, "FANOUT", fanout)
    rng = np.random.default_rng(0)
    points = generate_skewed_positions(rng, 3_000).round()
    targets = generate_skewed_positions(rng, 2_000).round()
    points[:3] = [(-900, 40), (1e6, 1e6), (40, 41)]
    points_df, targets_df = (
        make_scaled_points(spark, positions).rows for positions in (points, targets)
    )
    neighbors_df = tiled_search.find_neighbors_by_tile(
        points_df, as_targets(targets_df, "id"), "id", dims=2, count=5
    )
    result = collect_sorted(neighbors_df, "id")
    dist_matrix = brute.distances(points, targets)
    assert list(result) == ["id", "scaled", "neighbor_ids", "distances"]
    assert_array_equal(
        result.neighbor_ids.tolist(), dist_matrix.argsort(kind="stable")[:, :5]
    )
    assert_array_equal(result.distances.tolist(), np.sort(dist_matrix)[:, :5])


@pytest.mark.parametrize(
    "name",
    [
        "knn_exact_score",
        "knn_sample_neighbors",
        "knn_within_cluster_score",
        "outlier_overlay",
    ],
)
def test_tiled_search_matches_reference_sql(
    spark, skewed_dir, small_tiles, monkeypatch, name
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 100)
    query, reference_sql = (
        getattr(neighbor_scores, attr) for attr in (name, f"{name.upper()}_SQL")
    )
    assert_same_rows(query(spark, skewed_dir), run_sql(reference_sql, skewed_dir))


@pytest.mark.parametrize(
    "fanout", [tile_map.FANOUT, 8], ids=["one level", "two levels"]
)
def test_lof_is_exact_across_tiles_with_ties_and_skew(spark, monkeypatch, fanout):
    monkeypatch.setattr(tile_map, "rows_per_tile", lambda num_targets: 300)
    monkeypatch.setattr(tile_map, "FANOUT", fanout)
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 30, (1_500, 2))
    dense_cluster = 60 + rng.random((200, 2)) * 1e-7
    duplicates = np.full((2_500, 2), 7)
    outliers = [(-900, 40), (1e4, 1e4)]
    points = np.vstack(
        [lattice, dense_cluster, duplicates, outliers, rng.normal(40, 4, (1_200, 2))]
    )
    result = collect_sorted(
        local_outlier_factors(make_scaled_points(spark, points), "id", 5), "id"
    )

    positions, inverse_indices = np.unique(points, axis=0, return_inverse=True)
    dist_matrix = np.sqrt(brute.distances(positions, positions))
    radii = np.sort(dist_matrix)[:, 5]
    is_neighbor = (dist_matrix > 0) & (dist_matrix <= 1.000001 * radii[:, None])
    mean_reach_dist = np.maximum(dist_matrix, radii).mean(1, where=is_neighbor)
    assert_array_equal(result.radius, radii[inverse_indices])
    assert_array_equal(result.n_neighbors, is_neighbor.sum(1)[inverse_indices])
    brute.assert_close(
        result.lof,
        (mean_reach_dist[:, None] / mean_reach_dist).mean(1, where=is_neighbor)[
            inverse_indices
        ],
    )


@pytest.mark.parametrize("dims", [2, 6], ids=["plane", "tiles crowded by visitors"])
def test_lof_handles_null_and_duplicate_ids_and_neighborhood_spanning_all_points(
    spark, monkeypatch, dims
):
    monkeypatch.setattr(tile_map, "rows_per_tile", lambda num_targets: 300)
    monkeypatch.setattr(tile_map, "CROWDING", 4 if dims == 2 else 0.5)
    inliers = np.random.default_rng(0).random((2_000, dims))
    points = np.vstack([inliers, inliers[:500], np.full((1, dims), 1e9)])
    scaled_points = make_scaled_points(spark, points)
    df = scaled_points.rows.selectExpr("nullif(id div 2, 7) id", "scaled")
    result_df = local_outlier_factors(ScaledPoints(df, scaled_points.bounds), "id", 5)

    positions, inverse_indices = np.unique(points, axis=0, return_inverse=True)
    dist_matrix = np.sqrt(brute.distances(positions, positions))
    radii = np.sort(dist_matrix)[:, 5]
    is_neighbor = (dist_matrix > 0) & (dist_matrix <= 1.000001 * radii[:, None])
    mean_reach_dist = np.maximum(dist_matrix, radii).mean(1, where=is_neighbor)
    ids = np.arange(len(points)) // 2
    expected = {
        "id": pa.array(ids, mask=ids == 7),
        "radius": radii[inverse_indices],
        "n_neighbors": is_neighbor.sum(1)[inverse_indices],
        "lof": (mean_reach_dist[:, None] / mean_reach_dist).mean(1, where=is_neighbor)[
            inverse_indices
        ],
    }
    assert expected["n_neighbors"][-1] == len(inliers)
    assert_same_rows(result_df, pa.table(expected))


def test_lof_read_amplification_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(tile_map, "rows_per_tile", lambda num_targets: 15_000)
    points = np.random.default_rng(0).random((30_000, 2))
    with rows_read(spark) as rows_per_stage:
        local_outlier_factors(make_scaled_points(spark, points), "id").toArrow()
    assert len(points) <= sum(rows_per_stage) < 4.5 * len(points)


def test_lof_does_not_materialize_neighbor_lists(spark, monkeypatch):
    monkeypatch.setattr(tile_map, "rows_per_tile", lambda num_targets: 15_000)
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.rglob("*"))
    points = np.random.default_rng(0).random((30_000, 2))
    lof_df = local_outlier_factors(make_scaled_points(spark, points), "id")
    stored_bytes = sum(
        path.stat().st_size for path in set(shared_dir.rglob("*")) - existing_paths
    )
    assert lof_df.count() == len(points) and stored_bytes < 120 * len(points)


def test_approximate_search_is_within_tolerance_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(tile_map, "rows_per_tile", lambda num_targets: 400)
    vectors = np.random.default_rng(0).normal(size=(5_000, 12))
    neighbors_df = find_neighbors_excluding_self(
        make_scaled_points(spark, vectors), "id", slack=APPROXIMATE_SLACK
    )
    brute.assert_approximate_neighbors(
        collect_sorted(neighbors_df, "id"), np.arange(len(vectors)), vectors
    )
