"""Grid-cell join and Arrow batch search both match brute-force nearest-center assignment."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from farpoint import Centers
from farpoint.operators.centers import (
    assign_clusters,
    assign_clusters_per_model,
    count_members,
)
from farpoint.operators.micro_clusters import Census, assign_with_reassignment
from tests import brute_force as brute
from tests.frames import make_scaled_points, collect_column, collect_sorted

RNG = np.random.default_rng(0)
ANGLES = np.arange(40) * np.pi / 20

JOINED_MODELS = {
    "scattered": RNG.random((40, 2)),
    "lattice with twins": RNG.integers(0, 5, (30, 2)) / 4,
    "partly outside": RNG.normal(0.5, 2, (12, 2)),
    "one position": np.full((3, 2), 0.25),
}
SEARCHED_MODELS = {
    "ring": 0.5 + 0.3 * np.column_stack([np.cos(ANGLES), np.sin(ANGLES)]),
    "crowded": RNG.normal(0.51, 0.001, (40, 2)),
}
MODELS = JOINED_MODELS | SEARCHED_MODELS

BOUNDARY_AND_TIE_POINTS = RNG.integers(-8, 73, (3_000, 2)) / 64
OUT_OF_RANGE_POINTS = np.vstack(
    [RNG.normal(0, 50, (500, 2)), RNG.normal(0, 1e30, (20, 2))]
)
POINTS = np.vstack(
    [BOUNDARY_AND_TIE_POINTS, RNG.random((3_000, 2)) ** 3, OUT_OF_RANGE_POINTS]
)


@pytest.mark.parametrize("name", MODELS)
def test_assignment_and_reassignment_match_brute_force(spark, name):
    df = make_scaled_points(spark, POINTS).rows
    centers = Centers.numbered(MODELS[name])
    census = Census.take(df, centers)
    assert (
        bool(centers.candidates) == bool(census.candidates) == (name in JOINED_MODELS)
    )

    initial_ids, scores = brute.assign(POINTS, centers.positions)
    assigned = collect_sorted(assign_clusters(df, centers), "id")
    assert_array_equal(assigned.cluster_id, initial_ids)
    assert_array_equal(assigned.score, scores)

    final_ids = brute.reassign(POINTS, centers.positions, len(centers))
    reassigned = collect_sorted(assign_with_reassignment(df, census), "id")
    assert_array_equal(reassigned.initial_cluster_id, initial_ids)
    assert_array_equal(reassigned.cluster_id, final_ids)
    assert_array_equal(
        reassigned.score, ((POINTS - centers.positions[final_ids]) ** 2).sum(axis=1)
    )


@pytest.mark.parametrize("models", [JOINED_MODELS, MODELS], ids=["all joined", "mixed"])
def test_multi_model_assignment_matches_brute_force(spark, models):
    centers = {name: Centers.numbered(positions) for name, positions in models.items()}
    assigned_df = assign_clusters_per_model(
        make_scaled_points(spark, POINTS).rows, centers, "model"
    )
    result = collect_sorted(assigned_df, "id")
    for name, positions in models.items():
        model_result = result[result.model == name]
        assert_array_equal(
            model_result[["cluster_id", "score"]].T, brute.assign(POINTS, positions)
        )


def test_ties_resolve_to_lowest_id_regardless_of_center_order(spark):
    rows = [(9, [0.0, 0.0]), (4, [1.0, 0.0]), (7, [0.0, 0.0])]
    centers = Centers.collect(
        spark.createDataFrame(rows, ["cluster_id", "center"]), dims=2
    )
    assigned_df = assign_clusters(
        make_scaled_points(spark, [(0, 0), (0.5, 2)]).rows, centers
    )
    assert (
        collect_column(assigned_df, "cluster_id"),
        collect_column(assigned_df, "score"),
    ) == ([7, 4], [0, 4.25])
    assert count_members(assigned_df, centers).tolist() == [1, 1, 0]
