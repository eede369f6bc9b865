import numpy as np
import pytest

from farpoint import Centers
from farpoint.operators import lookup
from farpoint.operators.micro_clusters import (
    Census,
    assign_with_reassignment,
    dissolve_micro_clusters,
)
from farpoint.plans import clusters
from tests import brute_force as brute
from tests.frames import make_scaled_points, collect_sorted

CENTERS = Centers.numbered([(0, 0), (1, 0), (0.75, 0.5)])


def make_rows_and_census(spark, cluster_sizes):
    df = make_scaled_points(spark, CENTERS.positions.repeat(cluster_sizes, axis=0)).rows
    return df, Census.take(df, CENTERS)


@pytest.mark.parametrize(
    ("sizes", "moves"),
    [
        pytest.param([20, 18, 2], {0: 0, 1: 1, 2: 1}, id="to the nearest other centre"),
        pytest.param(
            [20, 17, 3], {0: 0, 1: 1, 2: 2}, id="not at exactly the least size"
        ),
        pytest.param([36, 2, 2], {0: 0, 1: 2, 2: 1}, id="two micro-clusters swap"),
    ],
)
def test_micro_cluster_members_are_reassigned(spark, sizes, moves):
    reassigned_df = assign_with_reassignment(*make_rows_and_census(spark, sizes))
    assert set(
        reassigned_df.select("initial_cluster_id", "cluster_id").collect()
    ) == set(moves.items())


def test_no_reassignment_when_all_centers_coincide(spark):
    census = Census(Centers.numbered([(0, 0), (0, 0)]), np.array([1, 0]), min_size=5)
    assert (
        assign_with_reassignment(make_scaled_points(spark, [(1, 1)]).rows, census)
        .first()
        .cluster_id
        == 0
    )


def test_dissolve_retains_micro_cluster_that_grows_to_min_size(spark):
    assert dissolve_micro_clusters(
        *make_rows_and_census(spark, [36, 2, 2])
    ).ids.tolist() == [0, 2]
    assert dissolve_micro_clusters(
        *make_rows_and_census(spark, [38, 1, 1])
    ).ids.tolist() == [0]


def test_dissolve_above_broadcast_threshold(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 1)
    result_df = clusters.micro_cluster_dissolve(spark, sample_dir)
    brute.assert_micro_clusters_dissolved(
        collect_sorted(result_df, "point_id"), sample_dir
    )
