import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from farpoint.operators import components
from farpoint.operators.linkage import cluster_by_single_linkage
from tests import brute_force as brute
from tests.frames import make_scaled_points, collect_sorted

RNG = np.random.default_rng(0)
DIAGONAL_POINTS = np.linspace(0.2, 0.23, 600)[:, None] * [1, 1]
UNIT_NORMAL = np.array([1, -1]) / np.sqrt(2)
PARALLEL_BANDS = np.vstack([DIAGONAL_POINTS, DIAGONAL_POINTS + 0.010001 * UNIT_NORMAL])

LAYOUTS = {
    "scattered": RNG.random((1_200, 2)) * 0.35 - 0.1,
    "copies": np.repeat(RNG.random((40, 2)) * 0.06, 30, axis=0),
    "long chain": RNG.permutation(np.arange(100)[:, None] * [0.0099, 0.0]),
    "bands just apart": PARALLEL_BANDS,
    "bands with one bridge": np.vstack(
        [PARALLEL_BANDS, DIAGONAL_POINTS[77] + 2e-6 * UNIT_NORMAL]
    ),
    "at the limit": np.array(
        [(0, 0), (0.01, 0), (0.5, 0), (0.5, np.nextafter(0.01, 1))]
    ),
}


def find_components_by_brute_force(points: np.ndarray, threshold: float) -> np.ndarray:
    adjacency = brute.distances(points, points) <= threshold
    group_ids = np.arange(len(points))
    while (
        (min_group_ids := np.where(adjacency, group_ids, len(points)).min(axis=1))
        != group_ids
    ).any():
        group_ids = min_group_ids
    return group_ids


@pytest.mark.parametrize("points", LAYOUTS.values(), ids=LAYOUTS)
def test_single_linkage_matches_brute_force_components(spark, points):
    result = collect_sorted(
        cluster_by_single_linkage(make_scaled_points(spark, points).rows, "id", 0.0001),
        "id",
    )
    group_ids = find_components_by_brute_force(points, 0.0001)
    assert_array_equal(result.group_id, group_ids)
    assert_array_equal(result.group_size, np.bincount(group_ids)[group_ids])


def test_large_graph_contraction_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(components, "LOCAL_EDGES", 150)
    chains = np.split(np.random.default_rng(1).permutation(400), [2, 5, 100])
    src, dst = (
        np.concatenate([chain[node_slice] for chain in chains])
        for node_slice in (np.s_[1:], np.s_[:-1])
    )
    components_df = components.connected_components(
        spark.createDataFrame(pa.table({"a": src, "b": dst}))
    )
    rows = components_df.collect()
    roots_per_chain = [
        {dict(rows).get(node, node) for node in chain.tolist()} for chain in chains
    ]
    assert len(dict(rows)) == len(rows)
    assert all(
        len(roots) == 1 and roots <= set(chain)
        for roots, chain in zip(roots_per_chain, chains)
    )
