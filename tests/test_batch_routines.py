"""The NumPy routines that run inside tasks."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_array_equal

from farpoint.functions import nearest as search
from farpoint.functions import totals
from farpoint.functions.nearest import find_k_nearest
from farpoint.functions.runs import find_nearest_in_runs, in_compact_runs
from farpoint.functions.shortlists import Shortlists
from farpoint.functions.small_kmeans import fit_local_kmeans
from farpoint.functions.tiling import Tiling, samples_per_tile
from tests import brute_force as brute


def generate_point_cloud(
    rng: np.random.Generator, shape: str, size: int, dims: int
) -> np.ndarray:
    points = rng.random((size, dims))
    if shape == "lattice":
        return np.floor(points * 6) / 6
    if shape == "copies":
        points[::3] = 0.5
    if shape == "line":
        points[::3, 1:] = 0.5
    if shape == "speck":
        points[1:] = 0.5 + points[1:] * 1e-9
    return points


SHAPES = ["even", "lattice", "copies", "line", "speck"]


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1_000),
    shape=st.sampled_from(SHAPES),
    dims=st.sampled_from([1, 2, 3, 4, 12]),
    size=st.sampled_from([1, 4, 60, 700, 3_000]),
    count=st.sampled_from([1, 5, 9]),
)
def test_nearest_equals_a_full_stable_sort(seed, shape, dims, size, count):
    rng = np.random.default_rng(seed)
    points = generate_point_cloud(rng, shape, 150, dims)
    targets = generate_point_cloud(rng, shape, size, dims)
    matrix = brute.distances(points, targets)
    found, distances = find_k_nearest(points, targets, count)
    assert_array_equal(found, matrix.argsort(kind="stable")[:, :count])
    assert_array_equal(distances, np.sort(matrix)[:, :count])


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1_000),
    shape=st.sampled_from(SHAPES),
    dims=st.sampled_from([1, 2, 3, 12]),
    size=st.sampled_from([0, 1, 4, 33, 700]),
    count=st.sampled_from([1, 5, 9, 100]),
)
def test_shortlists_give_the_distances_of_a_full_sort(seed, shape, dims, size, count):
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [generate_point_cloud(rng, shape, 600, dims), rng.normal(0, 50, (20, dims))]
    )
    targets = generate_point_cloud(rng, shape, size, dims)
    sets = [targets, targets[::3], targets[:0]]
    for own, found in zip(
        sets, Shortlists.plan(sets, count).distances(points), strict=True
    ):
        assert_array_equal(found, np.sort(brute.distances(points, own))[:, :count])


def test_shortlists_compare_a_point_with_few_targets(monkeypatch):
    points, targets = np.split(
        np.random.default_rng(0).normal(size=(12_000, 2)), [10_000]
    )
    shortlists = Shortlists.plan([targets], 9)
    sizes = []
    measure = search._distances

    def counting(*arguments):
        sizes.append((matrix := measure(*arguments)).size)
        return matrix

    monkeypatch.setattr(search, "_distances", counting)
    list(shortlists.distances(points))
    assert 9 * len(points) < sum(sizes) < 60 * len(points)


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1_000),
    shape=st.sampled_from(SHAPES),
    dims=st.sampled_from([1, 2, 3, 4]),
    size=st.sampled_from([0, 64, 65, 5_000]),
    k=st.sampled_from([1, 7, 300]),
)
def test_a_search_by_runs_equals_a_full_scan_in_any_order(seed, shape, dims, size, k):
    rng = np.random.default_rng(seed)
    points = generate_point_cloud(rng, shape, size, dims)
    targets = generate_point_cloud(rng, shape, k, dims)
    assert sorted(in_compact_runs(points).tolist()) == sorted(points.tolist())
    for block in (points, in_compact_runs(points)):
        matrix = brute.distances(block, targets)
        slots, distances = find_nearest_in_runs(block, targets)
        assert_array_equal(slots, matrix.argmin(1))
        assert_array_equal(distances, matrix.min(1))


def test_a_search_by_runs_survives_distances_that_overflow():
    points = np.array([[1e200, 1e200], [-np.inf, 0.0], [1.0, 1.0]] * 50)
    slots, distances = find_nearest_in_runs(points, np.array([[0.0, 0.0], [1.0, 1.0]]))
    assert slots.tolist() == [0, 0, 1] * 50
    assert distances.tolist() == [np.inf, np.inf, 0.0] * 50


@pytest.mark.parametrize("dims", [2, 12])
def test_nearest_survives_distances_that_overflow(dims):
    targets = np.random.default_rng(0).random((2_000, dims))
    found, distances = find_k_nearest(
        np.array([[1e200] * dims, [-np.inf] * dims]), targets, 3
    )
    assert found.tolist() == [[0, 1, 2]] * 2
    assert np.isposinf(distances).all()


@pytest.mark.parametrize("shape", SHAPES)
def test_tiles_hold_few_distinct_positions(shape):
    points = generate_point_cloud(np.random.default_rng(0), shape, 60_000, 2)
    tiles = Tiling.plan(points[::20], least=5).home(np.unique(points, axis=0))
    sizes = np.unique(tiles, return_counts=True)[1]
    assert 5 <= sizes.min() and sizes.max() <= 3 * 20 * samples_per_tile(5)


def test_moments_merge_to_those_of_the_whole():
    rng = np.random.default_rng(0)
    slots = rng.integers(0, 2, 1_000)
    scores = 1e3 + rng.random(1_000)
    slots[0] = 2
    parts = (
        totals.compute_score_moments(slots[i::7], scores[i::7], 4) for i in range(7)
    )
    mean, std = totals.mean_and_std(reduce(totals.merge_moments, parts))
    brute.assert_close([mean[slots], std[slots]], brute.statistics(scores, slots))
    assert np.isnan([std[2], mean[3], std[3]]).all()


@pytest.mark.parametrize("total_rows", [5_000, 10**13])
def test_exact_sums_do_not_depend_on_order(total_rows):
    values = np.random.default_rng(0).uniform(-1, 1, (5_000, 3)) ** 3
    slots = np.zeros(len(values), int)

    def total(parts: int) -> list:
        blocks = [values[start::parts] for start in range(parts)]
        sums = (
            totals.exact_sums(slots[: len(block)], block, 1, total_rows)
            for block in blocks
        )
        return sum(sums).sum(0).tolist()

    assert total(1) == total(7) == total(64)
    brute.assert_close(total(1), [values.sum(0)])


def test_small_kmeans_weighs_its_points():
    points = np.array([[0.0], [1.0], [100.0]])
    centers, mass = fit_local_kmeans(
        points, np.array([3.0, 1.0, 5.0]), k=2, seed=1, max_iter=20
    )
    assert sorted(zip(centers.ravel(), mass)) == [(0.25, 4.0), (100.0, 5.0)]
