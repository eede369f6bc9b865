"""Brute-force reference implementations of the library's algorithms in pandas and NumPy."""

import json
import re

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose, assert_array_equal

DECIMAL_PATTERN = re.compile(r"[+-]?(\d+|\d*\.\d+)", re.ASCII)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def filter_finite_points(df: pd.DataFrame) -> pd.DataFrame:
    return df[np.isfinite(plane(df)).all(axis=1)].reset_index(drop=True)


def plane(df: pd.DataFrame, prefix: str = "") -> np.ndarray:
    return df[[f"{prefix}x", f"{prefix}y"]].to_numpy(float)


def stack_arrays(arrays: pd.Series, dims: int = 12) -> np.ndarray:
    return np.array(arrays.tolist(), float).reshape(-1, dims)


def scale(points: np.ndarray, by: np.ndarray | None = None) -> np.ndarray:
    by = points if by is None else by
    lo = by.min(axis=0, initial=np.inf)
    hi = by.max(axis=0, initial=-np.inf)
    return np.where(lo == hi, 0.5, (points - lo) / np.where(lo == hi, 1, hi - lo))


def points(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the valid points sorted by ID, and their scaled coordinates."""
    df = filter_finite_points(table(data_dir, "points").sort_values("point_id"))
    return df, scale(plane(df))


def load_scaled_vectors(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    df = table(data_dir, "feature_vectors").sort_values("vector_id")
    df = df[
        [v is not None and len(v) == 12 and np.isfinite(v).all() for v in df.features]
    ]
    return df.reset_index(drop=True), scale(stack_arrays(df.features))


def load_feed_points(data_dir: str) -> pd.DataFrame:
    """Return the feed's valid points, deduplicated by ID and sorted by arrival time."""
    feed_df = table(data_dir, "point_feed").drop_duplicates("point_id")
    return filter_finite_points(feed_df.sort_values(["received_at", "point_id"]))


def load_parsed_points(data_dir: str, name: str) -> pd.DataFrame:
    fields = (line.split(",") for line in table(data_dir, name).line)
    pairs = (
        pair
        for pair in fields
        if len(pair) == 2 and all(map(DECIMAL_PATTERN.fullmatch, pair))
    )
    return filter_finite_points(
        pd.DataFrame([(float(x), float(y)) for x, y in pairs], columns=["x", "y"])
    )


def json_k(document: str | None) -> float:
    try:
        value = json.loads(document)["k"]
    except (TypeError, ValueError, KeyError):
        return np.nan
    return float(value) if type(value) in (int, float) else np.nan


def model(data_dir: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    centers_df = (
        table(data_dir, "centers").query("model == @name").sort_values("cluster_id")
    )
    return centers_df.cluster_id.to_numpy(), plane(centers_df, "center_")


def distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return sum((p[:, None] - t) ** 2 for p, t in zip(points.T, targets.T))


def assign(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(points):
        return np.empty(0, int), np.empty(0)
    distance_matrix = distances(points, centers)
    return distance_matrix.argmin(axis=1), distance_matrix.min(axis=1)


def reassign(
    points: np.ndarray, centers: np.ndarray, k: int, divisor: int = 4
) -> np.ndarray:
    labels, _ = assign(points, centers)
    is_micro = np.bincount(labels, minlength=len(centers)) < len(points) // (
        divisor * k
    )
    other_dists = np.where(
        distances(centers[labels], centers) > 0, distances(points, centers), np.inf
    )
    should_reassign = is_micro[labels] & np.isfinite(other_dists).any(axis=1)
    return (
        np.where(should_reassign, other_dists.argmin(axis=1), labels)
        if len(points)
        else labels
    )


def means(points: np.ndarray, labels: np.ndarray, centers: np.ndarray) -> np.ndarray:
    new_centers = centers.copy()
    for label in np.unique(labels):
        members = points[labels == label]
        new_centers[label] = members[0] + (members - members[0]).mean(axis=0)
    return new_centers


def statistics(scores: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each score's group mean and stddev. Shifting by the minimum keeps near ties exact."""
    group_min = pd.Series(scores).groupby(groups).transform("min")
    shifted = (scores - group_min).groupby(groups)
    return (group_min + shifted.transform("mean")).to_numpy(), shifted.transform(
        "std"
    ).to_numpy()


def sigma_flags(
    scores: np.ndarray, groups: np.ndarray, factor: float = 5
) -> np.ndarray:
    mean, std = statistics(scores, groups)
    return scores > mean + factor * std


def neighbor_scores(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    if len(targets) < 2:
        return np.full(len(points), np.nan)
    return np.sort(distances(points, targets), axis=1)[:, 1:5].mean(axis=1)


def lloyd(
    points: np.ndarray, centers: np.ndarray, trim: bool = False, max_iter: int = 20
) -> tuple[np.ndarray, int]:
    for iteration in range(1, max_iter + 1):
        labels, scores = assign(points, centers)
        is_inlier = ~(sigma_flags(scores, labels) & trim)
        prev_centers = centers
        centers = means(points[is_inlier], labels[is_inlier], centers)
        if (((centers - prev_centers) ** 2).sum(axis=1) <= 1e-8).all():
            break
    return centers, iteration


def converged_cost(points: np.ndarray, k: int) -> float:
    """Return the cost after standard k-means++ initialization and Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    centers = points[:1]
    while len(centers) < k and (weights := assign(points, centers)[1]).sum() > 0:
        centers = np.vstack(
            [centers, points[rng.choice(len(points), p=weights / weights.sum())]]
        )
    return assign(points, lloyd(points, centers, max_iter=60)[0])[1].sum()


def recentering_gain(points: np.ndarray, centers: np.ndarray) -> float:
    """Return the cost reduction from moving each center to its cluster mean."""
    labels, scores = assign(points, centers)
    return scores.sum() - ((points - means(points, labels, centers)[labels]) ** 2).sum()


def recover_centers(
    ids: pd.Series, row_centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate per-row centers and return the unique cluster IDs with their centers."""
    unique_ids, first_indices, labels = np.unique(
        ids, return_index=True, return_inverse=True
    )
    assert_array_equal(row_centers, row_centers[first_indices][labels])
    return unique_ids, row_centers[first_indices]


def assert_kmeans_converged(
    points: np.ndarray, ids: pd.Series, row_centers: np.ndarray, k: int
) -> None:
    """Assert nearest-center assignment, enough non-empty clusters, and convergence."""
    unique_ids, centers = recover_centers(ids, row_centers)
    labels, scores = assign(points, centers)
    assert_array_equal(ids, unique_ids[labels])
    assert set(unique_ids) <= set(range(k))
    assert len(unique_ids) >= 0.9 * min(k, len(np.unique(points, axis=0)))
    assert recentering_gain(points, centers) <= 0.02 * scores.sum()


def assert_fitted_per_source(result: pd.DataFrame, data_dir: str) -> None:
    """Assert that each source has its own settings, scaling, centers and outlier flags."""
    points_df = points(data_dir)[0].dropna(subset="source_id")
    settings = table(data_dir, "sources").set_index("source_id")
    assert_array_equal(
        result[["point_id", "source_id"]], points_df[["point_id", "source_id"]]
    )
    gain = 0.0
    for source, indices in result.groupby("source_id").indices.items():
        source_df = result.iloc[indices]
        scaled = scale(plane(points_df.iloc[indices]))
        k = settings.n_clusters.get(source, 0)
        factor = settings.factor.get(source, 0)
        k = k if k > 0 else 50
        factor = factor if 0 < factor < np.inf else 5
        assert (source_df.k == k).all() and (source_df.factor == factor).all()

        ids, centers = recover_centers(
            source_df.cluster_id, plane(source_df, "center_")
        )
        labels, scores = assign(scaled, centers)
        assert_array_equal(ids, range(int(min(k, len(np.unique(scaled, axis=0))))))
        assert_array_equal(source_df.cluster_id, ids[labels])
        assert_close(source_df.score, scores)
        assert_array_equal(source_df.is_outlier, sigma_flags(scores, labels, factor))
        gain += recentering_gain(scaled, centers)
    assert gain <= 0.02 * result.score.sum()


def assert_micro_clusters_dissolved(result: pd.DataFrame, data_dir: str) -> None:
    """Assert that the clusters match iterative removal of the smallest micro-cluster."""
    (points_df, scaled), (ids, centers) = points(data_dir), model(data_dir, "k70")
    labels, scores = assign(scaled, centers)
    assert_array_equal(result.point_id, points_df.point_id)
    assert_array_equal(result.initial_cluster_id, ids[labels])
    while (sizes := np.bincount(labels, minlength=len(ids))).min() < len(
        points_df
    ) // 280:
        ids = np.delete(ids, sizes.argmin())
        centers = np.delete(centers, sizes.argmin(), axis=0)
        labels, scores = assign(scaled, centers)
    assert_array_equal(result.cluster_id, ids[labels])
    assert_close(result.score, scores)


def assert_approximate_neighbors(
    result: pd.DataFrame, ids: np.ndarray, points: np.ndarray
) -> None:
    """Assert neighbors are distinct other points, nearest first, and most scores are near exact."""
    exact_scores = neighbor_scores(points, points)
    num_close = 0
    for i, (neighbor_ids, score) in enumerate(zip(result.neighbor_ids, result.score)):
        assert (
            len(set(neighbor_ids) - {ids[i]})
            == len(neighbor_ids)
            == min(4, len(ids) - 1)
        )
        (dists,) = distances(points[[i]], points[ids.searchsorted(neighbor_ids)])
        assert (np.diff(dists) >= 0).all() and np.isclose(
            score, dists.mean(), rtol=1e-9, atol=0
        )
        num_close += score <= 1.25 * exact_scores[i]
    assert num_close >= 0.95 * len(ids)


def assert_close(actual, expected) -> None:
    assert_allclose(np.asarray(actual, float), expected, rtol=1e-9, atol=1e-18)
