"""Check queries with no SQL equivalent against NumPy reference results or expected invariants."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_array_equal

from farpoint import detect_sample_knn_outliers
from farpoint.jobs.text_files import detect_in_files
from farpoint.plans import (
    centroid_scores,
    clusters,
    fitting,
    inputs,
    neighbor_scores,
    preparation,
    streams,
    tables,
    text_files,
    tuning,
)
from tests import brute_force as brute
from tests.brute_force import assert_close, plane
from tests.frames import running, collect_sorted

QUERIES = [
    centroid_scores.approx_score_quantiles,
    clusters.micro_cluster_dissolve,
    clusters.stratified_sample_fixed_size,
    fitting.approx_kmeans_fit,
    fitting.k_sweep,
    fitting.kmeans_fit,
    fitting.kmeans_fit_mllib,
    fitting.kmeans_fit_reproducible,
    fitting.kmeans_warm_start,
    fitting.kmeans_without_outliers,
    neighbor_scores.approx_vector_knn_score,
    preparation.approx_trimmed_bounds,
    streams.stream_kmeans_update,
    streams.stream_refit_on_drift,
    tables.detect_event_outliers,
    tables.detect_outliers_per_source,
    tables.detect_vector_knn_outliers,
    tables.detect_vector_outliers,
    text_files.detect_centroid_mean_outliers,
    text_files.detect_centroid_outliers,
    text_files.detect_reassigned_centroid_outliers,
    text_files.detect_sample_knn_outliers,
    tuning.backtest_weekly_refits,
    tuning.choose_knn_settings,
    tuning.learn_outlier_probability,
]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Yield a function that returns the result of one of `QUERIES` as a sorted pandas DataFrame."""
    with running(spark, data_dir, QUERIES) as futures:

        def get_result(query, *sort_cols: str) -> pd.DataFrame:
            return (
                futures[query]
                .result()
                .to_pandas()
                .sort_values(list(sort_cols), ignore_index=True)
            )

        yield get_result


def get_scaled_line_points(
    result: pd.DataFrame, data_dir: str, table_name: str
) -> np.ndarray:
    expected = brute.load_parsed_points(data_dir, table_name).sort_values(["x", "y"])
    assert_array_equal(plane(result), plane(expected))
    return brute.scale(plane(result))


def assert_sigma_detector(result, points, centers):
    brute.assert_kmeans_converged(points, result.cluster_id, centers, k=50)
    assert_close(result.score, ((points - centers) ** 2).sum(axis=1))
    scores = result.score.to_numpy()
    cluster_ids = result.cluster_id.to_numpy()
    assert_close(
        result[["score_mean", "score_std"]].T, brute.statistics(scores, cluster_ids)
    )
    assert_array_equal(result.is_outlier, brute.sigma_flags(scores, cluster_ids))


def assert_ratio_rule(result, scores, factor):
    assert_close(result.score, scores)
    assert_close(
        result.score_mean, brute.statistics(scores, result.cluster_id.to_numpy())[0]
    )
    assert_array_equal(result.is_outlier, result.score > factor * result.score_mean)


def assert_fitted_and_reassigned(result, points, initial_centers) -> np.ndarray:
    brute.assert_kmeans_converged(
        points, result.initial_cluster_id, initial_centers, k=70
    )
    ids, centers = brute.recover_centers(result.initial_cluster_id, initial_centers)
    assignments = brute.reassign(points, centers, k=70)
    assert_array_equal(result.cluster_id, ids[assignments])
    return centers[assignments]


def assert_neighbor_detector(result, points, initial_centers):
    assert_fitted_and_reassigned(result, points, initial_centers)
    sizes = result.cluster_id.map(result.initial_cluster_id.value_counts())
    expected_sample_size = np.minimum(1, 30 / sizes).sum()
    assert abs(result.is_sample.sum() - expected_sample_size) <= 4 * np.sqrt(
        expected_sample_size
    )
    assert result.is_sample[sizes <= 30].all()
    assert_ratio_rule(
        result, brute.neighbor_scores(points, points[result.is_sample]), 6.2
    )


def assert_cluster_totals(result, points):
    assignments, scores = brute.assign(points, plane(result, "center_"))
    assert_array_equal(result["size"], np.bincount(assignments, minlength=len(result)))
    if "cost" in result:
        assert_close(result.cost, np.bincount(assignments, scores, len(result)))
    if "n_outliers" in result:
        flags = brute.sigma_flags(scores, assignments)
        assert_array_equal(
            result.n_outliers, np.bincount(assignments, flags, len(result))
        )


def assert_quantile(estimate, values, quantile):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    rank_tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


def test_detect_centroid_outliers(run, data_dir):
    result = run(text_files.detect_centroid_outliers, "x", "y")
    points = get_scaled_line_points(result, data_dir, "plain_lines")
    assert_sigma_detector(result, points, plane(result, "center_"))


def test_detect_centroid_mean_outliers(run, data_dir):
    result = run(text_files.detect_centroid_mean_outliers, "x", "y")
    points = get_scaled_line_points(result, data_dir, "plain_lines")
    centers = plane(result, "center_")
    brute.assert_kmeans_converged(points, result.cluster_id, centers, k=100)
    assert_ratio_rule(result, ((points - centers) ** 2).sum(axis=1), 5)


def test_detect_reassigned_centroid_outliers(run, data_dir):
    result = run(text_files.detect_reassigned_centroid_outliers, "x", "y")
    points = get_scaled_line_points(result, data_dir, "hard_lines")
    centers = assert_fitted_and_reassigned(
        result, points, plane(result, "initial_center_")
    )
    assert_array_equal(plane(result, "center_"), centers)
    assert_ratio_rule(result, ((points - centers) ** 2).sum(axis=1), 6.2)


def test_detect_sample_knn_outliers(run, data_dir):
    result = run(text_files.detect_sample_knn_outliers, "x", "y")
    points = get_scaled_line_points(result, data_dir, "hard_lines")
    assert_neighbor_detector(result, points, plane(result, "initial_center_"))


def test_detect_event_outliers(run, data_dir):
    sort_cols = ["event_id", "x", "y", "event_type"]
    result = run(tables.detect_event_outliers, *sort_cols)
    events = brute.table(data_dir, "events")
    events = brute.filter_finite_points(
        events.assign(x=events.value, y=events.props.map(brute.json_k))
    )
    assert (
        result[sort_cols].values.tolist()
        == events.sort_values(sort_cols)[sort_cols].values.tolist()
    )
    assert_sigma_detector(result, brute.scale(plane(result)), plane(result, "center_"))


def test_detect_vector_outliers(run, data_dir):
    result = run(tables.detect_vector_outliers, "vector_id")
    pdf, points = brute.load_scaled_vectors(data_dir)
    assert_array_equal(result.vector_id, pdf.vector_id)
    assert_sigma_detector(result, points, brute.stack_arrays(result.center))


def test_detect_vector_knn_outliers(run, data_dir):
    result = run(tables.detect_vector_knn_outliers, "vector_id")
    pdf, points = brute.load_scaled_vectors(data_dir)
    assert_array_equal(result.vector_id, pdf.vector_id)
    assert_neighbor_detector(result, points, brute.stack_arrays(result.initial_center))


def test_detect_outliers_per_source(run, data_dir):
    brute.assert_fitted_per_source(
        run(tables.detect_outliers_per_source, "point_id"), data_dir
    )


@pytest.mark.parametrize("query", [fitting.kmeans_fit, fitting.kmeans_fit_mllib])
def test_kmeans_fit(run, data_dir, query):
    result = run(query, "cluster_id")
    _, points = brute.points(data_dir)
    assert_array_equal(
        result.cluster_id, range(min(50, len(np.unique(points, axis=0))))
    )
    assert_cluster_totals(result, points)
    assert (
        brute.recentering_gain(points, plane(result, "center_"))
        <= 0.02 * result.cost.sum()
    )
    assert result.cost.sum() <= 1.5 * brute.converged_cost(points, 50)


def test_approx_kmeans_fit(run, data_dir):
    result = run(fitting.approx_kmeans_fit, "cluster_id")
    _, points = brute.points(data_dir)
    assert_array_equal(
        result.cluster_id, range(min(70, len(np.unique(points, axis=0))))
    )
    assert_cluster_totals(result, points)
    assert result.cost.sum() <= 1.25 * brute.converged_cost(points, 70)


def test_k_sweep(run, data_dir):
    result = run(fitting.k_sweep, "k", "cluster_id")
    _, points = brute.points(data_dir)
    for k in (50, 70, 100):
        fit = result[result.k == k]
        assert_array_equal(
            fit.cluster_id, range(min(k, len(np.unique(points, axis=0))))
        )
        assert_cluster_totals(fit, points)
        assert (
            brute.recentering_gain(points, plane(fit, "center_"))
            <= 0.02 * fit.cost.sum()
        )


def test_kmeans_fit_reproducible(run, data_dir):
    result = run(fitting.kmeans_fit_reproducible, "cluster_id", "dim")
    pdf, points = brute.load_scaled_vectors(data_dir)
    digests = [
        hashlib.md5(f"init:1:{vector_id}".encode()).hexdigest()
        for vector_id in pdf.vector_id
    ]
    centers, iterations = brute.lloyd(points, points[np.argsort(digests)[:50]])
    sizes = np.bincount(brute.assign(points, centers)[0], minlength=len(centers))
    assert_close(result.center, centers.ravel())
    assert_array_equal(result["size"], sizes.repeat(12))
    assert_array_equal(result["rounds"], iterations)


def test_kmeans_warm_start(run, data_dir):
    result = run(fitting.kmeans_warm_start, "cluster_id")
    _, points = brute.points(data_dir)
    ids, initial_centers = brute.model(data_dir, "k50")
    centers, iterations = brute.lloyd(points, initial_centers)
    assert_array_equal(result.cluster_id, ids)
    assert_close(plane(result, "center_"), centers)
    assert_array_equal(result["rounds"], iterations)
    assert_cluster_totals(result, points)


def test_kmeans_without_outliers(run, data_dir):
    result = run(fitting.kmeans_without_outliers, "cluster_id")
    _, points = brute.points(data_dir)
    centers, _ = brute.lloyd(points, brute.model(data_dir, "k50")[1], trim=True)
    assert_close(plane(result, "center_"), centers)
    assert_cluster_totals(result, points)


def test_micro_cluster_dissolve(run, data_dir):
    brute.assert_micro_clusters_dissolved(
        run(clusters.micro_cluster_dissolve, "point_id"), data_dir
    )


def test_stratified_sample_fixed_size(run, data_dir):
    result = run(clusters.stratified_sample_fixed_size, "point_id")
    (pdf, points), (ids, centers) = brute.points(data_dir), brute.model(data_dir, "k70")
    pdf = pdf.assign(cluster_id=ids[brute.assign(points, centers)[0]])
    is_sampled = pdf.point_id.isin(result.point_id)
    assert result.values.tolist() == pdf[is_sampled][result.columns].values.tolist()
    sizes = pdf.groupby("cluster_id").size()
    assert (
        result.groupby("cluster_id").size().to_dict() == sizes.clip(upper=30).to_dict()
    )
    in_lower_half = pdf.groupby("cluster_id").point_id.rank(pct=True)[is_sampled] <= 0.5
    assert abs(in_lower_half.sum() - len(result) / 2) <= 3 * np.sqrt(len(result))


def test_approx_score_quantiles(run, data_dir):
    result = run(centroid_scores.approx_score_quantiles, "cluster_id")
    ids, centers = brute.model(data_dir, "k50")
    assignments, scores = brute.assign(brute.points(data_dir)[1], centers)
    assert_array_equal(result.cluster_id, np.unique(ids[assignments]))
    for cluster in result.itertuples():
        cluster_scores = scores[ids[assignments] == cluster.cluster_id]
        assert cluster.size == len(cluster_scores)
        for estimate, quantile in [
            (cluster.p50, 0.5),
            (cluster.p95, 0.95),
            (cluster.p99, 0.99),
        ]:
            assert_quantile(estimate, cluster_scores, quantile)


def test_approx_trimmed_bounds(run, data_dir):
    result = run(preparation.approx_trimmed_bounds, "dim")
    vectors = brute.stack_arrays(brute.load_scaled_vectors(data_dir)[0].features)
    assert_array_equal(result.dim, range(12 if len(vectors) else 0))
    for axis, values in zip(result.itertuples(), vectors.T):
        assert_quantile(axis.lo, values, 0.01)
        assert_quantile(axis.hi, values, 0.99)
        assert axis.n == len(values)
        assert (axis.n_below, axis.n_above) == (
            (values < axis.lo).sum(),
            (values > axis.hi).sum(),
        )


def test_approx_vector_knn_score(run, data_dir):
    result = run(neighbor_scores.approx_vector_knn_score, "vector_id")
    pdf, points = brute.load_scaled_vectors(data_dir)
    assert_array_equal(result.vector_id, pdf.vector_id)
    brute.assert_approximate_neighbors(result, pdf.vector_id.to_numpy(), points)


def test_learn_outlier_probability(run, data_dir):
    result = run(tuning.learn_outlier_probability, "point_id")
    pdf, points = brute.points(data_dir)
    landmarks = plane(brute.table(data_dir, "landmarks"), "scaled_")
    assert_array_equal(result.point_id, pdf.point_id)
    assert_close(
        result.centroid_score, brute.assign(points, brute.model(data_dir, "k50")[1])[1]
    )
    assert_close(result.knn_score, brute.neighbor_scores(points, landmarks))

    reviews = brute.table(data_dir, "point_reviews").dropna()
    reviews = reviews.sort_values(["reviewed_at", "review_id"])
    labels = result.point_id.map(reviews.groupby("point_id").is_anomaly.last())
    assert_array_equal(result.label.astype(float), labels.astype(float))
    assert_array_equal(result.is_train, labels.notna() & (result.point_id % 5 != 0))
    if labels[result.is_train].nunique() < 2:
        assert result.probability.isna().all()
        return
    holdout = result[labels.notna() & ~result.is_train]
    holdout_labels = holdout.label.astype(bool)
    assert result.probability.between(0, 1).all()
    assert abs(holdout.probability.mean() - holdout_labels.mean()) <= 0.05
    if holdout_labels.nunique() == 2:
        baseline_auc = compute_roc_auc(holdout.knn_score, holdout_labels)
        assert (
            compute_roc_auc(holdout.probability, holdout_labels) >= baseline_auc - 0.05
        )


def test_backtest_weekly_refits(run, data_dir):
    result = run(tuning.backtest_weekly_refits, "week_start", "cluster_id")
    pdf = brute.points(data_dir)[0].dropna(subset="observed_at")
    ids, initial_centers = brute.model(data_dir, "k50")
    days = pdf.observed_at.dt.floor("D")
    weeks = dict(list(pdf.groupby(days - pd.to_timedelta(days.dt.weekday, "D"))))
    evaluation_weeks = [week for week in weeks if week - pd.Timedelta(weeks=1) in weeks]
    assert result.week_start.unique().tolist() == evaluation_weeks
    for week in evaluation_weeks:
        week_result = result[result.week_start == week]
        train_points = plane(weeks[week - pd.Timedelta(weeks=1)])
        centers, _ = brute.lloyd(brute.scale(train_points), initial_centers)
        train_assignments, scores = brute.assign(brute.scale(train_points), centers)
        mean, std = brute.statistics(scores, train_assignments)
        thresholds = np.full(len(ids), np.nan)
        thresholds[train_assignments] = mean + 5 * std
        assignments, scores = brute.assign(
            brute.scale(plane(weeks[week]), by=train_points), centers
        )
        assert_array_equal(week_result.cluster_id, ids)
        assert_close(plane(week_result, "center_"), centers)
        assert_array_equal(
            week_result.n_train, np.bincount(train_assignments, minlength=len(ids))
        )
        assert_array_equal(
            week_result.n_points, np.bincount(assignments, minlength=len(ids))
        )
        assert_array_equal(
            week_result.n_alerts,
            np.bincount(assignments, scores > thresholds[assignments], len(ids)),
        )


def test_choose_knn_settings(run, data_dir):
    result = run(tuning.choose_knn_settings, "divisor", "per_cluster", "last_rank")
    (pdf, points), (_, centers) = brute.points(data_dir), brute.model(data_dir, "k70")
    reviews = brute.table(data_dir, "point_reviews").dropna()
    reviews = reviews.sort_values(["reviewed_at", "review_id"])
    labels = pdf.point_id.map(reviews.groupby("point_id").is_anomaly.last()).to_numpy(
        float
    )
    digests = (
        hashlib.md5(f"sample:1:{point_id}".encode()).hexdigest()
        for point_id in pdf.point_id
    )
    draws = np.array([int(digest[:8], 16) / 2**32 for digest in digests])
    sizes = np.bincount(brute.assign(points, centers)[0], minlength=70)

    assert len(result) == 27
    assert_array_equal(result.is_best, result.f1 == result.f1.max())
    for (divisor, per_cluster), trials in result.groupby(["divisor", "per_cluster"]):
        assignments = brute.reassign(points, centers, 70, divisor)
        distances = np.sort(
            brute.distances(points, points[draws * sizes[assignments] < per_cluster])
        )
        for trial in trials.itertuples():
            scores = (
                pd.DataFrame(distances[:, 1 : trial.last_rank]).mean(axis=1).to_numpy()
            )
            flags = scores > 6.2 * brute.statistics(scores, assignments)[0]
            true_pos = (flags & (labels == 1)).sum()
            predicted_pos = (flags & (labels >= 0)).sum()
            assert trial.n_outliers == flags.sum()
            assert trial.f1 == pytest.approx(
                true_pos and 2 * true_pos / (predicted_pos + (labels == 1).sum())
            )


def test_stream_kmeans_update(run, data_dir):
    result = run(streams.stream_kmeans_update, "cluster_id")
    history, _ = brute.points(data_dir)
    if history.empty:
        assert result.empty
        return
    feed, (ids, centers) = brute.load_feed_points(data_dir), brute.model(
        data_dir, "k50"
    )
    points = brute.scale(plane(feed), by=plane(history))
    assignments = np.empty(0, int)
    for row_indices in feed.groupby(feed.received_at.dt.floor("D")).indices.values():
        assignments = np.append(
            assignments, brute.assign(points[row_indices], centers)[0]
        )
        centers = brute.means(points[: len(assignments)], assignments, centers)
    assert_array_equal(result.cluster_id, ids)
    assert_close(plane(result, "center_"), centers)
    assert_array_equal(result.weight, np.bincount(assignments, minlength=len(ids)))


def test_stream_refit_on_drift_uses_initial_model_until_drift_is_detected(
    run, data_dir
):
    result = run(streams.stream_refit_on_drift, "received_at", "point_id")
    history, points = brute.points(data_dir)
    if history.empty:
        assert result.empty
        return
    centers = plane(run(fitting.kmeans_fit, "cluster_id"), "center_")
    history_assignments, history_scores = brute.assign(points, centers)
    mean, std = brute.statistics(history_scores, history_assignments)
    thresholds = np.full(len(centers), np.nan)
    thresholds[history_assignments] = mean + 5 * std

    feed = brute.load_feed_points(data_dir)
    assignments, scores = brute.assign(
        brute.scale(plane(feed), by=plane(history)), centers
    )
    alerts = pd.Series(scores > thresholds[assignments])
    day = feed.received_at.dt.floor("D")
    prev_day_stats = alerts.groupby(day).agg(["sum", "mean"]).shift()
    baseline_rate = brute.sigma_flags(history_scores, history_assignments).mean()
    follows_drift = day.map(
        (prev_day_stats["sum"] >= 10) & (prev_day_stats["mean"] > 2 * baseline_rate)
    )
    before_refit = ~(follows_drift & (day >= day.min() + pd.Timedelta(days=5))).cummax()

    assert_array_equal(result.point_id, feed.point_id)
    assert_array_equal(result.model_version == 0, before_refit)
    assert result.model_version.is_monotonic_increasing
    assert_array_equal(result.cluster_id[before_refit], assignments[before_refit])
    assert_close(result.score[before_refit], scores[before_refit])
    assert_close(
        result.score_limit[before_refit], thresholds[assignments][before_refit]
    )
    assert_array_equal(result.is_alert, result.score > result.score_limit)


def test_compare_fitted_detectors_returns_disagreements(spark, skewed_dir, tmp_path):
    files = inputs.extract_line_files(spark, skewed_dir, "hard_lines")
    centroid_pdf, knn_pdf = (
        collect_sorted(detect_in_files(spark, files, str(tmp_path), detector), "x", "y")
        for detector in ("centroid", "sample-knn")
    )
    result = collect_sorted(
        text_files.compare_fitted_detectors(spark, skewed_dir), "x", "y"
    )
    mismatch = centroid_pdf.is_outlier != knn_pdf.is_outlier
    assert mismatch.any()
    assert_array_equal(plane(result), plane(centroid_pdf[mismatch]))
    assert_array_equal(
        result.found_by, np.where(centroid_pdf.is_outlier[mismatch], "centroid", "knn")
    )
    assert_close(result.centroid_score, centroid_pdf.score[mismatch])
    assert_close(result.knn_score, knn_pdf.score[mismatch])


def test_seed_stability_matches_flag_counts_from_separate_runs(spark, skewed_dir):
    points = inputs.points(spark, skewed_dir)
    flag_counts = Counter()
    for seed in tuning.STABILITY_SEEDS:
        outliers_df = detect_sample_knn_outliers(points, "point_id", seed=seed).where(
            "is_outlier"
        )
        flag_counts.update(outliers_df.toArrow()["point_id"].to_pylist())
    result = collect_sorted(tuning.seed_stability(spark, skewed_dir), "point_id")
    assert_array_equal(result.point_id, brute.points(skewed_dir)[0].point_id)
    assert result.n_flagged.tolist() == [
        flag_counts[point_id] for point_id in result.point_id
    ]
    assert len(set(flag_counts.values())) > 1
    assert_close(result.flagged_share, result.n_flagged / result.n_runs)
