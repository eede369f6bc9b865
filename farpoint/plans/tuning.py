"""Queries for model selection and hyperparameter tuning, with or without review labels."""

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.defaults import SAMPLES_PER_CLUSTER, SMALL_CLUSTER_DIVISOR
from farpoint.detectors import comparisons
from farpoint.detectors.backtest import backtest_refits
from farpoint.detectors.centroid import judge_by_centroid
from farpoint.functions.draws import portable_draw
from farpoint.operators import labels
from farpoint.operators.centers import assign_clusters
from farpoint.operators.diagnostics import sweep_factors
from farpoint.operators.features import filter_valid_points
from farpoint.operators.lookup import join_group_lookup
from farpoint.operators.micro_clusters import Census
from farpoint.operators.neighbors import knn_score
from farpoint.operators.sampling import is_sampled
from farpoint.operators.statistics import (
    BY_CLUSTER,
    compute_score_statistics,
    compute_summary_rows,
)
from farpoint.plans import inputs, sql
from farpoint.sources.tables import read_table
from farpoint.sources.workspace import checkpoint

SWEPT_FACTORS = (2.5, 3.5, 5.0, 6.2, 7.5, 10.0)
SWEPT_SAMPLE_SIZES = (10, SAMPLES_PER_CLUSTER, 100)
CANDIDATE_FACTORS = tuple(tenths / 10 for tenths in range(11, 201))
STABILITY_SEEDS = (1, 2, 3, 4, 5)

# Hyperparameter grid for the kNN detector.
PARAM_GRID = {
    "divisor": (2, 4, 32),
    "per_cluster": (15, 30, 60),
    "last_rank": (3, 5, 9),
}

# Week length and offset of the first Monday after the Unix epoch, in microseconds.
_WEEK_MICROS = 7 * 86_400_000_000
_FIRST_MONDAY_MICROS = 4 * 86_400_000_000

_ALL_MODELS_SQL = ", ".join(
    [
        sql.POINTS,
        sql.assigned("scored", "scaled", None),
        sql.flagged("flagged", "scored", "sigma"),
    ]
)

_BOTH_DETECTORS_SQL = f"""{sql.POINTS}, {sql.BY_CENTROID}, {sql.BY_KNN}, verdicts AS (
    SELECT point_id, c.score AS centroid_score, k.score AS knn_score,
        c.is_outlier AS by_centroid, k.is_outlier AS by_knn
    FROM by_centroid c JOIN by_knn k USING (point_id))"""

_FLAGGED_AT_FACTOR_SQL = """coalesce(
    score > if(rule = 'sigma', score_mean + factor * score_std, factor * score_mean), false)"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplied models by cost, cluster balance and outlier count."""
    keys = ["model", "cluster_id"]
    models = inputs.models(spark, data_dir)
    flagged = comparisons.score_with_models(inputs.points(spark, data_dir), models)
    cluster_stats = flagged.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.sum("score").alias("cost"),
        F.count_if("is_outlier").alias("flags"),
    )
    clusters = (
        inputs.load_center_rows(spark, data_dir)
        .join(cluster_stats, keys, "left")
        .fillna(0)
    )
    model_window = Window.partitionBy("model")
    clusters = clusters.withColumns(
        {"n": F.sum("size").over(model_window), "k": F.count("*").over(model_window)}
    )
    return clusters.groupBy("model").agg(
        F.count("*").cast("int").alias("k"),
        F.sum("cost").alias("cost"),
        F.max("size").alias("max_size"),
        F.count_if(F.col("size") == 0).alias("n_empty"),
        F.count_if(F.expr(f"size < n div ({SMALL_CLUSTER_DIVISOR} * k)")).alias(
            "n_micro"
        ),
        F.sum("flags").alias("n_outliers"),
    )


MODEL_COMPARISON_SQL = sql.build_query(
    _ALL_MODELS_SQL,
    """clusters AS (
        SELECT c.model, count(score) AS size, coalesce(sum(score), 0) AS cost,
            count(*) FILTER (is_outlier) AS flags,
            (SELECT count(*) FROM used) // (4 * count(*) OVER (PARTITION BY c.model)) AS min_size
        FROM centers c LEFT JOIN flagged USING (cluster_id) GROUP BY c.model, cluster_id)""",
    """SELECT model, count(*)::INT AS k, sum(cost) AS cost, max(size) AS max_size,
        count(*) FILTER (size = 0) AS n_empty, count(*) FILTER (size < min_size) AS n_micro,
        sum(flags)::BIGINT AS n_outliers
    FROM clusters GROUP BY model""",
)


def consensus_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models that flag each point; outliers with few votes may be model artefacts."""
    models = inputs.models(spark, data_dir)
    flagged = comparisons.score_with_models(inputs.points(spark, data_dir), models)
    votes = F.count("*").cast("int")
    outliers = flagged.filter("is_outlier").groupBy("point_id", "x", "y")
    return outliers.agg(
        votes.alias("votes"), (2 * votes > len(models)).alias("is_consensus")
    )


CONSENSUS_OUTLIERS_SQL = sql.build_query(
    _ALL_MODELS_SQL,
    """SELECT point_id, x, y, count(*)::INT AS votes,
        2 * votes > (SELECT count(DISTINCT model) FROM centers) AS is_consensus
    FROM flagged WHERE is_outlier GROUP BY point_id, x, y""",
)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points flagged by either detector, with both scores and outlier flags."""
    return (
        _run_both_detectors(spark, data_dir)
        .filter("by_centroid OR by_knn")
        .drop("features")
    )


DETECTOR_AGREEMENT_SQL = sql.build_query(
    _BOTH_DETECTORS_SQL, "SELECT * FROM verdicts WHERE by_centroid OR by_knn"
)


def factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers at each threshold factor for the sigma and ratio rules."""
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    return sweep_factors(
        judge_by_centroid(inputs.points(spark, data_dir), centers), SWEPT_FACTORS
    )


FACTOR_SWEEP_SQL = sql.build_query(
    sql.POINTS,
    sql.BY_CENTROID,
    f"""settings AS (
        SELECT * FROM unnest(['sigma', 'ratio']) r(rule),
            unnest({list(SWEPT_FACTORS)}::DOUBLE[]) f(factor))""",
    f"""SELECT rule, factor, count(score) AS n_outliers, count(DISTINCT cluster_id) AS n_clusters
    FROM settings LEFT JOIN by_centroid ON {_FLAGGED_AT_FACTOR_SQL} GROUP BY rule, factor""",
)


def sample_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers at each sample size and their overlap with those at the default size."""
    points = inputs.points(spark, data_dir)
    centers = inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL)
    draw = portable_draw("point_id")
    flagged = comparisons.sweep_sample_sizes(
        points, centers, "point_id", draw, SWEPT_SAMPLE_SIZES
    )
    flags = {size: F.col(f"outlier_at_{size}") for size in SWEPT_SAMPLE_SIZES}
    return compute_summary_rows(
        flagged,
        [
            {
                "per_cluster": F.lit(size),
                "n_sampled": F.count_if(is_sampled(size)),
                "n_outliers": F.count_if(flag),
                "n_shared": F.count_if(flag & flags[SAMPLES_PER_CLUSTER]),
            }
            for size, flag in flags.items()
        ],
    )


def _sample_run_sql(size: int) -> str:
    sample_subquery = f"(SELECT * FROM tickets WHERE ticket < {size})"
    scored_cte = sql.neighbor_score_cte(f"scored_{size}", "tickets", sample_subquery)
    return f"{scored_cte}, {sql.flagged(f'run_{size}', f'scored_{size}', 'ratio')}"


SAMPLE_SIZE_SWEEP_SQL = sql.build_query(
    sql.POINTS,
    sql.REASSIGNED,
    sql.SAMPLING_KEYS,
    *map(_sample_run_sql, SWEPT_SAMPLE_SIZES),
    " UNION ALL ".join(
        f"""SELECT {size} AS per_cluster, count(*) FILTER (own.ticket < {size}) AS n_sampled,
            count(*) FILTER (own.is_outlier) AS n_outliers,
            count(*) FILTER (own.is_outlier AND usual.is_outlier) AS n_shared
        FROM run_{size} own JOIN run_30 usual USING (point_id)"""
        for size in SWEPT_SAMPLE_SIZES
    ),
)


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each point is flagged across five runs with different seeds."""
    counts = comparisons.count_flags_over_seeds(
        inputs.points(spark, data_dir), "point_id", STABILITY_SEEDS
    )
    n_runs = len(STABILITY_SEEDS)
    coordinates = "features[0] x", "features[1] y"
    return counts.selectExpr(
        "point_id",
        *coordinates,
        f"{n_runs} n_runs",
        "n_flagged",
        f"n_flagged / {n_runs} flagged_share",
    )


def evaluate_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion matrix on the labelled points."""
    labelled = _run_both_detectors(spark, data_dir).join(
        _load_labels(spark, data_dir), "point_id"
    )
    return labels.compute_confusion_counts(
        labelled, {"centroid": F.col("by_centroid"), "knn": F.col("by_knn")}
    )


EVALUATE_DETECTORS_SQL = sql.build_query(
    _BOTH_DETECTORS_SQL,
    sql.LABELS,
    " UNION ALL ".join(f"""SELECT '{name}' AS detector,
            count(*) FILTER (by_{name} AND label) AS tp,
            count(*) FILTER (by_{name} AND NOT label) AS fp,
            count(*) FILTER (NOT by_{name} AND label) AS fn,
            count(*) FILTER (NOT by_{name} AND NOT label) AS tn
        FROM verdicts JOIN labels USING (point_id)""" for name in ("centroid", "knn")),
)


def tune_factor_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each rule's factor for F1 on the training labels and evaluate it on a holdout set."""
    points = inputs.points(spark, data_dir).rows
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    statistics = compute_score_statistics(assign_clusters(points, centers))
    labelled = assign_clusters(
        points.join(_load_labels(spark, data_dir), "point_id"), centers
    )
    return labels.tune_factors(
        join_group_lookup(labelled, statistics, BY_CLUSTER), CANDIDATE_FACTORS
    )


def _f1_sql(condition: str) -> str:
    return f"""coalesce(2 * count(*) FILTER ({condition} AND flag AND label)
        / nullif(count(*) FILTER ({condition} AND flag) + count(*) FILTER ({condition} AND label), 0), 0)"""


TUNE_FACTOR_ON_REVIEWS_SQL = sql.build_query(
    sql.POINTS,
    sql.BY_CENTROID,
    sql.LABELS,
    f"""settings AS (
        SELECT rule, tenths / 10 AS factor
        FROM unnest(['sigma', 'ratio']) r(rule), range(11, 201) f(tenths)
    ), trials AS (
        SELECT rule, factor, label, point_id % 5 != 0 AS is_train, {_FLAGGED_AT_FACTOR_SQL} AS flag
        FROM settings LEFT JOIN (by_centroid JOIN labels USING (point_id)) ON true)""",
    f"""SELECT rule, factor,
        {_f1_sql("is_train")} AS train_f1, {_f1_sql("NOT is_train")} AS test_f1
    FROM trials GROUP BY rule, factor
    QUALIFY row_number() OVER (PARTITION BY rule ORDER BY train_f1 DESC, factor) = 1""",
)


def choose_knn_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the kNN detector's hyperparameters and mark the combinations with the best F1."""
    points = inputs.points(spark, data_dir).keep("point_id")
    centers = inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL)
    cluster_sizes, (divisors, *other_params) = (
        Census.take(points.rows, centers).sizes,
        PARAM_GRID.values(),
    )
    sampling_configs = [
        comparisons.SamplingConfig(
            Census.of(centers, cluster_sizes, len(centers), divisor),
            portable_draw("point_id"),
        )
        for divisor in divisors
    ]
    flagged = comparisons.sweep_neighbor_params(
        points, "point_id", sampling_configs, *other_params
    )
    outcomes = flagged.join(_load_labels(spark, data_dir), "point_id", "left").groupBy(
        "flags", "label"
    )
    run_params = F.lit([list(params) for params in product(*PARAM_GRID.values())])[
        F.col("run")
    ]
    run_metrics = labels.compute_f1_by_run(
        outcomes.count(), math.prod(map(len, PARAM_GRID.values()))
    )
    return run_metrics.select(
        *(run_params[index].alias(name) for index, name in enumerate(PARAM_GRID)),
        "n_outliers",
        "f1",
        (F.col("f1") == F.max("f1").over(Window.partitionBy())).alias("is_best"),
    )


def backtest_weekly_refits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the centroid detector on each week (Monday to Sunday, UTC) and score the next week."""
    offset_micros = f"unix_micros(observed_at) - {_FIRST_MONDAY_MICROS}"
    week_index = F.expr(
        f"({offset_micros} - pmod({offset_micros}, {_WEEK_MICROS})) div {_WEEK_MICROS}"
    )
    initial_centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    weekly_results = backtest_refits(
        filter_valid_points(read_table(spark, data_dir, "points")),
        week_index,
        initial_centers,
    )
    week_start = F.timestamp_micros(
        F.col("period") * _WEEK_MICROS + _FIRST_MONDAY_MICROS
    ).alias("week_start")
    cluster_cols = (
        "cluster_id",
        "center_x",
        "center_y",
        "n_train",
        "n_points",
        "n_alerts",
    )
    return inputs.with_center_coordinates(weekly_results).select(
        week_start, *cluster_cols
    )


def learn_outlier_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each point's probability of an anomaly label from its centroid and kNN scores."""
    df = inputs.points(spark, data_dir).keep("point_id").spread()
    df = assign_clusters(df, inputs.model(spark, data_dir, inputs.CENTROID_MODEL))
    df = df.withColumnRenamed("score", "centroid_score")
    df = knn_score(df, inputs.landmarks(spark, data_dir), "point_id", inputs.PLANE_DIMS)
    df = df.selectExpr("point_id", "centroid_score", "score knn_score")
    df = checkpoint(df.join(_load_labels(spark, data_dir), "point_id", "left"))
    df = df.withColumn("is_train", labels.is_training_row())
    return labels.with_probability(df, ["centroid_score", "knn_score"])


def _run_both_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    models = inputs.models(spark, data_dir)
    return comparisons.score_with_both_detectors(
        inputs.points(spark, data_dir),
        models[inputs.CENTROID_MODEL],
        models[inputs.NEIGHBOR_MODEL],
        inputs.landmarks(spark, data_dir),
        "point_id",
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.get_latest_labels(read_table(spark, data_dir, "point_reviews"))
