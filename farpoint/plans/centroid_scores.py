"""Queries for the steps and results of the centroid detector, using precomputed centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.detectors.centroid import judge_by_centroid
from farpoint.functions.columns import is_finite
from farpoint.functions.rules import (
    exceeds_threshold,
    ratio_limit,
    sigma_limit,
    min_flaggable_group_size,
)
from farpoint.jobs.outlier_store import OutlierStore
from farpoint.operators import diagnostics, statistics
from farpoint.operators.centers import Centers, assign_clusters, fill_missing_clusters
from farpoint.operators.clipping import sigma_clip
from farpoint.operators.features import is_valid_point
from farpoint.operators.micro_clusters import Census, assign_with_reassignment
from farpoint.operators.ranking import top_n_per_cluster
from farpoint.operators.scaling import ScaledPoints
from farpoint.plans import inputs, sql
from farpoint.sources.tables import read_table
from farpoint.sources.workspace import create_scratch_folder

_SCORE_COLUMNS = ("point_id", "cluster_id", "score")


def _by_centroid_sql(*parts: str) -> str:
    return sql.build_query(sql.POINTS, sql.BY_CENTROID, *parts)


def centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point by its distance to its assigned cluster centre.

    Points in micro-clusters are reassigned first, so the assigned centre is not always the nearest.
    """
    points_df = inputs.points(spark, data_dir).rows
    centers = inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL)
    return assign_with_reassignment(points_df, Census.take(points_df, centers)).select(
        *_SCORE_COLUMNS
    )


CENTROID_DISTANCE_SQL = sql.build_query(
    sql.POINTS,
    sql.REASSIGNED,
    f"""SELECT point_id, cluster_id, {sql.distance("center_x", "center_y")} AS score
    FROM settled JOIN centers USING (cluster_id)""",
)


def cluster_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's score with the mean score of its cluster."""
    return statistics.with_score_statistics(_scored(spark, data_dir)).select(
        *_SCORE_COLUMNS, "score_mean"
    )


CLUSTER_MEAN_SQL = _by_centroid_sql(
    "SELECT point_id, cluster_id, score, score_mean FROM by_centroid"
)


def cluster_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's score with the sample standard deviation of its cluster's scores."""
    return statistics.with_score_statistics(_scored(spark, data_dir)).select(
        *_SCORE_COLUMNS, "score_std"
    )


CLUSTER_STDDEV_SQL = _by_centroid_sql(
    "SELECT point_id, cluster_id, score, score_std FROM by_centroid"
)


def flag_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag points that score more than five standard deviations above their cluster mean."""
    result_cols = "score", "score_mean", "score_std", "is_outlier"
    return _flag_by_centroid(spark, data_dir).select(
        "point_id", "x", "y", "cluster_id", *result_cols
    )


FLAG_SIGMA_SQL = _by_centroid_sql(
    "SELECT point_id, x, y, cluster_id, score, score_mean, score_std, is_outlier FROM by_centroid"
)


def flag_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag points that score more than 6.2 times their cluster mean."""
    flagged_df = statistics.flag_mean_ratio(_scored(spark, data_dir))
    return flagged_df.select(*_SCORE_COLUMNS, "score_mean", "is_outlier")


FLAG_MEAN_RATIO_SQL = _by_centroid_sql(
    """SELECT point_id, cluster_id, score, score_mean, score > ratio_limit AS is_outlier
    FROM by_centroid"""
)


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the outliers, with their unscaled coordinates."""
    return statistics.filter_outliers(
        _flag_by_centroid(spark, data_dir), "point_id", "x", "y"
    )


FILTER_OUTLIERS_SQL = _by_centroid_sql(
    "SELECT point_id, x, y FROM by_centroid WHERE is_outlier"
)


def flag_grouped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sigma and mean-ratio rules to event values per event type, without clustering."""
    events_df = read_table(spark, data_dir, "events").withColumnRenamed(
        "value", "score"
    )
    stats_df = statistics.with_score_statistics(
        events_df.filter(is_finite(F.col("score"))), ["event_type"]
    )
    flag_cols = exceeds_threshold(sigma_limit()).alias("by_sigma"), exceeds_threshold(
        ratio_limit()
    ).alias("by_ratio")
    return stats_df.select(
        "event_id", "event_type", "score", "score_mean", "score_std", *flag_cols
    )


FLAG_GROUPED_SCORES_SQL = sql.build_query(
    "scored AS (SELECT event_id, event_type, value AS score FROM events WHERE isfinite(value))",
    sql.statistics("types", "scored", "event_type"),
    """SELECT scored.*, score_mean, score_std,
        coalesce(score > sigma_limit, false) AS by_sigma, score > ratio_limit AS by_ratio
    FROM scored JOIN types ON scored.event_type IS NOT DISTINCT FROM types.event_type""",
)


def cluster_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores per cluster, marking clusters too small for any point to be flagged."""
    points, centers = _load_inputs(spark, data_dir)
    clusters_df = judge_by_centroid(points, centers).groupBy("cluster_id")
    clusters_df = clusters_df.agg(
        F.count("*").alias("size"),
        F.first("score_mean").alias("score_mean"),
        F.first("score_std").alias("score_std"),
        F.max("score").alias("score_max"),
        F.first("score_limit").alias("score_limit"),
        F.count_if("is_outlier").alias("n_outliers"),
    )
    clusters_df = fill_missing_clusters(clusters_df, centers).fillna(
        0, ["size", "n_outliers"]
    )
    return clusters_df.withColumn(
        "too_small", F.col("size") < min_flaggable_group_size()
    )


CLUSTER_SCORE_PROFILE_SQL = _by_centroid_sql(
    """SELECT cluster_id, count(score) AS size, score_mean, score_std, max(score) AS score_max,
        sigma_limit AS score_limit, count(*) FILTER (is_outlier) AS n_outliers,
        count(score) < 27 AS too_small
    FROM centers LEFT JOIN by_centroid USING (cluster_id)
    WHERE centers.model = 'k50' GROUP BY cluster_id, score_mean, score_std, sigma_limit"""
)


def outlier_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the results into a 256 by 256 grid so that a dataset of any size can be plotted."""
    return diagnostics.build_density_grid(_flag_by_centroid(spark, data_dir), cells=256)


OUTLIER_DENSITY_GRID_SQL = _by_centroid_sql(
    """SELECT least(floor(256 * sx), 255)::INT AS cell_x,
        least(floor(256 * sy), 255)::INT AS cell_y,
        count(*) AS n_points, count(*) FILTER (is_outlier) AS n_outliers
    FROM by_centroid GROUP BY ALL"""
)


def top_scores_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring points per cluster, flagged or not, for manual review."""
    flagged_df = _flag_by_centroid(spark, data_dir)
    top_df = top_n_per_cluster(flagged_df, F.col("score"), "point_id", 10, "score_rank")
    return top_df.select(
        "cluster_id", "score_rank", "point_id", "x", "y", "score", "is_outlier"
    )


TOP_SCORES_PER_CLUSTER_SQL = _by_centroid_sql("""SELECT cluster_id,
        row_number() OVER (PARTITION BY cluster_id ORDER BY score DESC, point_id)::INT
            AS score_rank,
        point_id, x, y, score, is_outlier
    FROM by_centroid QUALIFY score_rank <= 10""")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of each cluster's scores with a quantile sketch."""
    quantiles = F.percentile_approx("score", [0.5, 0.95, 0.99], accuracy=5_000).alias(
        "q"
    )
    clusters_df = _scored(spark, data_dir).groupBy("cluster_id")
    clusters_df = clusters_df.agg(F.count("*").alias("size"), quantiles)
    return clusters_df.selectExpr(
        "cluster_id", "size", "q[0] p50", "q[1] p95", "q[2] p99"
    )


def sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by iterative clipping, since extreme ones inflate the threshold for the rest."""
    removed_df = sigma_clip(*_load_inputs(spark, data_dir))
    return removed_df.selectExpr(
        *_SCORE_COLUMNS, "score_limit", "iteration found_in_round"
    )


SIGMA_CLIPPING_SQL = _by_centroid_sql(
    """clipping AS (
        SELECT point_id, cluster_id, score, NULL::DOUBLE AS score_limit, 0 AS iteration,
            false AS removed
        FROM near_k50
        UNION ALL
        SELECT *, coalesce(score > next_limit, false) AS removed FROM (
            SELECT point_id, cluster_id, score,
                if(min(score) OVER w = max(score) OVER w, NULL,
                    avg(score) OVER w + 5 * stddev_samp(score) OVER w) AS next_limit,
                iteration + 1
            FROM clipping WHERE NOT removed WINDOW w AS (PARTITION BY cluster_id)
        ) QUALIFY bool_or(score > next_limit) OVER (PARTITION BY cluster_id))""",
    """SELECT point_id, cluster_id, score, score_limit, iteration AS found_in_round
    FROM clipping WHERE removed""",
)


def source_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers and invalid rows per source; a high count of either suggests a fault."""
    is_valid = F.coalesce(is_valid_point(), F.lit(False))
    invalid_df = (
        read_table(spark, data_dir, "points").filter(~is_valid).select("source_id")
    )
    valid_df = _flag_by_centroid(spark, data_dir).select(
        "source_id", "observed_at", "is_outlier"
    )
    counts_df = valid_df.unionByName(invalid_df, allowMissingColumns=True).groupBy(
        "source_id"
    )
    counts_df = counts_df.agg(
        F.count("is_outlier").alias("n_points"),
        F.count_if(F.isnull("is_outlier")).alias("n_dropped"),
        F.count_if("is_outlier").alias("n_outliers"),
        F.avg(F.col("is_outlier").cast("double")).alias("outlier_rate"),
        F.max(F.when(F.col("is_outlier"), F.col("observed_at"))).alias(
            "last_outlier_at"
        ),
    )
    enriched_df = counts_df.join(
        read_table(spark, data_dir, "sources"), "source_id", "left"
    )
    return enriched_df.select("source_id", "site", *counts_df.columns[1:])


SOURCE_OUTLIER_RATES_SQL = _by_centroid_sql(
    """SELECT p.source_id, site, count(score) AS n_points, count(*) - n_points AS n_dropped,
        count(*) FILTER (is_outlier) AS n_outliers,
        n_outliers / nullif(n_points, 0) AS outlier_rate,
        max(p.observed_at) FILTER (is_outlier) AS last_outlier_at
    FROM points p LEFT JOIN by_centroid USING (point_id)
        LEFT JOIN sources ON sources.source_id = p.source_id
    GROUP BY p.source_id, site"""
)


def refresh_outlier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical points and their outliers, upsert the feed, and return the changes."""
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    store = OutlierStore(spark, create_scratch_folder(spark, "outlier-store"), centers)
    store.load(read_table(spark, data_dir, "points"))
    return store.apply_feed(read_table(spark, data_dir, "point_feed"))


REFRESH_OUTLIER_TABLE_SQL = _by_centroid_sql(
    """merged AS (
        SELECT point_id, x, y FROM points ANTI JOIN point_feed USING (point_id)
        UNION SELECT point_id, x, y FROM point_feed)""",
    sql.valid_points_cte("new_used", "merged"),
    sql.bounds("new_bounds", "new_used"),
    sql.scaled("new_scaled", "new_used", "new_bounds"),
    sql.assigned("new_scored", "new_scaled", "k50"),
    sql.flagged("after", "new_scored", "sigma"),
    """SELECT point_id,
        if(after.is_outlier, if(before.is_outlier, 'kept', 'added'), 'cleared') AS status,
        before.score AS old_score, after.score AS new_score
    FROM by_centroid before FULL JOIN after USING (point_id)
    WHERE before.is_outlier OR after.is_outlier""",
)


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[ScaledPoints, Centers]:
    return inputs.points(spark, data_dir), inputs.model(
        spark, data_dir, inputs.CENTROID_MODEL
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    points, centers = _load_inputs(spark, data_dir)
    return assign_clusters(points.rows, centers)


def _flag_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_by_centroid(*_load_inputs(spark, data_dir))
