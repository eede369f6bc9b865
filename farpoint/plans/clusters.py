"""Queries for cluster assignment, diagnostics and sampling, using precomputed centres."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from farpoint.defaults import SEED
from farpoint.functions.draws import portable_draw
from farpoint.operators import diagnostics, sampling
from farpoint.operators.centers import assign_clusters, count_members
from farpoint.operators.features import filter_valid_points
from farpoint.operators.micro_clusters import (
    Census,
    assign_with_reassignment,
    dissolve_micro_clusters,
)
from farpoint.plans import inputs, sql
from farpoint.sources.tables import read_table


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest centre in the `k100` model, with the distance as `score`."""
    centers = inputs.model(spark, data_dir, "k100")
    assigned_df = assign_clusters(inputs.points(spark, data_dir).rows, centers)
    return assigned_df.select("point_id", "cluster_id", "score")


KMEANS_ASSIGN_SQL = sql.build_query(
    sql.POINTS,
    sql.assigned("assigned", "scaled", "k100"),
    "SELECT point_id, cluster_id, score FROM assigned",
)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points nearest to each centre of the centroid detector's model."""
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    cluster_counts = Census.take(inputs.points(spark, data_dir).rows, centers)
    return spark.createDataFrame(centers.table(size=cluster_counts.sizes))


CLUSTER_SIZES_SQL = sql.build_query(
    sql.POINTS,
    sql.BY_CENTROID,
    """SELECT cluster_id, coalesce(size, 0) AS size
    FROM centers LEFT JOIN by_centroid_groups USING (cluster_id) WHERE model = 'k50'""",
)


def micro_cluster_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clusters smaller than a quarter of the average cluster size."""
    _, cluster_counts = _load_rows_and_census(spark, data_dir)
    min_size = np.full(len(cluster_counts.centers), cluster_counts.min_size)
    table = cluster_counts.centers.table(
        size=cluster_counts.sizes, min_size=min_size, is_micro=cluster_counts.is_micro
    )
    return spark.createDataFrame(table)


MICRO_CLUSTER_DETECT_SQL = sql.build_query(
    sql.POINTS, sql.REASSIGNED, "SELECT * FROM census"
)


def micro_cluster_reassign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's cluster before and after reassigning the points in micro-clusters."""
    reassigned_df = assign_with_reassignment(*_load_rows_and_census(spark, data_dir))
    return reassigned_df.select("point_id", "initial_cluster_id", "cluster_id")


MICRO_CLUSTER_REASSIGN_SQL = sql.build_query(
    sql.POINTS,
    sql.REASSIGNED,
    "SELECT point_id, initial_cluster_id, cluster_id FROM settled",
)


def micro_cluster_dissolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's cluster before and after removing micro-clusters, smallest first."""
    points_df, cluster_counts = _load_rows_and_census(spark, data_dir)
    initial_df = assign_clusters(points_df, cluster_counts.centers)
    initial_df = initial_df.withColumnRenamed("cluster_id", "initial_cluster_id")
    final_df = assign_clusters(
        initial_df, dissolve_micro_clusters(points_df, cluster_counts)
    )
    return final_df.select("point_id", "initial_cluster_id", "cluster_id", "score")


def sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's sampling rate and expected sample size."""
    points_df, cluster_counts = _load_rows_and_census(spark, data_dir)
    final_sizes = count_members(
        assign_with_reassignment(points_df, cluster_counts), cluster_counts.centers
    )
    rates = sampling.compute_sampling_rates(cluster_counts)
    table = cluster_counts.centers.table(
        initial_size=cluster_counts.sizes,
        final_size=final_sizes,
        rate=rates,
        expected_sample=rates * final_sizes,
    )
    return spark.createDataFrame(table)


SAMPLING_RATES_SQL = sql.build_query(
    sql.POINTS,
    sql.REASSIGNED,
    """SELECT cluster_id, size AS initial_size, count(point_id) AS final_size,
        if(size <= 30, 1, 30 / size) AS rate, rate * final_size AS expected_sample
    FROM census LEFT JOIN settled USING (cluster_id) GROUP BY cluster_id, size""",
)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the neighbour detector's Bernoulli sample of about 30 points per cluster."""
    points_df, cluster_counts = _load_rows_and_census(spark, data_dir)
    assigned_df = assign_with_reassignment(points_df, cluster_counts)
    sample_df = sampling.stratified_sample(
        assigned_df, cluster_counts, portable_draw("point_id")
    )
    return sample_df.select("point_id", "cluster_id", "x", "y")


STRATIFIED_SAMPLE_SQL = sql.build_query(
    sql.POINTS,
    sql.REASSIGNED,
    sql.SAMPLING_KEYS,
    "SELECT point_id, cluster_id, x, y FROM tickets WHERE ticket < 30",
)


def stratified_sample_fixed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 30 points per cluster so that the sample size is known in advance."""
    centers = inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL)
    assigned_df = assign_clusters(inputs.points(spark, data_dir).rows, centers)
    sample_df = sampling.fixed_size_sample(assigned_df, "point_id", SEED)
    return sample_df.select("point_id", "cluster_id", "x", "y")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score (-1 to 1) for each cluster and for the model overall."""
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    return diagnostics.silhouette_by_cluster(
        inputs.points(spark, data_dir).rows, centers
    )


CLUSTER_SILHOUETTE_SQL = sql.build_query(
    sql.POINTS,
    sql.assigned("assigned", "scaled", "k50"),
    f"""to_clusters AS (
        SELECT p.point_id, p.cluster_id, p.cluster_id = q.cluster_id AS is_own, count(*) AS size,
            sum({sql.distance("q.sx", "q.sy", "p.")}) AS total
        FROM assigned p, assigned q GROUP BY p.point_id, p.cluster_id, q.cluster_id
    ), rated AS (
        SELECT cluster_id, max(total / nullif(size - 1, 0)) FILTER (is_own) AS a,
            min(total / size) FILTER (NOT is_own) AS b,
            if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS rating
        FROM to_clusters GROUP BY point_id, cluster_id)""",
    """SELECT cluster_id, count(*) AS size, avg(rating) AS silhouette,
        (SELECT avg(rating) FROM rated) AS overall
    FROM rated GROUP BY cluster_id""",
)


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed with historical points per cluster; large drift calls for refitting."""
    history = inputs.points(spark, data_dir)
    feed_df = (
        read_table(spark, data_dir, "point_feed")
        .select("point_id", "x", "y")
        .distinct()
    )
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    drift_df = diagnostics.compute_cluster_drift(
        history.rows, history.bounds.scale(filter_valid_points(feed_df)), centers
    )
    return drift_df.filter("history_share IS NOT NULL")


CLUSTER_DRIFT_SQL = sql.build_query(
    sql.POINTS,
    sql.FEED,
    """both_sets AS (
        SELECT false AS is_new, sx, sy FROM scaled UNION ALL SELECT true, sx, sy FROM feed)""",
    sql.assigned("assigned", "both_sets", "k50"),
    """SELECT cluster_id,
        count(*) FILTER (NOT is_new) AS n_history, count(*) FILTER (is_new) AS n_new,
        n_history / (SELECT count(*) FROM scaled) AS history_share,
        n_new / (SELECT nullif(count(*), 0) FROM feed) AS new_share,
        pow(avg(sx) FILTER (is_new) - avg(sx) FILTER (NOT is_new), 2)
            + pow(avg(sy) FILTER (is_new) - avg(sy) FILTER (NOT is_new), 2) AS shift
    FROM centers LEFT JOIN assigned USING (cluster_id), bounds
    WHERE centers.model = 'k50' GROUP BY cluster_id""",
)


def _load_rows_and_census(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Census]:
    points_df = inputs.points(spark, data_dir).rows
    return points_df, Census.take(
        points_df, inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL)
    )
