"""Queries for nearest-neighbour scoring against landmarks, a sample or all points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.defaults import SKIPPED_NEIGHBORS
from farpoint.detectors.local_density import local_outlier_factors
from farpoint.detectors.neighbor import (
    judge_by_landmarks,
    score_against_sample,
    score_within_clusters,
)
from farpoint.functions.draws import portable_draw
from farpoint.operators.centers import Centers
from farpoint.operators.linkage import cluster_by_single_linkage, merge_into_shapes
from farpoint.operators.micro_clusters import Census
from farpoint.operators.neighbors import (
    APPROXIMATE_SLACK,
    find_nearest_neighbors,
    find_neighbors_excluding_self,
)
from farpoint.operators.statistics import flag_mean_ratio
from farpoint.plans import inputs, sql
from farpoint.sources.workspace import checkpoint

# Squared distance threshold: points within 1% of the scaled range of each other are linked.
LINK_LIMIT = 0.0001

_VERDICT = ("score", "score_mean", "is_outlier")


def knn_sample_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's 2nd to 5th nearest landmarks, which determine its neighbour score."""
    points_df = inputs.points(spark, data_dir).keep("point_id").spread()
    landmarks_df = inputs.landmarks(spark, data_dir)
    neighbors_df = find_nearest_neighbors(
        points_df, landmarks_df, "point_id", inputs.PLANE_DIMS
    )
    ranked_df = neighbors_df.select(
        "*", F.posexplode("neighbor_ids").alias("place", "landmark_id")
    )
    return ranked_df.filter(F.col("place") >= SKIPPED_NEIGHBORS).selectExpr(
        "point_id",
        "place + 1 neighbor_rank",
        "landmark_id",
        "distances[place] distance",
    )


KNN_SAMPLE_NEIGHBORS_SQL = sql.build_query(
    sql.POINTS,
    f"""pairs AS NOT MATERIALIZED (
        SELECT point_id, landmark_id, {sql.distance("scaled_x", "scaled_y")} AS distance
        FROM scaled, landmarks
    ), radii AS (SELECT point_id, min(distance, 5)[-1] AS radius FROM pairs GROUP BY point_id)""",
    """SELECT point_id,
        row_number() OVER (PARTITION BY point_id ORDER BY distance, landmark_id)::INT
            AS neighbor_rank,
        landmark_id, distance
    FROM pairs JOIN radii USING (point_id) WHERE distance <= radius
    QUALIFY neighbor_rank BETWEEN 2 AND 5""",
)


def knn_sample_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the neighbour detector with precomputed centres, using landmarks instead of a sample."""
    points = inputs.points(spark, data_dir).keep("point_id")
    flagged_df = judge_by_landmarks(
        points, *_load_centers_and_landmarks(spark, data_dir), "point_id"
    )
    return flagged_df.select("point_id", "cluster_id", *_VERDICT)


KNN_SAMPLE_SCORE_SQL = sql.build_query(
    sql.POINTS,
    sql.BY_KNN,
    "SELECT point_id, cluster_id, score, score_mean, is_outlier FROM by_knn",
)


def knn_within_cluster_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point as in `knn_sample_score`, using only the landmarks in its own cluster."""
    points = inputs.points(spark, data_dir).keep("point_id")
    flagged_df = score_within_clusters(
        points, *_load_centers_and_landmarks(spark, data_dir), "point_id"
    )
    return flagged_df.select("point_id", "cluster_id", "n_landmarks", *_VERDICT)


KNN_WITHIN_CLUSTER_SCORE_SQL = sql.build_query(
    sql.POINTS,
    sql.REASSIGNED,
    sql.LANDMARKS,
    sql.assigned("first_marks", "marks", "k70"),
    sql.moved("own_marks", "first_marks"),
    sql.neighbor_score_cte(
        "scored", "settled", "own_marks", "p.cluster_id = t.cluster_id"
    ),
    sql.flagged("flagged", "scored", "ratio"),
    """SELECT point_id, cluster_id,
        (SELECT count(*) FROM own_marks WHERE cluster_id = flagged.cluster_id) AS n_landmarks,
        score, score_mean, is_outlier
    FROM flagged""",
)


def outlier_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its `is_sample` and `is_outlier` flags, for use in a scatter plot."""
    points = inputs.points(spark, data_dir).keep("point_id", "x", "y")
    cluster_counts = Census.take(
        points.rows, inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL)
    )
    flagged_df = score_against_sample(
        points, cluster_counts, "point_id", portable_draw("point_id")
    )
    return flagged_df.select(
        "point_id", "x", "y", "cluster_id", "score", "is_outlier", "is_sample"
    )


_BY_SAMPLE_SQL = f"""{sql.POINTS}, {sql.REASSIGNED}, {sql.SAMPLING_KEYS},
    {sql.neighbor_score_cte("scored", "tickets", "(SELECT * FROM tickets WHERE ticket < 30)")},
    {sql.flagged("by_sample", "scored", "ratio")}"""

OUTLIER_OVERLAY_SQL = sql.build_query(
    _BY_SAMPLE_SQL,
    "SELECT point_id, x, y, cluster_id, score, is_outlier, ticket < 30 AS is_sample FROM by_sample",
)


def outlier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the neighbour detector's outliers by single linkage; isolated ones form singletons."""
    return cluster_by_single_linkage(
        _find_landmark_outliers(spark, data_dir), "point_id", LINK_LIMIT
    )


_GROUPED_SQL = f"""{sql.POINTS}, {sql.BY_KNN},
    outliers AS (SELECT * FROM by_knn WHERE is_outlier), links AS (
        SELECT p.point_id, q.point_id AS other_id FROM outliers p, outliers q
        WHERE {sql.distance("q.sx", "q.sy", "p.")} <= {LINK_LIMIT}::DOUBLE
    ), reached USING KEY (point_id) AS (
        SELECT point_id, point_id AS group_id FROM outliers
        UNION ALL
        SELECT known.point_id, min(reached.group_id)
        FROM reached JOIN links USING (point_id)
            JOIN recurring.reached known ON known.point_id = other_id
        WHERE reached.group_id < known.group_id GROUP BY known.point_id)"""

OUTLIER_GROUPS_SQL = sql.build_query(
    _GROUPED_SQL,
    "SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM reached",
)


def outlier_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each outlier group by bounding box, time range and source count.

    A group from a single source suggests a fault; one from many sources is probably a real anomaly.
    """
    outliers_df = checkpoint(
        _find_landmark_outliers(spark, data_dir, "source_id", "observed_at", "x", "y")
    )
    members_df = outliers_df.join(
        cluster_by_single_linkage(outliers_df, "point_id", LINK_LIMIT), "point_id"
    )
    return members_df.groupBy("group_id", "group_size").agg(
        F.count_distinct("source_id").alias("n_sources"),
        F.min("x").alias("x_lo"),
        F.max("x").alias("x_hi"),
        F.min("y").alias("y_lo"),
        F.max("y").alias("y_hi"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.max("score").alias("score_max"),
    )


OUTLIER_GROUP_SUMMARY_SQL = sql.build_query(
    _GROUPED_SQL,
    """SELECT group_id, count(*) AS group_size, count(DISTINCT source_id) AS n_sources,
        min(x) AS x_lo, max(x) AS x_hi, min(y) AS y_lo, max(y) AS y_hi,
        min(observed_at) AS first_at, max(observed_at) AS last_at, max(score) AS score_max
    FROM outliers JOIN reached USING (point_id) GROUP BY group_id""",
)


def merge_clusters_into_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each non-outlier point with its shape, a connected component of adjacent clusters."""
    points = inputs.points(spark, data_dir).keep("point_id", "features")
    flagged_df = judge_by_landmarks(
        points, *_load_centers_and_landmarks(spark, data_dir), "point_id"
    )
    shapes_df = merge_into_shapes(
        points.bounds.scale(flagged_df), "point_id", LINK_LIMIT
    )
    return shapes_df.select("point_id", "cluster_id", "shape_id", "shape_size")


MERGE_CLUSTERS_INTO_SHAPES_SQL = sql.build_query(
    sql.POINTS,
    sql.BY_KNN,
    f"""normal AS (SELECT DISTINCT cluster_id, sx, sy FROM by_knn WHERE NOT is_outlier
    ), touches AS (
        SELECT DISTINCT p.cluster_id, q.cluster_id AS other_id FROM normal p JOIN normal q
            ON q.sx BETWEEN p.sx - 0.011 AND p.sx + 0.011
        WHERE {sql.distance("q.sx", "q.sy", "p.")} <= {LINK_LIMIT}::DOUBLE
    ), reached AS (
        SELECT * FROM touches UNION SELECT r.cluster_id, t.other_id
        FROM reached r JOIN touches t ON t.cluster_id = r.other_id
    ), shapes AS (SELECT cluster_id, min(other_id) AS shape_id FROM reached GROUP BY cluster_id)""",
    """SELECT point_id, p.cluster_id, shape_id,
        nullif(count(shape_id) OVER (PARTITION BY shape_id), 0) AS shape_size
    FROM by_knn p LEFT JOIN shapes ON shapes.cluster_id = p.cluster_id AND NOT is_outlier""",
)


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's local outlier factor (LOF) over its 20 nearest distinct positions."""
    return local_outlier_factors(inputs.points(spark, data_dir), "point_id")


LOCAL_OUTLIER_FACTOR_SQL = sql.build_query(
    sql.POINTS,
    f"""places AS (SELECT min(point_id) AS id, sx, sy FROM scaled GROUP BY sx, sy
    ), pairs AS NOT MATERIALIZED (
        SELECT p.id, q.id AS other, sqrt({sql.distance("q.sx", "q.sy", "p.")}) AS distance
        FROM places p, places q WHERE p.id != q.id
    ), radii AS (SELECT id, min(distance, 20)[-1] AS radius FROM pairs GROUP BY id
    ), edges AS (SELECT * FROM pairs JOIN radii USING (id) WHERE distance <= 1.000001 * radius
    ), reaches AS (
        SELECT e.id, avg(greatest(distance, r.radius)) AS reach
        FROM edges e JOIN radii r ON r.id = other GROUP BY e.id
    ), factors AS (
        SELECT e.id, radius, count(*) AS n, avg(own.reach / theirs.reach) AS lof
        FROM edges e JOIN reaches own USING (id) JOIN reaches theirs ON theirs.id = other
        GROUP BY e.id, radius)""",
    """SELECT point_id, radius, coalesce(n, 0) AS n_neighbors, lof
    FROM scaled JOIN places USING (sx, sy) LEFT JOIN factors USING (id)""",
)


def knn_exact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point by its four nearest other points, as an exact baseline for sampling."""
    return find_neighbors_excluding_self(
        inputs.points(spark, data_dir), "point_id"
    ).select("point_id", "score")


KNN_EXACT_SCORE_SQL = sql.build_query(
    sql.POINTS,
    sql.neighbor_score_cte("scored", "scaled", "scaled"),
    "SELECT point_id, score FROM scored",
)


def sampling_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-cluster outlier counts from sampled and exact scoring, under the same rule."""
    points = inputs.points(spark, data_dir).keep("point_id")
    cluster_counts = Census.take(
        points.rows, inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL)
    )
    sample_flags_df = score_against_sample(
        points, cluster_counts, "point_id", portable_draw("point_id")
    )
    sample_flags_df = sample_flags_df.selectExpr(
        "point_id", "cluster_id", "is_outlier by_sample"
    )
    exact_scores_df = find_neighbors_excluding_self(points, "point_id").select(
        "point_id", "score"
    )
    comparison_df = flag_mean_ratio(
        checkpoint(sample_flags_df.join(exact_scores_df, "point_id"))
    )
    return comparison_df.groupBy("cluster_id").agg(
        F.count("*").alias("size"),
        F.count_if("by_sample").alias("n_by_sample"),
        F.count_if("is_outlier").alias("n_by_all_points"),
        F.count_if(F.col("by_sample") & F.col("is_outlier")).alias("n_by_both"),
    )


SAMPLING_LOSS_SQL = sql.build_query(
    _BY_SAMPLE_SQL,
    sql.neighbor_score_cte("exact", "settled", "scaled"),
    sql.flagged("by_all", "exact", "ratio"),
    """SELECT cluster_id, count(*) AS size, count(*) FILTER (s.is_outlier) AS n_by_sample,
        count(*) FILTER (a.is_outlier) AS n_by_all_points,
        count(*) FILTER (s.is_outlier AND a.is_outlier) AS n_by_both
    FROM by_sample s JOIN by_all a USING (point_id, cluster_id) GROUP BY cluster_id""",
)


def approx_vector_knn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vector by its four approximate nearest neighbours, excluding itself."""
    return find_neighbors_excluding_self(
        inputs.load_scaled_vectors(spark, data_dir),
        "vector_id",
        slack=APPROXIMATE_SLACK,
    )


def _load_centers_and_landmarks(
    spark: SparkSession, data_dir: str
) -> tuple[Centers, DataFrame]:
    return inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL), inputs.landmarks(
        spark, data_dir
    )


def _find_landmark_outliers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return outliers from landmark scoring, with `point_id`, `scaled` and the given columns."""
    points = inputs.points(spark, data_dir).keep("point_id", "features", *columns)
    flagged_df = judge_by_landmarks(
        points, *_load_centers_and_landmarks(spark, data_dir), "point_id"
    )
    return points.bounds.scale(flagged_df.filter("is_outlier"))
