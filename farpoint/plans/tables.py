"""End-to-end outlier detection, including fitting, on events, vectors and per-source points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.defaults import RATIO_FACTOR
from farpoint.detectors.centroid import detect_centroid_outliers
from farpoint.detectors.neighbor import detect_sample_knn_outliers
from farpoint.detectors.per_group import detect_outliers_per_group
from farpoint.functions.columns import get_json_number
from farpoint.operators.diagnostics import find_group_outliers, with_top_contributor
from farpoint.operators.scaling import scale_columns, scale_vectors
from farpoint.plans import inputs, sql
from farpoint.sources.tables import read_table
from farpoint.sources.workspace import checkpoint

_CENTER_COLUMNS = ("cluster_id", "center_x", "center_y")
_SIGMA_RESULT_COLUMNS = ("score", "score_mean", "score_std", "is_outlier")


def detect_event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier events, using `value` and the JSON property `k` as features."""
    coordinates = F.col("value").alias("x"), get_json_number("props", "k").alias("y")
    events = read_table(spark, data_dir, "events").select(
        "event_id", "event_type", *coordinates
    )
    # Checkpoint to avoid reparsing the JSON on every pass.
    flagged = inputs.with_center_coordinates(
        detect_centroid_outliers(scale_columns(checkpoint(events)))
    )
    return flagged.select(*events.columns, *_CENTER_COLUMNS, *_SIGMA_RESULT_COLUMNS)


def detect_vector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the centroid detector on the 12-dimensional feature vectors."""
    flagged = detect_centroid_outliers(inputs.load_scaled_vectors(spark, data_dir))
    return flagged.select("vector_id", "cluster_id", "center", *_SIGMA_RESULT_COLUMNS)


def detect_vector_knn_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the kNN detector on the 12-dimensional feature vectors."""
    vectors = inputs.load_scaled_vectors(spark, data_dir).keep("vector_id")
    cluster_cols = "initial_cluster_id", "initial_center", "cluster_id"
    result_cols = "is_sample", "score", "score_mean", "is_outlier"
    return detect_sample_knn_outliers(vectors, "vector_id").select(
        "vector_id", *cluster_cols, *result_cols
    )


def detect_outliers_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers independently within each source, using that source's settings."""
    settings = read_table(spark, data_dir, "sources").withColumnRenamed(
        "n_clusters", "k"
    )
    points = read_table(spark, data_dir, "points")
    flagged = detect_outliers_per_group(points, settings, "point_id", "source_id")
    flagged = inputs.with_center_coordinates(flagged)
    return flagged.select(
        "point_id", "source_id", "k", "factor", *_CENTER_COLUMNS, "score", "is_outlier"
    )


def explain_vector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vectors far from their source's mean, each with its top contributing dimension."""
    vectors = read_table(spark, data_dir, "feature_vectors").filter(
        "source_id IS NOT NULL"
    )
    dims = inputs.VECTOR_DIMS
    outliers = find_group_outliers(
        scale_vectors(vectors, dims).rows, ["source_id"], dims, RATIO_FACTOR
    )
    outliers = with_top_contributor(outliers, dims)
    return outliers.select(
        "vector_id", "source_id", "score", "top_dim", "top_share", "top_value"
    )


EXPLAIN_VECTOR_OUTLIERS_SQL = sql.build_query(
    sql.VECTORS,
    """scaled AS (
        SELECT *, min(value) OVER axis AS lo, max(value) OVER axis AS hi,
            if(lo = hi, 0.5, (value - lo) / (hi - lo)) AS s
        FROM coordinates WHERE source_id IS NOT NULL WINDOW axis AS (PARTITION BY dim)
    ), parts AS (
        SELECT *, pow(s - avg(s) OVER (PARTITION BY source_id, dim), 2) AS part FROM scaled
    ), scored AS (
        SELECT vector_id, source_id, sum(part) AS score,
            first(dim ORDER BY part DESC, dim) AS top_dim, max(part) / score AS top_share,
            first(value ORDER BY part DESC, dim) AS top_value
        FROM parts GROUP BY vector_id, source_id)""",
    "SELECT * FROM scored QUALIFY score > 6.2 * avg(score) OVER (PARTITION BY source_id)",
)
