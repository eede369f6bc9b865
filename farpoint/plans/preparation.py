"""Queries for feature assembly, coordinate bounds, min-max scaling and distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions import columns
from farpoint.operators import features
from farpoint.operators.scaling import count_out_of_bounds, estimate_trimmed_bounds
from farpoint.plans import inputs, sql
from farpoint.sources.tables import read_table

_AXIS_NAMES = [f"feature_{axis}" for axis in range(inputs.VECTOR_DIMS)]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the coordinates of each valid point into a feature array."""
    points = features.filter_valid_points(read_table(spark, data_dir, "points"))
    return points.select("point_id", "features")


ASSEMBLE_FEATURES_SQL = sql.build_query(
    sql.POINTS, "SELECT point_id, [x, y] AS features FROM used"
)


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid feature vector into one column per dimension."""
    vectors = features.split_coordinates(
        _load_valid_vectors(spark, data_dir), _AXIS_NAMES
    )
    return vectors.select("vector_id", *_AXIS_NAMES)


SPLIT_COORDINATES_SQL = sql.build_query(
    sql.VECTORS,
    f"""SELECT vector_id,
        {", ".join(f"features[{axis}] AS {name}" for axis, name in enumerate(_AXIS_NAMES, 1))}
    FROM used""",
)


def coordinate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min-max scaling bounds for each vector dimension."""
    bounds = inputs.load_scaled_vectors(spark, data_dir).bounds.to_frame(spark)
    return bounds.withColumn("is_constant", F.col("lo") == F.col("hi"))


COORDINATE_BOUNDS_SQL = sql.build_query(
    sql.VECTORS,
    """SELECT dim, count(*) AS n, min(value) AS lo, max(value) AS hi, lo = hi AS is_constant
    FROM coordinates GROUP BY dim""",
)


def approx_trimmed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's 1st and 99th percentiles and count the values outside them."""
    vectors = _load_valid_vectors(spark, data_dir)
    bounds = estimate_trimmed_bounds(vectors, inputs.VECTOR_DIMS, share=0.01)
    return bounds.to_frame(spark).join(count_out_of_bounds(vectors, bounds), "dim")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each valid point's coordinates min-max scaled to [0, 1]."""
    scaled = inputs.points(spark, data_dir).rows
    return scaled.selectExpr(
        "point_id", "source_id", "x", "y", "scaled[0] scaled_x", "scaled[1] scaled_y"
    )


MINMAX_SCALE_SQL = sql.build_query(
    sql.POINTS,
    "SELECT point_id, source_id, x, y, sx AS scaled_x, sy AS scaled_y FROM scaled",
)


def minmax_unscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the supplied cluster centres back to the points' original units."""
    bounds = inputs.points(spark, data_dir).bounds
    centers = bounds.unscale(inputs.load_center_rows(spark, data_dir), "center")
    return features.split_coordinates(centers, ["x", "y"]).select(
        "cluster_id", "model", "x", "y"
    )


MINMAX_UNSCALE_SQL = sql.build_query(
    sql.POINTS,
    """SELECT cluster_id, model,
        center_x * (x_hi - x_lo) + x_lo AS x, center_y * (y_hi - y_lo) + y_lo AS y
    FROM centers, bounds""",
)


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled squared distance between feed and historical points with the same ID."""
    history = inputs.points(spark, data_dir)
    feed = history.bounds.scale(
        features.filter_valid_points(read_table(spark, data_dir, "point_feed"))
    )
    remeasured = feed.selectExpr("point_id", "scaled remeasured").distinct()
    distance = columns.squared_distance("scaled", "remeasured", inputs.PLANE_DIMS)
    return history.rows.join(remeasured, "point_id").select(
        "point_id", distance.alias("distance")
    )


SQUARED_DISTANCE_SQL = sql.build_query(
    sql.POINTS,
    sql.FEED,
    f"""SELECT point_id, {sql.distance("feed.sx", "feed.sy", "scaled.")} AS distance
    FROM scaled JOIN feed USING (point_id)""",
)


def _load_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = read_table(spark, data_dir, "feature_vectors")
    return features.filter_valid_features(vectors, inputs.VECTOR_DIMS)
