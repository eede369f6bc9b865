import numpy as np
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from farpoint import Bounds, scale_columns
from farpoint.operators.features import filter_valid_points
from farpoint.operators.scaling import scaled_value
from tests.brute_force import assert_close
from tests.frames import collect_column, make_points_df
from tests.made_up import INVALID_POSITIONS


def test_scaling_ignores_invalid_rows_and_maps_constant_feature_to_midpoint(spark):
    positions = [(0.0, 7.0), (5.0, 7.0), (10.0, 7.0), *INVALID_POSITIONS]
    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    points = scale_columns(spark.createDataFrame(rows, "id long, x double, y double"))
    assert points.bounds == Bounds(3, (0, 7), (10, 7))
    assert collect_column(points.rows, "scaled") == [[0, 0.5], [0.5, 0.5], [1, 0.5]]
    assert collect_column(points.bounds.unscale(points.rows), "features") == [
        [0, 7],
        [5, 7],
        [10, 7],
    ]


def test_scaling_matches_spark_ml_and_is_invertible(spark):
    positions = np.random.default_rng(0).normal([500, -3], [200, 0.01], (300, 2))
    points = scale_columns(make_points_df(spark, positions))
    vectors_df = points.rows.withColumn("vector", array_to_vector("features"))
    expected_df = (
        MinMaxScaler(inputCol="vector", outputCol="theirs")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    expected_df = expected_df.withColumn("theirs", vector_to_array("theirs"))
    assert_close(
        collect_column(points.rows, "scaled"), collect_column(expected_df, "theirs")
    )
    assert_close(
        collect_column(points.bounds.unscale(points.rows), "features"), positions
    )


def test_scaling_handles_range_that_overflows_double(spark):
    df = make_points_df(spark, [(-1.5e308, 0), (0, 1), (1.5e308, 2)])
    points = scale_columns(df)
    assert collect_column(points.rows, "scaled") == [[0, 0], [0.5, 0.5], [1, 1]]
    assert collect_column(
        points.bounds.unscale(points.rows), "features"
    ) == collect_column(points.rows, "features")
    scaled_expr = scaled_value(F.col("x"), F.lit(-1.5e308), F.lit(1.5e308))
    assert collect_column(df.withColumn("scaled", scaled_expr), "scaled") == [0, 0.5, 1]


def test_out_of_bounds_points_are_scaled_without_clamping(spark):
    bounds = Bounds(2, (0.0, -4.0), (10.0, 4.0))
    df = bounds.scale(
        filter_valid_points(make_points_df(spark, [(20, 0), (10, -4), (5, -8)]))
    )
    assert collect_column(df, "scaled") == [[2, 0.5], [1, 0], [0.5, -0.5]]
    assert collect_column(df.withColumn("outside", bounds.excludes()), "outside") == [
        True,
        False,
        True,
    ]
