"""Loaders that read tables from a data directory into the formats the operators expect."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.centers import Centers
from farpoint.operators.features import split_coordinates
from farpoint.operators.lookup import collect_or_raise
from farpoint.operators.scaling import ScaledPoints, scale_columns, scale_vectors
from farpoint.sources.tables import read_table
from farpoint.sources.text import as_text_rows
from farpoint.sources.workspace import create_scratch_folder

PLANE_DIMS = 2
VECTOR_DIMS = 12

# Precomputed models used by the centroid and neighbour detectors.
CENTROID_MODEL = "k50"
NEIGHBOR_MODEL = "k70"


def points(spark: SparkSession, data_dir: str) -> ScaledPoints:
    """Load and scale the valid rows of `points`."""
    return scale_columns(read_table(spark, data_dir, "points"))


def load_scaled_vectors(spark: SparkSession, data_dir: str) -> ScaledPoints:
    """Load and scale the valid rows of `feature_vectors`."""
    return scale_vectors(read_table(spark, data_dir, "feature_vectors"), VECTOR_DIMS)


def load_center_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all precomputed centres as `cluster_id`, `model` and `center`."""
    centers_df = read_table(spark, data_dir, "centers")
    return centers_df.selectExpr(
        "cluster_id", "model", "array(center_x, center_y) center"
    )


def model(spark: SparkSession, data_dir: str, name: str) -> Centers:
    """Load the centres of the named precomputed model."""
    return Centers.collect(
        load_center_rows(spark, data_dir).filter(F.col("model") == name), PLANE_DIMS
    )


def models(spark: SparkSession, data_dir: str) -> dict[str, Centers]:
    """Load the centres of every precomputed model, keyed by model name."""
    table = collect_or_raise(load_center_rows(spark, data_dir), "centres")
    return {
        name: Centers.from_table(table.filter(pc.field("model") == name), PLANE_DIMS)
        for name in table["model"].unique().to_pylist()
    }


def landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landmarks as targets for a nearest-neighbour search."""
    landmarks_df = read_table(spark, data_dir, "landmarks")
    return landmarks_df.selectExpr(
        "landmark_id target_id", "array(scaled_x, scaled_y) scaled"
    )


def extract_line_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table of raw lines to text files unchanged and return the output directory."""
    output_dir = f"{create_scratch_folder(spark, table_name)}/files"
    as_text_rows(read_table(spark, data_dir, table_name)).write.text(output_dir)
    return output_dir


def with_center_coordinates(df: DataFrame, center_col: str = "center") -> DataFrame:
    """Split a 2D centre column into `<center_col>_x` and `<center_col>_y`."""
    return split_coordinates(df, [f"{center_col}_x", f"{center_col}_y"], center_col)
