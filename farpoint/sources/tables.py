"""Readers for the input tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from farpoint.sources.filesystem import Folder

_LINES_SCHEMA = "file_name string, line string"

# Explicit schemas avoid a schema inference job on each read and are required for streaming.
SCHEMAS = {
    "plain_lines": _LINES_SCHEMA,
    "hard_lines": _LINES_SCHEMA,
    "points": "point_id long, source_id long, observed_at timestamp, x double, y double",
    "point_feed": (
        "point_id long, source_id long, observed_at timestamp, received_at timestamp, "
        "x double, y double"
    ),
    "feature_vectors": "vector_id long, source_id long, features array<double>",
    "sources": "source_id long, site string, n_clusters int, factor double",
    "point_reviews": "review_id long, point_id long, reviewed_at timestamp, is_anomaly boolean",
    "centers": "cluster_id long, model string, center_x double, center_y double",
    "landmarks": "landmark_id long, scaled_x double, scaled_y double",
    "events": "event_id long, event_type string, value double, props string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Read a table as a file stream; `options` are passed to Spark's file source."""
    path = f"{data_dir}/{name}.parquet"
    if not Folder(spark, path).exists():
        # The file source accepts a single file only as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
