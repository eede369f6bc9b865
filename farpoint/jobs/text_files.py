"""Jobs that read text files with one `x,y` point per line."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.defaults import MEAN_VARIANT_FACTOR, MEAN_VARIANT_K
from farpoint.detectors.centroid import (
    CentroidDetector,
    detect_centroid_outliers,
    detect_reassigned_centroid_outliers,
    judge_by_centroid,
)
from farpoint.detectors.comparisons import detect_with_both_detectors
from farpoint.detectors.neighbor import detect_sample_knn_outliers
from farpoint.operators.centers import Centers
from farpoint.operators.features import assemble_features, split_coordinates
from farpoint.operators.scaling import ScaledPoints, scale_columns
from farpoint.operators.statistics import filter_outliers
from farpoint.sources import text
from farpoint.sources.output import OutputFolder
from farpoint.sources.workspace import checkpoint

# Detectors available to the text file jobs, each with its default settings.
DETECTORS: dict[str, Callable[..., DataFrame]] = {
    "centroid": detect_centroid_outliers,
    "centroid-mean": partial(
        detect_centroid_outliers,
        k=MEAN_VARIANT_K,
        factor=MEAN_VARIANT_FACTOR,
        rule="ratio",
    ),
    "reassigned-centroid": detect_reassigned_centroid_outliers,
    "sample-knn": partial(
        detect_sample_knn_outliers, id_col="line_id", draw_col="line_key"
    ),
}


def load_points(
    spark: SparkSession, path: str, for_sampling: bool = False
) -> ScaledPoints:
    """Parse and scale the valid lines, adding a unique `line_id` to distinguish duplicates.

    `for_sampling` also adds `line_key` as a sampling key, which costs a shuffle. Checkpointing
    avoids reparsing the text in later passes and keeps the ids stable.
    """
    lines_df = text.scan_lines(spark, path)
    points_df = text.parse_points(
        text.with_line_keys(lines_df) if for_sampling else lines_df
    )
    return scale_columns(
        checkpoint(points_df.withColumn("line_id", F.monotonically_increasing_id()))
    )


def detect_in_files(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    detector: str = "centroid",
    **settings
) -> DataFrame:
    """Run one of `DETECTORS`, overwrite the report and return all points with outlier flags.

    `settings`, such as `k`, `factor` and `seed`, are passed to the detector.
    """
    for_sampling = detector == "sample-knn"
    points = load_points(spark, input_path, for_sampling)
    points = points.keep("line_id", "x", "y", *["line_key"] * for_sampling)
    flagged_df = DETECTORS[detector](points, **settings)
    text.write_report(filter_outliers(flagged_df, "x", "y"), report_path)
    return flagged_df


def report_with_centers(
    spark: SparkSession, input_path: str, report_path: str, centers: Centers
) -> DataFrame:
    """Run the centroid detector with the given centres, then overwrite and return the report."""
    flagged_df = judge_by_centroid(load_points(spark, input_path), centers)
    text.write_report(filter_outliers(flagged_df, "x", "y"), report_path)
    return text.read_report(spark, report_path)


def compare_detectors_on_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Return the points flagged by exactly one of the two detectors, named in `found_by`."""
    comparison_df = detect_with_both_detectors(
        load_points(spark, input_path, True), "line_id", draw_col="line_key"
    )
    mismatched_df = split_coordinates(
        comparison_df.filter("by_centroid != by_knn"), ["x", "y"]
    )
    found_by = (
        F.when(F.col("by_centroid"), "centroid").otherwise("knn").alias("found_by")
    )
    return mismatched_df.select("x", "y", "centroid_score", "knn_score", found_by)


def calibrate_on_files(
    spark: SparkSession, input_path: str, detector_path: str, **settings
) -> None:
    """Fit the centroid detector on the valid lines and save it for `score_files`."""
    CentroidDetector.fit(load_points(spark, input_path), **settings).save(
        spark, detector_path
    )


def score_files(spark: SparkSession, input_path: str, detector_path: str) -> DataFrame:
    """Score the valid lines with a saved detector, without refitting.

    Points outside the detector's bounds are flagged `out_of_range`.
    """
    detector = CentroidDetector.load(spark, detector_path)
    points_df = assemble_features(
        text.parse_points(text.scan_lines(spark, input_path)), ["x", "y"]
    )
    return detector.judge(points_df).withColumn(
        "out_of_range", detector.bounds.excludes()
    )


def open_point_table(spark: SparkSession, path: str) -> OutputFolder:
    """Open a table of ingested points."""
    return OutputFolder(spark, path, "x double, y double")


def ingest_files(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load valid lines into the point table, quarantine invalid lines and return the points.

    Both tables are overwritten.
    """
    lines_df = text.scan_lines(spark, input_path)
    table = open_point_table(spark, table_path)
    text.open_line_table(spark, quarantine_path).replace(
        text.as_text_rows(text.filter_invalid_lines(lines_df))
    )
    table.replace(text.parse_points(lines_df))
    return table.read()
