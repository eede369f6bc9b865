"""Queries over raw text lines. The line tables store the contents of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.detectors.centroid import CentroidDetector
from farpoint.functions.lines import LINE_STATUSES, classify_line
from farpoint.jobs import text_files as jobs
from farpoint.plans import inputs, sql
from farpoint.sources import text
from farpoint.sources.tables import read_table
from farpoint.sources.workspace import create_scratch_folder

_CENTER_COLUMNS = ("cluster_id", "center_x", "center_y")
_INITIAL_CENTER_COLUMNS = ("initial_cluster_id", "initial_center_x", "initial_center_y")


def scan_text_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `plain` dataset's files as raw text, one `value` per line."""
    return text.scan_lines(
        spark, inputs.extract_line_files(spark, data_dir, "plain_lines")
    ).toDF("value")


SCAN_TEXT_POINTS_SQL = "SELECT line AS value FROM plain_lines"


def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `plain` lines that parse as exactly one point."""
    return text.valid_lines(read_table(spark, data_dir, "plain_lines")).selectExpr(
        "line value"
    )


FILTER_VALID_LINES_SQL = sql.build_query(
    sql.parsed_lines_cte("used", "plain_lines"), "SELECT line AS value FROM used"
)


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid `plain` lines into typed points with their source file name."""
    return text.parse_points(read_table(spark, data_dir, "plain_lines"))


PARSE_POINTS_SQL = sql.build_query(
    sql.parsed_lines_cte("used", "plain_lines"), "SELECT file_name, x, y FROM used"
)


def point_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid `hard` points, including duplicates, for the micro-cluster size threshold."""
    return text.valid_lines(read_table(spark, data_dir, "hard_lines")).selectExpr(
        "count(*) n"
    )


POINT_COUNT_SQL = sql.build_query(
    sql.parsed_lines_cte("used", "hard_lines"), "SELECT count(*) AS n FROM used"
)


def line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by validation status to show where records are rejected."""
    plain_lines, hard_lines = (
        read_table(spark, data_dir, f"{name}_lines").withColumn(
            "point_set", F.lit(name)
        )
        for name in ("plain", "hard")
    )
    lines = plain_lines.union(hard_lines).withColumn(
        "verdict", classify_line(F.col("line"))
    )
    counts = (
        F.count_if(F.col("verdict") == status).alias(f"n_{status}")
        for status in LINE_STATUSES
    )
    return lines.groupBy("point_set", "file_name").agg(
        F.count("*").alias("n_lines"), *counts
    )


LINE_QUALITY_BY_FILE_SQL = sql.build_query(
    """both_sets AS (
        SELECT 'plain' AS point_set, * FROM plain_lines UNION ALL SELECT 'hard', * FROM hard_lines
    )""",
    sql.classified_lines_cte("lines", "both_sets"),
    "fields AS (SELECT *, string_split(line, ',') AS parts FROM lines)",
    """SELECT point_set, file_name, count(*) AS n_lines, count(*) FILTER (valid) AS n_valid,
        count(*) FILTER (line = '') AS n_empty,
        count(*) FILTER (line != '' AND len(parts) != 2) AS n_field_count,
        count(*) FILTER (len(parts) = 2 AND list_min(parts) = '') AS n_missing,
        count(*) FILTER (len(parts) = 2 AND list_min(parts) != '' AND NOT valid) AS n_bad_number
    FROM fields GROUP BY ALL""",
)


def ingest_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the `hard` files into a point table and quarantine invalid lines."""
    files = inputs.extract_line_files(spark, data_dir, "hard_lines")
    output_dir = create_scratch_folder(spark, "ingest")
    return jobs.ingest_files(
        spark, files, f"{output_dir}/points", f"{output_dir}/quarantine"
    )


INGEST_POINT_FILES_SQL = sql.build_query(
    sql.parsed_lines_cte("used", "hard_lines"), "SELECT x, y FROM used"
)


def outlier_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outlier report for the `hard` files using the supplied centres and read it back."""
    files = inputs.extract_line_files(spark, data_dir, "hard_lines")
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    return jobs.report_with_centers(
        spark, files, create_scratch_folder(spark, "report"), centers
    )


def _format_double_sql(value: str) -> str:
    candidates = f"[printf('%.*E', digits, {value}) FOR digits IN range(1, 17)]"
    shortest = f"[form FOR form IN {candidates} IF form::DOUBLE = {value}][1]"
    return rf"""if({value} = 0 OR (abs({value}) >= 1e-3 AND abs({value}) < 1e7), {value}::VARCHAR,
        regexp_replace({shortest}, 'E\+?(-?)0*', 'E\1'))"""


OUTLIER_REPORT_SINK_SQL = sql.build_query(
    sql.parsed_lines_cte("used", "hard_lines"),
    sql.bounds("bounds", "used"),
    sql.scaled("scaled", "used"),
    sql.BY_CENTROID,
    f"""SELECT x, y,
        'Outlier (x,y): ( ' || {_format_double_sql("x")} || ' , ' || {_format_double_sql("y")} || ')' AS line
    FROM by_centroid WHERE is_outlier""",
)


def score_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate and save a detector on historical data, then load it to score the `hard` files."""
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    detector_dir = create_scratch_folder(spark, "detector")
    CentroidDetector.calibrate(inputs.points(spark, data_dir), centers).save(
        spark, detector_dir
    )
    scored = jobs.score_files(
        spark, inputs.extract_line_files(spark, data_dir, "hard_lines"), detector_dir
    )
    result_cols = "score", "score_limit", "is_outlier", "out_of_range"
    return scored.select("x", "y", "cluster_id", *result_cols)


SCORE_NEW_FILES_SQL = sql.build_query(
    sql.POINTS,
    sql.BY_CENTROID,
    sql.parsed_lines_cte("parsed", "hard_lines"),
    sql.scaled("new", "parsed"),
    sql.assigned("scored", "new", "k50"),
    """SELECT x, y, cluster_id, score, sigma_limit AS score_limit,
        coalesce(score > sigma_limit, false) AS is_outlier,
        x < x_lo OR x > x_hi OR y < y_lo OR y > y_hi AS out_of_range
    FROM scored LEFT JOIN by_centroid_groups USING (cluster_id), bounds""",
)


def detect_centroid_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report `plain` points scoring over five standard deviations above their cluster's mean."""
    flagged = inputs.with_center_coordinates(
        _detect(spark, data_dir, "plain_lines", "centroid")
    )
    return flagged.select(
        "x", "y", *_CENTER_COLUMNS, "score", "score_mean", "score_std", "is_outlier"
    )


def detect_centroid_mean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 centres and report `plain` points scoring over five times their cluster's mean."""
    flagged = inputs.with_center_coordinates(
        _detect(spark, data_dir, "plain_lines", "centroid-mean")
    )
    return flagged.select(
        "x", "y", *_CENTER_COLUMNS, "score", "score_mean", "is_outlier"
    )


def detect_reassigned_centroid_outliers(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report centroid outliers in the `hard` dataset after micro-cluster reassignment."""
    flagged = inputs.with_center_coordinates(
        _detect(spark, data_dir, "hard_lines", "reassigned-centroid")
    )
    flagged = inputs.with_center_coordinates(flagged, "initial_center")
    return flagged.select(
        "x",
        "y",
        *_INITIAL_CENTER_COLUMNS,
        *_CENTER_COLUMNS,
        "score",
        "score_mean",
        "is_outlier",
    )


def detect_sample_knn_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report isolated outliers and small outlier groups in the `hard` dataset using sampled kNN."""
    flagged = _detect(spark, data_dir, "hard_lines", "sample-knn")
    result_cols = "cluster_id", "is_sample", "score", "score_mean", "is_outlier"
    flagged = inputs.with_center_coordinates(flagged, "initial_center")
    return flagged.select("x", "y", *_INITIAL_CENTER_COLUMNS, *result_cols)


def compare_fitted_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `hard` points on which the two independently fitted detectors disagree."""
    return jobs.compare_detectors_on_files(
        spark, inputs.extract_line_files(spark, data_dir, "hard_lines")
    )


def _detect(spark: SparkSession, data_dir: str, table: str, detector: str) -> DataFrame:
    files = inputs.extract_line_files(spark, data_dir, table)
    return jobs.detect_in_files(
        spark, files, create_scratch_folder(spark, "report"), detector
    )
