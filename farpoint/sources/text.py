"""Text file I/O for input points, rejected lines and outlier reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.lines import parse_coordinates, is_point_line, report_line
from farpoint.sources.output import OutputFolder

LINE_SCHEMA = "line string"

# Maximum number of duplicates of a line that a task explodes at once.
LINES_PER_TASK = 1_000_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, a folder or a glob pattern as one `line` per row."""
    return spark.read.text(path).toDF("line")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files that land in a folder as a stream of `file_name` and `line`."""
    return spark.readStream.text(path).selectExpr("_metadata.file_name", "value line")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose `line` is a valid point."""
    return lines.filter(is_point_line(F.col("line")))


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the rows that `valid_lines` drops."""
    return lines.filter(~is_point_line(F.col("line")))


def parse_points(lines: DataFrame) -> DataFrame:
    """Replace `line` with the parsed `x` and `y` columns, dropping invalid rows."""
    return (
        valid_lines(lines).select("*", *parse_coordinates(F.col("line"))).drop("line")
    )


def with_line_keys(lines: DataFrame) -> DataFrame:
    """Return `line` and a deterministic `line_key` that is independent of the file layout.

    The key is a hash of the line and its occurrence number. Duplicates are counted with map-side
    aggregation and exploded back into rows, across multiple tasks for heavily repeated lines.
    """
    counts = lines.groupBy("line").count()
    offsets = F.sequence(
        F.lit(1 + LINES_PER_TASK), F.col("count"), F.lit(LINES_PER_TASK)
    )
    overflow = counts.filter(F.col("count") > LINES_PER_TASK).withColumn(
        "first", F.explode(offsets)
    )
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    chunks = counts.withColumn("first", F.lit(1)).union(
        overflow.repartition(num_partitions, "line", "first")
    )
    occurrences = F.sequence(
        "first", F.least("count", F.col("first") + LINES_PER_TASK - 1)
    )
    numbered = chunks.select("line", F.explode(occurrences).alias("number"))
    return numbered.select("line", F.xxhash64("line", "number").alias("line_key"))


def as_text_rows(lines: DataFrame) -> DataFrame:
    """Prepare lines for a text writer so that they round-trip unchanged.

    Readers strip a file's leading byte order mark (BOM), so a BOM on the first line is doubled.
    """
    line = F.col("line")
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    bom = F.when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    return lines.select(F.concat(bom, line).alias("line"))


def open_line_table(spark: SparkSession, path: str) -> OutputFolder:
    """Open a text output folder, such as a report, that is fully replaced on each run."""
    return OutputFolder(spark, path, LINE_SCHEMA, "text")


def write_report(outliers: DataFrame, path: str) -> str:
    """Replace the report at `path` with one line per outlier and return the path."""
    lines = outliers.select(report_line(F.col("x"), F.col("y")).alias("line"))
    return open_line_table(outliers.sparkSession, path).replace(lines)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the current report at `path` as `x`, `y` and `line`."""
    x, y = (F.regexp_extract("line", r"\( (\S+) , (\S+)\)$", group) for group in (1, 2))
    report = open_line_table(spark, path).read()
    return report.select(
        x.cast("double").alias("x"), y.cast("double").alias("y"), "line"
    )
