"""Streaming ingestion that validates text lines and parses them into points."""

from pyspark.sql import DataFrame, SparkSession

from farpoint.sources.stored import AppendTable
from farpoint.sources.text import parse_points, filter_invalid_lines
from farpoint.streaming.job import StreamJob, create_checkpointed_writer


def open_quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the table of rejected lines and their source file names for the job in `folder`."""
    return AppendTable(spark, f"{folder}/quarantine", "file_name string, line string")


def ingest_lines(lines: DataFrame, folder: str) -> StreamJob:
    """Parse (`file_name`, `line`) rows into a points table and quarantine the invalid ones."""
    spark = lines.sparkSession
    points = AppendTable(
        spark, f"{folder}/table", "file_name string, x double, y double"
    )
    quarantine = open_quarantine_table(spark, folder)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        points.append(parse_points(batch_df), batch_id)
        quarantine.append(filter_invalid_lines(batch_df), batch_id)

    return StreamJob(
        create_checkpointed_writer(lines, folder).foreachBatch(route_batch), points.read
    )
