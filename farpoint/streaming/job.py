"""Shared helpers for streaming jobs, including query startup and exactly-once sinks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farpoint.operators.features import assemble_features, is_valid_point
from farpoint.sources.stored import KeyedTable

# Durations in microseconds.
MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its current output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger; it runs until stopped."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def deduplicate_points(df: DataFrame) -> DataFrame:
    """Deduplicate by `point_id` without a watermark; the state store retains every distinct ID.

    Streaming deduplication has no map-side aggregation. Deduplicating each Arrow batch first
    prevents a heavily duplicated row from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["point_id"], return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(["point_id"])


def get_distinct_valid_points(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the feed's valid, deduplicated points with `features` and the given columns."""
    points = feed.filter(is_valid_point()).select("point_id", "x", "y", *columns)
    return assemble_features(deduplicate_points(points), ["x", "y"])


def period_number(ts_col: str, duration: int) -> Column:
    """Index periods of `duration` microseconds from the epoch, ignoring the session time zone."""
    return F.expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {duration})) div {duration}"
    )


def period_start(ts_col: str, duration: int) -> Column:
    """Truncate a timestamp to the start of its UTC period of `duration` microseconds."""
    return F.timestamp_micros(period_number(ts_col, duration) * duration)


def create_append_job(df: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends the stream to the Parquet table `<folder>/table`."""
    table_path = f"{folder}/table"
    writer = (
        create_checkpointed_writer(df, folder)
        .format("parquet")
        .option("path", table_path)
    )
    return StreamJob(
        writer, lambda: df.sparkSession.read.schema(df.schema).parquet(table_path)
    )


def create_upsert_job(agg_df: DataFrame, keys: Sequence[str], folder: str) -> StreamJob:
    """Create a job that upserts a streaming aggregate into `<folder>/table` by key."""
    table = KeyedTable(
        agg_df.sparkSession, f"{folder}/table", agg_df.schema.toDDL(), keys
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.upsert(batch_df, batch_id)

    return StreamJob(
        create_foreach_batch_writer(agg_df, folder, upsert).outputMode("update"),
        table.read,
    )


def create_foreach_batch_writer(
    df: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each non-empty micro-batch, cached, to `handler`. A restart may replay a batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Consuming every partition commits upstream state, even if `handler` skips the batch.
            if batch_df.count():
                handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return create_checkpointed_writer(df, folder).foreachBatch(process_batch)


def create_checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that checkpoints its progress and state to `<folder>/checkpoint`."""
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
