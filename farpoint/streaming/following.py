"""Streaming k-means, with one cluster center update per arrival day."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.arrays import to_matrix
from farpoint.operators.centers import Centers, assign_clusters
from farpoint.operators.lookup import collect_or_raise
from farpoint.operators.scaling import Bounds
from farpoint.sources.stored import Journal
from farpoint.streaming import job
from farpoint.streaming.job import StreamJob
from farpoint.streaming.ordered import create_ordered_job


def following_centers(
    feed: DataFrame, bounds: Bounds, start: Centers, folder: str
) -> StreamJob:
    """Update each center to the running mean of its points after each UTC day of `received_at`.

    The result holds each `center` and its `weight`, including the latest day, and is empty if
    `bounds` was fitted on no data. Micro-batches may cover partial or multiple days, and each day's
    rows are read once. Centers are saved after each day, and a saved update is never reapplied.
    """
    spark = feed.sparkSession
    journal = Journal(spark, f"{folder}/centers")

    def update_centers(batch_df: DataFrame, batch_id: int, days: list[int]) -> None:
        state = _State.load(journal, start)
        for day in days:
            if (batch_id, day) > state.step:
                state = state.on(day).given(batch_df.filter(F.col("day") == day))
                state = replace(state, step=(batch_id, day))
                state.save(journal)

    def read_centers() -> DataFrame:
        state = _State.load(journal, start)
        table = start.table(center=state.centers.positions, weight=state.weights)
        return spark.createDataFrame(table).filter(F.lit(bounds.count > 0))

    points = bounds.scale(job.get_distinct_valid_points(feed, "received_at"))
    return create_ordered_job(
        points.select("received_at", "scaled"), folder, update_centers, read_centers
    )


@dataclass(frozen=True, eq=False)
class _State:
    """Centers and weights as of `step`, a (batch, day) pair, plus centers at the start of `day`."""

    centers: Centers
    weights: np.ndarray
    at_day_start: Centers
    day: int | None = None
    step: tuple[int, ...] = ()

    @classmethod
    def load(cls, journal: Journal, start: Centers) -> "_State":
        record = journal.latest()
        if record is None:
            return cls(start, np.zeros(len(start), np.int64), start)
        return cls(
            Centers.from_record(record["centers"], start.dims),
            np.array(record["weights"]),
            Centers.from_record(record["at_day_start"], start.dims),
            record["day"],
            tuple(record["step"]),
        )

    def save(self, journal: Journal) -> None:
        journal.append(
            {
                "centers": self.centers.to_record(),
                "weights": self.weights.tolist(),
                "at_day_start": self.at_day_start.to_record(),
                "day": self.day,
                "step": self.step,
            }
        )

    def on(self, day: int) -> "_State":
        """Advance to `day` if it is newer. Late rows from earlier days count toward the current day."""
        if self.day is not None and day <= self.day:
            return self
        return replace(self, at_day_start=self.centers, day=day)

    def given(self, df: DataFrame) -> "_State":
        """Assign each row to its nearest start-of-day center and update the running means."""
        dims = self.centers.dims
        mean = F.expr(
            f"array({', '.join(f'avg(scaled[{axis}])' for axis in range(dims))}) mean"
        )
        clusters = assign_clusters(df, self.at_day_start).groupBy("cluster_id")
        clusters = collect_or_raise(
            clusters.agg(F.expr("count(*) size"), mean), "clusters"
        )

        indices = self.centers.slots_of(clusters)
        sizes = clusters["size"].to_numpy()
        positions = self.centers.positions.copy()
        weights = self.weights.copy()
        weights[indices] += sizes
        learning_rate = (sizes / weights[indices])[:, None]
        positions[indices] *= 1 - learning_rate
        positions[indices] += learning_rate * to_matrix(clusters["mean"], dims)
        return replace(self, centers=self.centers.moved_to(positions), weights=weights)
