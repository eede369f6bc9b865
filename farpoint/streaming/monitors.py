"""Running aggregates over a feed that accept arbitrarily late and out-of-order points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.defaults import SIGMA_FACTOR, SMALL_CLUSTER_DIVISOR
from farpoint.functions.rules import sigma_limit
from farpoint.operators.centers import Centers, assign_clusters
from farpoint.operators.scaling import Bounds
from farpoint.operators.statistics import BY_CLUSTER, compute_score_statistics
from farpoint.streaming import job
from farpoint.streaming.job import StreamJob


def running_bounds(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain each source's point count and coordinate bounds."""
    by_source = job.get_distinct_valid_points(feed, "source_id").groupBy("source_id")
    bounds = by_source.agg(
        F.count("*").alias("n_points"),
        F.min("x").alias("x_lo"),
        F.max("x").alias("x_hi"),
        F.min("y").alias("y_lo"),
        F.max("y").alias("y_hi"),
    )
    return job.create_upsert_job(bounds, ["source_id"], folder)


def cluster_statistics(
    feed: DataFrame,
    bounds: Bounds,
    centers: Centers,
    folder: str,
    factor: float = SIGMA_FACTOR,
) -> StreamJob:
    """Maintain each cluster's score statistics and the sigma threshold derived from them."""
    scored = assign_clusters(bounds.scale(job.get_distinct_valid_points(feed)), centers)
    statistics = compute_score_statistics(scored).withColumn(
        "score_limit", sigma_limit(factor)
    )
    return job.create_upsert_job(statistics, BY_CLUSTER, folder)


def micro_cluster_watch(
    feed: DataFrame, bounds: Bounds, centers: Centers, folder: str, days: int = 7
) -> StreamJob:
    """Maintain cluster sizes over sliding windows of `days` days, starting at each UTC midnight.

    Points are pre-aggregated into daily counts, which are then summed for the overlapping windows.
    """
    points = bounds.scale(
        job.get_distinct_valid_points(
            feed.filter("observed_at IS NOT NULL"), "observed_at"
        )
    )
    day = job.period_number("observed_at", job.DAY_MICROS).alias("day")
    daily_counts = assign_clusters(points, centers).groupBy(day, "cluster_id").count()
    count_job = job.create_upsert_job(daily_counts, ["day", "cluster_id"], folder)

    def aggregate_windows() -> DataFrame:
        start_days = F.explode(F.sequence(F.col("day") - (days - 1), "day"))
        start = F.timestamp_micros(F.col("first_day") * job.DAY_MICROS).alias(
            "window_start"
        )
        sizes = (
            count_job.result()
            .withColumn("first_day", start_days)
            .groupBy(start, "cluster_id")
        )
        sizes = sizes.agg(F.sum("count").alias("size"))
        sizes = sizes.withColumn(
            "n_window", F.sum("size").over(Window.partitionBy("window_start"))
        )
        min_size = F.expr(f"n_window div {SMALL_CLUSTER_DIVISOR * len(centers)}")
        return sizes.withColumn("is_micro", F.col("size") < min_size)

    return StreamJob(count_job.writer, aggregate_windows)
