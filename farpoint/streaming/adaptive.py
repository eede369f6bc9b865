"""Alerts with adaptive thresholds: each point is compared with the earlier points in its cluster.

Per-key state would route all of a cluster's rows in a batch through one task. Instead, the batch is
range-partitioned into equal slices by (cluster, arrival order). Each slice's moments are aggregated
and merged in order, then all slices are scanned in parallel, each from its own starting moments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.defaults import SIGMA_FACTOR
from farpoint.functions import totals
from farpoint.functions.rules import sigma_limit
from farpoint.operators.centers import Centers, assign_clusters
from farpoint.operators.lookup import broadcast_lookup, collect_or_raise
from farpoint.operators.scaling import Bounds
from farpoint.operators.statistics import flag
from farpoint.sources.stored import AppendTable, Journal
from farpoint.sources.workspace import checkpoint
from farpoint.streaming import job
from farpoint.streaming.job import StreamJob
from farpoint.streaming.ordered import create_ordered_job

_ARRIVAL_ORDER = ("received_at", "point_id")
_SLICE_KEYS = ("slice", "cluster_id")

# Column names for the rows of a moments matrix.
_MOMENT_COLUMNS = ("size", "mean", "squares", "lowest", "highest")


def adaptive_alerts(
    feed: DataFrame,
    bounds: Bounds,
    centers: Centers,
    folder: str,
    factor: float = SIGMA_FACTOR,
) -> StreamJob:
    """Append an alert for each point above the sigma threshold of its cluster's earlier points.

    Points are ordered by `received_at` and `point_id`. A point delivered after later points have
    already been processed is evaluated on delivery.
    """
    spark = feed.sparkSession
    schema = f"point_id long, cluster_id {centers.id_type}, n_before long, score double"
    alerts = AppendTable(spark, f"{folder}/table", f"{schema}, score_limit double")
    journal = Journal(spark, f"{folder}/statistics")

    def process_batch(batch_df: DataFrame, batch_id: int, days: list[int]) -> None:
        state = journal.latest()
        if state and state["batch"] >= batch_id:
            return
        moments = (
            np.array(state["moments"]) if state else totals.empty_moments(len(centers))
        )
        # Range boundaries are sampled, so checkpoint to give both consumers the same slices.
        partitioned = batch_df.drop("day").repartitionByRange(
            "cluster_id", *_ARRIVAL_ORDER
        )
        sliced = checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))
        starting_moments, moments = _compute_starting_moments(sliced, centers, moments)
        enriched = _with_prior_statistics(
            broadcast_lookup(sliced, starting_moments, _SLICE_KEYS)
        )
        alerts.append(
            flag(enriched, sigma_limit(factor)).filter("is_outlier"), batch_id
        )
        journal.append({"batch": batch_id, "moments": moments.tolist()})

    scored = assign_clusters(
        bounds.scale(job.get_distinct_valid_points(feed, "received_at")), centers
    )
    scored = scored.select("cluster_id", *_ARRIVAL_ORDER, "score")
    return create_ordered_job(scored, folder, process_batch, alerts.read)


def _compute_starting_moments(
    sliced: DataFrame, centers: Centers, moments: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the cumulative cluster moments before each slice and at the end of the batch."""
    count = F.count("score")
    aggregates = (
        count,
        F.avg("score"),
        F.var_pop("score") * count,
        F.min("score"),
        F.max("score"),
    )
    slices = sliced.groupBy(*_SLICE_KEYS).agg(F.array(*aggregates).alias("moments"))
    slices = collect_or_raise(slices, "slices").sort_by("slice")

    moments, starting_moments = moments.copy(), []
    for cluster_idx, slice_moments in zip(
        centers.slots_of(slices), slices["moments"].to_pylist()
    ):
        starting_moments.append(moments[:, cluster_idx].copy())
        moments[:, cluster_idx] = totals.merge_moments(
            starting_moments[-1], np.array(slice_moments)
        )
    keys = {name: slices[name] for name in _SLICE_KEYS}
    return (
        pa.table(
            {**keys, **dict(zip(_MOMENT_COLUMNS, np.column_stack(starting_moments)))}
        ),
        moments,
    )


def _with_prior_statistics(df: DataFrame) -> DataFrame:
    """Merge each slice's starting moments with the running moments of the preceding rows."""
    window = Window.partitionBy(*_SLICE_KEYS).orderBy(*_ARRIVAL_ORDER)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    count, mean, variance, min_score, max_score = (
        aggregate("score").over(window)
        for aggregate in (F.count, F.avg, F.var_pop, F.min, F.max)
    )
    df = df.withColumns(
        {
            "n_before": F.col("size").cast("long") + count,
            "share": F.try_divide(count, F.col("size") + count),
            "gap": F.zeroifnull(mean - F.col("mean")),
            "squares": F.col("squares") + F.zeroifnull(variance * count),
            "lowest": F.least("lowest", min_score),
            "highest": F.greatest("highest", max_score),
        }
    )
    pooled_std = "sqrt((squares + gap * gap * size * share) / (n_before - 1))"
    return df.withColumns(
        {
            "score_mean": F.expr(
                "least(greatest(mean + gap * share, lowest), highest)"
            ),
            "score_std": F.expr(
                f"if(n_before < 2, NULL, if(lowest = highest, 0D, {pooled_std}))"
            ),
        }
    )
