"""Walk-forward backtesting of a centroid detector that is refitted for every period."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.defaults import MAX_ITER, SIGMA_FACTOR
from farpoint.functions import totals
from farpoint.functions.arrays import group_indices_by_value
from farpoint.operators.blocks import PointBlocks, cached_blocks
from farpoint.operators.centers import Centers
from farpoint.operators.kmeans import (
    CENTER_SHIFT_TOLERANCE,
    Clustering,
    compute_cluster_totals,
    merge_totals,
)
from farpoint.operators.lookup import collect_or_raise
from farpoint.operators.scaling import Bounds, ScaledPoints, scaled_value

# Maximum number of periods processed together in each pass over the points.
PERIODS_PER_BATCH = 256


def backtest_refits(
    points: DataFrame,
    period: Column,
    initial_centers: Centers,
    factor: float = SIGMA_FACTOR,
) -> DataFrame:
    """Score each period with a detector trained only on the previous period.

    `points` must have valid `features`, and `period` numbers consecutive periods; rows with a null
    period are dropped. Each fit scales by its training period's bounds and starts from
    `initial_centers`. Returns `center`, `n_train`, `n_points` and `n_alerts` for each scored
    `period` and cluster.
    """
    spark = points.sparkSession
    axes = range(initial_centers.dims)
    df = points.select(period.cast("long").alias("period"), "features").dropna(
        subset="period"
    )
    bound_cols = (
        F.array(*(agg(F.col("features")[axis]) for axis in axes))
        for agg in (F.min, F.max)
    )
    period_stats = (
        df.groupBy("period")
        .agg(F.count("*"), *bound_cols)
        .toDF("period", "size", "lo", "hi")
    )
    period_stats = collect_or_raise(period_stats, "periods")
    count = int(period_stats["size"].to_numpy().sum())
    period_ids = period_stats["period"].to_numpy()
    train_periods = period_stats.filter(np.isin(period_ids + 1, period_ids))

    results = [
        _build_period_result(
            0, initial_centers, *[np.zeros(len(initial_centers), np.int64)] * 3
        ).slice(0, 0)
    ]
    for offset in range(0, train_periods.num_rows, PERIODS_PER_BATCH):
        results += _backtest_periods(
            df,
            train_periods.slice(offset, PERIODS_PER_BATCH),
            count,
            initial_centers,
            factor,
        )
    return spark.createDataFrame(pa.concat_tables(results))


def _backtest_periods(
    df: DataFrame,
    train_periods: pa.Table,
    count: int,
    initial_centers: Centers,
    factor: float,
) -> list[pa.Table]:
    runs = range(train_periods.num_rows)
    bounds_df = df.sparkSession.createDataFrame(
        train_periods.append_column("run", pa.array(runs))
    )

    def cache_period_blocks(period_offset: int):
        """Cache each run's points, scaled by its training bounds, with the run index as an extra axis."""
        shifted_df = F.broadcast(
            bounds_df.withColumn("period", F.col("period") + period_offset)
        )
        input_cols = F.col("features"), F.col("lo"), F.col("hi")
        scaled_cols = (
            scaled_value(*(col[axis] for col in input_cols))
            for axis in range(initial_centers.dims)
        )
        unit_bounds = Bounds(
            count,
            (0.0,) * (initial_centers.dims + 1),
            (1.0,) * (initial_centers.dims + 1),
        )
        scaled_df = df.join(shifted_df, "period").select(
            F.array(*scaled_cols, "run").alias("scaled")
        )
        return cached_blocks(ScaledPoints(scaled_df, unit_bounds))

    with cache_period_blocks(0) as train_blocks:
        fits, active_runs = (
            _compute_cluster_stats(train_blocks, dict.fromkeys(runs, initial_centers)),
            runs,
        )
        for _ in range(MAX_ITER):
            means = {run: fits[run].means for run in active_runs}
            active_runs = [
                run
                for run in active_runs
                if fits[run].largest_move > CENTER_SHIFT_TOLERANCE
            ]
            fits |= _compute_cluster_stats(train_blocks, means)
            if not active_runs:
                break

    centers = {run: fit.centers for run, fit in fits.items()}
    statistics = {run: totals.mean_and_std(fit.moments) for run, fit in fits.items()}
    thresholds = {run: mean + factor * std for run, (mean, std) in statistics.items()}
    with cache_period_blocks(1) as test_blocks:
        test_stats = _compute_cluster_stats(test_blocks, centers)
        inlier_stats = _compute_cluster_stats(test_blocks, centers, thresholds)
    return [
        _build_period_result(
            period + 1,
            centers[run],
            fits[run].sizes,
            test_stats[run].sizes,
            inlier_stats[run].sizes,
        )
        for run, period in enumerate(train_periods["period"].to_pylist())
    ]


def _compute_cluster_stats(
    blocks: PointBlocks,
    models: dict[int, Centers],
    thresholds: dict[int, np.ndarray] | None = None,
) -> dict[int, Clustering]:
    """Compute cluster statistics for each run's model, excluding points above its `thresholds`."""
    count, thresholds = blocks.count, thresholds or {}

    def aggregate_block(block: np.ndarray) -> list:
        indices_by_run = dict(group_indices_by_value(block[:, -1].astype(np.int16)))
        return [
            compute_cluster_totals(
                block[indices_by_run.get(run, []), :-1],
                centers.positions,
                count,
                thresholds.get(run),
            )
            for run, centers in models.items()
        ]

    cluster_totals = blocks.fold(aggregate_block, merge_totals)
    return dict(zip(models, map(Clustering.of, models.values(), cluster_totals)))


def _build_period_result(
    period: int,
    centers: Centers,
    n_train: np.ndarray,
    n_points: np.ndarray,
    n_inliers: np.ndarray,
) -> pa.Table:
    counts = {
        "n_train": n_train,
        "n_points": n_points,
        "n_alerts": n_points - n_inliers,
    }
    return centers.table(
        period=np.full(len(centers), period), center=centers.positions, **counts
    )
