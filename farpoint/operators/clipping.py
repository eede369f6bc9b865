"""Sigma clipping: iteratively apply the sigma rule to the remaining points."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.defaults import SIGMA_FACTOR
from farpoint.functions import totals
from farpoint.functions.nearest import find_nearest
from farpoint.operators.blocks import PointBlocks, cached_blocks
from farpoint.operators.centers import Centers, assign_clusters
from farpoint.operators.lookup import broadcast_lookup
from farpoint.operators.scaling import ScaledPoints
from farpoint.operators.statistics import BY_CLUSTER


def sigma_clip(
    points: ScaledPoints, centers: Centers, factor: float = SIGMA_FACTOR
) -> DataFrame:
    """Return the clipped points with the `iteration` (1-based) and `score_limit` that removed them.

    A cluster's remaining points are always those scoring at or below its latest limit. Each
    iteration therefore needs only the limits and one pass over the cached scores; no rows are
    flagged or rewritten.
    """
    positions = centers.positions
    limits = [np.full(len(centers), np.inf)]
    with cached_blocks(
        points, lambda block: np.column_stack(find_nearest(block, positions))
    ) as scores:
        while (new_limits := _tighten_limits(scores, limits[-1], factor)) is not None:
            limits.append(new_limits)

    limits_table = centers.table(_limits=np.column_stack(limits), _lowest=limits[-1])
    scored_df = broadcast_lookup(
        assign_clusters(points.rows, centers), limits_table, BY_CLUSTER
    )
    iteration = F.size(F.filter("_limits", lambda limit: F.col("score") <= limit))
    result_cols = {"iteration": iteration, "score_limit": F.col("_limits")[iteration]}
    return (
        scored_df.filter("score > _lowest")
        .withColumns(result_cols)
        .drop("_limits", "_lowest")
    )


def _tighten_limits(
    scores: PointBlocks, limits: np.ndarray, factor: float
) -> np.ndarray | None:
    """Lower the limit of each cluster that still has outliers; return None once converged."""

    def summarise(block: np.ndarray) -> np.ndarray:
        slots = block[:, 0].astype(np.int64)
        values = block[:, 1]
        is_inlier = values <= limits[slots]
        return totals.compute_score_moments(
            slots[is_inlier], values[is_inlier], len(limits)
        )

    moments = scores.fold(summarise, totals.merge_moments)
    mean, std = totals.mean_and_std(moments)
    new_limits = mean + factor * std
    has_outliers = moments[totals.HIGHEST] > new_limits
    return np.where(has_outliers, new_limits, limits) if has_outliers.any() else None
