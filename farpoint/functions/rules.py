"""Sigma and ratio rules for computing thresholds from group statistics and flagging outliers.

They read the columns `score`, `score_mean` and `score_std`. Both are strict and one-sided.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.defaults import RATIO_FACTOR, SIGMA_FACTOR


def sigma_limit(factor: float | Column = SIGMA_FACTOR) -> Column:
    """Return the mean plus `factor` sample standard deviations; null for a one-row group."""
    return F.col("score_mean") + F.col("score_std") * factor


def ratio_limit(factor: float | Column = RATIO_FACTOR) -> Column:
    """Return `factor` times the mean."""
    return F.col("score_mean") * factor


RULES = {"sigma": sigma_limit, "ratio": ratio_limit}


def exceeds_threshold(threshold: Column, score_col: str = "score") -> Column:
    """Check whether the score exceeds the threshold. Returns false if either is null."""
    return F.coalesce(F.col(score_col) > threshold, F.lit(False))


def min_flaggable_group_size(factor: float = SIGMA_FACTOR) -> int:
    """Return the minimum group size at which the sigma rule can flag an outlier.

    Each of `m` values lies within `(m - 1) / sqrt(m)` sample standard deviations of their mean.
    """
    size = max(2, int(factor * factor))
    while (size - 1) ** 2 <= factor * factor * size:
        size += 1
    return size
