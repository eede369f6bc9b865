"""Per-group score statistics, and the outlier flags derived from them.

A window function would shuffle every row into a few tasks. Instead, groups use map-side
aggregation, and the small statistics table is joined back to the rows.
"""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.defaults import RATIO_FACTOR, SIGMA_FACTOR
from farpoint.functions.rules import exceeds_threshold, ratio_limit, sigma_limit
from farpoint.operators.centers import Centers
from farpoint.operators.lookup import broadcast_lookup, join_group_lookup

BY_CLUSTER = ("cluster_id",)


def score_aggregates() -> list[Column]:
    """Return the aggregates `size`, `score_mean` and `score_std` (sample standard deviation).

    Floating-point error can put the mean of equal or nearly equal scores just below all of them,
    flagging them all. The mean is therefore clamped to their range, and equal scores get deviation 0.
    """
    min_score = F.min("score")
    max_score = F.max("score")
    std = F.stddev_samp("score")
    return [
        F.count("*").alias("size"),
        F.least(F.greatest(F.avg("score"), min_score), max_score).alias("score_mean"),
        F.when((min_score == max_score) & std.isNotNull(), 0.0)
        .otherwise(std)
        .alias("score_std"),
    ]


def compute_score_statistics(
    scored: DataFrame, keys: Sequence[str] = BY_CLUSTER
) -> DataFrame:
    """Return one row of `size`, `score_mean` and `score_std` per group."""
    return scored.groupBy(*keys).agg(*score_aggregates())


def with_score_statistics(
    scored: DataFrame, keys: Sequence[str] = BY_CLUSTER
) -> DataFrame:
    """Add the `score_mean` and `score_std` of each row's group. This scans `scored` twice."""
    stats_df = compute_score_statistics(scored, keys).withColumnRenamed("size", "_size")
    return join_group_lookup(scored, stats_df, keys, "_size").drop("_size")


def flag(df: DataFrame, threshold: Column) -> DataFrame:
    """Add the threshold as `score_limit`, and `is_outlier` for the scores above it."""
    return df.withColumns(
        {"score_limit": threshold, "is_outlier": exceeds_threshold(threshold)}
    )


def flag_by_limits(
    scored: DataFrame, centers: Centers, thresholds: np.ndarray
) -> DataFrame:
    """Flag the scores above `thresholds`, given by centre index; a NaN threshold flags nothing."""
    joined_df = broadcast_lookup(
        scored, centers.table(score_limit=thresholds), BY_CLUSTER
    )
    return flag(joined_df, F.col("score_limit"))


def flag_sigma(
    scored: DataFrame, factor: float = SIGMA_FACTOR, keys: Sequence[str] = BY_CLUSTER
) -> DataFrame:
    """Flag the scores above their group's mean plus `factor` standard deviations."""
    return flag(with_score_statistics(scored, keys), sigma_limit(factor))


def flag_mean_ratio(
    scored: DataFrame, factor: float = RATIO_FACTOR, keys: Sequence[str] = BY_CLUSTER
) -> DataFrame:
    """Flag the scores above `factor` times their group's mean."""
    return flag(with_score_statistics(scored, keys), ratio_limit(factor))


def filter_outliers(flagged_df: DataFrame, *columns: str) -> DataFrame:
    """Return the outlier rows with the given columns, or all columns by default."""
    return flagged_df.filter("is_outlier").select(*columns or "*")


def compute_summary_rows(
    df: DataFrame, summaries: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of named aggregates per summary in a single pass, even for empty input."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items()))
        for row in summaries
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
