"""Stratified sampling by cluster, using deterministic per-row random values from `functions.draws`."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.defaults import SAMPLES_PER_CLUSTER
from farpoint.functions.draws import quick_draw
from farpoint.operators.lookup import broadcast_lookup
from farpoint.operators.micro_clusters import Census
from farpoint.operators.ranking import top_n_per_cluster
from farpoint.operators.statistics import BY_CLUSTER


def compute_sampling_rates(
    census: Census, sample_size: int = SAMPLES_PER_CLUSTER
) -> np.ndarray:
    """Return, by centre index, the rate that samples `sample_size` rows per cluster on average."""
    return np.minimum(1.0, sample_size / np.maximum(census.sizes, 1))


def with_sampling_keys(
    assigned_df: DataFrame, census: Census, random_value: Column
) -> DataFrame:
    """Add the sampling key `ticket`, uniform between 0 and the row's cluster size in `census`.

    Sizes are counted before reassignment. A reassigned micro-cluster therefore gets the low sampling
    rate of its large new cluster, is rarely sampled, and keeps a high kNN score.
    """
    joined_df = broadcast_lookup(
        assigned_df, census.centers.table(_size=census.sizes), BY_CLUSTER
    )
    return joined_df.withColumn("ticket", random_value * F.col("_size")).drop("_size")


def is_sampled(sample_size: int = SAMPLES_PER_CLUSTER) -> Column:
    """Return the sampling predicate on `ticket`; larger samples are supersets of smaller ones."""
    return F.col("ticket") < sample_size


def stratified_sample(
    assigned_df: DataFrame,
    census: Census,
    random_value: Column,
    sample_size: int = SAMPLES_PER_CLUSTER,
) -> DataFrame:
    """Sample each row independently at its cluster's sampling rate."""
    keyed_df = with_sampling_keys(assigned_df, census, random_value)
    return keyed_df.filter(is_sampled(sample_size)).drop("ticket")


def fixed_size_sample(
    assigned_df: DataFrame,
    id_col: str,
    seed: int,
    sample_size: int = SAMPLES_PER_CLUSTER,
) -> DataFrame:
    """Sample exactly `sample_size` rows from each cluster, or all rows of a smaller cluster."""
    random_value = quick_draw(id_col, seed)
    return top_n_per_cluster(
        assigned_df, random_value, id_col, sample_size, "_rank"
    ).drop("_rank")
