"""Top-N selection per group that scales to large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.operators.lookup import broadcast_lookup, collect_or_raise
from farpoint.operators.statistics import BY_CLUSTER


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so even a large group shuffles few rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def top_n_per_cluster(
    df: DataFrame, value: Column, id_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the `n` rows with the highest `value` in each cluster, breaking ties by lowest id.

    A full sort costs as much as several scans, so a first scan hashes each cluster into `n` buckets.
    The smallest bucket maximum is a lower bound that prunes most rows while keeping at least `n`.
    """
    bucket = F.pmod(F.xxhash64(id_col), F.lit(n))
    bucket_max_df = df.groupBy("cluster_id", bucket).agg(F.max(value).alias("best"))
    lower_bound = F.when(F.count("best") == n, F.min("best")).alias("_floor")
    lower_bounds = collect_or_raise(
        bucket_max_df.groupBy("cluster_id").agg(lower_bound), "clusters"
    )

    df = broadcast_lookup(df, lower_bounds, BY_CLUSTER)
    candidates_df = df.filter(F.isnull("_floor") | (value >= F.col("_floor"))).drop(
        "_floor"
    )
    return top_n_per_group(
        candidates_df, BY_CLUSTER, [value.desc(), F.col(id_col)], n, rank_col
    )
