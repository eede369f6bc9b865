"""Clustering quality metrics and outlier score attribution."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.arrays import to_list_array, to_matrix
from farpoint.functions.columns import with_optimizer_barrier, squared_distance
from farpoint.functions.rules import RULES, exceeds_threshold, ratio_limit
from farpoint.operators.centers import Centers, assign_clusters
from farpoint.operators.lookup import (
    broadcast_lookup,
    collect_or_raise,
    join_group_lookup,
)
from farpoint.operators.neighbors import find_neighbors_by_broadcast
from farpoint.operators.statistics import BY_CLUSTER, compute_summary_rows
from farpoint.sources.workspace import checkpoint


def compute_group_centers(df: DataFrame, keys: Sequence[str], dims: int) -> DataFrame:
    """Return each group's `size`, centroid (`center`) and mean squared distance to it (`spread`).

    `spread` is the sum of the per-axis variances, so it needs no second pass. It is set to exactly
    0 for a group of identical points, whose computed mean may be off due to floating-point error.
    """
    means = ", ".join(f"avg(scaled[{axis}])" for axis in range(dims))
    spread = " + ".join(f"var_pop(scaled[{axis}])" for axis in range(dims))
    return df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.expr(f"array({means})").alias("center"),
        F.expr(
            f"if(min(xxhash64(scaled)) = max(xxhash64(scaled)), 0D, {spread})"
        ).alias("spread"),
    )


def find_group_outliers(
    df: DataFrame, keys: Sequence[str], dims: int, factor: float
) -> DataFrame:
    """Return the outliers under the ratio rule, treating each group as a single cluster.

    Adds the group's `center`, the `score` against it, and `score_mean`.
    """
    groups = checkpoint(compute_group_centers(df, keys, dims))
    df = join_group_lookup(df, groups.withColumnRenamed("spread", "score_mean"), keys)
    scored = df.withColumn(
        "score", with_optimizer_barrier(squared_distance("scaled", "center", dims))
    )
    return scored.filter(
        (F.col("score_mean") > 0) & exceeds_threshold(ratio_limit(factor))
    )


def with_top_contributor(scored: DataFrame, dims: int) -> DataFrame:
    """Add the axis contributing most to the score (`top_dim`), its `top_share` and `top_value`."""
    contributions = F.zip_with(
        "scaled", "center", lambda x, mean: (x - mean) * (x - mean)
    )
    top_dim = (F.array_position(contributions, F.array_max(contributions)) - 1).cast(
        "int"
    )
    top_share = F.try_divide(F.array_max(contributions), "score")
    top_value = F.col("features")[top_dim]
    return scored.withColumns(
        {"top_dim": top_dim, "top_share": top_share, "top_value": top_value}
    )


def with_silhouette_scores(df: DataFrame, centers: Centers) -> DataFrame:
    """Add `cluster_id` and each point's `silhouette`, null if only one cluster has points.

    The mean squared distance from a point to a cluster's members equals its squared distance to the
    centroid plus the cluster's `spread`, so no pairwise distances are needed. Appending
    `sqrt(spread)` as an extra coordinate reduces finding the closest other cluster to a
    nearest-neighbour search.
    """
    dims = centers.dims
    assigned = assign_clusters(df, centers)
    clusters = collect_or_raise(
        compute_group_centers(assigned, BY_CLUSTER, dims), "clusters"
    )
    if clusters.num_rows < 2:
        return assigned.withColumn("silhouette", F.lit(None).cast("double"))

    means = to_matrix(clusters["center"], dims)
    spreads = clusters["spread"].to_numpy()
    augmented_means = to_list_array(np.column_stack([means, np.sqrt(spreads)]))
    targets = pa.table({"target_id": clusters["cluster_id"], "scaled": augmented_means})
    points = assigned.withColumn("scaled", F.array_append("scaled", 0.0))
    points = find_neighbors_by_broadcast(points, targets, dims + 1, count=2)
    points = broadcast_lookup(points, clusters, BY_CLUSTER)

    mean_dist = squared_distance("scaled", "center", dims) + F.col("spread")
    intra_dist = F.try_divide(mean_dist * F.col("size"), F.col("size") - 1)
    inter_dist = F.expr("distances[if(neighbor_ids[0] = cluster_id, 1, 0)]")
    silhouette = F.coalesce(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
        F.lit(0.0),
    )
    points = points.withColumns(
        {"silhouette": silhouette, "scaled": F.slice("scaled", 1, dims)}
    )
    return points.select(*assigned.columns, "silhouette")


def silhouette_by_cluster(df: DataFrame, centers: Centers) -> DataFrame:
    """Return each non-empty cluster's `size` and mean `silhouette`, and the `overall` mean."""
    clusters = with_silhouette_scores(df, centers).groupBy("cluster_id")
    clusters = clusters.agg(
        F.count("*").alias("size"), F.avg("silhouette").alias("silhouette")
    )
    table = collect_or_raise(clusters, "clusters")
    overall = None
    if table.num_rows > 1:
        overall = float(np.average(table["silhouette"], weights=table["size"]))
    clusters = df.sparkSession.createDataFrame(table)
    return clusters.withColumn("overall", F.lit(overall).cast("double"))


def compute_cluster_drift(
    history_df: DataFrame, new_df: DataFrame, centers: Centers
) -> DataFrame:
    """Compare historical and new scaled points per cluster: counts, shares and centroid `shift`."""
    combined = history_df.select("scaled", F.lit(False).alias("is_new"))
    combined = combined.union(new_df.select("scaled", F.lit(True)))
    groups = compute_group_centers(
        assign_clusters(combined, centers), ["cluster_id", "is_new"], centers.dims
    )
    groups = collect_or_raise(groups.drop("spread"), "clusters")

    indices = groups["is_new"].to_numpy().astype(int), centers.slots_of(groups)
    sizes = np.zeros((2, len(centers)), np.int64)
    sizes[indices] = groups["size"].to_numpy()
    means = np.full((2, len(centers), centers.dims), np.nan)
    means[indices] = to_matrix(groups["center"], centers.dims)
    shares = [counts / (counts.sum() or np.nan) for counts in sizes]
    table = centers.table(
        n_history=sizes[0],
        n_new=sizes[1],
        history_share=shares[0],
        new_share=shares[1],
        shift=np.square(means[1] - means[0]).sum(1),
    )
    return history_df.sparkSession.createDataFrame(table)


def sweep_factors(df: DataFrame, factors: Sequence[float]) -> DataFrame:
    """Count outliers and the clusters containing them for each rule and factor, in one pass."""
    param_grid = [(rule, float(factor)) for rule in RULES for factor in factors]
    counts = (
        F.count_if(exceeds_threshold(RULES[rule](factor)))
        for rule, factor in param_grid
    )
    clusters = df.groupBy("cluster_id").agg(F.array(*counts).alias("counts"))
    totals = (
        {
            "rule": F.lit(rule),
            "factor": F.lit(factor),
            "n_outliers": F.expr(f"zeroifnull(sum(counts[{index}]))"),
            "n_clusters": F.expr(f"count_if(counts[{index}] > 0)"),
        }
        for index, (rule, factor) in enumerate(param_grid)
    )
    return compute_summary_rows(clusters, totals)


def build_density_grid(flagged: DataFrame, cells: int) -> DataFrame:
    """Count the points and outliers in each non-empty cell of a square grid on the scaled plane."""
    cell_x, cell_y = (
        F.least(F.floor(F.col("scaled")[axis] * cells), F.lit(cells - 1))
        .cast("int")
        .alias(name)
        for axis, name in enumerate(("cell_x", "cell_y"))
    )
    counts = F.count("*").alias("n_points"), F.count_if("is_outlier").alias(
        "n_outliers"
    )
    return flagged.groupBy(cell_x, cell_y).agg(*counts)
