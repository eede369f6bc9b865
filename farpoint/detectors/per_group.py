"""Per-group centroid outlier detection, with separate scaling, fit and settings for each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.defaults import CENTROID_K, SEED, SIGMA_FACTOR
from farpoint.functions.columns import is_finite
from farpoint.functions.rules import sigma_limit
from farpoint.operators import grouped_kmeans
from farpoint.operators.features import filter_valid_points
from farpoint.operators.lookup import join_group_lookup
from farpoint.operators.scaling import scaled_value
from farpoint.operators.statistics import flag
from farpoint.sources.workspace import checkpoint

_RESULT_COLUMNS = (
    "id",
    "group",
    "k",
    "factor",
    "cluster_id",
    "center",
    "score",
    "score_mean",
    "score_std",
)


def detect_outliers_per_group(
    df: DataFrame,
    settings_df: DataFrame,
    id_col: str,
    group_col: str,
    columns: Sequence[str] = ("x", "y"),
    k: int = CENTROID_K,
    factor: float = SIGMA_FACTOR,
    seed: int = SEED,
) -> DataFrame:
    """Run the centroid detector within each non-null group.

    `settings_df` has at most one row of `k` and `factor` per group. Settings that are missing or
    not positive and finite default to the arguments of the same name. Returns the id, the group,
    the settings used, `cluster_id`, `center`, the score columns and `is_outlier`.

    Group sizes are computed first. Each small group is then processed by a single task after one
    shuffle, while large groups are partitioned across multiple tasks.
    """
    dims = len(columns)
    points_df = filter_valid_points(df.filter(F.col(group_col).isNotNull()), columns)
    points_df = points_df.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), "features"
    )
    settings_df = settings_df.select(
        F.col(group_col).alias("group"), F.col("k").cast("int"), "factor"
    )
    setting_exprs = {
        "k": _positive_or_default("k", k),
        "factor": _positive_or_default("factor", float(factor)),
    }
    bound_exprs = {
        f"{agg}_{axis}": F.expr(f"{agg}(features[{axis}])")
        for agg in ("min", "max")
        for axis in range(dims)
    }

    large_groups = points_df.groupBy("group")
    large_groups = large_groups.agg(
        F.count("*").alias("size"),
        *(expr.alias(name) for name, expr in bound_exprs.items()),
    )
    large_groups = large_groups.filter(F.col("size") > grouped_kmeans.SLICE_ROWS)
    large_groups = checkpoint(
        large_groups.join(settings_df, "group", "left").withColumns(setting_exprs)
    )
    max_group_size = large_groups.agg(F.max("size")).first()[0]
    joined_df = join_group_lookup(points_df, large_groups, ["group"])

    small_df = (
        joined_df.filter("size IS NULL")
        .select(*points_df.columns)
        .join(settings_df, "group", "left")
    )
    window_bounds = {
        name: expr.over(Window.partitionBy("group"))
        for name, expr in bound_exprs.items()
    }
    small_df = small_df.withColumns(setting_exprs | window_bounds).select(
        "id", "group", *setting_exprs, _scaled(dims)
    )
    scored_df = grouped_kmeans.fit_small_groups(small_df, dims, seed).select(
        *_RESULT_COLUMNS
    )
    if max_group_size:
        large_df = joined_df.filter("size IS NOT NULL").select(
            "id", "group", "size", "k", _scaled(dims)
        )
        large_df = grouped_kmeans.fit_large_groups(large_df, max_group_size, dims, seed)
        scored_df = scored_df.union(
            join_group_lookup(large_df, large_groups, ["group"]).select(
                *_RESULT_COLUMNS
            )
        )

    flagged_df = flag(scored_df, sigma_limit(F.col("factor")))
    return flagged_df.withColumnsRenamed({"id": id_col, "group": group_col})


def _positive_or_default(name: str, default: float) -> Column:
    setting = F.col(name)
    return F.when((setting > 0) & is_finite(setting), setting).otherwise(default)


def _scaled(dims: int) -> Column:
    axes = (
        (F.col("features")[i], F.col(f"min_{i}"), F.col(f"max_{i}"))
        for i in range(dims)
    )
    return F.array(*(scaled_value(*axis) for axis in axes)).alias("scaled")
