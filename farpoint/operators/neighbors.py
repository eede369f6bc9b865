"""k-nearest-neighbour (kNN) scoring: a point's mean distance to its nearest targets.

Targets are a table of `target_id` and `scaled`: a sample, supplied landmarks, or the points
themselves. The nearest target is always skipped, because it may be the point itself.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.defaults import NEIGHBORS, SKIPPED_NEIGHBORS
from farpoint.functions.arrays import to_list_array, to_matrix
from farpoint.functions.nearest import find_k_nearest
from farpoint.functions.shortlists import Shortlists
from farpoint.operators.centers import Centers, with_struct_fields
from farpoint.operators.lookup import broadcast_lookup, collect_if_within_limit
from farpoint.operators.scaling import ScaledPoints
from farpoint.operators.statistics import BY_CLUSTER
from farpoint.operators.tiled_search import find_all_neighbors, find_neighbors_by_tile
from farpoint.sources.workspace import checkpoint

# In 12 dimensions, little of a ball's volume lies beyond a plane a quarter radius from its centre.
APPROXIMATE_SLACK = 16.0

# Coordinate offset between clusters, larger than any distance between scaled points.
_CLUSTER_SEPARATION = 1e100


def find_nearest_neighbors(
    df: DataFrame,
    targets_df: DataFrame,
    id_col: str,
    dims: int,
    count: int = SKIPPED_NEIGHBORS + NEIGHBORS,
) -> DataFrame:
    """Add the `neighbor_ids` and `distances` of each row's nearest targets; ties go to lower ids.

    Small target sets are broadcast and larger ones are joined by tile, with identical results.
    """
    table = collect_if_within_limit(targets_df.select("target_id", "scaled"))
    if table is None:
        return find_neighbors_by_tile(df, targets_df, id_col, dims, count)
    return find_neighbors_by_broadcast(df, table, dims, count)


def find_neighbors_by_broadcast(
    df: DataFrame,
    targets: pa.Table,
    dims: int,
    count: int = SKIPPED_NEIGHBORS + NEIGHBORS,
) -> DataFrame:
    """Like `find_nearest_neighbors`, for collected targets. Needs no shuffle, so supports streaming."""
    targets = targets.sort_by("target_id")
    ids = targets["target_id"].to_numpy()
    positions = to_matrix(targets["scaled"], dims)

    @F.arrow_udf("neighbor_ids array<long>, distances array<double>")
    def find_neighbors(scaled: pa.Array) -> pa.Array:
        indices, distances = find_k_nearest(to_matrix(scaled, dims), positions, count)
        columns = [
            to_list_array(ids[indices].astype(np.int64)),
            to_list_array(distances),
        ]
        return pa.StructArray.from_arrays(columns, ["neighbor_ids", "distances"])

    return with_struct_fields(df, find_neighbors.asNondeterministic()("scaled"))


def neighbor_score(
    skip: int = SKIPPED_NEIGHBORS, num_neighbors: int = NEIGHBORS
) -> Column:
    """Average up to `num_neighbors` of the `distances` after the first `skip`; null if none remain."""
    terms = (
        f"coalesce(get(distances, {rank}), 0D)"
        for rank in range(skip, skip + num_neighbors)
    )
    count_sql = f"least(greatest(size(distances) - {skip}, 0), {num_neighbors})"
    return F.expr(f"try_divide({' + '.join(terms)}, {count_sql})")


def with_neighbor_score(
    neighbors_df: DataFrame,
    skip: int = SKIPPED_NEIGHBORS,
    num_neighbors: int = NEIGHBORS,
) -> DataFrame:
    """Replace `neighbor_ids` and `distances` with the kNN `score`."""
    scored_df = neighbors_df.withColumn("score", neighbor_score(skip, num_neighbors))
    return scored_df.drop("neighbor_ids", "distances")


def knn_score(
    df: DataFrame,
    targets_df: DataFrame,
    id_col: str,
    dims: int,
    skip: int = SKIPPED_NEIGHBORS,
    num_neighbors: int = NEIGHBORS,
) -> DataFrame:
    """Set `score` to each row's kNN score against all targets."""
    neighbors_df = find_nearest_neighbors(
        df, targets_df, id_col, dims, skip + num_neighbors
    )
    return with_neighbor_score(neighbors_df, skip, num_neighbors)


def with_knn_scores(
    df: DataFrame,
    targets_df: DataFrame,
    num_sets: int,
    id_col: str,
    dims: int,
    max_ranks: Sequence[int],
) -> DataFrame:
    """Add `scores`: one kNN score per target set and cutoff in `max_ranks`, in that order.

    Each target has a `target_set` in `[0, num_sets)`. If the targets are small enough to collect,
    one UDF call per batch searches all sets using precomputed candidate lists. The result is cheap
    to reuse: that search costs less than persisting its scores, and larger ones are checkpointed.
    """
    table = collect_if_within_limit(targets_df)
    count = max(max_ranks)
    if table is None:
        df = df.withColumn("scores", F.array().cast("array<double>"))
        scores = F.array(
            *(
                neighbor_score(SKIPPED_NEIGHBORS, rank - SKIPPED_NEIGHBORS)
                for rank in max_ranks
            )
        )
        for set_id in range(num_sets):
            target_set_df = targets_df.where(F.col("target_set") == set_id)
            df = find_nearest_neighbors(df, target_set_df, id_col, dims, count)
            df = df.withColumn("scores", F.concat("scores", scores))
            df = df.drop("neighbor_ids", "distances")
        return checkpoint(df)

    positions = to_matrix(table["scaled"], dims)
    set_ids = table["target_set"].to_numpy()
    shortlists = Shortlists.plan(
        [positions[set_ids == set_id] for set_id in range(num_sets)], count
    )

    @F.arrow_udf("array<double>")
    def compute_scores(scaled: pa.Array) -> pa.Array:
        points, means = to_matrix(scaled, dims), []
        for distances in shortlists.distances(points):
            for selected in (
                distances[:, SKIPPED_NEIGHBORS:rank].T for rank in max_ranks
            ):
                means.append(
                    sum(selected) / len(selected)
                    if len(selected)
                    else np.full(len(points), np.nan)
                )
        values = pa.array(np.column_stack(means).ravel(), from_pandas=True)
        return pa.ListArray.from_arrays(np.arange(len(points) + 1) * len(means), values)

    return df.withColumn("scores", compute_scores.asNondeterministic()("scaled"))


def with_cluster_knn_score(
    df: DataFrame, targets_df: DataFrame, id_col: str, centers: Centers
) -> DataFrame:
    """Set `score` to each row's kNN score against the targets with the same `cluster_id`.

    Clusters are offset along an extra dimension, so both the broadcast and the tiled search return
    a target from another cluster only after exhausting those in the row's own cluster.
    """
    offsets = centers.table(_offset=np.arange(len(centers)) * _CLUSTER_SEPARATION)

    def append_cluster_offset(points_df: DataFrame) -> DataFrame:
        points_df = broadcast_lookup(points_df, offsets, BY_CLUSTER)
        return points_df.withColumn(
            "scaled", F.concat("scaled", F.array("_offset"))
        ).drop("_offset")

    neighbors_df = find_nearest_neighbors(
        append_cluster_offset(df),
        append_cluster_offset(targets_df),
        id_col,
        centers.dims + 1,
    )
    cluster_distances = F.filter(
        "distances", lambda distance: distance < _CLUSTER_SEPARATION**2 / 2
    )
    restored_columns = {
        "distances": cluster_distances,
        "scaled": F.slice("scaled", 1, centers.dims),
    }
    return with_neighbor_score(neighbors_df.withColumns(restored_columns))


def find_neighbors_excluding_self(
    points: ScaledPoints,
    id_col: str,
    num_neighbors: int = NEIGHBORS,
    slack: float = 1.0,
) -> DataFrame:
    """Return each point's `neighbor_ids`, excluding itself, with their mean distance as `score`.

    The result is exact when `slack` is 1. In high dimensions `APPROXIMATE_SLACK` is several times
    faster with little loss of recall; distances to the returned neighbours are always exact.
    """
    neighbors_df = find_all_neighbors(points, id_col, num_neighbors + 1, slack)
    # The first distance is 0 whether it belongs to the point or to a duplicate with a lower id.
    neighbor_ids = F.slice(
        F.array_remove("neighbor_ids", F.col(id_col).cast("long")), 1, num_neighbors
    )
    score = neighbor_score(1, num_neighbors)
    return neighbors_df.select(
        id_col, neighbor_ids.alias("neighbor_ids"), score.alias("score")
    )
