"""Handle micro-clusters: clusters so small that their own centre would mask them as outliers."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.defaults import SMALL_CLUSTER_DIVISOR
from farpoint.functions.arrays import group_indices_by_value, to_matrix
from farpoint.functions.nearest import find_nearest, find_k_nearest
from farpoint.operators.cell_join import Candidates, join_nearest_with_reassignment
from farpoint.operators.centers import (
    Centers,
    assign_clusters,
    count_members,
    with_struct_fields,
)
from farpoint.operators.lookup import collect_or_raise, collect_if_within_limit
from farpoint.sources.workspace import checkpoint


@dataclass(frozen=True, eq=False)
class Census:
    """Cluster sizes by nearest centre, and the size below which a cluster is a micro-cluster."""

    centers: Centers
    sizes: np.ndarray
    min_size: int

    @classmethod
    def of(
        cls,
        centers: Centers,
        sizes: np.ndarray,
        k: int,
        divisor: int = SMALL_CLUSTER_DIVISOR,
    ) -> "Census":
        """Build from precomputed cluster sizes; `k` is the requested number of clusters."""
        return cls(centers, sizes, int(sizes.sum()) // (divisor * k))

    @classmethod
    def take(
        cls, df: DataFrame, centers: Centers, divisor: int = SMALL_CLUSTER_DIVISOR
    ) -> "Census":
        """Compute cluster sizes from the scaled rows in one pass."""
        sizes = count_members(assign_clusters(df, centers), centers)
        return cls.of(centers, sizes, len(centers), divisor)

    @property
    def is_micro(self) -> np.ndarray:
        return self.sizes < self.min_size

    @property
    def micro_ids(self) -> list[int]:
        return self.centers.ids[self.is_micro].tolist()

    @cached_property
    def candidates(self) -> Candidates | None:
        return Candidates.find(self.centers.ids, self.centers.positions, self.micro_ids)


def assign_with_reassignment(df: DataFrame, census: Census) -> DataFrame:
    """Assign points, and move the members of micro-clusters to their nearest other centre.

    Adds `initial_cluster_id`, the final `cluster_id`, and the distance to the latter as `score`.
    Any differently placed centre can receive points, so two micro-clusters may swap members.
    """
    if census.candidates:
        return join_nearest_with_reassignment(df, census.candidates, census.micro_ids)
    return with_struct_fields(df, _final_center_expr(census))


def dissolve_micro_clusters(df: DataFrame, census: Census) -> Centers:
    """Repeatedly remove the smallest micro-cluster until none is left; return the remaining centres.

    Remaining clusters never shrink, so only members of the initial micro-clusters are reassigned.
    One pass counts these by their ordered fallback centres, and the removals use those counts.
    """
    centers = census.centers
    is_active = np.ones(len(census.centers), bool)
    if not census.is_micro.any():
        return centers
    count_reassigned = _make_reassignment_counter(_count_routes(df, census))
    sizes = census.sizes
    base_sizes = np.where(census.is_micro, 0, census.sizes)
    while len(micro_indices := np.flatnonzero(is_active & (sizes < census.min_size))):
        is_active[micro_indices[sizes[micro_indices].argmin()]] = False
        sizes = base_sizes + count_reassigned(is_active)
    return Centers(centers.ids[is_active], centers.positions[is_active])


def _final_center_expr(census: Census) -> Column:
    centers = census.centers
    is_micro = census.is_micro
    ids = centers.ids
    id_type = centers.id_type
    positions = centers.positions
    dims = centers.dims

    @F.arrow_udf(f"initial_cluster_id {id_type}, cluster_id {id_type}, score double")
    def find_final_center(scaled: pa.Array) -> pa.Array:
        points = to_matrix(scaled, dims)
        initial, distances = find_nearest(points, positions)
        final = initial.copy()
        to_reassign = np.flatnonzero(is_micro[initial])
        for center_index, group_indices in group_indices_by_value(initial[to_reassign]):
            members = to_reassign[group_indices]
            candidates = np.flatnonzero((positions != positions[center_index]).any(1))
            if len(candidates):
                nearest, distances[members] = find_nearest(
                    points[members], positions[candidates]
                )
                final[members] = candidates[nearest]
        names = ["initial_cluster_id", "cluster_id", "score"]
        return pa.StructArray.from_arrays([ids[initial], ids[final], distances], names)

    return find_final_center.asNondeterministic()("scaled")


def _count_routes(df: DataFrame, census: Census) -> DataFrame:
    """Count micro-cluster members by `route`: nearest centre indices, up to the first non-micro one."""
    centers = census.centers
    is_micro = census.is_micro
    positions, dims = centers.positions, centers.dims

    @F.arrow_udf("array<long>")
    def find_fallback_centers(scaled: pa.Array) -> pa.Array:
        indices, _ = find_k_nearest(
            to_matrix(scaled, dims), positions, int(is_micro.sum()) + 1
        )
        lengths = is_micro[indices].argmin(1) + 1
        flat_indices = indices[np.arange(indices.shape[1]) < lengths[:, None]]
        return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), flat_indices)

    members_df = assign_clusters(df, centers).filter(
        F.col("cluster_id").isin(census.micro_ids)
    )
    return (
        members_df.select(find_fallback_centers("scaled").alias("route"))
        .groupBy("route")
        .count()
    )


def _make_reassignment_counter(
    routes_df: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that counts micro-cluster members by their nearest active centre."""
    table = collect_if_within_limit(routes_df)
    if table is None:
        routes_df = checkpoint(routes_df)

    def count_on_driver(is_active: np.ndarray) -> np.ndarray:
        indices = pc.list_flatten(table["route"]).to_numpy()
        parent_indices = pc.list_parent_indices(table["route"]).to_numpy()
        _, first = np.unique(parent_indices[is_active[indices]], return_index=True)
        return np.bincount(
            indices[is_active[indices]][first],
            table["count"].to_numpy(),
            len(is_active),
        )

    def count_distributed(is_active: np.ndarray) -> np.ndarray:
        center_index = F.array_except("route", F.lit(np.flatnonzero(~is_active)))[
            0
        ].alias("slot")
        counts = collect_or_raise(
            routes_df.groupBy(center_index).agg(F.sum("count").alias("count")),
            "clusters",
        )
        return np.bincount(
            counts["slot"].to_numpy(), counts["count"].to_numpy(), len(is_active)
        )

    return count_distributed if table is None else count_on_driver
