"""A k-nearest-neighbour join for target sets that are too large to broadcast.

Space is partitioned into tiles with similar row counts. Each row first searches its own tile,
which gives an upper bound on its search radius, and then all other tiles within that radius. In 2D
most rows need no cross-tile search, and only targets near a tile boundary are shuffled again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from farpoint.functions.arrays import to_list_array, to_matrix
from farpoint.functions.nearest import find_k_nearest
from farpoint.operators.lookup import broadcast_if_small, join_group_lookup
from farpoint.operators.ranking import top_n_per_group
from farpoint.operators.scaling import ScaledPoints
from farpoint.operators.tile_map import TileMap, count_rows_per_tile
from farpoint.sources.workspace import checkpoint

_NEIGHBOR_COLUMNS = ("distances", "neighbor_ids")
_NEIGHBOR_SCHEMA = "neighbor_ids array<long>, distances array<double>"


def as_targets(df: DataFrame, id_col: str, *extra_cols: str) -> DataFrame:
    """Convert scaled rows to search targets. `target_id` is the ID, hashed if not an integer."""
    is_integer = isinstance(df.schema[id_col].dataType, IntegralType)
    target_id = F.col(id_col).cast("long") if is_integer else F.xxhash64(id_col)
    return df.select(target_id.alias("target_id"), "scaled", *extra_cols)


def find_neighbors_by_tile(
    df: DataFrame, targets_df: DataFrame, id_col: str, dims: int, count: int
) -> DataFrame:
    """Add the `neighbor_ids` and `distances` of each row's exact `count` nearest targets."""
    targets_df = checkpoint(as_targets(targets_df, "target_id"))
    tiles = TileMap.plan(targets_df, targets_df.count(), dims, count)
    search = _TiledSearch(tiles, id_col, count, slack=1.0)
    df = checkpoint(tiles.place(df, id_col))
    targets_df = tiles.place(targets_df, "target_id")
    targets_df = search.in_normal_tiles(targets_df).union(
        search.in_overfull_tiles(targets_df)
    )
    return search.abroad(
        search.at_home(df, tiles.crowded(count_rows_per_tile(df)), targets_df),
        targets_df,
    )


def find_all_neighbors(
    points: ScaledPoints, id_col: str, count: int, slack: float = 1.0
) -> DataFrame:
    """Find each point's `count` nearest neighbours among all points, including itself.

    Returns `id_col`, `scaled`, `neighbor_ids` and `distances`. The search is exact when `slack` is
    1. Larger values limit it to the tiles within `1 / slack` of a point's squared search radius.
    """
    df = points.rows.select(id_col, "scaled")
    bounds = points.bounds
    tiles = TileMap.plan(as_targets(df, id_col), bounds.count, bounds.dims, count)
    search = _TiledSearch(tiles, id_col, count, slack)
    df = tiles.place(df, id_col)
    # Rows in a normal tile also serve as its targets, which avoids shuffling them twice.
    pruned_df = search.in_overfull_tiles(as_targets(df, id_col, "_tile", "_depth"))
    local_neighbors_df = search.at_home(df, tiles.overfull, pruned_df)
    targets_df = search.in_normal_tiles(
        as_targets(local_neighbors_df, id_col, "_tile", "_depth")
    )
    return search.abroad(local_neighbors_df, targets_df.union(pruned_df))


@dataclass(frozen=True)
class _TiledSearch:
    tiles: TileMap
    id_col: str
    count: int
    slack: float

    def in_normal_tiles(self, targets_df: DataFrame) -> DataFrame:
        if self.tiles.overfull is None:
            return targets_df
        return self._marked(targets_df).filter("_load IS NULL").drop("_load")

    def in_overfull_tiles(self, targets_df: DataFrame) -> DataFrame:
        """Return targets in overfull tiles, dropping duplicates that cannot be among the nearest."""
        if self.tiles.overfull is None:
            return targets_df.limit(0)
        overfull_df = self._marked(targets_df).filter("_load IS NOT NULL")
        order_by = [F.col("target_id")]
        pruned_df = top_n_per_group(
            overfull_df, ["scaled"], order_by, self.count, "_rank"
        )
        return checkpoint(pruned_df.drop("_rank", "_load"))

    def at_home(
        self, df: DataFrame, skewed_tiles_df: DataFrame | None, targets_df: DataFrame
    ) -> DataFrame:
        """Add each row's nearest neighbours within its own tile."""
        return checkpoint(self._search(df, skewed_tiles_df, targets_df, is_home=True))

    def abroad(self, local_neighbors_df: DataFrame, targets_df: DataFrame) -> DataFrame:
        """Search other tiles within each row's radius and keep the nearest neighbours overall."""
        radius = F.array_max("distances")
        # Duplicate points share a tile, so a row with radius 0 needs no cross-tile search.
        crosses_boundary = F.coalesce(
            (radius > 0) & (radius / self.slack >= F.col("_depth")), F.lit(False)
        )
        resolved_df = local_neighbors_df.filter(~crosses_boundary)
        unresolved_df = local_neighbors_df.filter(crosses_boundary)
        radius_cols = radius.alias("_radius"), (radius / self.slack).alias("_reach")
        probes_df = unresolved_df.select(self.id_col, "scaled", "_tile", *radius_cols)
        probes_df = checkpoint(self.tiles.visits(probes_df, self.id_col).drop("_reach"))

        # Targets farther from the tile boundary than the largest search radius can never match.
        tile_stats_df = broadcast_if_small(
            count_rows_per_tile(probes_df, F.max("_radius").alias("_farthest"))
        )
        targets_df = targets_df.join(tile_stats_df, "_tile").filter(
            "_depth <= _farthest"
        )
        matches_df = self._search(
            probes_df, self.tiles.crowded(tile_stats_df), targets_df, is_home=False
        )
        closer_df = matches_df.filter(
            F.array_min("distances") <= F.col("_radius")
        ).groupBy(self.id_col)
        closer_df = closer_df.agg(
            F.flatten(F.collect_list(F.arrays_zip(*_NEIGHBOR_COLUMNS))).alias("_better")
        )

        candidates = F.concat(
            F.arrays_zip(*_NEIGHBOR_COLUMNS), F.coalesce("_better", F.array())
        )
        nearest = F.slice(F.sort_array(candidates), 1, self.count)
        merged_df = unresolved_df.join(closer_df, self.id_col, "left")
        merged_df = merged_df.withColumns(
            {name: nearest[name] for name in _NEIGHBOR_COLUMNS}
        ).drop("_better")
        return resolved_df.unionByName(merged_df).drop("_tile", "_depth")

    def _marked(self, targets_df: DataFrame) -> DataFrame:
        return join_group_lookup(targets_df, self.tiles.overfull, ["_tile"], "_load")

    def _search(
        self,
        df: DataFrame,
        skewed_tiles_df: DataFrame | None,
        targets_df: DataFrame,
        is_home: bool,
    ) -> DataFrame:
        """Find each row's nearest targets in the tile given by its `_tile` column."""
        id_col = self.id_col
        dims = self.tiles.dims
        count = self.count
        slack = self.slack

        def search_tile(queries: pa.Table, tile_targets: pa.Table) -> dict:
            if is_home and not tile_targets.num_rows:
                tile_targets = pa.table(
                    {"target_id": queries[id_col], "position": queries["scaled"]}
                )
            points = to_matrix(queries["scaled"], dims)
            tile_targets = tile_targets.sort_by("target_id")
            indices, distances = find_k_nearest(
                points, to_matrix(tile_targets["position"], dims), count, slack
            )
            ids = tile_targets["target_id"].to_numpy().astype(np.int64)[indices]
            return {
                "neighbor_ids": to_list_array(ids),
                "distances": to_list_array(distances),
            }

        targets_df = targets_df.selectExpr("_tile", "target_id", "scaled position")
        return self.tiles.per_tile(
            df, id_col, skewed_tiles_df, targets_df, search_tile, _NEIGHBOR_SCHEMA
        )
