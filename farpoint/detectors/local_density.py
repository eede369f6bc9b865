"""Local outlier factor (LOF; Breunig et al., 2000): an alternative detector without clustering.

Neighbor pairs are only materialized within tasks. The space is partitioned into tiles, and a single
pass finalizes every point whose LOF is independent of other tiles. Boundary positions then query
the surrounding tiles once per metric, and the partial results are aggregated.

Each step appends only its own results to a shared table. Later steps filter it by `known` (the last
completed step) and by `role`: `rim` for a boundary position, `inner` for an interior one, or `visit`
for a query against a tile other than its `home` tile. Similar rows are stored together so that
Parquet can skip pages that don't match the filter.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.functions.arrays import to_list_array, to_matrix
from farpoint.functions.density import (
    FACTOR,
    NOTHING,
    RADIUS,
    REACH,
    TIE_RATIO,
    compute_tile_metrics,
    find_neighbors_in_radius,
)
from farpoint.functions.nearest import find_k_nearest
from farpoint.operators.lookup import join_group_lookup
from farpoint.operators.scaling import ScaledPoints
from farpoint.operators.tile_map import MIN_TILE_ROWS, TileMap, count_rows_per_tile
from farpoint.operators.tiled_search import as_targets
from farpoint.sources.workspace import (
    checkpoint,
    create_scratch_folder,
    materialize_as_parquet,
)

_METRICS_SCHEMA = (
    "radius double, n_neighbors long, reach double, lof double, "
    "known long, is_needed boolean, is_first boolean"
)
_POSITIONS_SCHEMA = (
    "scaled array<double>, _tile long, home long, radius double, n_neighbors long, reach double, "
    "is_first boolean, role string, known long"
)

# Columns each step needs besides the coordinates, for query positions and for tile members.
_QUERY_COLUMNS_BY_STEP = {
    RADIUS: ("home", "radius"),
    REACH: ("home", "radius"),
    FACTOR: ("radius", "n_neighbors", "reach"),
}
_MEMBER_COLUMNS_BY_STEP = {RADIUS: (), REACH: ("radius",), FACTOR: ("reach",)}

# A default-sized Parquet page would hold a whole tile, which would prevent page skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": MIN_TILE_ROWS // 4}


def local_outlier_factors(
    points: ScaledPoints, id_col: str, neighbors: int = 20
) -> DataFrame:
    """Compute each point's LOF by comparing its local density with that of its neighbors.

    Duplicate points count as a single position. A position's `radius` (k-distance) is the Euclidean
    distance to its `neighbors`-th nearest other position, or to the farthest if there are fewer.
    `n_neighbors` counts the positions within that radius. Its `reach` is the mean reachability
    distance, max(distance, neighbor's radius), over those neighbors. `lof` is the mean ratio of its
    `reach` to theirs, and is about 1 inside a cluster of any density. If there is only one
    position, `radius` and `lof` are null.

    `id_col` must hold unique integers. Returns `id_col`, `radius`, `n_neighbors` and `lof` for
    every point.
    """
    df = points.rows.select(F.col(id_col).alias("id"), "scaled")
    bounds = points.bounds
    tiles = TileMap.plan(as_targets(df, "id"), bounds.count, bounds.dims, neighbors + 1)
    spark = df.sparkSession
    calculator = _LofCalculator(
        spark, tiles, neighbors, create_scratch_folder(spark, "densities")
    )
    df = tiles.place(df, "id")
    radius = F.when(F.col("n_neighbors") > 0, F.col("radius")).alias("radius")
    output_cols = F.col("id").alias(id_col), radius, "n_neighbors", "lof"
    if tiles.overfull is None:
        return calculator.measure(df).select(*output_cols)

    # Deduplicate oversized tiles to one row per position, with the duplicate count in `size`.
    df = join_group_lookup(df, tiles.overfull, ["_tile"], "_load")
    normal_df = df.where("_load IS NULL").drop("_load")
    oversized_df = df.where("_load IS NOT NULL")
    deduped_df = oversized_df.groupBy("scaled", "_tile", "_depth").agg(
        F.count("*").alias("size")
    )
    metrics_df = calculator.measure(
        normal_df.unionByName(deduped_df, allowMissingColumns=True)
    )
    lookup_df = metrics_df.where("size > 0").select(
        "scaled", "size", "radius", "n_neighbors", "lof"
    )
    expanded_df = join_group_lookup(
        oversized_df.select("id", "scaled"), lookup_df, ["scaled"]
    )
    return (
        metrics_df.where("size IS NULL")
        .select(*output_cols)
        .union(expanded_df.select(*output_cols))
    )


@dataclass(frozen=True)
class _LofCalculator:
    spark: SparkSession
    tiles: TileMap
    neighbors: int
    folder: str

    def measure(self, tiled_df: DataFrame) -> DataFrame:
        """Add the final `radius`, `n_neighbors` and `lof` to rows with a `_tile` and `_depth`."""
        role = F.when(F.col("is_needed"), "rim").otherwise("inner")
        df = self._at_home(tiled_df).withColumns({"role": role, "home": F.col("_tile")})
        df = self._store("tiles", df.drop("is_needed"))
        queries_df = self._store("visits", _marked(self._abroad(df), NOTHING, "visit"))
        tile_loads_df = checkpoint(
            count_rows_per_tile(queries_df, F.max("_reach").alias("_farthest"))
        )
        skewed_tiles = self.tiles.crowded(tile_loads_df)
        # Prune interior positions that lie deeper in the tile than any query's search radius.
        interior_df = join_group_lookup(
            df.where("role = 'inner'"), tile_loads_df, ["_tile"], "_load"
        )
        candidates_df = self._wanted(
            queries_df, skewed_tiles, interior_df.where("_depth <= _farthest")
        )
        self._store("wanted", _marked(candidates_df, FACTOR, "rim"))

        role = F.when(F.col("_tile") == F.col("home"), "rim").otherwise("visit")
        self._store("radii", _marked(self._radii(skewed_tiles), RADIUS, role))
        self._store("reaches", _marked(self._reaches(skewed_tiles), REACH, "rim"))
        is_finished = F.col("known") == FACTOR
        remaining_df = _update_metrics(
            df.where(~is_finished), self._factors(skewed_tiles)
        )
        if self.tiles.overfull is not None:
            # Materialize because the result is read twice: for deduplicated rows and for the rest.
            remaining_df = materialize_as_parquet(remaining_df, f"{self.folder}/rest")
        return df.where(is_finished).unionByName(remaining_df)

    def _store(self, step: str, df: DataFrame) -> DataFrame:
        """Write a step's rows as a partition of the positions table and read back that partition."""
        return materialize_as_parquet(
            df, f"{self.folder}/positions/step={step}", **_SMALL_PAGE_OPTIONS
        )

    def _stored(self) -> DataFrame:
        """Read the rows written by all steps so far."""
        return self.spark.read.schema(_POSITIONS_SCHEMA).parquet(
            f"{self.folder}/positions"
        )

    def _at_home(self, tiled_df: DataFrame) -> DataFrame:
        dims, neighbors = self.tiles.dims, self.neighbors

        def add_tile_metrics(tile: pa.Table) -> pa.Table:
            points = to_matrix(tile["scaled"], dims)
            depths = tile["_depth"].to_numpy()
            for name, values in compute_tile_metrics(points, depths, neighbors).items():
                tile = tile.append_column(name, pa.array(values, from_pandas=True))
            return tile.sort_by([("known", "ascending"), ("is_needed", "descending")])

        schema = StructType([*tiled_df.schema, *StructType.fromDDL(_METRICS_SCHEMA)])
        return tiled_df.groupBy("_tile").applyInArrow(add_tile_metrics, schema)

    def _wanted(
        self, queries_df: DataFrame, skewed_tiles: DataFrame | None, df: DataFrame
    ) -> DataFrame:
        """Return the positions in `df` that are candidate neighbors of a cross-tile query."""
        dims, neighbors = self.tiles.dims, self.neighbors

        def find_candidates(queries: pa.Table, members: pa.Table) -> dict:
            points = to_matrix(queries["scaled"], dims)
            targets = to_matrix(members["position"], dims)
            radii = queries["radius"].to_numpy()
            query_idx, neighbor_idx, _ = find_neighbors_in_radius(
                points, targets, radii, neighbors
            )
            # Deduplicate so that each matched position is emitted by only one query.
            neighbor_idx, first_idx = np.unique(neighbor_idx, return_index=True)
            end_offsets = np.bincount(query_idx[first_idx], None, len(points)).cumsum()
            matches = members.take(neighbor_idx[query_idx[first_idx].argsort()])
            matches = (
                matches.select(["position", "radius", "reach"])
                .to_struct_array()
                .combine_chunks()
            )
            return {
                "found": pa.ListArray.from_arrays(np.append(0, end_offsets), matches)
            }

        queries_df = queries_df.select("scaled", "_tile", "radius")
        members_df = _select_tile_members(df, "radius", "reach")
        added_schema = "found array<struct<position: array<double>, radius: double, reach: double>>"
        candidates_df = self.tiles.per_tile(
            queries_df,
            "scaled",
            skewed_tiles,
            members_df,
            find_candidates,
            added_schema,
        )
        candidates_df = candidates_df.select(
            "_tile", F.inline("found")
        ).withColumnRenamed("position", "scaled")
        # Duplicates can only occur when a skewed tile is split into multiple groups.
        return candidates_df if skewed_tiles is None else candidates_df.distinct()

    def _radii(self, skewed_tiles: DataFrame | None) -> DataFrame:
        """Return a row with the final `radius` for each tile where a position has neighbors."""
        dims, k = self.tiles.dims, self.neighbors + 1

        def find_nearest_distances(queries: pa.Table, members: pa.Table) -> dict:
            points = to_matrix(queries["scaled"], dims)
            targets = to_matrix(members["position"], dims)
            return {"squares": to_list_array(find_k_nearest(points, targets, k)[1])}

        distances_df = self._visit(
            RADIUS, skewed_tiles, find_nearest_distances, "squares array<double>"
        )
        sq_distances = F.filter(
            "squares", lambda sq_distance: sq_distance <= _squared_search_radius()
        )
        tile_distances = F.collect_list(
            F.struct("_tile", sq_distances.alias("squares"))
        ).alias("tiles")
        k_nearest = F.slice(F.sort_array(F.flatten("tiles.squares")), 1, k)
        radii_df = distances_df.groupBy("scaled", "home").agg(tile_distances)
        radii_df = radii_df.withColumn("radius", F.sqrt(F.array_max(k_nearest)))
        radii_df = radii_df.select("scaled", "home", "radius", F.inline("tiles"))
        return radii_df.where(F.array_min("squares") <= _squared_search_radius()).drop(
            "squares"
        )

    def _reaches(self, skewed_tiles: DataFrame | None) -> DataFrame:
        def compute_reachability(
            distances: np.ndarray, neighbor_idx: np.ndarray, members: pa.Table
        ) -> np.ndarray:
            return np.maximum(distances, members["radius"].to_numpy()[neighbor_idx])

        means_df = self._means(REACH, skewed_tiles, compute_reachability)
        return means_df.selectExpr(
            "scaled", "home _tile", "radius", "terms n_neighbors", "mean reach"
        )

    def _factors(self, skewed_tiles: DataFrame | None) -> DataFrame:
        def compute_density(
            _: np.ndarray, neighbor_idx: np.ndarray, members: pa.Table
        ) -> np.ndarray:
            reach_distances = members["reach"].to_numpy()[neighbor_idx]
            return 1 / np.where(reach_distances > 0, reach_distances, np.nan)

        means_df = self._means(FACTOR, skewed_tiles, compute_density)
        return means_df.selectExpr(
            "scaled", "radius", "n_neighbors", "reach * mean lof"
        )

    def _means(
        self, step: int, skewed_tiles: DataFrame | None, metric_fn: Callable
    ) -> DataFrame:
        """Average `metric_fn` over each position's neighbors, excluding NaN from `mean` and `terms`."""
        dims, neighbors = self.tiles.dims, self.neighbors

        def compute_partial_sums(queries: pa.Table, members: pa.Table) -> dict:
            points = to_matrix(queries["scaled"], dims)
            targets = to_matrix(members["position"], dims)
            radii = queries["radius"].to_numpy()
            query_idx, neighbor_idx, distances = find_neighbors_in_radius(
                points, targets, radii, neighbors
            )
            values = metric_fn(distances, neighbor_idx, members)
            query_idx = query_idx[~np.isnan(values)]
            values = values[~np.isnan(values)]
            totals = np.bincount(query_idx, values, len(points)).astype(float)
            return {"terms": np.bincount(query_idx, None, len(points)), "total": totals}

        partial_sums_df = self._visit(
            step, skewed_tiles, compute_partial_sums, "terms long, total double"
        )
        passthrough_cols = (
            F.max(name).alias(name) for name in _QUERY_COLUMNS_BY_STEP[step]
        )
        mean = F.try_divide(F.sum("total"), F.sum("terms")).alias("mean")
        return partial_sums_df.groupBy("scaled").agg(
            *passthrough_cols, F.sum("terms").alias("terms"), mean
        )

    def _visit(
        self,
        step: int,
        skewed_tiles: DataFrame | None,
        compute_fn: Callable,
        added_schema: str,
    ) -> DataFrame:
        """Apply `compute_fn` to pending positions and the boundary rows of tiles in their radius."""
        df = self._stored()
        queries_df = _filter_pending(df, step).select(
            "scaled", "_tile", *_QUERY_COLUMNS_BY_STEP[step]
        )
        # Rows with a lower `known` value have been superseded by an earlier step.
        boundary_df = df.where((F.col("role") == "rim") & (F.col("known") >= step - 1))
        members_df = _select_tile_members(boundary_df, *_MEMBER_COLUMNS_BY_STEP[step])
        return self.tiles.per_tile(
            queries_df, "scaled", skewed_tiles, members_df, compute_fn, added_schema
        )

    def _abroad(self, df: DataFrame) -> DataFrame:
        """Build cross-tile queries; positions whose radius was finalized locally need none."""
        pending_df = _filter_pending(df, RADIUS).select(
            "scaled", "_tile", *_QUERY_COLUMNS_BY_STEP[RADIUS]
        )
        return self.tiles.visits(
            pending_df.withColumn("_reach", _squared_search_radius()), "scaled"
        )


def _marked(
    positions_df: DataFrame, completed_step: int, role: Column | str
) -> DataFrame:
    """Add the status columns that later steps filter on."""
    status_cols = {
        "known": F.lit(completed_step).cast("long"),
        "role": F.lit(role),
        "is_first": F.lit(True),
    }
    return positions_df.withColumns(status_cols)


def _select_tile_members(df: DataFrame, *metric_cols: str) -> DataFrame:
    return df.where("is_first").selectExpr("_tile", "scaled position", *metric_cols)


def _filter_pending(df: DataFrame, step: int) -> DataFrame:
    """Return the local and stored cross-tile query rows of positions whose next step is `step`."""
    is_local = (F.col("role") == "rim") & (F.col("known") == step - 1)
    # Cross-tile queries need only the radius, so both later steps reuse those with the final radius.
    is_cross_tile = (F.col("role") == "visit") & (
        F.col("known") == min(step - 1, RADIUS)
    )
    return df.where(F.col("is_first") & (is_local | is_cross_tile))


def _squared_search_radius() -> Column:
    """Return the squared distance within which all neighbors lie, given the `radius`."""
    # The second TIE_RATIO adds a margin for rounding error.
    return (TIE_RATIO * TIE_RATIO * F.col("radius")) ** 2


def _update_metrics(df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Replace the metric columns in `df` with those from `metrics_df`, joining on position."""
    return df.drop(*metrics_df.drop("scaled").columns).join(
        metrics_df, "scaled", "left"
    )
