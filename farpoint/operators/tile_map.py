"""Hierarchical spatial partitioning into tiles with bounded row counts, for any input size.

Each level splits a tile into at most about `FANOUT` children. The first level is planned on the
driver from a bounded sample. Deeper levels are planned per tile on the executors and stored in
DataFrames. One level covers 130 million points, and two cover 270 billion.
"""

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.functions.arrays import to_matrix
from farpoint.functions.draws import quick_draw
from farpoint.functions.tiling import Tiling, samples_per_tile
from farpoint.operators.centers import with_struct_fields
from farpoint.operators.lookup import collect_if_within_limit, join_group_lookup
from farpoint.sources.workspace import checkpoint

MIN_TILE_ROWS = 2_048
MAX_TILE_ROWS = 65_536
FANOUT = 2_048

# A tile is skewed if the rows assigned or replicated to it exceed this multiple of its planned size.
CROWDING = 4

# Use a separate seed so these samples are uncorrelated with other samples of the same ids.
_SEED = -1

TileReader = Callable[[Tiling, np.ndarray, pa.Table], dict[str, np.ndarray | pa.Array]]


def rows_per_tile(num_targets: int) -> int:
    """Return the planned rows per tile; small tables get smaller tiles to preserve parallelism."""
    return min(max(MIN_TILE_ROWS, 16 * math.isqrt(num_targets)), MAX_TILE_ROWS)


@dataclass(frozen=True)
class TileMap:
    """The root tiling, and a DataFrame of `_tile` and `tiling` for each deeper level.

    `overfull` lists any tiles skewed by duplicate points, with their estimated row count as `_load`.
    """

    first: Tiling
    further: tuple[DataFrame, ...]
    tile_rows: int
    dims: int
    overfull: DataFrame | None = None

    @classmethod
    def plan(cls, targets_df: DataFrame, size: int, dims: int, least: int) -> "TileMap":
        """Partition `size` targets into tiles with a minimum of `least` each, if there are enough."""
        tile_rows = rows_per_tile(size)
        rates = [samples_per_tile(least) / tile_rows]
        while size * rates[0] > FANOUT * samples_per_tile(least):
            rates.insert(0, rates[0] / FANOUT)
        # Each sample is a superset of the previous one, so it has enough points in every parent tile.
        samples = [
            targets_df.filter(quick_draw("target_id", _SEED) < rate) for rate in rates
        ]
        root_sample = to_matrix(samples[0].select("scaled").toArrow()["scaled"], dims)
        tile_map = cls(Tiling.plan(root_sample, least), (), tile_rows, dims)
        for sample_df in samples[1:]:
            tile_map = replace(
                tile_map,
                further=(*tile_map.further, tile_map._divide(sample_df, least)),
            )

        if tile_map.further:
            counts_df = (
                tile_map.place(samples[-1], "target_id").groupBy("_tile").count()
            )
        else:
            tile_counts = np.unique(
                tile_map.first.home(root_sample), return_counts=True
            )
            counts_df = targets_df.sparkSession.createDataFrame(
                pa.table(tile_counts, ["_tile", "count"])
            )
        loads_df = counts_df.select(
            "_tile", F.ceil(F.col("count") / min(rates[-1], 1)).alias("_load")
        )
        return replace(tile_map, overfull=tile_map.crowded(loads_df))

    def place(self, rows: DataFrame, id_col: str) -> DataFrame:
        """Add each row's `_tile`, and its squared distance to the tile boundary as `_depth`."""

        def find_tile(tiling: Tiling, points: np.ndarray, _: pa.Table) -> dict:
            return dict(zip(["_node", "_inside"], tiling.home_and_depth(points)))

        rows = rows.withColumns({"_tile": F.lit(0), "_depth": F.lit(math.inf)})
        for level in range(1 + len(self.further)):
            rows = self._read(
                level, rows, id_col, find_tile, "_node long, _inside double"
            )
            updated_columns = {
                "_tile": _child(level),
                "_depth": F.least("_depth", "_inside"),
            }
            rows = rows.withColumns(updated_columns).drop("_node", "_inside")
        return rows

    def visits(self, rows: DataFrame, id_col: str) -> DataFrame:
        """Replicate each assigned row to every other `_tile` within its squared radius `_reach`."""

        def find_nearby_tiles(
            tiling: Tiling, points: np.ndarray, batch: pa.Table
        ) -> dict:
            row_indices, nodes = tiling.nearby(points, batch["_reach"].to_numpy())
            row_indices = np.append(np.arange(len(points)), row_indices)
            nodes = np.append(tiling.home(points), nodes)[row_indices.argsort()]
            end_offsets = np.bincount(row_indices).cumsum()
            return {
                "_nodes": pa.ListArray.from_arrays(np.append(0, end_offsets), nodes)
            }

        rows = rows.withColumn("_home", F.col("_tile"))
        for level in range(1 + len(self.further)):
            rows = self._read(
                level, rows, id_col, find_nearby_tiles, "_nodes array<long>"
            )
            rows = rows.withColumn("_node", F.explode("_nodes")).withColumn(
                "_tile", _child(level)
            )
            rows = rows.drop("_node", "_nodes")
        return rows.filter("_tile != _home").drop("_home")

    def crowded(self, loads_df: DataFrame) -> DataFrame | None:
        """Return the skewed tiles, whose `_load` is too large for one UDF call; None if there are none."""
        loads_df = loads_df.filter(F.col("_load") > CROWDING * self.tile_rows).select(
            "_tile", "_load"
        )
        if (table := collect_if_within_limit(loads_df)) is None:
            return checkpoint(loads_df)
        return loads_df.sparkSession.createDataFrame(table) if table.num_rows else None

    def per_tile(
        self,
        rows: DataFrame,
        id_col: str,
        crowded: DataFrame | None,
        right_df: DataFrame,
        compute_fn: Callable[[pa.Table, pa.Table], dict],
        added_schema: str,
    ) -> DataFrame:
        """Cogroup `rows` with `right_df` by tile, and add the columns returned by `compute_fn`.

        Rows in the skewed tiles listed in `crowded` are salted, and `right_df` is replicated per salt.
        """

        def append_columns(left: pa.Table, right: pa.Table) -> pa.Table:
            return pa.table(
                dict(zip(left.column_names, left.columns)) | compute_fn(left, right)
            )

        schema, keys = StructType([*rows.schema, *StructType.fromDDL(added_schema)]), [
            "_tile"
        ]
        if crowded is not None:
            num_salts = F.coalesce(
                F.ceil(F.col("_load") / (CROWDING * self.tile_rows)), F.lit(1)
            )
            row_salt = F.pmod(F.xxhash64(id_col), num_salts)
            all_salts = F.sequence(F.lit(0), num_salts - 1)
            rows, right_df = (
                join_group_lookup(df, crowded, keys, "_load")
                .withColumn("_share", salt)
                .drop("_load")
                for df, salt in [(rows, row_salt), (right_df, F.explode(all_salts))]
            )
            schema, keys = schema.add("_share", "long"), ["_tile", "_share"]
        # Both sides may come from the same table; re-alias to avoid ambiguous column references.
        right_df = right_df.select(
            *(F.col(name).alias(name) for name in right_df.columns)
        )
        cogrouped = rows.groupBy(*keys).cogroup(right_df.groupBy(*keys))
        return cogrouped.applyInArrow(append_columns, schema).drop("_share")

    def _divide(self, sample_df: DataFrame, least: int) -> DataFrame:
        dims = self.dims

        def plan_tile(tile: pa.Table) -> pa.Table:
            tiling = Tiling.plan(to_matrix(tile["scaled"], dims), least)
            return pa.table(
                {"_tile": tile["_tile"][:1], "tiling": [cloudpickle.dumps(tiling)]}
            )

        points_df = (
            self.place(sample_df, "target_id").select("_tile", "scaled").distinct()
        )
        tilings_df = points_df.groupBy("_tile").applyInArrow(
            plan_tile, "_tile long, tiling binary"
        )
        return checkpoint(tilings_df)

    def _read(
        self,
        level: int,
        rows: DataFrame,
        id_col: str,
        query_fn: TileReader,
        added_schema: str,
    ) -> DataFrame:
        """Apply `query_fn` to the tiling of each row's `_tile` at `level`, and add its output columns."""
        root_tiling, dims = self.first, self.dims

        @F.arrow_udf(added_schema)
        def query_root_tiling(fields: pa.Array) -> pa.Array:
            batch = pa.Table.from_struct_array(fields)
            columns = query_fn(root_tiling, to_matrix(batch["scaled"], dims), batch)
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        def query_child_tiling(batch: pa.Table, tiling_table: pa.Table) -> dict:
            tiling = pickle.loads(tiling_table["tiling"][0].as_py())
            return query_fn(tiling, to_matrix(batch["scaled"], dims), batch)

        if not level:
            fields = F.struct(
                *(name for name in ("scaled", "_reach") if name in rows.columns)
            )
            return with_struct_fields(
                rows, query_root_tiling.asNondeterministic()(fields)
            )
        skewed_df = self.crowded(count_rows_per_tile(rows))
        tilings_df = self.further[level - 1]
        return self.per_tile(
            rows, id_col, skewed_df, tilings_df, query_child_tiling, added_schema
        )


def count_rows_per_tile(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the row count of each `_tile` as `_load`, along with any extra aggregates."""
    return rows.groupBy("_tile").agg(F.count("*").alias("_load"), *extra_aggs)


def _child(level: int) -> Column:
    return F.xxhash64("_tile", "_node") if level else F.col("_node")
