"""Cluster centres and point-to-cluster assignment."""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.arrays import to_list_array, to_matrix
from farpoint.functions.columns import squared_distance
from farpoint.functions.nearest import find_nearest
from farpoint.operators.cell_join import NUM_CELLS, Candidates, join_nearest
from farpoint.operators.lookup import BROADCAST_ROWS, broadcast_lookup, collect_or_raise


@dataclass(frozen=True, eq=False)
class Centers:
    """Scaled cluster centres in ascending id order, so that ties resolve to the lowest id.

    A centre's index in that order is its slot. Per-cluster arrays are indexed by slot.
    """

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def numbered(cls, positions: np.ndarray) -> "Centers":
        """Create centres from the rows of a matrix, with sequential ids starting at 0."""
        return cls(
            np.arange(len(positions), dtype=np.int32), np.asarray(positions, float)
        )

    @classmethod
    def collect(cls, df: DataFrame, dims: int) -> "Centers":
        """Collect `cluster_id` and `center` to the driver, raising if the table is too large."""
        return cls.from_table(
            collect_or_raise(df.select("cluster_id", "center"), "centres"), dims
        )

    @classmethod
    def from_table(cls, table: pa.Table, dims: int) -> "Centers":
        if not table.num_rows:
            raise ValueError("a model needs at least one centre")
        table = table.sort_by("cluster_id")
        return cls(table["cluster_id"].to_numpy(), to_matrix(table["center"], dims))

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def dims(self) -> int:
        return self.positions.shape[1]

    @property
    def id_type(self) -> str:
        return "int" if self.ids.dtype == np.int32 else "long"

    @cached_property
    def candidates(self) -> Candidates | None:
        return Candidates.find(self.ids, self.positions)

    def moved_to(self, positions: np.ndarray) -> "Centers":
        return Centers(self.ids, positions)

    def table(self, **columns: np.ndarray) -> pa.Table:
        """Build a table of `cluster_id` and the given per-slot arrays.

        NaN values become null, and matrices become list columns.
        """
        arrays = {
            name: (
                to_list_array(values)
                if values.ndim == 2
                else pa.array(values, from_pandas=True)
            )
            for name, values in columns.items()
        }
        return pa.table({"cluster_id": self.ids, **arrays})

    def slots_of(self, table: pa.Table) -> np.ndarray:
        """Return the slot of each row's `cluster_id`."""
        return self.ids.searchsorted(table["cluster_id"].to_numpy())

    def by_slot(self, table: pa.Table, column: str, fill_value: float) -> np.ndarray:
        """Convert a column of a table keyed by `cluster_id` to a per-slot array."""
        values = np.full(len(self), fill_value)
        values[self.slots_of(table)] = table[column].to_numpy()
        return values

    def to_record(self) -> dict:
        positions = self.positions.tolist()
        return {
            "ids": self.ids.tolist(),
            "id_type": self.ids.dtype.name,
            "positions": positions,
        }

    @classmethod
    def from_record(cls, record: dict, dims: int) -> "Centers":
        positions = np.array(record["positions"], float).reshape(-1, dims)
        return cls(np.array(record["ids"], record["id_type"]), positions)


def assign_clusters(df: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest centre's `cluster_id` and the distance to it as `score`, without a shuffle.

    2D models use a join on grid cell where possible. Other models are searched in Arrow batches.
    """
    if centers.candidates:
        return join_nearest(df, [centers.candidates])
    return with_struct_fields(df, _nearest_center_expr(centers))


def assign_clusters_per_model(
    df: DataFrame, models: dict[str | int, Centers], model_col: str
) -> DataFrame:
    """Assign clusters for several models, returning one row per point and model.

    `model_col` holds the model's key. 2D models share a single scan where possible.
    """
    candidates = [centers.candidates for centers in models.values()]
    if all(candidates) and len(models) * NUM_CELLS <= BROADCAST_ROWS:
        df = df.select(
            "*", F.posexplode(F.lit(list(models))).alias("_model", model_col)
        )
        return join_nearest(df, candidates, "_model").drop("_model")
    assigned_dfs = (
        assign_clusters(df.withColumn(model_col, F.lit(name)), models[name])
        for name in models
    )
    return reduce(DataFrame.union, assigned_dfs)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    df = df.withColumn("_fields", struct)
    field_names = df.schema["_fields"].dataType.names
    return df.drop(*field_names).select("*", "_fields.*").drop("_fields")


def with_center(
    df: DataFrame,
    centers: Centers,
    id_col: str = "cluster_id",
    output_col: str = "center",
) -> DataFrame:
    """Add the position of the centre referenced by each row's `id_col`."""
    table = centers.table(center=centers.positions).rename_columns([id_col, output_col])
    return broadcast_lookup(df, table, [id_col])


def score_by_center(df: DataFrame, centers: Centers) -> DataFrame:
    """Score each row against its assigned centre, whether or not that is the nearest."""
    score = squared_distance("scaled", "center", centers.dims)
    return with_center(df, centers).withColumn("score", score).drop("center")


def count_members(assigned_df: DataFrame, centers: Centers) -> np.ndarray:
    """Return the row count of each cluster, indexed by slot; 0 for empty clusters."""
    counts = collect_or_raise(assigned_df.groupBy("cluster_id").count(), "clusters")
    return centers.by_slot(counts, "count", 0)


def fill_missing_clusters(summary_df: DataFrame, centers: Centers) -> DataFrame:
    """Add a row of nulls for each cluster missing from a per-cluster summary."""
    return summary_df.sparkSession.createDataFrame(centers.table()).join(
        summary_df, "cluster_id", "left"
    )


def _nearest_center_expr(centers: Centers) -> Column:
    ids = centers.ids
    positions = centers.positions
    dims = centers.dims

    @F.arrow_udf(f"cluster_id {centers.id_type}, score double")
    def find_center(scaled: pa.Array) -> pa.Array:
        slots, distances = find_nearest(to_matrix(scaled, dims), positions)
        return pa.StructArray.from_arrays(
            [ids[slots], distances], ["cluster_id", "score"]
        )

    # Mark the UDF nondeterministic, or the optimizer copies it into filters and it runs twice.
    return find_center.asNondeterministic()("scaled")
