"""2D nearest-centre search as a broadcast hash join, running entirely in generated JVM code.

A grid covers the unit square, with its boundary cells extending to infinity. Only a few centres
can be nearest to any point in a given cell. Each point is joined to its cell's single row of
candidates and compared against only those.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.arrays import first_occurrence_indices

GRID_SIZE = 32
NUM_CELLS = GRID_SIZE * GRID_SIZE

# More candidates would push the generated method close to the JVM's size limit for compilation.
MAX_CANDIDATES = 16
MAX_CENTERS = 1_000
MAX_COORDINATE = 100.0

# A centre is pruned only if another is closer by this margin, well above any floating-point error.
_MARGIN = 1e-9
_INFINITY_SENTINEL = 1e300

# Grid coordinates of each cell, with shape (axes, cells).
_CELL_COORDINATES = np.stack(np.divmod(np.arange(NUM_CELLS), GRID_SIZE))
_IS_BOUNDARY_CELL = np.isin(_CELL_COORDINATES, (0, GRID_SIZE - 1)).any(0)


@dataclass(frozen=True, eq=False)
class Candidates:
    """The ids and positions of each cell's candidate centres, in ascending id order."""

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def find(
        cls, ids: np.ndarray, positions: np.ndarray, dropped_ids: Sequence[int] = ()
    ) -> "Candidates | None":
        """Find the candidate centres for each cell.

        Returns None if a centre is far from the unit square or a cell has too many candidates.
        Where a dropped centre can be the nearest, all possible second-nearest centres are included.
        """
        if positions.shape[1] != 2 or not 0 < len(ids) <= MAX_CENTERS:
            return None
        if not (np.abs(positions) <= MAX_COORDINATE).all():
            return None
        distinct_indices = first_occurrence_indices(positions, 1)
        ids = ids[distinct_indices]
        positions = positions[distinct_indices]
        is_dropped = np.isin(ids, dropped_ids)

        is_candidate = _mark_undominated_centers(
            positions, np.arange(NUM_CELLS), np.ones((NUM_CELLS, len(ids)), bool)
        )
        cells, nearest = np.nonzero(is_candidate & is_dropped)
        rows, second_nearest = np.nonzero(
            _mark_undominated_centers(positions, cells, ids != ids[nearest, None])
        )
        is_candidate[cells[rows], second_nearest] = True
        # For very distant points all distances round to the same double; ties go to the lowest id.
        is_candidate[_IS_BOUNDARY_CELL, : 2 if is_dropped[0] else 1] = True

        width = is_candidate.sum(1).max()
        if width > MAX_CANDIDATES:
            return None
        # Cells with fewer candidates are padded with centres that are never nearest in that cell.
        candidate_indices = np.sort(np.argsort(~is_candidate, kind="stable")[:, :width])
        return cls(ids[candidate_indices], positions[candidate_indices])


def join_nearest(
    df: DataFrame, models: Sequence[Candidates], model_expr: str = "0"
) -> DataFrame:
    """Add `cluster_id` and `score`, using the model indexed by the SQL expression `model_expr`."""
    distances_df, _ = _compare(df, models, model_expr)
    return _with_result_columns(df, distances_df, cluster_id="_id", score="_distance")


def join_nearest_with_reassignment(
    df: DataFrame, candidates: Candidates, dropped_ids: Sequence[int]
) -> DataFrame:
    """Add `initial_cluster_id`, `cluster_id` and `score`; vacated centres pass their points on."""
    distances_df, indices = _compare(df, [candidates], "0")
    if not dropped_ids or candidates.ids.shape[1] == 1:
        keeps_cluster = "true"
    else:
        keeps_cluster = f"_id NOT IN ({', '.join(map(str, dropped_ids))})"
    other_distances = ", ".join(
        f"if(_id{i} = _id, double('inf'), _distance{i})" for i in indices
    )
    distances_df = distances_df.withColumn(
        "_final", F.expr(f"if({keeps_cluster}, _distance, least({other_distances}))")
    )
    cases = " ".join(
        f"WHEN _id{i} != _id AND _distance{i} = _final THEN _id{i}" for i in indices
    )
    final_id = f"CASE WHEN {keeps_cluster} THEN _id {cases} ELSE _id END"
    return _with_result_columns(
        df, distances_df, initial_cluster_id="_id", cluster_id=final_id, score="_final"
    )


def _compare(
    df: DataFrame, models: Sequence[Candidates], model_expr: str
) -> tuple[DataFrame, range]:
    """Add `_id<i>` and `_distance<i>` per candidate, and `_id` and `_distance` for the nearest."""
    # Round the width up to a multiple of 4 so that successive models can reuse compiled code.
    indices = range(
        4 * math.ceil(max(candidates.ids.shape[1] for candidates in models) / 4)
    )
    cells_df = df.sparkSession.createDataFrame(_build_cell_table(models, indices))

    cell_x, cell_y = (
        f"least(greatest(floor(_{axis} * {GRID_SIZE}), 0), {GRID_SIZE - 1})"
        for axis in "xy"
    )
    join_condition = F.expr(
        f"_cell = {model_expr} * {NUM_CELLS} + {cell_x} * {GRID_SIZE} + {cell_y}"
    )
    df = df.selectExpr("*", "coalesce(scaled[0], 0D) _x", "coalesce(scaled[1], 0D) _y")
    df = df.join(F.broadcast(cells_df), join_condition)

    distance_template = (
        "(_x - _x{0}) * (_x - _x{0}) + (_y - _y{0}) * (_y - _y{0}) _distance{0}"
    )
    min_distance = f"least({', '.join(f'_distance{i}' for i in indices)})"
    cases = " ".join(f"WHEN _distance{i} = _distance THEN _id{i}" for i in indices[:-1])
    df = df.selectExpr("*", *map(distance_template.format, indices))
    df = df.withColumn("_distance", F.expr(min_distance))
    return (
        df.withColumn("_id", F.expr(f"CASE {cases} ELSE _id{indices[-1]} END")),
        indices,
    )


def _build_cell_table(models: Sequence[Candidates], indices: range) -> pa.Table:
    """Build `NUM_CELLS` rows per model. Non-nullable columns make generated code much faster."""
    columns = {"_cell": np.arange(NUM_CELLS * len(models))}
    for i in indices:
        columns[f"_id{i}"] = np.concatenate(
            [model.ids.take(i, 1, mode="clip") for model in models]
        )
        positions = np.vstack(
            [model.positions.take(i, 1, mode="clip") for model in models]
        )
        columns[f"_x{i}"], columns[f"_y{i}"] = positions.T
    table = pa.table(columns)
    return table.cast(pa.schema(field.with_nullable(False) for field in table.schema))


def _with_result_columns(
    df: DataFrame, distances_df: DataFrame, **result_exprs: str
) -> DataFrame:
    """Select the columns of `df` and add the result columns through a single-row generator.

    The optimizer would inline plain aliases into every downstream filter on them, bloating the
    generated code. A generator blocks this, while filters on other columns are still pushed down.
    """
    passthrough_cols = (
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name not in result_exprs
    )
    fields = ", ".join(f"{expr} AS {name}" for name, expr in result_exprs.items())
    return distances_df.selectExpr(
        *passthrough_cols, f"inline(array(struct({fields})))"
    )


def _mark_undominated_centers(
    positions: np.ndarray, cells: np.ndarray, is_eligible: np.ndarray
) -> np.ndarray:
    """Mark, per cell, the eligible centres that no marked centre dominates across the whole cell.

    Centres are marked in order of distance from the cell's midpoint. The difference between the
    squared distances to two centres is linear in the point, so its minimum is at a corner.
    """
    cell_coords = _CELL_COORDINATES[:, cells, None]
    centers = positions.T[:, None, :]
    lo = np.where(cell_coords == 0, -_INFINITY_SENTINEL, cell_coords / GRID_SIZE)
    hi = np.where(
        cell_coords == GRID_SIZE - 1, _INFINITY_SENTINEL, (cell_coords + 1) / GRID_SIZE
    )
    midpoint_distances = np.square((cell_coords + 0.5) / GRID_SIZE - centers).sum(0)

    is_candidate = np.zeros_like(is_eligible)
    active = np.arange(len(cells))
    while len(active := active[is_eligible[active].any(1)]):
        nearest = np.where(
            is_eligible[active], midpoint_distances[active], np.inf
        ).argmin(1)
        is_candidate[active, nearest], is_eligible[active, nearest] = True, False
        selected = positions.T[:, nearest, None]
        corner = np.where(selected > centers, lo[:, active], hi[:, active])
        min_margin = ((selected - centers) * (2 * corner - selected - centers)).sum(0)
        is_eligible[active] &= min_margin <= _MARGIN
    return is_candidate
