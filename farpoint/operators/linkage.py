"""Single-linkage clustering of 2D points without materialising the linked point pairs.

Grid cells are small enough that all points in a cell are linked, so each cell becomes one graph
node regardless of its point count. Two cells are linked if any pair of their points is within the
distance threshold. One representative point per cell can confirm a link, and their bounding boxes
can rule it out. Pairs that neither check resolves are retested on progressively smaller subcells.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.operators.components import connected_components
from farpoint.operators.lookup import (
    broadcast_lookup,
    collect_or_raise,
    join_group_lookup,
)
from farpoint.sources.workspace import checkpoint

# Subdivisions per axis at each refinement level; a power of two keeps the subcells nested.
STRIPS = 16

# Offsets to cells that can contain a linked point, keeping only one of each symmetric pair.
_NEIGHBOR_OFFSETS = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) >= (0, 0)]

_REPRESENTATIVE_DISTANCE = "(a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)"
_BOX_DISTANCE = """
    pow(greatest(a.x_lo - b.x_hi, b.x_lo - a.x_hi, 0), 2)
    + pow(greatest(a.y_lo - b.y_hi, b.y_lo - a.y_hi, 0), 2)
"""


def cluster_by_single_linkage(
    df: DataFrame, id_col: str, threshold: float
) -> DataFrame:
    """Cluster points that are transitively linked by squared distances of at most `threshold`.

    Returns `id_col`, `group_id` (the lowest id in the group) and `group_size`.
    """
    cell_side = _cell_side(threshold)
    points = _checkpoint_xy_points(df, id_col, F.lit(0))
    cells = checkpoint(_summarise_subcells(points, cell_side, 0))

    components = connected_components(
        _find_edges(
            points, _find_candidate_cell_pairs(cells, "id"), cell_side, threshold
        )
    )
    members = cells.select("part", "size", F.col("id").alias("node"))
    members = members.join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("size").alias("group_size")
    )
    point_cells = points.select(
        F.col("id").alias(id_col), _subcell_key(cell_side, 0).alias("part")
    )
    labelled = join_group_lookup(
        point_cells, members.join(groups, "component"), ["part"]
    )
    return labelled.select(id_col, "group_id", "group_size")


def find_adjacent_labels(
    df: DataFrame, id_col: str, label_col: str, threshold: float
) -> DataFrame:
    """Return label pairs (`a`, `b`) that have points within the squared distance `threshold`."""
    cell_side = _cell_side(threshold)
    points = _checkpoint_xy_points(df, id_col, F.col(label_col))
    pairs = _find_candidate_cell_pairs(
        checkpoint(_summarise_subcells(points, cell_side, 0)), "label"
    )
    return _find_edges(points, pairs, cell_side, threshold)


def merge_into_shapes(flagged: DataFrame, id_col: str, threshold: float) -> DataFrame:
    """Merge clusters whose inliers are linked, such as the segments of a ring or a band.

    Adds `shape_id` (the lowest `cluster_id` in the shape) and `shape_size` (its inlier count).
    Both are null for outliers.
    """
    inliers = flagged.filter("NOT is_outlier")
    components = connected_components(
        find_adjacent_labels(inliers, id_col, "cluster_id", threshold)
    )
    clusters = inliers.groupBy("cluster_id").count()
    clusters = clusters.join(
        components.toDF("cluster_id", "component"), "cluster_id", "left"
    )
    shape_window = Window.partitionBy(F.coalesce("component", "cluster_id"))
    shapes = clusters.select(
        "cluster_id",
        F.lit(False).alias("is_outlier"),
        F.min("cluster_id").over(shape_window).alias("shape_id"),
        F.sum("count").over(shape_window).alias("shape_size"),
    )
    return broadcast_lookup(
        flagged, collect_or_raise(shapes, "clusters"), shapes.columns[:2]
    )


def _cell_side(threshold: float) -> float:
    if not 1e-24 <= threshold < math.inf:
        raise ValueError(
            f"the link limit must be finite and at least 1e-24, not {threshold}"
        )
    return math.sqrt(threshold / 2) * 0.999


def _checkpoint_xy_points(df: DataFrame, id_col: str, label: Column) -> DataFrame:
    keys = F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label")
    return checkpoint(df.select(*keys, F.expr("scaled[0] x"), F.expr("scaled[1] y")))


def _find_candidate_cell_pairs(cells: DataFrame, node_col: str) -> DataFrame:
    """Return the cell pairs that are close enough to be linked and differ in `node_col`."""
    neighbor_keys = ", ".join(
        f"struct(part.i + {i} AS i, part.j + {j} AS j)" for i, j in _NEIGHBOR_OFFSETS
    )
    origins = cells.selectExpr("struct(*) a", f"explode(array({neighbor_keys})) place")
    pairs = origins.join(cells.selectExpr("struct(*) b", "part place"), "place")
    endpoints = (
        f"least(a.{node_col}, b.{node_col}) node_a",
        f"greatest(a.{node_col}, b.{node_col}) node_b",
    )
    return pairs.selectExpr("a", "b", *endpoints).filter("node_a != node_b")


def _find_edges(
    points: DataFrame, pairs: DataFrame, cell_side: float, threshold: float
) -> DataFrame:
    """Return an edge (`a`, `b`) for each pair of nodes with at least one pair of linked cells."""
    edges = None
    for depth in count(1):
        candidates = pairs.filter(F.expr(_BOX_DISTANCE) <= threshold).select(
            "node_a",
            "node_b",
            F.col("a.part").alias("part_a"),
            F.col("b.part").alias("part_b"),
            F.col("a.label").alias("label_a"),
            F.col("b.label").alias("label_b"),
            (F.expr(_REPRESENTATIVE_DISTANCE) <= threshold).alias("linked"),
        )
        candidates = checkpoint(candidates)
        confirmed = candidates.filter("linked").select("node_a", "node_b")
        edges = confirmed if edges is None else edges.union(confirmed)
        unresolved = candidates.join(confirmed, ["node_a", "node_b"], "left_anti")
        if unresolved.isEmpty():
            return edges.distinct().toDF("a", "b")
        pairs = unresolved
        subcells = _summarise_subcells(points, cell_side, depth)
        for endpoint in "ab":
            children = subcells.selectExpr(
                f"struct(*) {endpoint}",
                f"parent part_{endpoint}",
                f"label label_{endpoint}",
            )
            pairs = pairs.join(children, [f"part_{endpoint}", f"label_{endpoint}"])


def _summarise_subcells(points: DataFrame, cell_side: float, depth: int) -> DataFrame:
    """Return the point count, lowest-id point and bounding box for each subcell and label."""
    keys = _subcell_key(cell_side, max(depth - 1, 0)).alias("parent"), _subcell_key(
        cell_side, depth
    ).alias("part")
    agg_exprs = ["count(*) size", "min(id) id"]
    for axis in "xy":
        agg_exprs.append(f"min_by({axis}, id) {axis}")
        agg_exprs += [f"min({axis}) {axis}_lo", f"max({axis}) {axis}_hi"]
    return points.groupBy(*keys, "label").agg(*map(F.expr, agg_exprs))


def _subcell_key(cell_side: float, depth: int) -> Column:
    """Return a point's subcell key, or its raw coordinates if the grid exceeds double precision."""
    subdivisions = float(STRIPS**depth)
    i, j = F.col("x"), F.col("y")
    if subdivisions / cell_side < 2**53:
        i, j = (
            F.floor(value / cell_side * subdivisions).cast("double") for value in (i, j)
        )
    return F.struct(i.alias("i"), j.alias("j"))
