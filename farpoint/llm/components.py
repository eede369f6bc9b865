"""Connected components of a document graph, computed on the executors regardless of graph size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.tables import Materializer


def smallest_reachable(links: DataFrame, store: Materializer) -> DataFrame:
    """Map each non-root `id` to its `root`, the smallest id in its connected component.

    `links` is an edge list with two id columns. Large-star and small-star steps alternate (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014) until every component is a star,
    which takes a logarithmic number of steps even for a chain. Adjacency lists are never collected:
    neighbours are aggregated map-side, and AQE splits the skewed joins of high-degree nodes.
    """
    src, dst = links.columns
    edges_df = links.select(
        F.greatest(src, dst).alias("id"), F.least(src, dst).alias("root")
    )
    edges_df = store(edges_df.filter("id != root"))
    while True:
        unconverged_df = store(_find_unconverged_nodes(edges_df))
        if unconverged_df.isEmpty():
            return edges_df.distinct()
        edges_df = store(_shortcut_edges(edges_df, unconverged_df))


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their smallest neighbour."""
    endpoints = F.inline(
        F.array(
            F.struct(F.col("id").alias("node"), F.col("root").alias("lower")),
            F.struct(F.col("root").alias("node"), F.lit(None).alias("lower")),
        )
    )
    nodes_df = (
        edges_df.select(endpoints)
        .groupBy("node")
        .agg(
            F.min("lower").alias("lowest"),
            F.max("lower").alias("highest"),
            F.bool_or(F.isnull("lower")).alias("has_higher"),
        )
    )
    is_unconverged = "lowest < highest OR (lowest IS NOT NULL AND has_higher)"
    return nodes_df.filter(is_unconverged).select("node", "lowest")


def _shortcut_edges(edges_df: DataFrame, unconverged_df: DataFrame) -> DataFrame:
    # Large-star: redirect each edge from its target to the target's smallest neighbour.
    edges_df = edges_df.join(unconverged_df.toDF("root", "above"), "root", "left")
    edges_df = edges_df.select("id", F.coalesce("above", "root").alias("root"))
    # Small-star: keep each node's edge to its smallest neighbour and rewire its other edges there.
    min_edges_df = edges_df.groupBy("id").agg(F.min("root").alias("lowest"))
    rewired_df = (
        edges_df.join(min_edges_df, "id")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_edges_df.union(rewired_df).toDF("id", "root").distinct()
