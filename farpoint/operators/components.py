"""Connected components of an undirected graph."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators.lookup import collect_if_within_limit
from farpoint.sources.workspace import checkpoint

# Graphs with at most this many edges are solved on the driver, avoiding further shuffles.
LOCAL_EDGES = 250_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Map each `node` to its `component` representative; omitted nodes represent themselves.

    `edges` has two long columns, `a` and `b`, and should be cheap to recompute. Large graphs are
    contracted first: each node is randomly made a leader or a follower, and followers merge into an
    adjacent leader. Each round is expected to remove at least a quarter of the nodes, regardless of
    the graph's diameter.
    """
    table = collect_if_within_limit(edges, LOCAL_EDGES)
    if table is not None:
        return edges.sparkSession.createDataFrame(_union_find(table))

    def is_leader(node_col: str):
        return F.xxhash64(F.lit(seed), node_col) < 0

    leader_edges = (
        edges.select("a", "b")
        .union(edges.select("b", "a"))
        .filter(~is_leader("a") & is_leader("b"))
    )
    merges = checkpoint(
        leader_edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("leader"))
    )
    for endpoint in ("a", "b"):
        edges = edges.join(merges.withColumnRenamed("node", endpoint), endpoint, "left")
        edges = edges.withColumn(endpoint, F.coalesce("leader", endpoint)).drop(
            "leader"
        )
    edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) a", "greatest(a, b) b")
        .distinct()
    )

    components = checkpoint(connected_components(checkpoint(edges), seed + 1))
    followers = merges.join(
        components.withColumnRenamed("node", "leader"), "leader", "left"
    )
    return components.union(followers.select("node", F.coalesce("component", "leader")))


def _union_find(edges: pa.Table) -> pa.Table:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parents[find_root(a)] = find_root(b)
    columns = {
        "node": list(parents),
        "component": [find_root(node) for node in parents],
    }
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
