"""Connected components by randomised contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from revmatch.operators.joins import left_join_unique
from revmatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns `node` and `component`, where `component` is the id of some node in that component.
    Nodes that have only self-loops are excluded.

    Each iteration merges every node into the nearby node with the smallest hash. This shrinks any
    graph by a constant factor, so even a long chain converges in O(log n) iterations. High-degree
    nodes are reduced by partial aggregation and never collected in one task. Each iteration is
    written to shared storage, which truncates the lineage and tolerates executor loss.
    """
    mappings: list[DataFrame] = []
    remaining_edges = materialize(_simplify_edges(edges.toDF("a", "b")))
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(
            materialize(_choose_representatives(remaining_edges, seed=len(mappings)))
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, mappings[-1]))

    # Compose the mappings in reverse, smallest first, so that each is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = left_join_unique(
            mapping, "leader", labels.toDF("later", "final"), "later"
        )
        labels = joined.select("node", coalesce("final", "leader"))
    return labels.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash within two hops."""

    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("hash"), col(node).alias("id"))

    adjacency = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_endpoint = least(sort_key("node"), sort_key("neighbour"))
    one_hop_min = (
        adjacency.groupBy("neighbour").agg(F.min(min_endpoint)).toDF("via", "best")
    )
    candidates = left_join_unique(adjacency, "neighbour", one_hop_min, "via")
    return candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their representatives, one endpoint at a time.

    The first pass turns a high-degree node's edges into duplicates. Those compress so well that
    adaptive query execution would not detect the skew, so they are dropped before the second pass.
    """

    def relabel(df: DataFrame, endpoint: str) -> DataFrame:
        joined = left_join_unique(df, endpoint, representatives, "node")
        return joined.withColumn(endpoint, col("leader")).select("a", "b")

    return _simplify_edges(relabel(relabel(edges, "a").distinct(), "b"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges."""
    sorted_endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*sorted_endpoints).distinct()
