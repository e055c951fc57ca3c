"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.sources.storage import materialize, release


def choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    pairs = [
        F.struct(F.col(node_col).alias("node"), F.col(neighbour_col).alias("near"))
        for node_col in ("a", "b")
        for neighbour_col in ("a", "b")
    ]
    priority = F.struct(F.xxhash64(F.lit(seed), "near"), "near")
    neighbourhoods = edges.select(F.inline(F.array(*pairs)))
    return neighbourhoods.groupBy("node").agg(
        F.min_by("near", priority).alias("component")
    )


def contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Merge nodes that share a representative, dropping self-loops and duplicate edges."""
    relabelled = edges.join(representatives.toDF("a", "x"), "a").join(
        representatives.toDF("b", "y"), "b"
    )
    return (
        relabelled.filter("x != y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration shrinks the graph
    by a constant factor in expectation, so even a long chain takes a logarithmic number of
    iterations. Neighbours are aggregated, never collected, so high-degree nodes are safe.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for seed in count():
        mappings.append(materialize(choose_representatives(edges, seed)))
        edges, previous_edges = materialize(contract_edges(edges, mappings[-1])), edges
        release(previous_edges)
        if edges.isEmpty():
            break
    release(edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels
