"""Connected components of a graph of integer IDs, each labelled with its minimum ID."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.execution import store
from lanecast.operators.components import choose_representatives, contract_edges
from lanecast.operators.skew import lookup
from lanecast.sources.storage import release


def merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's minimum reachable node, given current labels and new edges (src, dst)."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _label_components_locally(links: pa.Table) -> pa.Table:
    ids, nodes = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    labels = merge_components(np.arange(len(ids)), *nodes.reshape(2, -1))
    return pa.table({"id": ids, "component": ids[labels]})


def label_connected_components(
    links: DataFrame, max_local_edges: int = 500_000, seed: int = 0
) -> DataFrame:
    """Return the ``component`` of every ``id`` in the edge list ``(a, b)``.

    Randomised contraction, which only aggregates over a node's neighbours, shrinks the graph by a
    constant factor per pass. Once at most ``max_local_edges`` edges remain, a single task labels
    the remaining graph.
    """
    links = store(links.select("a", "b"))
    if links.count() <= max_local_edges:
        labels = links.groupBy(F.lit(True)).applyInArrow(
            _label_components_locally, "id long, component long"
        )
    else:
        representatives = store(choose_representatives(links, seed))
        parent_labels = label_connected_components(
            contract_edges(links, representatives), max_local_edges, seed + 1
        )
        node_roots = representatives.join(
            parent_labels.toDF("component", "root"), "component", "left"
        ).select(
            F.col("node").alias("id"), F.coalesce("root", "component").alias("root")
        )
        min_ids = node_roots.groupBy("root").agg(F.min("id").alias("component"))
        labels = lookup(node_roots, min_ids, ["root"]).drop("root")
    labels = store(labels)
    release(links)
    return labels
