"""Distributed connected components for graphs too large for a single machine.

Two steps alternate until every component is a star around its smallest node: edges are partitioned by source
node and contracted within each partition; then every edge is redirected to its target's smallest neighbour
(pointer jumping). This takes O(log^2 n) iterations at worst and two or three on duplicate clusters. Edges are
only ever partitioned by their larger endpoint, so the center of a large star does not become a hot key.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.staging import materialize
from millrace.llm.tasks import Batches, Columns, map_batches

EDGES_IN_MEMORY = 1 << 19


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id)``, where ``component_id`` is the smallest ``first_id`` in the node's component.

    ``nodes`` is ``(node, first_id)`` with one row per node, and ``edges`` holds undirected ``(node, other)`` pairs.
    """
    node_roots = nodes.join(_find_roots(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    # Materialize so that Spark can split the skewed join partition of a very large component.
    return node_roots.join(materialize(component_ids, "components"), "root").select(
        "node", "component_id"
    )


def build_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge to its smallest node from each of the others."""
    node_ids, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(root != np.arange(len(node_ids)))
    return node_ids[leaves], node_ids[root[leaves]]


def _find_roots(input_edges: DataFrame) -> DataFrame:
    edges = _contract_edges(input_edges.select("node", "other"))
    while True:
        edges = materialize(_contract_edges(edges.repartition("node")), "edges")
        self_loops = edges.select(F.col("other").alias("node"), "other")
        # At convergence, each node is either a source with a single target or only a target.
        agg_exprs = (
            F.min("other").alias("root"),
            (F.min("other") < F.max("other")).alias("unsettled"),
        )
        roots = materialize(
            edges.unionByName(self_loops).groupBy("node").agg(*agg_exprs), "roots"
        )
        shortcuts = roots.filter("unsettled").select(
            F.col("node").alias("other"), "root"
        )
        if shortcuts.isEmpty():
            return roots.drop("unsettled")
        edges = edges.join(shortcuts, "other", "left").select(
            "node", F.coalesce("root", "other").alias("other")
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return map_batches(edges, _unite, "node long, other long")


def _unite(batches: Batches) -> Columns:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= EDGES_IN_MEMORY:
            buffer = [np.stack(build_star_edges(*np.hstack(buffer)))]
            num_edges = buffer[0].shape[1]
            if num_edges >= EDGES_IN_MEMORY // 2:
                yield buffer.pop()
                num_edges = 0
    if buffer:
        yield build_star_edges(*np.hstack(buffer))
