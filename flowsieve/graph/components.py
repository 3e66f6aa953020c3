"""Connected components of a graph represented as an edge list.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), whose iteration count grows logarithmically with path length. Each task also
contracts its own edges locally, which eliminates most of them before the first join.

Throughout, an edge (link) is a row (node, smaller) of two numbers with `smaller < node`.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.graph.batches import CHUNK_ROWS, rechunk_batches
from flowsieve.runtime import Saved, join_summary, checkpoint, spool


def find_connected_components(links: Saved, chunk_rows: int = CHUNK_ROWS) -> Saved:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    stars = _contract_edges(
        links.frame.select("node", "smaller"), links.rows, chunk_rows
    )
    while stars.rows and not _has_converged(stars.frame):
        stars = _contract_edges(
            _small_star(_large_star(stars.frame)), stars.rows, chunk_rows
        )
    return stars


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Map each 0-based node to the smallest in its component. `edges` has one column per edge."""
    parents = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def _find_min_neighbours(links: DataFrame) -> Saved:
    """Find each node's minimum neighbour. Checkpointed so AQE can handle skew in the next join."""
    return checkpoint(links.groupBy("node").agg(F.min("smaller").alias("lowest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(links).lookup.withColumnRenamed(
        "node", "smaller"
    )
    return links.join(min_neighbours, "smaller", "left").selectExpr(
        "node", "coalesce(lowest, smaller) AS smaller"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return join_summary(links, _find_min_neighbours(links), ["node"]).selectExpr(
        "if(smaller = lowest, node, smaller) AS node", "lowest AS smaller"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, smaller, 0) AS (member, points_down)"
    )
    node_status = endpoints.groupBy("member").agg(
        F.expr("max(points_down) = 1 AND count(1) > 1 AS open")
    )
    return node_status.where("open").isEmpty()


def _contract_edges(links: DataFrame, num_rows: int, chunk_rows: int) -> Saved:
    """Contract edges within each chunk. Coalesce first, as fuller chunks contract more edges."""

    def contract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_star_edges, rechunk_batches(batches, chunk_rows))

    coalesced_edges = links.distinct().coalesce(
        max(1, math.ceil(num_rows / chunk_rows))
    )
    return spool(coalesced_edges.mapInArrow(contract_chunks, links.schema.toNullable()))


def _build_star_edges(links: pa.Table) -> pa.RecordBatch:
    """Replace a chunk's edges with one from each non-root node to its local component's root."""
    edges = np.stack([links["node"].to_numpy(), links["smaller"].to_numpy()])
    nodes, edges = np.unique(edges.ravel(), return_inverse=True)
    roots = find_component_roots(len(nodes), edges.reshape(2, -1))
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "smaller": nodes[roots[is_non_root]]}
    )
