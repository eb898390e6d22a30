"""Connected components for graphs of any size and topology.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Paths shrink by a constant factor per iteration, neighbours are aggregated
rather than collected, and the edges of high-degree nodes are salted. Between iterations, each task also
contracts its partition's edges locally, so most small components converge early.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.scratch import materialize, write_with_metrics
from spinledger.runtime.session import register_package_by_value

# Approximate number of edges a task contracts at a time, which bounds its memory usage.
EDGES_PER_LOT = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges as two bigint columns, return each ``node`` with the smallest node in its component as ``root``.

    Root nodes themselves are omitted.
    """
    register_package_by_value()
    edges = _contract_edges(input_edges.toDF("node", "root").where("node != root"))
    while not _is_star_forest(edges):
        edges = _contract_edges(small_star(materialize(large_star(edges))))
    return edges


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbour_df = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return salted_lookup(edges, min_neighbour_df, ["root"], ["node"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = salted_lookup(edges, min_neighbour_df, ["node"], ["root"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def find_component_roots(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest connected node for each of nodes 0 to ``count - 1``, computed in memory within one task."""
    roots = np.arange(count)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, hangs)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(hangs) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    # Contraction reads materialized edges and writes directly to files, so a retried task replaces all its output.
    write_result = write_with_metrics(edges.distinct())
    coalesced_df = write_result.rows.coalesce(
        max(ceil(write_result.count / EDGES_PER_LOT), 1)
    )
    return materialize(
        coalesced_df.mapInArrow(_contract_batches, "node bigint, root bigint")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_LOT:
            yield _contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield _contract_to_stars(buffer)


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the given edges with a star forest that has the same connected components."""
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in (0, 1) for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(*node_indices.reshape(2, -1), len(nodes))
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
