"""Compute connected components from an edge list of any size.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond")
alternate until every node points directly to the smallest node in its component. As in the paper,
the algorithm switches to union-find once the graph shrinks below a fixed number of edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.frames import left_join_lookup
from tidegate.storage.scratch import Workspace

COMPONENTS_SCHEMA = "node long, component long"


def connected_components(
    workspace: Workspace, edges: DataFrame, max_task_edges: int = 2**19
) -> DataFrame:
    """Map each `node` of a materialized two-column edge list to the smallest node it can reach.

    That smallest node is the `component` ID and has no row of its own.
    """
    edges = edges.toDF("a", "b").filter("a <> b")
    edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    previous_summary = None
    while True:
        summary = edges.agg(
            F.count("*"), F.bit_xor(F.xxhash64("node", "component"))
        ).first()
        if summary[0] <= max_task_edges:
            return workspace.materialize(
                edges.coalesce(1).mapInArrow(_union_find, COMPONENTS_SCHEMA)
            )
        if summary == previous_summary:
            return edges
        large_star_edges = _large_star(workspace, edges)
        workspace.release(edges)
        edges = _small_star(workspace, large_star_edges)
        previous_summary = summary
        workspace.release(large_star_edges)


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    left, right = np.split(endpoints, 2)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch(
        {"node": nodes[is_leaf], "component": nodes[parent[is_leaf]]}
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield build_star_links(
            *(col.to_numpy() for col in pa.Table.from_batches(batches).columns)
        )


def _large_star(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(workspace, edges)
    new_edges = left_join_lookup(edges, "component", min_neighbours, spread_by="node")
    new_edges = new_edges.select(
        "node", F.coalesce("smallest", "component").alias("component")
    )
    result = workspace.materialize(new_edges.distinct())
    workspace.release(min_neighbours)
    return result


def _small_star(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(workspace, edges)
    new_edges = left_join_lookup(
        edges, "node", min_neighbours, spread_by="component"
    ).filter("component > smallest")
    all_edges = min_neighbours.union(new_edges.select("component", "smallest")).toDF(
        "node", "component"
    )
    result = workspace.materialize(all_edges.distinct())
    workspace.release(min_neighbours)
    return result


def _min_neighbours(workspace: Workspace, edges: DataFrame) -> DataFrame:
    return workspace.materialize(
        edges.groupBy("node").agg(F.min("component").alias("smallest"))
    )
