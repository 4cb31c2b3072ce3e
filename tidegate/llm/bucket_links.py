"""Cluster candidate buckets into components of verified edges, without enumerating all pairs.

First, each bucket's members are compared with a single hub, which resolves a near-duplicate bucket
of any size. If a bucket still spans several components, the members outside the largest one are
compared with all other members. Both passes run in tiles of bounded size, and each tile emits only
enough edges to connect its matches.

Any two members of a bucket are therefore either compared or already connected. The components are
identical to those from verifying all pairs, and bucket size is never capped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.execution import broadcast_if_small
from tidegate.llm.components import (
    COMPONENTS_SCHEMA,
    connected_components,
    build_star_links,
)
from tidegate.llm.frames import left_join_lookup
from tidegate.llm.tiles import replicate_to_tiles
from tidegate.llm.words import RaggedArray
from tidegate.storage.scratch import Workspace

# Maps payloads to sparse vectors: each payload's distinct features (at least one) and weights.
Vectorizer = Callable[[pa.Array], tuple[RaggedArray, np.ndarray]]

# Weights are summed in floating point, so a similarity at the threshold may round just below it.
ROUNDING_TOLERANCE = 1e-9

# Per-member overhead added to its total weight, so that short texts also count towards block size.
_MEMBER_LOAD = 256


def link_buckets(
    workspace: Workspace,
    members: DataFrame,
    payloads: DataFrame,
    vectorizer: Vectorizer,
    threshold: float,
    block_load: int = 2**17,
) -> DataFrame:
    """Return the `connected_components` of pairs that share a bucket and meet a Jaccard threshold.

    `members` has the columns `bucket`, `node`, `total` (the node's weight) and `shared` (an upper
    bound on its overlap with another node). `payloads` has `node` and `payload`. Both inputs must
    be materialized.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_find_tile_links(tile, vectorizer, threshold)])

    def find_verified_edges(tiles: DataFrame) -> DataFrame:
        tiles = workspace.materialize(
            tiles.select("tile", "node", "component", "is_probe")
        )
        tile_payloads = payloads.join(
            broadcast_if_small(tiles.select("node")), "node", "left_semi"
        )
        joined = tiles.join(tile_payloads.hint("merge"), "node")
        return workspace.materialize(
            joined.groupBy("tile").applyInArrow(compare_tile, COMPONENTS_SCHEMA)
        )

    members = members.withColumn("load", (F.col("total") + _MEMBER_LOAD) / block_load)
    singletons = workspace.materialize(
        _get_unresolved_members(
            workspace, members.withColumn("component", F.col("node"))
        )
    )
    components = connected_components(
        workspace, find_verified_edges(_build_hub_tiles(singletons))
    )

    remaining = left_join_lookup(singletons.filter("node <> main"), "node", components)
    remaining = _get_unresolved_members(
        workspace, remaining.withColumn("component", F.coalesce("component", "node"))
    )
    is_main = F.col("component") == F.col("main")
    tiles = replicate_to_tiles(remaining, is_main).withColumns(
        {
            "tile": F.struct("bucket", "tile"),
            "is_probe": F.col("block") <= F.col("other"),
        }
    )
    return connected_components(workspace, components.union(find_verified_edges(tiles)))


def _get_unresolved_members(workspace: Workspace, members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the `main` component and block counts.

    Among singletons, the node with the highest fraction of shared weight is the most likely
    original, which makes it the best hub.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.expr("count(*) AS n"),
        F.expr("max(shared / total) AS common"),
        F.expr("sum(load) AS load"),
    )
    main_component = F.max(F.struct("n", "common", "component", "load"))
    buckets = component_stats.groupBy("bucket").agg(
        F.count("*").alias("n_components"),
        main_component.component.alias("main"),
        F.ceil(main_component.load).alias("n_inner_blocks"),
        F.ceil(F.sum("load") - main_component.load).alias("n_outer_blocks"),
    )
    buckets = workspace.materialize(
        buckets.filter("n_components > 1").drop("n_components")
    )
    return left_join_lookup(members, "bucket", buckets, spread_by="node").filter(
        "main IS NOT NULL"
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tiles of one hub and a block of its members, deduplicating pairs across buckets."""
    hub_pairs = members.filter("node <> main").groupBy("main", "node")
    hub_pairs = hub_pairs.agg(F.max("n_outer_blocks").alias("n_blocks"))
    tile_key = F.expr(
        "struct(main, n_blocks, pmod(xxhash64(node), n_blocks) AS block) AS tile"
    )
    tiles = hub_pairs.select(
        tile_key, F.explode(F.array("main", "node")).alias("node")
    ).distinct()
    return tiles.selectExpr("*", "node AS component", "node = tile.main AS is_probe")


def _find_tile_links(
    tile: pa.Table, vectorizer: Vectorizer, threshold: float
) -> pa.RecordBatch:
    """Compare each probe with the tile's members in other components and link the matches."""
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    (features, offsets), weights = vectorizer(tile["payload"].combine_chunks())
    _, features, doc_freq = np.unique(features, return_inverse=True, return_counts=True)
    totals = np.add.reduceat(weights, offsets[:-1])
    shared = np.add.reduceat(weights * (doc_freq[features] > 1), offsets[:-1])
    min_similarity = threshold - ROUNDING_TOLERANCE

    edges = [np.zeros((2, 0), np.int64)]
    for probe in np.flatnonzero(
        tile["is_probe"].to_numpy() & (shared >= min_similarity * totals)
    ):
        max_overlap = np.minimum(shared, shared[probe])
        is_candidate = components != components[probe]
        if not np.any(
            is_candidate
            & (max_overlap >= min_similarity * (totals + totals[probe] - max_overlap))
        ):
            continue
        probe_slice = slice(*offsets[probe : probe + 2])
        probe_vector = np.zeros(len(doc_freq))
        probe_vector[features[probe_slice]] = weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_vector[features], weights), offsets[:-1]
        )
        is_match = is_candidate & (
            overlap >= min_similarity * (totals + totals[probe] - overlap)
        )
        edges.append(np.stack(np.broadcast_arrays(nodes[probe], nodes[is_match])))
        components[np.isin(components, components[is_match])] = components[probe]
    return build_star_links(*np.concatenate(edges, axis=1))
