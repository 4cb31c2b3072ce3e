"""Near-duplicate vector detection using random projections and sorted-neighborhood passes.

Each pass hashes every vector to a key with one sign bit for each of 63 random hyperplanes. Similar
vectors tend to sort close together by this key, so each is compared only with a bounded window of
its successors. The verified pairs from all passes are merged into connected components.

The pass count assumes that two vectors are compared whenever their keys share a prefix. In dense
regions, a run of keys with the same prefix can exceed the window, so its pairs are also compared
exhaustively, in tiles. Only pairs within the run's largest component can be skipped.

A window covers only part of a large cluster, which connects it but undercounts its links. Links are
therefore recounted exactly within each component. Vectors within half the threshold angle of the
component's root (the core) are all linked, so only pairs involving a non-core vector are compared,
in tiles. Neither step materializes a cluster's pairs, and identical vectors share a single node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.execution import column
from tidegate.llm.batches import slice_batches
from tidegate.llm.components import (
    COMPONENTS_SCHEMA,
    connected_components,
    build_star_links,
)
from tidegate.llm.duplicates import build_duplicate_classes, count_copies_by_node
from tidegate.llm.frames import steps, left_join_lookup, with_rank
from tidegate.llm.tiles import replicate_to_tiles
from tidegate.storage.scratch import Workspace, materialize, unique_id

_KEY_BITS = 63
_WINDOWS_PER_TILE = 8

# Each pass shuffles all vectors, so passes are batched to limit executor disk usage.
_PASSES_PER_BATCH = 12


def mark_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.999,
    block_vectors: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Add `n_links`, `component_id` (the smallest id in the connected component) and `kept`.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`. Enough
    passes are run to find a pair exactly at the threshold with probability `recall`, regardless of
    density. Runtime is quadratic in the size of a group of similar but unlinked vectors.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other. Duplicate rows are linked to each
    other and get the same result. Null ids sort last. Empty input produces an empty result.
    """
    vector = column(vector_column)
    row_id = column(id_column)
    lookup_column = unique_id()
    node = F.when(_is_valid_vector(vector), F.xxhash64(vector))
    keyed_df = vectors.select(
        row_id.alias("id"), node.alias("node"), vector.alias("vector")
    )
    with steps(vectors.sparkSession, "near_vectors") as workspace:
        valid_df = keyed_df.filter("node IS NOT NULL")
        nodes = workspace.materialize(
            count_copies_by_node(valid_df, F.first("vector").alias("vector"))
        )
        n_vectors = nodes.count()
        passes = range(count_required_passes(n_vectors, threshold, window, recall))
        key_batches = [
            _keys(workspace, nodes, passes[start : start + _PASSES_PER_BATCH], seed)
            for start in passes[::_PASSES_PER_BATCH]
        ]
        links = [
            _find_window_links(workspace, nodes, keys, threshold, window)
            for keys in key_batches
        ]
        components = connected_components(workspace, reduce(DataFrame.union, links))
        runs = _assign_prefix_runs(
            reduce(DataFrame.union, key_batches), _prefix_bits(n_vectors, window)
        )
        tiled = _tile_oversized_runs(workspace, runs, components, window, block_vectors)
        if links := _find_tile_links(
            workspace, nodes, tiled, threshold, _PASSES_PER_BATCH * n_vectors
        ):
            components = connected_components(
                workspace, reduce(DataFrame.union, links, components)
            )
        degrees = _count_links(workspace, nodes, components, threshold, block_vectors)
        classes = build_duplicate_classes(workspace, nodes, components).join(
            degrees, "node", "left"
        )
        node_stats = F.expr(
            "struct(keeper.id, coalesce(n_reached, size) - 1 AS n_links)"
        )
        node_stats = materialize(
            classes.select("node", node_stats.alias(lookup_column))
        )

    component_id = F.coalesce(F.col(lookup_column).id, row_id)
    output_columns = {
        "n_links": F.coalesce(F.col(lookup_column).n_links, F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(row_id),
    }
    return (
        left_join_lookup(vectors, node, node_stats, spread_by=row_id)
        .withColumns(output_columns)
        .drop(lookup_column)
    )


def count_required_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the pass count needed for `recall`, assuming each finds all pairs sharing a key prefix."""
    recall_per_pass = (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        n_vectors, window
    )
    return (
        1
        if recall_per_pass >= recall
        else math.ceil(math.log(1 - recall, 1 - recall_per_pass))
    )


def _prefix_bits(n_vectors: int, window: int) -> int:
    """Return the prefix length at which uniform keys form runs of at most half a window."""
    return 1 + math.ceil(math.log2(max(n_vectors / window, 1)))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two to keep squares in range."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _keys(
    workspace: Workspace, nodes: DataFrame, passes: range, seed: int
) -> DataFrame:
    """Compute the projection `key` and vector `length` for each `node` and `pass`."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for length in pc.unique(batch["length"]).to_pylist():
                group = batch.filter(pc.equal(batch["length"], length))
                matrix = _to_scaled_matrix(group["vector"])
                metadata = group.drop_columns("vector")
                for pass_id in passes:
                    planes = np.random.default_rng([seed, pass_id]).normal(
                        size=(length, _KEY_BITS)
                    )
                    keys = (matrix @ planes > 0) @ (1 << np.arange(_KEY_BITS))
                    with_pass = metadata.append_column(
                        "pass", pa.array(np.full(len(group), pass_id))
                    )
                    yield with_pass.append_column("key", pa.array(keys))

    vectors = nodes.select("node", F.size("vector").alias("length"), "vector")
    keys = vectors.mapInArrow(project, "node long, length int, pass long, key long")
    return workspace.materialize(keys)


def _find_window_links(
    workspace: Workspace,
    nodes: DataFrame,
    keys: DataFrame,
    threshold: float,
    window: int,
) -> DataFrame:
    """Return star links connecting the sliding-window matches from a batch of passes."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        node_ids = tile["node"].to_numpy()
        matrix = _to_scaled_matrix(tile["vector"])
        pairs = []
        for start in range(0, len(tile), window):
            cosines = _cosine_similarities(
                matrix[start : start + window], matrix[start : start + 2 * window]
            )
            pairs.append(
                start + np.argwhere(np.triu(np.tril(cosines >= threshold, window), 1))
            )
        return pa.Table.from_batches(
            [build_star_links(*node_ids[np.concatenate(pairs)].T)]
        )

    vectors = nodes.select("node", F.size("vector").alias("length"), "vector")
    ranked = with_rank(workspace, keys, "length", "pass", "key", "node")
    # Each tile overlaps the next by one window, so no window is truncated at a tile boundary.
    tile_size = _WINDOWS_PER_TILE * window
    tiles = F.expr(
        f"explode(sequence((rank - {window}) div {tile_size}, rank div {tile_size})) AS tile"
    )
    tiled = ranked.select("node", "rank", tiles).join(vectors, "node")
    return workspace.materialize(
        tiled.groupBy("length", "tile").applyInArrow(link_tile, COMPONENTS_SCHEMA)
    )


def _assign_prefix_runs(keys: DataFrame, n_bits: int) -> DataFrame:
    """Assign each `node` a `run` per pass, grouping keys that share their first `n_bits` bits."""
    prefix = F.shiftright("key", _KEY_BITS - n_bits).alias("prefix")
    return keys.select("node", F.struct("length", "pass", prefix).alias("run"))


def _tile_oversized_runs(
    workspace: Workspace,
    runs: DataFrame,
    components: DataFrame,
    window: int,
    block_vectors: int,
) -> DataFrame:
    """Tile each run longer than `window` so that every unconnected pair of nodes shares a tile."""
    members = left_join_lookup(runs, "node", components)
    members = members.withColumn("component", F.coalesce("component", "node"))
    component_sizes = members.groupBy("run", "component").agg(F.count("*").alias("n"))
    # Separating a component costs a dedicated block, so only do it if the component fills one.
    large_component = F.when(F.col("n") >= block_vectors, F.struct("n", "component"))
    totals = component_sizes.groupBy("run").agg(
        F.sum("n").alias("n"), F.max(large_component).alias("largest")
    )
    n_inner = F.zeroifnull(F.col("largest.n"))
    block_counts = totals.filter(F.col("n") > window).select(
        "run",
        F.col("largest.component").alias("largest"),
        F.ceil((F.col("n") - n_inner) / block_vectors).alias("n_outer_blocks"),
        F.ceil(n_inner / block_vectors).alias("n_inner_blocks"),
    )
    members = left_join_lookup(
        members, "run", workspace.materialize(block_counts), spread_by="node"
    )
    members = workspace.materialize(members.filter("n_outer_blocks > 0"))
    tiled = replicate_to_tiles(
        members, is_inner=F.col("component").eqNullSafe(F.col("largest"))
    )
    return tiled.select("run", "tile", "block", "node", "component")


def _find_tile_links(
    workspace: Workspace,
    nodes: DataFrame,
    tiled: DataFrame,
    threshold: float,
    rows_per_shuffle: int,
) -> list[DataFrame]:
    """Find cross-component links in all tiles, shuffling about `rows_per_shuffle` rows at a time."""

    def link_tile(tile: pa.Table) -> pa.Table:
        component_ids = tile["component"].to_numpy()
        blocks = tile["block"].to_numpy()
        left = blocks == blocks.min()
        right = blocks == blocks.max()
        matrix = _to_scaled_matrix(tile["vector"])
        is_similar = _cosine_similarities(matrix[left], matrix[right]) >= threshold
        left_idx, right_idx = np.nonzero(
            is_similar & (component_ids[left, None] != component_ids[right])
        )
        return pa.Table.from_batches(
            [
                build_star_links(
                    component_ids[left][left_idx], component_ids[right][right_idx]
                )
            ]
        )

    n_rows, links = tiled.count(), []
    n_shuffles = n_rows and math.ceil(n_rows / rows_per_shuffle)
    for shuffle_id in range(n_shuffles):
        batch_df = tiled.filter(
            F.pmod(F.xxhash64("run", "tile"), n_shuffles) == shuffle_id
        )
        tiles = batch_df.join(nodes.select("node", "vector"), "node").groupBy(
            "run", "tile"
        )
        links.append(
            workspace.materialize(tiles.applyInArrow(link_tile, COMPONENTS_SCHEMA))
        )
    return links


def _count_links(
    workspace: Workspace,
    nodes: DataFrame,
    components: DataFrame,
    threshold: float,
    block_vectors: int,
) -> DataFrame:
    """Count the rows similar to each `node` in a component, including its own, as `n_reached`."""
    members = workspace.materialize(
        _with_core_flag(workspace, nodes, components, threshold)
    )
    sizes = members.groupBy("component").agg(
        F.ceil(F.count_if(~F.col("in_core")) / block_vectors).alias("n_outer_blocks"),
        F.ceil(F.count_if("in_core") / block_vectors).alias("n_inner_blocks"),
        F.sum(F.when(F.col("in_core"), F.col("n_copies"))).alias("n_core_rows"),
    )
    members = left_join_lookup(
        members, "component", workspace.materialize(sizes), spread_by="node"
    )
    tiled = replicate_to_tiles(members, is_inner=F.col("in_core"))

    def count_neighbors(tile: pa.Table) -> pa.Table:
        matrix = _to_scaled_matrix(tile["vector"])
        n_copies = tile["n_copies"].to_numpy()
        is_similar = (_cosine_similarities(matrix, matrix) >= threshold) | np.eye(
            len(tile), dtype=bool
        )
        in_paired_block = tile["other"].to_numpy()[:, None] == tile["block"].to_numpy()
        return pa.table(
            {"node": tile["node"], "n": (is_similar & in_paired_block) @ n_copies}
        )

    tile_counts = tiled.groupBy("component", "tile").applyInArrow(
        count_neighbors, "node long, n long"
    )
    counts = tile_counts.union(members.filter("in_core").select("node", "n_core_rows"))
    return counts.groupBy("node").agg(F.sum("n").alias("n_reached"))


def _with_core_flag(
    workspace: Workspace, nodes: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return component nodes, flagged `in_core` if within half the threshold angle of the root."""
    roots = components.selectExpr("component AS node", "component").distinct()
    members = nodes.select("node", "n_copies", "vector").join(
        components.union(roots), "node"
    )
    members = workspace.materialize(members)
    centres = members.filter("node = component").selectExpr("node", "vector AS centre")
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    def in_core(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        flags = np.zeros(len(vectors), bool)
        for length in np.unique(lengths):
            left, right = (
                _to_scaled_matrix(array.filter(lengths == length))
                for array in (vectors, centres)
            )
            norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            flags[lengths == length] = (left * right).sum(
                axis=1
            ) / norms >= core_threshold
        return pa.array(flags)

    core_flag = F.arrow_udf(in_core, "boolean")("vector", "centre")
    with_centres = left_join_lookup(members, "component", centres, spread_by="node")
    return with_centres.withColumn("in_core", core_flag).drop("centre")
