"""Partition groups of any size into bounded tiles for pairwise comparison within a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_to_tiles(members: DataFrame, is_inner: Column) -> DataFrame:
    """Replicate each `node` to its `tile`s, covering all member pairs except inner-inner pairs.

    Each row must have its group's `n_outer_blocks` and `n_inner_blocks`. Nodes are hash-partitioned
    into an inner or outer `block` according to `is_inner`. A tile pairs that block with an `other`
    block, which may be the same one.
    """
    n_outer = F.col("n_outer_blocks")
    n_inner = F.col("n_inner_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_inner, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_other_blocks = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    other_blocks = F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    tiled = members.filter(n_outer > 0).select(
        "*", block.alias("block"), other_blocks.alias("other")
    )
    return tiled.withColumn("tile", F.sort_array(F.array("block", "other")))
