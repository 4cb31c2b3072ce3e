"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the triples at the sampled positions (those not divisible by 3) and label them by rank.
2. If labels are not unique, recurse on the string of labels. This ranks the sampled suffixes.
3. Merge in the unsampled suffixes. Any two suffixes both reach sampled positions at a common offset
   of at most two, so comparing them takes at most two symbols and one rank.

`suffix_ranks` runs each step as a Spark sort or join, so it scales to any text size. Once the
reduced text fits in a single task, `suffix_array` runs the same steps in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.execution import create_local_df
from tidegate.llm.frames import left_join_lookup, with_rank
from tidegate.storage.scratch import Workspace

# Suffixes fall into three residue classes by position modulo 3. For a suffix in class A, the global
# rank is its rank within A and B, plus its rank within A and C, minus its rank within A.
# Each entry defines one of these six sort orders as (residue classes, sort keys, sign).
_SORT_ORDERS = (
    ((0, 1), ("symbol0", "rank1", "0L"), 1),
    ((0, 2), ("symbol0", "symbol1", "rank2"), 1),
    ((1, 2), ("rank0", "0L", "0L"), 1),
    ((0,), ("symbol0", "rank1", "0L"), -1),
    ((1,), ("rank0", "0L", "0L"), -1),
    ((2,), ("rank0", "0L", "0L"), -1),
)


def suffix_ranks(
    workspace: Workspace, text_df: DataFrame, n: int, task_symbols: int
) -> DataFrame:
    """Return the `rank` of the suffix starting at each `position`.

    `text_df` must be materialized and have a positive `symbol` at every position from 0 to n - 1.
    """
    if n <= task_symbols:
        return text_df.repartition(1).mapInArrow(
            _rank_suffixes_locally, "position long, rank long"
        )

    # If class 1 would end on a full triple, append an all-zero triple to separate it from class 2.
    n_mod1 = (n + 2) // 3
    n_sampled = (n + 2) // 3 + n // 3
    padded = text_df.union(
        create_local_df(workspace.spark, [(n, 0)] * (n % 3 == 1), text_df.schema)
    )
    triples = workspace.materialize(_with_next_two_values(padded, "symbol"))
    sampled = triples.filter("position % 3 > 0").selectExpr(
        f"position div 3 + if(position % 3 = 1, 0, {n_mod1}) AS position",
        "struct(symbol0, symbol1, symbol2) AS triple",
    )
    triple_ranks = with_rank(workspace, sampled.select("triple").distinct(), "triple")
    ranks = left_join_lookup(sampled, "triple", triple_ranks, spread_by="position")
    if triple_ranks.count() < n_sampled:
        reduced = workspace.materialize(
            ranks.selectExpr("position", "rank + 1 AS symbol")
        )
        ranks = suffix_ranks(workspace, reduced, n_sampled, task_symbols)

    original_position = (
        f"if(position < {n_mod1}, 3 * position + 1, 3 * (position - {n_mod1}) + 2)"
    )
    ranks = _with_next_two_values(
        ranks.selectExpr(f"{original_position} AS position", "rank + 1 AS rank"), "rank"
    )
    suffixes = (
        triples.filter(f"position < {n}").join(ranks, "position", "left").fillna(0)
    )
    return _merge_suffix_orders(workspace, workspace.materialize(suffixes), n)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in lexicographic order, for positive 32-bit symbols."""
    n = len(text)
    text = np.concatenate([text, np.zeros(3, text.dtype)])
    sampled = np.r_[1 : n + 1 : 3, 2:n:3].astype(np.int32)
    sampled = sampled[_sort_sampled_suffixes(text, sampled)]
    sampled = sampled[sampled < n]
    rank = np.zeros(n + 3, np.int32)
    rank[sampled] = np.arange(1, len(sampled) + 1)

    def sort_key(positions: np.ndarray, next_rank: np.ndarray) -> np.ndarray:
        return text[positions].astype(np.int64) << 32 | next_rank[positions + 1]

    mod0 = np.arange(0, n, 3, dtype=np.int32)
    mod0 = mod0[np.argsort(sort_key(mod0, rank))]
    is_mod1 = sampled % 3 == 1
    mod1, mod2 = sampled[is_mod1], sampled[~is_mod1]
    n_mod1_before = np.searchsorted(sort_key(mod1, rank), sort_key(mod0, rank))
    # Advancing one position maps classes 0 and 2 onto classes 1 and 0, which are merged here.
    merged = _interleave(mod1, mod0, n_mod1_before)
    rank[merged] = np.arange(1, len(merged) + 1)
    n_mod2_before = np.searchsorted(sort_key(mod2, rank), sort_key(mod0, rank))
    return _interleave(sampled, mod0, n_mod1_before + n_mod2_before)


def _sort_sampled_suffixes(text: np.ndarray, sampled: np.ndarray) -> np.ndarray:
    bits = int(text.max()).bit_length()
    triples = text[sampled].astype(np.int64) << bits | text[sampled + 1]
    if 3 * bits > 63:
        triples = _dense_rank_keys(triples)[0].astype(np.int64)
    triple_ranks, order = _dense_rank_keys(triples << bits | text[sampled + 2])
    if triple_ranks.max(initial=0) == len(triple_ranks):
        return order
    del triples, order
    return suffix_array(triple_ranks)


def _dense_rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based dense rank of each key and the indices that sort the keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0, dtype=np.int32)
    return ranks, order


def _interleave(
    left: np.ndarray, right: np.ndarray, n_left_before: np.ndarray
) -> np.ndarray:
    is_left = np.ones(len(left) + len(right), bool)
    is_left[n_left_before + np.arange(len(right))] = False
    merged = np.empty(len(is_left), left.dtype)
    merged[is_left], merged[~is_left] = left, right
    return merged


def _rank_suffixes_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        text = pa.Table.from_batches(batches).sort_by("position")["symbol"].to_numpy()
        order = suffix_array(text.astype(np.int32)).astype(np.int64)
        yield pa.record_batch({"position": order, "rank": np.arange(len(order))})


def _with_next_two_values(df: DataFrame, name: str) -> DataFrame:
    """Return each position's value and the next two as `<name>0` to `<name>2`, or 0 if missing."""
    exploded = df.withColumn("step", F.explode(F.lit([0, 1, 2]))).filter(
        "position >= step"
    )
    values = [
        F.expr(f"max(if(step = {step}, {name}, 0L)) AS {name}{step}")
        for step in range(3)
    ]
    return exploded.groupBy((F.col("position") - F.col("step")).alias("position")).agg(
        *values
    )


def _merge_suffix_orders(
    workspace: Workspace, suffixes: DataFrame, n: int
) -> DataFrame:
    """Rank all suffixes with a single sort over the concatenation of the six sort orders."""
    entries = ", ".join(
        f"""if(array_contains(array({", ".join(map(str, residues))}), position % 3), struct(
            {order_id} AS list, {a} AS a, {b} AS b, {c} AS c, {sign} AS sign), NULL)"""
        for order_id, (residues, (a, b, c), sign) in enumerate(_SORT_ORDERS)
    )
    exploded = suffixes.selectExpr(
        "position", f"inline(array_compact(array({entries})))"
    )
    sizes = (
        sum(len(range(residue, n, 3)) for residue in residues)
        for residues, _, _ in _SORT_ORDERS
    )
    rank_offset = F.lit(list(accumulate(sizes, initial=0)))[F.col("list")]
    rank = F.sum(F.col("sign") * (F.col("rank") - rank_offset)).alias("rank")
    return (
        with_rank(workspace, exploded, "list", "a", "b", "c")
        .groupBy("position")
        .agg(rank)
    )
