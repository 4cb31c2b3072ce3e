"""Apply byte-pair merges in rank order, using a segment tree over the ranks of adjacent pairs.

Each leaf packs a pair's rank into the high bits and its start position into the low bits. Internal
nodes store the minimum of their children, so the root identifies the leftmost lowest-ranked pair.
Each merge updates three leaves and their ancestors, giving O(n log n) time for n symbols.

The trees of short pieces are stored as rows of one array and updated with vectorized operations.
A single long piece gains nothing from numpy vectorization, so its tree is a plain list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tidegate.llm.words import RaggedArray

_SHORT_PIECE_BITS = 8
_LEAVES_PER_BATCH = 2**16

# Sentinel for end-of-piece padding and for symbols removed by a merge. Never part of a ranked pair.
_REMOVED = -1


class MergeTable:
    """BPE merge rules: `ranks` maps pairs to ranks, and `merged_symbols` maps ranks to symbols."""

    def __init__(
        self, ranks: Mapping[tuple[int, int], int], merged_symbols: Sequence[int]
    ):
        self._ranks = ranks
        self._results = np.array(merged_symbols)
        self._unranked = len(merged_symbols)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in ranks], dtype=np.int64
        )
        self._pair_ranks = np.array([*ranks.values(), self._unranked])

    def apply(self, pieces: RaggedArray) -> RaggedArray:
        """Return the symbols of each piece after applying all merges."""
        symbols = pieces.values.copy()
        starts = pieces.offsets[:-1]
        lengths = np.diff(pieces.offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1)))
        for depth in range(1, _SHORT_PIECE_BITS + 1):
            bucket = np.flatnonzero(depths == depth)
            columns = np.arange(2 << depth)
            for batch_start in range(0, len(bucket), _LEAVES_PER_BATCH >> depth):
                batch = bucket[
                    batch_start : batch_start + (_LEAVES_PER_BATCH >> depth), None
                ]
                in_bounds = columns < lengths[batch]
                positions = (starts[batch] + columns)[in_bounds]
                rows = np.full(in_bounds.shape, _REMOVED)
                rows[in_bounds] = symbols[positions]
                self._merge_rows(rows, depth)
                symbols[positions] = rows[in_bounds]
        for piece_idx in np.flatnonzero(depths > _SHORT_PIECE_BITS):
            positions = slice(*pieces.offsets[piece_idx : piece_idx + 2])
            symbols[positions] = self._merge_list(symbols[positions].tolist())
        remaining_idx = np.flatnonzero(symbols != _REMOVED)
        return RaggedArray(
            symbols[remaining_idx], np.searchsorted(remaining_idx, pieces.offsets)
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self._pairs.get_indexer((left << 32 | right).ravel())
        return self._pair_ranks[pair_idx].reshape(left.shape)

    def _merge_rows(self, rows: np.ndarray, depth: int) -> None:
        """Apply merges in place to rows of up to 2**depth symbols, padded to twice that width."""
        width = 1 << depth
        trees = np.empty_like(rows)
        leaf_ranks = self._rank_of(rows[:, :width], rows[:, 1 : width + 1])
        trees[:, width:] = leaf_ranks << depth | np.arange(width)
        for level in reversed(range(depth)):
            child_level = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                child_level[:, 0::2], child_level[:, 1::2]
            )

        symbols, trees = rows.ravel(), trees.ravel()
        next_pos = np.arange(rows.size) + 1
        prev_pos = np.arange(rows.size) - 1
        row_offsets = np.arange(0, rows.size, 2 * width)
        while len(
            row_offsets := row_offsets[trees[row_offsets + 1] >> depth < self._unranked]
        ):
            root = trees[row_offsets + 1]
            left = row_offsets + (root & width - 1)
            right = next_pos[left]
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor], symbols[left], symbols[right] = (
                left,
                self._results[root >> depth],
                _REMOVED,
            )
            changed = np.stack([np.maximum(prev_pos[left], row_offsets), left, right])
            ranks = self._rank_of(symbols[changed], symbols[next_pos[changed]])
            trees[changed + width] = ranks << depth | changed - row_offsets
            nodes = changed - row_offsets + width
            for _ in range(depth):
                nodes >>= 1
                children = row_offsets + 2 * nodes
                trees[row_offsets + nodes] = np.minimum(
                    trees[children], trees[children + 1]
                )

    def _merge_list(self, symbols: list[int]) -> list[int]:
        """Apply merges to one piece of n symbols, using a tree whose leaves start at index n."""
        n, symbols = len(symbols), [*symbols, _REMOVED]

        def encode_leaf(pos: int, pair: tuple[int, int]) -> int:
            return self._ranks.get(pair, self._unranked) * n + pos

        tree = [0] * n + [
            encode_leaf(pos, pair) for pos, pair in enumerate(pairwise(symbols))
        ]
        for node in range(n - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        next_pos = list(range(1, n + 1))
        prev_pos = list(range(-1, n))
        while tree[1] // n < self._unranked:
            rank, left = divmod(tree[1], n)
            right = next_pos[left]
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor], symbols[left], symbols[right] = (
                left,
                self._results.item(rank),
                _REMOVED,
            )
            for changed in (max(prev_pos[left], 0), left, right):
                node = n + changed
                min_value = encode_leaf(
                    changed, (symbols[changed], symbols[next_pos[changed]])
                )
                while node and tree[node] != min_value:
                    tree[node], min_value, node = (
                        min_value,
                        min(min_value, tree[node ^ 1]),
                        node >> 1,
                    )
        return symbols[:n]
