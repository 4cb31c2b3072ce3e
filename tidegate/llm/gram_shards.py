"""Shard n-grams so that each is co-located with everything its probability depends on.

N-grams are partitioned by the last token of their context. This co-locates those that share a
context, along with all their backoff n-grams except the unigram. A frequent token is split across
several shards by the preceding token. Only its bigrams, at most one per word, then need to be
replicated to all of those shards.

A corpus has as many n-grams as words, so they are shuffled as compressed arrays, with one row per
text batch and shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidegate.llm.batches import slice_batches
from tidegate.llm.vocabulary import Vocabulary
from tidegate.llm.words import RaggedArray, find_run_starts

SHARD_TOKENS = 2**20

_SLICE_BYTES = 2**18


class ShardLayout(NamedTuple):
    """Mapping from n-grams to shards and to keys within each shard.

    Token i owns the cells in `range(first_cell[i], first_cell[i + 1])`, and cells are assigned to
    shards round-robin. From the most significant bits down, a key packs the shard-local cell index,
    the remaining context in reverse order, and the word. Sorting keys therefore groups by context.
    """

    vocabulary: Vocabulary
    order: int
    n_shards: int
    first_cell: np.ndarray

    def place(
        self, texts: pa.Array, left_out: bool = False
    ) -> tuple[np.ndarray, RaggedArray]:
        """Return the shards and keys of the n-grams ending at each token and at each text's end."""
        batches = slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
        assignments = [self._place(batch["text"], left_out) for batch in batches]
        shards, keys, lengths = map(np.concatenate, zip(*assignments))
        return shards, RaggedArray(keys, np.append(0, np.cumsum(lengths)))

    def place_everywhere(
        self, tokens: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Replicate bigrams to all cells of their tokens; return shards, keys and source indices."""
        n_cells = self.n_cells(tokens)
        bigram_idx = np.repeat(np.arange(len(tokens)), n_cells)
        cell_offsets = self.first_cell[tokens] - (np.cumsum(n_cells) - n_cells)
        cells, shards = np.divmod(
            cell_offsets[bigram_idx] + np.arange(len(bigram_idx)), self.n_shards
        )
        return shards, cells << self.vocabulary.id_bits | words[bigram_idx], bigram_idx

    def bigrams(self, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode a shard's bigram keys into context tokens and the words that follow them."""
        cells, words = np.divmod(keys, 1 << self.vocabulary.id_bits)
        return (
            np.searchsorted(self.first_cell, cells * self.n_shards + shard, "right")
            - 1,
            words,
        )

    def ngrams(self, shard: int, keys: np.ndarray) -> list[np.ndarray]:
        """Decode a shard's highest-order keys into token ids, from the final word backwards."""
        bits = self.vocabulary.id_bits
        words, *earlier_context = (
            keys >> n * bits & (1 << bits) - 1 for n in range(self.order - 1)
        )
        prev_tokens, _ = self.bigrams(shard, keys >> (self.order - 2) * bits)
        return [words, prev_tokens, *reversed(earlier_context)]

    def n_cells(self, tokens: np.ndarray) -> np.ndarray:
        return self.first_cell[tokens + 1] - self.first_cell[tokens]

    def _place(self, texts: pa.Array, left_out: bool) -> tuple[np.ndarray, ...]:
        (words, offsets), (prev_tokens, _), *earlier_context = self.vocabulary.ngrams(
            texts, self.order, left_out
        )
        cells = self.first_cell[prev_tokens]
        if earlier_context:
            cells += earlier_context[0].values % self.n_cells(prev_tokens)
        keys, shards = np.divmod(cells, self.n_shards)
        for ids in (*(tokens.values for tokens in earlier_context), words):
            keys = keys << self.vocabulary.id_bits | ids
        return shards.astype(np.min_scalar_type(self.n_shards)), keys, np.diff(offsets)


def plan_shard_layout(
    vocabulary: Vocabulary, order: int, min_shards: int
) -> ShardLayout:
    """Plan a shard layout sized to the training corpus. The n-gram `order` must be at least 2."""
    frequencies = vocabulary.frequencies()
    bits = vocabulary.id_bits
    # Scale cell size with the vocabulary to keep bigram replication proportional to corpus size.
    tokens_per_cell = max(SHARD_TOKENS, len(vocabulary.words)) // 4
    n_cells = (
        frequencies // tokens_per_cell + 1 if order > 2 else np.ones_like(frequencies)
    )
    first_cell = np.append(0, np.cumsum(n_cells))
    n_shards = vocabulary.n_tokens // SHARD_TOKENS + 1
    if int(first_cell[-1] // n_shards).bit_length() + (order - 1) * bits > 63:
        raise ValueError(
            f"{order} ids of {bits} bits don't fit a long: lower order or max_words"
        )
    return ShardLayout(vocabulary, order, max(n_shards, min_shards), first_cell)


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (shard, indices) pair for each distinct shard in `shards`."""
    indices = np.argsort(shards, kind="stable")
    starts = find_run_starts(shards[indices])
    return zip(shards[indices[starts]].tolist(), np.split(indices, starts[1:]))


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]
    compressed = pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True)
    return len(values).to_bytes(4) + width.to_bytes(1) + compressed


def unpack(packed: bytes) -> np.ndarray:
    n_values = int.from_bytes(packed[:4])
    width = packed[4]
    planes = pa.decompress(packed[5:], n_values * width, "zstd", asbytes=True)
    values = np.zeros((n_values, 8), np.uint8)
    for byte_idx, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, n_values)
    ):
        values[:, byte_idx] = plane
    return values.view("<i8").ravel()
