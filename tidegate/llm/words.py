"""Vectorized 64-bit hashing of the words and shingles in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The SplitMix64 increment, an odd constant whose multiples are well distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """One list per text, stored contiguously. List i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def lists(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:-1])


def to_ragged_array(lists: pa.ListArray) -> RaggedArray:
    offsets = lists.offsets.to_numpy()
    return RaggedArray(lists.flatten().to_numpy(), offsets - offsets[0])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Read eight bytes at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


class Words:
    """A batch of texts split into words on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        self.data, text_offsets = to_utf8_bytes(padded)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def hashes(self) -> RaggedArray:
        """Hash all bytes of each word, in eight-byte chunks."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        first_chunk = np.cumsum(n_chunks) - n_chunks
        chunk_starts = np.repeat(
            self.starts - 8 * first_chunk, n_chunks
        ) + 8 * np.arange(n_chunks.sum())
        remaining_bytes = (np.repeat(self.ends, n_chunks) - chunk_starts).view(
            np.uint64
        )
        chunks = eight_byte_windows(self.data)[chunk_starts] << 64 - 8 * np.minimum(
            remaining_bytes, 8
        )
        hashes = np.add.reduceat(
            mix64(chunks ^ remaining_bytes * GOLDEN_GAMMA), first_chunk
        )
        return RaggedArray(hashes, self.offsets)


def hash_shingles(texts: pa.Array, n_words: int) -> RaggedArray:
    """Hash each shingle of `n_words` lowercased words. A shorter or empty text is one shingle."""
    words, offsets = Words(pc.utf8_lower(texts)).hashes()
    lengths = np.diff(offsets)
    n_shingles = np.maximum(lengths - n_words + 1, 1)
    words = np.insert(
        words, np.repeat(offsets[1:], np.maximum(n_words - lengths, 0)), 0
    )
    windows = np.zeros(len(words) - n_words + 1, np.uint64)
    for shift in range(n_words):
        windows *= GOLDEN_GAMMA
        windows += words[shift : shift + len(windows)]
    # Skip the n_words - 1 windows that span each boundary between texts.
    n_skipped = np.repeat(np.arange(len(lengths)) * (n_words - 1), n_shingles)
    valid_windows = windows[np.arange(len(n_skipped)) + n_skipped]
    return RaggedArray(
        mix64(valid_windows), np.concatenate([[0], np.cumsum(n_shingles)])
    )


def count_shingles(texts: pa.Array, n_words: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with their counts."""
    shingles = hash_shingles(texts, n_words)
    for text_shingles in shingles.lists():
        text_shingles.sort()
    starts = find_run_starts(shingles.values, shingles.owners())
    distinct = RaggedArray(
        shingles.values[starts], np.searchsorted(starts, shingles.offsets)
    )
    return distinct, np.diff(starts, append=len(shingles.values))
