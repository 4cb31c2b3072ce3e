"""Assign each window of a text an anchor hash that identical windows are guaranteed to share.

A window's anchor is the minimum hash of its half-length substrings (Schleimer, Wilkerson and Aiken,
"Winnowing"). Adjacent windows usually share an anchor, so a text of n bytes has about 4n / window
runs. A window whose anchor occurs at only one position cannot have a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tidegate.llm.words import (
    GOLDEN_GAMMA,
    to_utf8_bytes,
    eight_byte_windows,
    find_run_starts,
    mix64,
)

_WINDOW_BATCH_SIZE = 2**15


def find_anchor_runs(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Find runs of consecutive windows that share an anchor.

    Each run has a `row`, `start`, `stop`, `anchor` and `n_places`, its number of anchor positions.
    """
    data, offsets = to_utf8_bytes(texts)
    n_windows = len(data) - window + 1
    blocks = [
        _find_block_runs(data, start, window)
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE)
    ]
    runs = np.concatenate([np.zeros((3, 0), np.int64), *blocks], axis=1)
    starts, positions, anchors = runs[:, find_run_starts(runs[1])]

    # The texts were hashed as one buffer, so clip each run to the windows within a single text.
    rows = np.searchsorted(offsets, positions, "right") - 1
    stops = np.minimum(np.append(starts, n_windows)[1:], offsets[rows + 1] - window + 1)
    starts = np.maximum(starts, offsets[rows])
    rows, starts, stops, anchors = np.stack([rows, starts, stops, anchors])[
        :, starts < stops
    ]

    first_idx = find_run_starts(rows, anchors)
    n_positions = np.diff(first_idx, append=len(rows))
    return {
        "row": rows[first_idx],
        "start": (starts[first_idx] - offsets[rows[first_idx]]).astype(np.int32),
        "stop": (stops[first_idx + n_positions - 1] - offsets[rows[first_idx]]).astype(
            np.int32
        ),
        "anchor": anchors[first_idx],
        "n_places": n_positions.astype(np.int32),
    }


def _find_block_runs(data: np.ndarray, block_start: int, window: int) -> np.ndarray:
    """Return the start, anchor position and anchor hash of each run in one block of windows."""
    block = data[block_start : block_start + _WINDOW_BATCH_SIZE + window - 1]
    gram_length = (window + 1) // 2
    seed_length = min(gram_length, 8)
    seeds = (
        eight_byte_windows(block)[: len(block) - seed_length + 1]
        << 64 - 8 * seed_length
    )
    hashes = _widen_by_doubling(
        mix64(seeds),
        seed_length,
        gram_length,
        lambda a, b: (a ^ a >> 29) * GOLDEN_GAMMA + b,
    )
    # Pack the position into the low bits to recover the argmin and break ties by leftmost position.
    position_mask = np.uint64(2 ** (_WINDOW_BATCH_SIZE + window).bit_length() - 1)
    sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _widen_by_doubling(sort_keys, 1, window - gram_length + 1, np.minimum)
    starts = find_run_starts(min_keys)
    positions = (min_keys[starts] & position_mask).view(np.int64)
    return np.stack(
        [
            block_start + starts,
            block_start + positions,
            hashes[positions].view(np.int64),
        ]
    )


def _widen_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend a sliding-window aggregate from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
