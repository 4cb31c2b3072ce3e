"""Task-local segmentation algorithms used by `segments`.

A block is a pandas DataFrame for one `group` with the columns `unit`, `position`, `n_opened` and
`forced`, plus `level_*`, `limit_*` and `ceiling_*` for each metric. A segment start row represents
`n_opened` segments. The next start is the first row of a later unit that is forced, or whose level
for any metric reaches the current start's limit. A row's ceiling is an upper bound on the limits
of all earlier segment starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_NEVER = np.iinfo(np.int64).max


def number_sorted_rows(
    batches: Iterable[pa.RecordBatch],
    *,
    keys: Sequence[str],
    max_bytes: int,
    may_overflow: bool,
    max_age: float,
    max_idle: float,
) -> Iterator[pa.RecordBatch]:
    """Add `segment_no` to a sorted stream of complete groups with `_size` and `_clock` columns."""
    prev_row = None
    segment_no = 0
    segment_bytes = 0
    opened_at = 0
    for batch in filter(len, batches):
        # Row 0 carries the state of the segment left open by the previous batch.
        rows = pa.concat_batches(
            [batch.slice(0, 1) if prev_row is None else prev_row, batch]
        )
        sizes, timestamps = (
            np.array(rows[name], np.int64) for name in ("_size", "_clock")
        )
        is_group_start = np.any(
            [pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys], axis=0
        )
        is_group_start[0] |= prev_row is None
        forced_starts = np.append(
            np.flatnonzero(is_group_start | (np.diff(timestamps) >= max_idle)) + 1,
            len(rows),
        )
        sizes[0], timestamps[0] = segment_bytes, opened_at

        search_from = np.arange(len(rows)) + 1
        bytes_before = np.cumsum(sizes) - sizes
        size_boundaries = np.searchsorted(
            bytes_before if may_overflow else bytes_before + sizes,
            bytes_before + max_bytes + 1,
        )
        next_starts = np.clip(
            size_boundaries,
            search_from,
            forced_starts[np.searchsorted(forced_starts, search_from)],
        )
        if np.isfinite(max_age):
            next_starts = np.minimum(
                next_starts,
                find_first_at_least(timestamps, search_from, timestamps + max_age),
            )
        is_segment_start = _trace_segment_starts(0, next_starts)

        running_count = np.cumsum(is_segment_start[1:]) + segment_no
        segment_numbers = running_count - np.maximum.accumulate(
            np.where(is_group_start, running_count - 1, 0)
        )
        last_start = np.flatnonzero(is_segment_start)[-1]
        prev_row = batch.slice(len(batch) - 1)
        segment_no = segment_numbers[-1]
        segment_bytes = sizes[last_start:].sum()
        opened_at = timestamps[last_start]
        yield batch.append_column("segment_no", pa.array(segment_numbers))


def _trace_segment_starts(start_index: int, next_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the segment starts reached from `start_index`, in one step per segment."""
    is_segment_start = np.zeros(len(next_starts), bool)
    while start_index < len(next_starts):
        is_segment_start[start_index] = True
        start_index = next_starts[start_index]
    return is_segment_start


def find_first_at_least(
    values: np.ndarray, search_from: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each start index and limit, find the first index from there with a value >= the limit.

    Returns `len(values)` where there is no match.
    """
    indices = np.searchsorted(np.maximum.accumulate(values), limits)
    # The running maximum matches too early if a value before the start index reaches the limit.
    unresolved = np.flatnonzero(indices < search_from)
    if len(unresolved):
        indices[unresolved] = _search_span_maxima(
            values, search_from[unresolved], limits[unresolved]
        )
    return indices


def _search_span_maxima(
    values: np.ndarray, indices: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Search up and then down a range-maximum tree, skipping aligned spans below the limit."""
    padded = np.full(1 << len(values).bit_length(), _NEVER)
    padded[: len(values)] = values
    max_tree = [padded]
    while len(max_tree[-1]) > 1:
        max_tree.append(np.maximum(max_tree[-1][::2], max_tree[-1][1::2]))
    heights = range(len(max_tree))
    for height in [*heights, *reversed(heights)]:
        span = indices >> height
        indices = np.where(
            max_tree[height][span] < limits, (span + 1) << height, indices
        )
    return indices


def _find_next_segment_starts(
    block: pd.DataFrame, metrics: Sequence[str]
) -> np.ndarray:
    """Treat each row as a segment start and return the next start's index, or `len(block)`."""
    units = block["unit"].to_numpy()
    search_from = np.searchsorted(units, units, side="right")
    forced_starts = np.append(np.flatnonzero(block["forced"]), len(block))
    next_starts = forced_starts[np.searchsorted(forced_starts, search_from)]
    for metric in metrics:
        levels = block[f"level_{metric}"].to_numpy()
        limits = block[f"limit_{metric}"].to_numpy()
        next_starts = np.minimum(
            next_starts, find_first_at_least(levels, search_from, limits)
        )
    return next_starts


def summarise_block(block: pd.DataFrame, metrics: Sequence[str]) -> pd.DataFrame:
    """Return the candidate rows for the block's first segment start.

    Each has the segment count from that row to the end of the block, and the last segment's limits.
    """
    block = block.sort_values("position", ignore_index=True)
    next_starts = _find_next_segment_starts(block, metrics)
    has_next = next_starts < len(block)
    n_opened = block["n_opened"].to_numpy()
    last_starts = np.where(has_next, next_starts, np.arange(len(block)))
    path_counts = has_next * n_opened
    while not np.array_equal(jump_targets := last_starts[last_starts], last_starts):
        last_starts, path_counts = jump_targets, path_counts + path_counts[last_starts]
    block["n_opened"] = path_counts + n_opened[last_starts]

    is_candidate = block["forced"].to_numpy(copy=True)
    guarantees_start = block["forced"].to_numpy(copy=True)
    for metric in metrics:
        levels = block[f"level_{metric}"].to_numpy()
        is_candidate |= np.append(True, levels[1:] > np.maximum.accumulate(levels)[:-1])
        guarantees_start |= levels >= block[f"ceiling_{metric}"].iat[0]
        block[f"limit_{metric}"] = block[f"limit_{metric}"].to_numpy()[last_starts]
    is_after_guaranteed_start = np.cumsum(guarantees_start) - guarantees_start > 0
    return block[is_candidate & ~is_after_guaranteed_start]


def walk_block(
    block: pd.DataFrame,
    metrics: Sequence[str],
    entry_position: int = 0,
    opened_before: int = 0,
) -> pd.DataFrame:
    """Return each unit's segment start position and the number of segments opened before it.

    `entry_position` and `opened_before` give the corresponding values for the whole block.
    """
    block = block.sort_values("position", ignore_index=True)
    start_index = np.searchsorted(block["position"].to_numpy(), entry_position)
    is_segment_start = _trace_segment_starts(
        start_index, _find_next_segment_starts(block, metrics)
    )
    block["entry"] = np.where(is_segment_start, block["position"], _NEVER)
    block["opened_before"] = opened_before + np.append(
        0, np.cumsum(is_segment_start * block["n_opened"])[:-1]
    )
    return block.groupby(["group", "unit"], as_index=False)[
        ["entry", "opened_before"]
    ].min()
