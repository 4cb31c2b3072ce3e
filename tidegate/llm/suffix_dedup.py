"""Remove exact duplicate substrings from a corpus using suffix arrays.

A window is a substring of `min_bytes` bytes. Identical windows are adjacent in a suffix array, so
comparing adjacent prefixes finds them all. A single suffix array would be many times the size of
the corpus, so the corpus is first filtered and partitioned without losing any duplicates:

1. Identical windows share an anchor (see `winnowing`), so windows with a unique anchor are dropped.
2. Each remaining anchor is assigned to a shard along with its windows. Anchors that first occur
   near each other share a shard, so a copied passage stays in one contiguous segment. A very
   frequent anchor gets its own shard instead.
3. Identical segments are deduplicated before sorting.

Each shard is suffix-sorted within one task using the difference-cover algorithm. Oversized shards
fall back to a distributed sort (see `difference_cover`), which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.execution import broadcast_if_small
from tidegate.llm.batches import slice_batches
from tidegate.llm.difference_cover import suffix_array, suffix_ranks
from tidegate.llm.frames import (
    document_key,
    get_shuffle_partitions,
    steps,
    text_or_empty,
    left_join_lookup,
    with_rank,
)
from tidegate.llm.winnowing import find_anchor_runs
from tidegate.llm.words import to_utf8_bytes, eight_byte_windows, find_run_starts
from tidegate.storage.scratch import Workspace, materialize

# Together these limit a typical shard to about half a megabyte.
_POPULAR_RUNS, _STRETCH_WINDOWS = 64, 2**13

_SORT_BATCH_SIZE = 2**18
_COMPARE_BATCH_SIZE = 2**13
_SPANS_SCHEMA = "digest binary, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    task_bytes: int = 6 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each text's `removed` spans, the remaining `kept_bytes`, and the decoded `kept_text`.

    A UTF-8 byte is removed if it is part of a `min_bytes`-byte substring that also occurs at
    another position, in the same or another document. All occurrences are removed, including
    overlapping ones. Spans are maximal, end-exclusive byte ranges. In `kept_text`, a character
    split by a span becomes U+FFFD. `task_bytes` is the maximum shard size sorted in a single task;
    sorting needs about 50 times that much memory.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate rows
    count as separate occurrences. Empty input returns an empty result.
    """
    key = document_key(id_column, text_column)
    data = text_or_empty(text_column).cast("binary")
    texts = docs.select(key.alias("key"), data.alias("data"))
    with steps(docs.sparkSession, "repeats") as workspace:
        segments = _extract_segments(
            workspace,
            texts,
            _find_candidate_runs(workspace, texts, min_bytes),
            min_bytes,
        )
        distinct_segments = workspace.materialize(
            segments.groupBy("shard", "digest", "data").count()
        )
        spans = workspace.materialize(
            _find_duplicate_spans(workspace, distinct_segments, min_bytes, task_bytes)
        )
        doc_spans = segments.select("key", "offset", "digest").join(spans, "digest")
        removed = materialize(_merge_spans(doc_spans))

    marked = left_join_lookup(docs, key, removed).withColumns(
        {"removed": F.coalesce("removed", F.array()), "kept_bytes": data}
    )
    remaining_parts = F.zip_with(
        F.array_prepend(F.col("removed").end, 0),
        F.array_append(F.col("removed").start, F.length("kept_bytes")),
        lambda start, end: F.col("kept_bytes")
        .substr(start + 1, end - start)
        .cast("string"),
    )
    deduplicated = marked.withColumn(
        "kept_bytes", F.array_join(remaining_parts, "").cast("binary")
    )
    return deduplicated.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _schema_with_key(texts: DataFrame, columns_ddl: str) -> StructType:
    return StructType([texts.schema["key"], *StructType.fromDDL(columns_ddl)])


def _find_candidate_runs(
    workspace: Workspace, texts: DataFrame, window_size: int
) -> DataFrame:
    """Return each `key`'s sorted `runs` of windows with a non-unique anchor, and their shards."""

    def winnow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            runs = find_anchor_runs(batch["data"], window_size)
            yield pa.record_batch({"key": batch["key"].take(runs.pop("row")), **runs})

    schema = _schema_with_key(texts, "start int, stop int, anchor long, n_places int")
    runs = workspace.materialize(texts.mapInArrow(winnow, schema))

    min_location_hash = F.min(
        F.xxhash64("key", F.expr(f"start div {_STRETCH_WINDOWS}"))
    )
    shard = F.when(F.count("*") > _POPULAR_RUNS, F.col("anchor")).otherwise(
        min_location_hash
    )
    anchors = runs.groupBy("anchor").agg(
        shard.alias("shard"), F.sum("n_places").alias("n")
    )
    duplicate_anchors = workspace.materialize(anchors.filter("n > 1").drop("n"))
    candidates = runs.join(
        duplicate_anchors.hint("shuffle_hash"), "anchor"
    ).repartition("key")
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "stop", "shard")))
    result = workspace.materialize(
        candidates.groupBy("key").agg(sorted_runs.alias("runs"))
    )
    workspace.release(runs, duplicate_anchors)
    return result


def _extract_segments(
    workspace: Workspace, texts: DataFrame, runs: DataFrame, window_size: int
) -> DataFrame:
    """Extract the `data` of consecutive runs in one `shard`, with `digest`, `key` and `offset`."""

    def slice_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, texts = (
                batch["runs"].value_parent_indices().to_numpy(),
                batch["data"].to_pylist(),
            )
            starts, stops, shards = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            n_skipped = np.cumsum(starts - np.roll(stops, 1))
            first = find_run_starts(rows, shards, n_skipped)
            last = np.append(first[1:], len(rows)) - 1
            merged_runs = zip(
                rows[first], shards[first], starts[first], stops[last], strict=True
            )
            segments = [
                (
                    row,
                    shard,
                    offset,
                    texts[row][
                        offset : min(offset + _STRETCH_WINDOWS, stop) + window_size - 1
                    ],
                )
                for row, shard, start, stop in merged_runs
                for offset in range(start, stop, _STRETCH_WINDOWS)
            ]
            rows, shards, offsets, data = zip(*segments, strict=True)
            columns = [
                batch["key"].take(list(rows)),
                shards,
                pa.array(offsets, pa.int32()),
                data,
            ]
            yield pa.record_batch(columns, ["key", "shard", "offset", "data"])

    candidate_texts = texts.join(
        broadcast_if_small(runs.select("key")), "key", "left_semi"
    )
    schema = _schema_with_key(texts, "shard long, `offset` int, data binary")
    segments = (
        candidate_texts.join(runs, "key")
        .select("key", "runs", "data")
        .mapInArrow(slice_segments, schema)
    )
    return workspace.materialize(
        segments.withColumn("digest", F.unhex(F.sha2("data", 256)))
    )


def _find_duplicate_spans(
    workspace: Workspace, segments: DataFrame, window_size: int, task_bytes: int
) -> DataFrame:
    """Find the spans covered by duplicate windows in each distinct segment, keyed by `digest`."""

    def find_shard_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spans_local(batch, window_size)
            for batch in _rebatch_by_shard(batches)
        )

    shard_sizes = segments.groupBy("shard").agg(
        F.sum(F.length("data")).alias("n_bytes")
    )
    large_shards = workspace.materialize(
        shard_sizes.filter(F.col("n_bytes") > task_bytes)
    )
    n_large_bytes = large_shards.agg(F.sum("n_bytes")).first()[0]
    large_shards = broadcast_if_small(large_shards)

    small_shard_rows = segments.join(large_shards, "shard", "left_anti").select(
        "shard", "digest", "count", "data"
    )
    small_shard_rows = small_shard_rows.repartition(
        get_shuffle_partitions(workspace.spark), "shard"
    ).sortWithinPartitions("shard")
    full_segment_spans = segments.filter("count > 1").select(
        "digest", F.lit(0), F.length("data")
    )
    spans = small_shard_rows.mapInArrow(find_shard_spans, _SPANS_SCHEMA).union(
        full_segment_spans
    )
    if not n_large_bytes:
        return spans
    large_shard_rows = segments.join(large_shards, "shard", "left_semi")
    return spans.union(
        _find_spans_distributed(
            workspace, large_shard_rows, n_large_bytes, window_size, task_bytes
        )
    )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by shard, combining small shards and never splitting one."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, _SORT_BATCH_SIZE):
        shards = batch["shard"].to_numpy()
        last_start = np.searchsorted(shards, shards[-1])
        if last_start or (pending and pending[-1]["shard"][-1].as_py() != shards[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def _find_spans_local(segments: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Suffix-sort the concatenated segments and find duplicates among adjacent full windows."""
    data, offsets = to_utf8_bytes(segments["data"])
    lengths = np.diff(offsets)
    mask_lengths = np.column_stack(
        [lengths - window_size + 1, np.full_like(lengths, window_size - 1)]
    )
    is_window_start = np.repeat(
        np.tile([True, False], len(lengths)), mask_lengths.ravel()
    )
    order = suffix_array(data.astype(np.int16) + 1)
    order = order[is_window_start[order]]

    windows = sliding_window_view(data, window_size)
    is_duplicate = np.zeros(len(data) + 1, bool)
    # Adjacent windows tend to share a prefix, so compare their last bytes first to reject early.
    tails = eight_byte_windows(data)[window_size - 8 :] if window_size >= 8 else data
    for batch_start in range(0, len(order), _COMPARE_BATCH_SIZE):
        positions = order[batch_start : batch_start + _COMPARE_BATCH_SIZE + 1]
        candidates = np.flatnonzero(np.diff(tails[positions]) == 0)
        matches = candidates[
            (windows[positions[candidates]] == windows[positions[candidates + 1]]).all(
                axis=1
            )
        ]
        is_duplicate[positions[matches]] = is_duplicate[positions[matches + 1]] = True

    bounds = np.union1d(find_run_starts(is_duplicate), offsets)
    starts = bounds[:-1][is_duplicate[bounds[:-1]]]
    stops = bounds[1:][is_duplicate[bounds[:-1]]]
    rows = np.searchsorted(offsets, starts, "right") - 1
    spans = {
        "digest": segments["digest"].take(rows),
        "start": (starts - offsets[rows]).astype(np.int32),
        "end": (stops - offsets[rows] + window_size - 1).astype(np.int32),
    }
    return pa.record_batch(spans).filter(segments["count"].to_numpy()[rows] == 1)


def _find_spans_distributed(
    workspace: Workspace,
    segments: DataFrame,
    n_bytes: int,
    window_size: int,
    task_bytes: int,
) -> DataFrame:
    """Find spans like `_find_spans_local`, with a row per byte and prefixes compared by SHA-256."""
    prefix_hash = F.expr(f"unhex(sha2(substring(data, start + 1, {window_size}), 256))")
    byte_rows = segments.selectExpr(
        "*", "explode(sequence(0, length(data) - 1)) AS start"
    ).select(
        "digest",
        "start",
        F.expr(
            "bigint(conv(hex(substring(data, start + 1, 1)), 16, 10)) + 1 AS symbol"
        ),
        F.when(F.col("start") + window_size <= F.length("data"), prefix_hash).alias(
            "prefix"
        ),
    )
    text = with_rank(workspace, byte_rows, "digest", "start").withColumnRenamed(
        "rank", "position"
    )
    ranks = suffix_ranks(
        workspace, text.select("position", "symbol"), n_bytes, task_bytes
    )
    windows = text.filter("prefix IS NOT NULL").join(
        ranks.toDF("position", "suffix"), "position"
    )
    ranked_windows = with_rank(workspace, workspace.materialize(windows), "suffix")
    # Emit each window under keys rank and rank + 1 so that adjacent windows share a grouping key.
    with_pair_keys = ranked_windows.withColumn(
        "gap", F.explode(F.array("rank", F.col("rank") + 1))
    )
    pairs = with_pair_keys.groupBy("gap", "prefix").agg(
        F.collect_list(F.struct("digest", "start")).alias("both")
    )
    duplicates = pairs.filter("size(both) = 2").select(F.inline("both"))
    return duplicates.withColumn("end", F.col("start") + window_size)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Shift spans by their `offset` and merge overlapping or adjacent spans for each `key`."""
    bounds = spans.groupBy("key").agg(
        F.expr("sort_array(collect_list(`offset` + start)) AS starts"),
        F.expr("sort_array(collect_list(`offset` + `end`)) AS ends"),
    )
    # With starts and ends sorted independently, a gap occurs where an end precedes the next start.
    merged_starts = F.expr(
        "filter(starts, (it, at) -> coalesce(get(ends, at - 1) < it, true)) AS start"
    )
    merged_ends = F.expr(
        "filter(ends, (it, at) -> coalesce(it < get(starts, at + 1), true)) AS `end`"
    )
    return bounds.select(
        "key", F.arrays_zip(merged_starts, merged_ends).alias("removed")
    )
