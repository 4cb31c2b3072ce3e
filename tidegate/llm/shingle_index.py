"""Compute exact document frequencies of shingles shared by distinct texts, in one shuffle.

A corpus has about as many shingles as words, so postings are packed into arrays for the shuffle,
one per input batch and shingle shard. Most shingles occur in a single text and are dropped within
their shard.

To avoid skew, a shingle that is frequent within a batch (e.g. boilerplate) sends only a partial
count to its shard. Its postings are partitioned by text instead and get their frequency through a
salted join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidegate.llm.batches import slice_batches
from tidegate.llm.frames import get_shuffle_partitions, left_join_lookup
from tidegate.llm.words import find_run_starts, count_shingles
from tidegate.storage.scratch import Workspace

_POSTINGS_PER_SHARD = 2**20
_SLICE_BYTES = 2**21
_FREQUENT_SHINGLE_THRESHOLD = 8

# A posting records that a shingle occurs `count` times in a text shared by `n_docs` documents.
# Postings of a frequent shingle have n_docs = 0, and their summary row has count = 0.
_POSTINGS_SCHEMA = "shard int, shingle array<long>, node array<long>, count array<int>, n_docs array<int>"


def find_shared_shingles(
    workspace: Workspace, texts: DataFrame, shingle_words: int, n_shingles: int
) -> DataFrame:
    """Return `node`, `shingle`, in-text `count` and document `frequency` for shared shingles.

    `texts` has one (`node`, `text`) row per document. `n_shingles` determines the number of shards.
    """
    n_shards = max(
        get_shuffle_partitions(workspace.spark), n_shingles // _POSTINGS_PER_SHARD + 1
    )

    def shard_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield _group_by_shard(_build_postings(batch, shingle_words), n_shards)

    shards = texts.mapInArrow(shard_postings, _POSTINGS_SCHEMA).repartitionById(
        n_shards, "shard"
    )
    postings = workspace.materialize(
        shards.mapInArrow(
            _count_shard, "node long, shingle long, count int, frequency long"
        )
    )
    summaries = postings.filter("count = 0").select("shingle", "frequency")
    frequent_postings = left_join_lookup(
        postings.filter("frequency IS NULL"), "shingle", summaries, spread_by="node"
    )
    # Deduplicate: a shingle can be frequent in one batch but not in another with the same text.
    with_frequency = postings.filter("count > 0 AND frequency IS NOT NULL").unionByName(
        frequent_postings
    )
    result = workspace.materialize(
        with_frequency.repartition("node").distinct().sortWithinPartitions("node")
    )
    workspace.release(postings)
    return result


def _build_postings(batch: pa.RecordBatch, shingle_words: int) -> dict[str, np.ndarray]:
    """Build a batch's postings, ordered by text, followed by summary rows for frequent shingles."""
    nodes, first_indices, n_copies = np.unique(
        batch["node"].to_numpy(), True, return_counts=True
    )
    distinct, counts = count_shingles(batch["text"].take(first_indices), shingle_words)
    shingles = distinct.values.view(np.int64)
    text_indices = distinct.owners()
    nodes = nodes[text_indices]
    n_docs = n_copies[text_indices]

    sorted_shingles = np.sort(shingles)
    lag = _FREQUENT_SHINGLE_THRESHOLD - 1
    frequent = np.unique(
        sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]]
    )
    frequent_indices = (
        pc.index_in(shingles, pa.array(frequent)).fill_null(-1).to_numpy()
    )
    totals = np.bincount(
        frequent_indices[frequent_indices >= 0],
        n_docs[frequent_indices >= 0],
        len(frequent),
    )
    zeros = np.zeros_like(frequent)
    return {
        "shingle": np.concatenate([shingles, frequent]),
        "node": np.concatenate([nodes, zeros]),
        "count": np.concatenate([counts, zeros]).astype(np.int32),
        "n_docs": np.concatenate(
            [np.where(frequent_indices >= 0, 0, n_docs), totals]
        ).astype(np.int32),
    }


def _group_by_shard(postings: dict[str, np.ndarray], n_shards: int) -> pa.RecordBatch:
    partition_keys = np.where(
        postings["n_docs"] > 0, postings["shingle"], postings["node"]
    )
    shards = (partition_keys.view(np.uint64) >> 32) * n_shards >> 32
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    starts = find_run_starts(shards[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in postings.items()
    }
    return pa.record_batch(
        {"shard": shards[order[starts]].astype(np.int32), **list_columns}
    )


def _count_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the postings of shared shingles and one summary per frequent shingle in this shard."""
    names = ("shingle", "node", "count", "n_docs")
    flattened = [
        pa.record_batch({name: batch[name].flatten() for name in names})
        for batch in batches
    ]
    if not flattened:
        return
    postings = pa.Table.from_batches(flattened)
    shingles = postings["shingle"].to_numpy()
    is_counted = postings["n_docs"].to_numpy() > 0
    passthrough = postings.select(["node", "shingle", "count"]).filter(~is_counted)
    yield from passthrough.append_column(
        "frequency", pa.nulls(len(passthrough), pa.int64())
    ).to_batches()

    order, may_be_shared = np.argsort(shingles), postings["count"].to_numpy() == 0
    duplicate_indices = np.flatnonzero(np.diff(shingles[order]) == 0)
    may_be_shared[order[duplicate_indices]] = may_be_shared[
        order[duplicate_indices + 1]
    ] = True
    postings = postings.filter(is_counted & may_be_shared)
    order = np.lexsort((postings["node"].to_numpy(), postings["shingle"].to_numpy()))
    shingles, nodes, counts, n_docs = (
        postings[name].to_numpy()[order] for name in names
    )

    starts = find_run_starts(shingles)
    distinct_indices = find_run_starts(shingles, nodes)
    group_ids = np.searchsorted(starts, distinct_indices, "right") - 1
    is_shared = (np.bincount(group_ids)[group_ids] > 1) | (
        counts[distinct_indices] == 0
    )
    frequency = np.add.reduceat(n_docs, starts, dtype=np.int64)
    shared_indices = distinct_indices[is_shared]
    columns = [
        nodes[shared_indices],
        shingles[shared_indices],
        counts[shared_indices],
        frequency[group_ids[is_shared]],
    ]
    yield pa.record_batch(columns, ["node", "shingle", "count", "frequency"])
