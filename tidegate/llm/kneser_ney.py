"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) as a Spark table.

Training shuffles every n-gram in the corpus to its shard (see `gram_shards`) and counts it there.
Each shard derives its lower-order counts locally. Statistics that span shards are aggregated
globally: the discounts, the unigram counts, and the bigrams of tokens split across several shards.

Scoring routes the n-grams of each batch of texts to the same shards, groups the results by batch
and sums them per text. Each task loads one shard and streams queries through it. N-grams are never
pruned.

Training texts also support leave-one-out scoring. In that mode the shards return raw counts, and
each text's own contribution is subtracted once the results have been grouped by batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.batches import slice_batches
from tidegate.llm.frames import get_shuffle_partitions
from tidegate.llm.gram_shards import (
    ShardLayout,
    group_indices_by_shard,
    pack,
    plan_shard_layout,
    unpack,
)
from tidegate.llm.vocabulary import END, Vocabulary, learn_vocabulary
from tidegate.llm.words import find_run_starts
from tidegate.storage.scratch import Workspace

MAX_BROADCAST_NGRAMS = 2**18

_DEALT_BYTES = 2**23

# Leave-one-out batches are smaller because the shards return several counts per token.
_LEAVE_ONE_OUT_BYTES = 2**21

# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Log-probabilities are rounded to multiples of this, so sums are exact and order-independent.
_RESOLUTION = 2.0**-20

# Each row holds `size` packed keys with one number per key. Model rows store the counts of the
# highest-order n-grams and of the bigrams of split tokens. A query row comes from one `batch` of
# texts, and its numbers index into `nodes` to identify the text that each key belongs to.
_SHARD_ROW_SCHEMA = "shard long, kind long, size long, keys binary, numbers binary, batch long, nodes binary"
_COUNTS, _BIGRAMS, _QUESTIONS = range(3)

# In leave-one-out queries, the low bits of each number flag whether the text's n-gram was used for
# training, is used for scoring, or both. The two differ around words that are in the vocabulary
# only because of this text.
_GIVEN, _SCORED, _ROLE_BITS = 1, 2, 2
_COUNTS_SCHEMA = "batch long, shard long, keys binary, numbers binary, nodes binary, counts array<binary>"

_SCORE_FIELDS = {
    "node": "long",
    "log_probability": "double",
    "n_tokens": "long",
    "n_copies": "long",
}
_SCORES_SCHEMA = "batch long, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _SCORE_FIELDS.items()
)

# Keys in ascending order, and their counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


class KneserNeyModel(NamedTuple):
    """A trained model. `counts` holds the sharded count tables, and `discounts` starts at order 2.

    `unigrams` holds the probability of each token ID, derived from `word_counts`.
    """

    vocabulary: Vocabulary
    layout: Broadcast[ShardLayout]
    unigrams: Broadcast[np.ndarray]
    word_counts: Broadcast[np.ndarray]
    discounts: list[tuple[float, ...]]
    n_grams: int
    counts: tuple[DataFrame, DataFrame]


class _NgramLevel(NamedTuple):
    """N-grams of one order, each with probability `own + backoff * lower-order probability`.

    `totals` holds, for each n-gram, the sum of `counts` over all n-grams with the same context.
    """

    keys: np.ndarray
    own: np.ndarray
    backoff: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


def train(
    workspace: Workspace, texts: DataFrame, order: int = 3, max_words: int | None = None
) -> KneserNeyModel:
    """Fit a model on an entire materialized `text` column, storing its tables in `workspace`."""
    vocabulary = learn_vocabulary(workspace, texts, max_words)
    sc = workspace.spark.sparkContext
    local_layout = plan_shard_layout(
        vocabulary, max(order, 2), get_shuffle_partitions(workspace.spark)
    )
    layout = sc.broadcast(local_layout)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _DEALT_BYTES):
            shards, (keys, _) = layout.value.place(batch["text"])
            by_shard = (
                (n, np.unique(keys[idx], return_counts=True))
                for n, idx in group_indices_by_shard(shards)
            )
            yield pa.RecordBatch.from_pylist(
                [_pack_row(n, _COUNTS, *ngram_counts) for n, ngram_counts in by_shard]
            )

    def merge_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                [_pack_row(shard, _COUNTS, *_merge_counts(map(_unpack_row, rows)))]
            )

    sharded = _partition_by_shard(
        texts.select("text").mapInArrow(count_ngrams, _SHARD_ROW_SCHEMA),
        local_layout.n_shards,
    )
    highest_order = workspace.materialize(
        sharded.mapInArrow(merge_partial_counts, _SHARD_ROW_SCHEMA)
    )
    global_stats = workspace.materialize(
        _aggregate_across_shards(highest_order, layout, order)
    )
    bigrams = global_stats.where("part = 'bigram'").selectExpr(
        "a AS token", "b AS word", "n"
    )
    replicated = workspace.materialize(_replicate_to_shards(bigrams, layout))

    words = global_stats.where("part = 'word'").selectExpr("b AS word", "n")
    words = (
        words.union(bigrams.select("word", F.lit(1))).groupBy("word").agg(F.sum("n"))
    )
    word_ids, counts = (column.to_numpy() for column in words.toArrow().columns)
    word_counts = np.zeros(END + vocabulary.n_outcomes, np.int64)
    word_counts[word_ids] = counts
    unigrams, word_counts = map(
        sc.broadcast, (_unigram_probabilities(word_counts), word_counts)
    )
    count_of_counts = global_stats.where("part = 'tally'").select("a", "b", "n")
    count_of_counts = count_of_counts.union(
        bigrams.where("n <= 4").select(F.lit(2), "n", F.lit(1))
    )
    count_of_counts = count_of_counts.groupBy("a", "b").sum("n").collect()
    discounts_by_order = [
        discounts(
            {
                count: n
                for row_order, count, n in count_of_counts
                if row_order == ngram_order
            }
        )
        for ngram_order in range(2, order + 1)
    ]
    workspace.release(global_stats)
    n_grams = highest_order.union(replicated).agg(F.sum("size")).first()[0] or 0
    return KneserNeyModel(
        vocabulary,
        layout,
        unigrams,
        word_counts,
        discounts_by_order,
        n_grams,
        (highest_order, replicated),
    )


def perplexities(
    model: KneserNeyModel, texts: DataFrame, max_broadcast: int = MAX_BROADCAST_NGRAMS
) -> DataFrame:
    """Return the `perplexity` of each `node`'s `text`, or null if the text has no words.

    A model with at most `max_broadcast` n-grams is broadcast to avoid shuffling the queries. The
    result is the same either way.
    """
    layout = model.layout
    unigrams = model.unigrams
    discounts_by_order = model.discounts
    id_bits = model.vocabulary.id_bits
    counts = DataFrame.union(*model.counts)

    def generate_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _DEALT_BYTES):
            yield pa.RecordBatch.from_pylist(list(_build_queries(batch, layout.value)))

    def handle_query(row: dict, levels: list[_NgramLevel]) -> pa.RecordBatch:
        return _score_query(row, levels, unigrams.value, id_bits)

    def score_with_broadcast(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_levels: Callable[[int], list[_NgramLevel]] = cache(
            lambda n: _levels(
                [row for row in broadcast_counts.value if row["shard"] == n],
                discounts_by_order,
                id_bits,
            )
        )
        for row in _iter_rows(generate_queries(batches)):
            yield handle_query(row, get_levels(row["shard"]))

    texts = texts.select("node", "text")
    if model.n_grams <= max_broadcast:
        broadcast_counts = texts.sparkSession.sparkContext.broadcast(
            counts.toArrow().to_pylist()
        )
        shard_scores = texts.mapInArrow(score_with_broadcast, _SCORES_SCHEMA)
    else:
        shard_scores = _query_shards(
            model,
            texts.mapInArrow(generate_queries, _SHARD_ROW_SCHEMA),
            handle_query,
            _SCORES_SCHEMA,
        )
    partial_sums = shard_scores.mapInArrow(
        _sum_scores_by_text, ", ".join(map(" ".join, _SCORE_FIELDS.items()))
    )
    n_tokens = F.sum("n_tokens")
    perplexity = F.when(
        n_tokens > F.sum("n_copies"), F.exp(-F.sum("log_probability") / n_tokens)
    )
    return partial_sums.groupBy("node").agg(perplexity.alias("perplexity"))


def left_out_perplexities(model: KneserNeyModel, texts: DataFrame) -> DataFrame:
    """Like `perplexities`, but leave-one-out, for texts that occurred once in the training data.

    Each text's own n-gram counts are subtracted at every order, and words that occur fewer than
    twice in the other texts are mapped to their word shape. The discounts and the tokenization of
    the other texts are not recomputed.
    """
    layout = model.layout
    word_counts = model.word_counts
    discounts_by_order = model.discounts
    id_bits = model.vocabulary.id_bits
    schema = "node long, perplexity double"

    def generate_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _LEAVE_ONE_OUT_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(_build_leave_one_out_queries(batch, layout.value))
            )

    def handle_query(row: dict, levels: list[_NgramLevel]) -> pa.RecordBatch:
        query = {
            name: row[name] for name in ("batch", "shard", "keys", "numbers", "nodes")
        }
        counts = [
            pack(values)
            for values in _lookup_counts(unpack(row["keys"]), levels, id_bits)
        ]
        return pa.RecordBatch.from_pylist([query | {"counts": counts}])

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram_discounts, total, discount_mass = _unigram_stats(word_counts.value)
        for _, rows in groupby(_iter_rows(batches), itemgetter("batch")):
            nodes, roles, tokens, counts = _gather_shard_counts(rows, layout.value)
            counts.append((word_counts.value[tokens[0]], total, discount_mass))
            text_idx, nodes = pd.factorize(nodes)
            probs, backoff = _leave_one_out_probabilities(
                text_idx,
                roles,
                tokens,
                counts,
                [unigram_discounts, *discounts_by_order],
            )
            is_scored = roles & _SCORED > 0
            n_outcomes = layout.value.vocabulary.n_outcomes
            log_probs = (
                np.rint(np.log(probs + backoff / n_outcomes) / _RESOLUTION)
                * _RESOLUTION
            )
            n_tokens = np.bincount(text_idx, is_scored)
            scores = np.exp(-np.bincount(text_idx, log_probs * is_scored) / n_tokens)
            scores = pa.array(scores, mask=n_tokens == 1)
            yield pa.record_batch({"node": nodes, "perplexity": scores})

    # Sort so that a retried task produces the same batch boundaries.
    texts = texts.select("node", "text").distinct().sortWithinPartitions("node")
    shard_counts = _query_shards(
        model,
        texts.mapInArrow(generate_queries, _SHARD_ROW_SCHEMA),
        handle_query,
        _COUNTS_SCHEMA,
    )
    return shard_counts.mapInArrow(score_batches, schema)


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _DEFAULT_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _pack_row(shard: int, kind: int, keys: np.ndarray, numbers: np.ndarray) -> dict:
    packed = {"size": len(keys), "keys": pack(keys), "numbers": pack(numbers)}
    return {"shard": shard, "kind": kind, **packed, "batch": 0, "nodes": b""}


def _unpack_row(row: dict) -> _NgramCounts:
    return unpack(row["keys"]), unpack(row["numbers"])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _partition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition to one shard per task, with model rows sorted before query rows."""
    partitioned = df.repartitionById(n_shards, F.col("shard").cast("int"))
    return partitioned.sortWithinPartitions("shard", "kind")


def _query_shards(
    model: KneserNeyModel,
    queries: DataFrame,
    handle_query: Callable[[dict, list[_NgramLevel]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run `handle_query` for each query on its shard, then partition and sort results by batch."""
    discounts_by_order = model.discounts
    id_bits = model.vocabulary.id_bits

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            levels = _levels([], discounts_by_order, id_bits)
            for is_query, group in groupby(rows, lambda row: row["kind"] == _QUESTIONS):
                if is_query:
                    yield from (handle_query(row, levels) for row in group)
                else:
                    levels = _levels(list(group), discounts_by_order, id_bits)

    counts_and_queries = _partition_by_shard(
        DataFrame.union(*model.counts).union(queries), model.layout.value.n_shards
    )
    results = counts_and_queries.mapInArrow(process_partition, schema)
    return results.repartition("batch").sortWithinPartitions("batch")


def _merge_counts(
    partial_counts: Iterable[_NgramCounts], combine: np.ufunc = np.add
) -> _NgramCounts:
    keys, counts = map(np.concatenate, zip(np.zeros((2, 0), np.int64), *partial_counts))
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    starts = find_run_starts(keys)
    return keys[starts], combine.reduceat(counts[sort_idx], starts)


def _drop_first_token(keys: np.ndarray, id_bits: int) -> np.ndarray:
    """Return the n-gram keys with their first token removed."""
    return keys >> 2 * id_bits << id_bits | keys & (1 << id_bits) - 1


def _count_all_orders(
    highest_order: _NgramCounts, order: int, id_bits: int
) -> list[_NgramCounts]:
    """Return counts for orders 2 and up, using continuation counts below the highest order."""
    counts_by_order = [highest_order]
    for _ in range(order - 2):
        counts_by_order.insert(
            0,
            np.unique(
                _drop_first_token(counts_by_order[0][0], id_bits), return_counts=True
            ),
        )
    return counts_by_order


def _aggregate_across_shards(
    highest_order: DataFrame, layout: Broadcast[ShardLayout], order: int
) -> DataFrame:
    """Aggregate the statistics that span shards into one count `n` per (`part`, `a`, `b`).

    * bigram: the count of split token a followed by word b. The other parts exclude these bigrams.
    * word: the unigram count of word b.
    * tally: the number of n-grams of order a with count b (the count of counts).
    """

    def build_batch(
        part: str, a: np.ndarray | int, b: np.ndarray, n: np.ndarray
    ) -> pa.RecordBatch:
        columns = [pa.repeat(part, len(n)), np.full(len(n), a), b, n]
        return pa.record_batch(columns, ["part", "a", "b", "n"])

    def compute_shard_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            local_layout = layout.value
            (keys, counts), *higher_orders = _count_all_orders(
                _unpack_row(row), order, local_layout.vocabulary.id_bits
            )
            tokens, words = local_layout.bigrams(row["shard"], keys)
            is_split = local_layout.n_cells(tokens) > 1
            yield build_batch(
                "bigram", tokens[is_split], words[is_split], counts[is_split]
            )
            words = words[~is_split]
            counts = counts[~is_split]
            yield build_batch(
                "word",
                0,
                *_merge_counts([(words, np.sign(counts) if order > 1 else counts)]),
            )
            for n, order_counts in enumerate(
                [counts, *(values for _, values in higher_orders)], 2
            ):
                yield build_batch(
                    "tally",
                    n,
                    *np.unique(order_counts[order_counts <= 4], return_counts=True),
                )

    shard_stats = highest_order.mapInArrow(
        compute_shard_stats, "part string, a long, b long, n long"
    )
    return shard_stats.groupBy("part", "a", "b").agg(F.sum("n").alias("n"))


def _replicate_to_shards(
    bigrams: DataFrame, layout: Broadcast[ShardLayout]
) -> DataFrame:
    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, words, counts = (column.to_numpy() for column in batch.columns)
            shards, keys, source_idx = layout.value.place_everywhere(tokens, words)
            rows = [
                _pack_row(n, _BIGRAMS, keys[idx], counts[source_idx[idx]])
                for n, idx in group_indices_by_shard(shards)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return bigrams.mapInArrow(replicate, _SHARD_ROW_SCHEMA)


def _build_discounted_level(
    ngram_counts: _NgramCounts, level_discounts: Sequence[float], id_bits: int
) -> _NgramLevel:
    keys, counts = ngram_counts
    ngram_discounts = _discount_amounts(counts, level_discounts)
    starts = find_run_starts(keys >> id_bits)
    totals = np.add.reduceat(counts, starts)
    sizes = np.diff(starts, append=len(keys))
    backoff = np.add.reduceat(ngram_discounts, starts) / totals
    backoff = np.repeat(backoff, sizes)
    totals = np.repeat(totals, sizes)
    return _NgramLevel(
        keys, (counts - ngram_discounts) / totals, backoff, counts, totals
    )


def _discount_amounts(
    counts: np.ndarray, level_discounts: Sequence[float]
) -> np.ndarray:
    return np.array([0, *level_discounts])[np.minimum(counts, 3)]


def _unigram_stats(counts: np.ndarray) -> tuple[tuple[float, ...], int, float]:
    """Return the unigram discounts, the total count and the total discount mass."""
    unigram_discounts = discounts(
        dict(enumerate(np.bincount(counts[counts <= 4]).tolist()))
    )
    return (
        unigram_discounts,
        counts.sum(),
        _discount_amounts(counts, unigram_discounts).sum(),
    )


def _unigram_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return each token ID's unigram probability, interpolated with the uniform distribution."""
    unigram_discounts, total, discount_mass = _unigram_stats(counts)
    discounted_probs, backoff = _interpolation_terms(
        counts, total, discount_mass, unigram_discounts
    )
    return discounted_probs + backoff / (len(counts) - END)


def _interpolation_terms(
    counts: np.ndarray,
    totals: np.ndarray,
    discount_mass: np.ndarray,
    level_discounts: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return discounted probabilities and backoff weights. An unseen context has a weight of 1."""
    divisor = np.maximum(totals, 1)
    return (counts - _discount_amounts(counts, level_discounts)) / divisor, np.where(
        totals, discount_mass / divisor, 1
    )


def _levels(
    rows: list[dict], discounts_by_order: list[tuple[float, ...]], id_bits: int
) -> list[_NgramLevel]:
    """Build the levels for orders 2 and up from one shard's model rows."""
    highest_order = _merge_counts(
        _unpack_row(row) for row in rows if row["kind"] == _COUNTS
    )
    counts_by_order = _count_all_orders(
        highest_order, len(discounts_by_order) + 1, id_bits
    )
    # A bigram's global count is at least its local count, so the maximum selects the global one.
    replicated = (_unpack_row(row) for row in rows if row["kind"] == _BIGRAMS)
    counts_by_order[0] = _merge_counts([counts_by_order[0], *replicated], np.maximum)
    return [
        _build_discounted_level(counts, d, id_bits)
        for counts, d in zip(counts_by_order, discounts_by_order)
    ]


def _build_queries(batch: pa.RecordBatch, layout: ShardLayout) -> Iterator[dict]:
    """Build per-shard n-gram queries for a batch of texts, deduplicating the texts by `node`."""
    nodes, first_idx = np.unique(batch["node"].to_numpy(), return_index=True)
    shards, ngrams = layout.place(batch["text"].take(first_idx))
    return _build_query_rows(nodes, ngrams.owners(), shards, ngrams.values)


def _build_leave_one_out_queries(
    batch: pa.RecordBatch, layout: ShardLayout
) -> Iterator[dict]:
    """Build per-shard queries for both the training and the scoring n-grams of a batch of texts."""
    shards, train_ngrams = layout.place(batch["text"])
    scored_shards, scored_ngrams = layout.place(batch["text"], left_out=True)
    differs = (shards != scored_shards) | (train_ngrams.values != scored_ngrams.values)
    diff_idx = np.flatnonzero(differs)
    text_idx = train_ngrams.owners()
    return _build_query_rows(
        batch["node"].to_numpy(),
        np.insert(text_idx, diff_idx, text_idx[diff_idx]),
        np.insert(shards, diff_idx, scored_shards[diff_idx]),
        np.insert(train_ngrams.values, diff_idx, scored_ngrams.values[diff_idx]),
        np.insert(np.where(differs, _GIVEN, _GIVEN | _SCORED), diff_idx, _SCORED),
    )


def _build_query_rows(
    nodes: np.ndarray,
    text_idx: np.ndarray,
    shards: np.ndarray,
    ngrams: np.ndarray,
    roles: np.ndarray | None = None,
) -> Iterator[dict]:
    for shard, idx in group_indices_by_shard(shards):
        keys = ngrams[idx]
        starts = find_run_starts(text_idx[idx])
        numbers = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(idx)))
        if roles is not None:
            numbers = numbers << _ROLE_BITS | roles[idx]
        sort_idx = np.argsort(keys)
        query_nodes = nodes[text_idx[idx[starts]]].astype("<i8")
        row = _pack_row(shard, _QUESTIONS, keys[sort_idx], numbers[sort_idx])
        yield row | {"batch": int(nodes[0]), "nodes": query_nodes.tobytes()}


def _score_query(
    row: dict, levels: list[_NgramLevel], unigrams: np.ndarray, id_bits: int
) -> pa.RecordBatch:
    """Sum a query's n-gram scores per text. Copies of a text are counted by their END tokens."""
    (keys, node_idx), nodes = _unpack_row(row), np.frombuffer(row["nodes"], "<i8")
    scaled_log_probs = np.rint(
        np.log(_ngram_probabilities(keys, levels, unigrams, id_bits)) / _RESOLUTION
    )
    end_node_idx = node_idx[keys & (1 << id_bits) - 1 == END]
    sums = {
        "node": nodes,
        "log_probability": np.bincount(node_idx, scaled_log_probs) * _RESOLUTION,
        "n_tokens": np.bincount(node_idx),
        "n_copies": np.bincount(end_node_idx, minlength=len(nodes)),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(nodes)], values)
        for name, values in sums.items()
    }
    return pa.record_batch({"batch": [row["batch"]], **columns})


def _sum_scores_by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the per-shard scores in each record batch into one row per text."""
    for batch in batches:
        nodes, *columns = (batch[name].flatten().to_numpy() for name in _SCORE_FIELDS)
        sort_idx = np.argsort(nodes)
        starts = find_run_starts(nodes[sort_idx])
        sums = (np.add.reduceat(column[sort_idx], starts) for column in columns)
        yield pa.record_batch([nodes[sort_idx[starts]], *sums], list(_SCORE_FIELDS))


def _ngram_probabilities(
    query_keys: np.ndarray,
    levels: list[_NgramLevel],
    unigrams: np.ndarray,
    id_bits: int,
) -> np.ndarray:
    if not levels:
        return unigrams[query_keys & (1 << id_bits) - 1]
    *lower_levels, (keys, discounted_probs, backoff, *_) = levels
    lower_probs = _ngram_probabilities(
        _drop_first_token(query_keys, id_bits), lower_levels, unigrams, id_bits
    )
    if not len(keys):
        return lower_probs
    idx, has_ngram, has_context = _find_ngrams(keys, query_keys, id_bits)
    return (
        discounted_probs[idx] * has_ngram
        + np.where(has_context, backoff[idx], 1) * lower_probs
    )


def _find_ngrams(
    keys: np.ndarray, query_keys: np.ndarray, id_bits: int
) -> tuple[np.ndarray, ...]:
    """Return an index into `keys` per query key, and whether its n-gram and context were found."""
    # If the model contains a context, one of its n-grams is adjacent to the insertion point.
    idx = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    contexts = query_keys >> id_bits
    idx -= keys[idx] >> id_bits != contexts
    candidates = keys[idx]
    return idx, candidates == query_keys, candidates >> id_bits == contexts


def _lookup_counts(
    query_keys: np.ndarray, levels: list[_NgramLevel], id_bits: int
) -> Iterator[np.ndarray]:
    """Yield the n-gram counts, context totals and scaled discount mass, highest order first."""
    for level in reversed(levels):
        if len(level.keys):
            idx, has_ngram, has_context = _find_ngrams(level.keys, query_keys, id_bits)
            totals = level.totals[idx] * has_context
            scaled_mass = np.rint(level.backoff[idx] * totals / _RESOLUTION)
            yield from (level.counts[idx] * has_ngram, totals, scaled_mass)
        else:
            yield from np.zeros((3, len(query_keys)), np.int64)
        query_keys = _drop_first_token(query_keys, id_bits)


def _gather_shard_counts(
    rows: Iterable[dict], layout: ShardLayout
) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Concatenate one batch's shard results into nodes, roles, tokens and per-order counts."""

    def decode_row(row: dict) -> list[np.ndarray]:
        keys, numbers = _unpack_row(row)
        nodes = np.frombuffer(row["nodes"], "<i8")[numbers >> _ROLE_BITS]
        roles = (numbers & (_GIVEN | _SCORED)).astype(np.int8)
        return [
            nodes,
            roles,
            *layout.ngrams(row["shard"], keys),
            *map(unpack, row["counts"]),
        ]

    nodes, roles, *columns = map(np.concatenate, zip(*map(decode_row, rows)))
    stats_by_order = batched(columns[layout.order :], 3)
    counts = [
        (counts, totals, scaled_mass * _RESOLUTION)
        for counts, totals, scaled_mass in stats_by_order
    ]
    return nodes, roles, columns[: layout.order], counts


def _leave_one_out_probabilities(
    text_idx: np.ndarray,
    roles: np.ndarray,
    tokens: list[np.ndarray],
    stats_by_order: list[tuple[np.ndarray, ...]],
    discounts_by_order: list[tuple[float, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leave-one-out probability and the weight of the uniform distribution.

    Below the highest order, continuation counts drop by one per longer n-gram unique to the text.
    """
    (words, *history), contexts = tokens, [text_idx]
    for token_ids in history[: len(discounts_by_order) - 1]:
        contexts.append(_factorize_pairs(contexts[-1], token_ids))
    probabilities = 0
    weights = 1
    is_held_out = roles & _GIVEN > 0
    for context, (counts, totals, discount_mass), level_discounts in zip(
        contexts[::-1], stats_by_order, discounts_by_order[::-1]
    ):
        ngram_ids = _factorize_pairs(context, words)
        is_first = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
        remaining = (
            counts
            - np.bincount(ngram_ids[is_held_out], minlength=len(words))[ngram_ids]
        )
        totals = (
            totals - np.bincount(context[is_held_out], minlength=len(words))[context]
        )
        mass_delta = (
            _discount_amounts(counts, level_discounts)
            - _discount_amounts(remaining, level_discounts)
        ) * is_first
        discount_mass = np.maximum(
            discount_mass - np.bincount(context, mass_delta)[context],
            min(level_discounts),
        )
        discounted_probs, backoff = _interpolation_terms(
            remaining, totals, discount_mass, level_discounts
        )
        probabilities = probabilities + weights * discounted_probs
        weights = weights * backoff
        is_held_out = is_first & (counts > 0) & (remaining == 0)
    return probabilities, weights


def _factorize_pairs(group_ids: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based integer code, in order of first occurrence."""
    return pd.factorize(group_ids * (token_ids.max() + 1) + token_ids)[0]
