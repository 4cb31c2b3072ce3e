"""Detect near-duplicates by the weighted Jaccard similarity of TF-IDF shingles.

1. Compute the exact document frequency of every shingle in one shuffle (`shingle_index`).
2. Represent each text as a vector of its shared shingles, plus one residual feature holding the
   weight of shingles unique to it. Prune texts whose residual alone keeps them below the threshold,
   since they cannot match another text.
3. Compute signatures with improved consistent weighted sampling (Ioffe, 2010). Two signatures agree
   at each position with probability equal to the weighted Jaccard similarity. Their bands define
   the LSH buckets.
4. Verify candidate pairs by exact weighted Jaccard similarity (the sum of element-wise minima over
   the sum of element-wise maxima) and merge them into duplicate classes (`bucket_links`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.execution import broadcast_if_small, column
from tidegate.llm.batches import map_values, slice_batches
from tidegate.llm.bucket_links import ROUNDING_TOLERANCE, link_buckets
from tidegate.llm.duplicates import (
    build_duplicate_classes,
    count_copies_by_node,
    text_node_id,
)
from tidegate.llm.frames import steps, text_or_empty
from tidegate.llm.shingle_index import find_shared_shingles
from tidegate.llm.words import (
    GOLDEN_GAMMA,
    RaggedArray,
    to_ragged_array,
    mix64,
    count_shingles,
)
from tidegate.storage.scratch import Workspace

_FEATURE_BATCH_SIZE = 2**15


def near_duplicate_classes(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 20,
    rows_per_band: int = 5,
    idf_power: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents linked by a similarity of at least `threshold`; see `duplicates`.

    A shingle's weight is (1 + ln tf) * (1 + ln((1 + N) / (1 + df))) ** `idf_power`, with df counted
    over all N documents. The default dampens IDF because, with an exponent of 1, a heavily
    duplicated text has so little weight that a few edits dominate it. The default banding gives
    99.96% recall for pairs with a similarity of exactly 0.8.

    Case and whitespace differences are ignored. A text with fewer than `shingle_words` words is a
    single shingle, so null and empty texts are duplicates of each other. Repeated rows count as
    duplicates. Empty input produces no classes.
    """
    texts = docs.select(
        column(id_column).alias("id"),
        text_node_id(text_column),
        text_or_empty(text_column).alias("text"),
    )
    with steps(docs.sparkSession, "near_duplicates") as workspace:
        term_totals = _sum_term_weights(texts, shingle_words)
        nodes = workspace.materialize(
            count_copies_by_node(term_totals, F.max("all_terms").alias("all_terms"))
        )
        n_docs, n_shingles = nodes.agg(
            F.sum("n_copies"), F.ceil(F.sum("all_terms"))
        ).first()

        def idf(frequency_column: str) -> Column:
            return (
                1 + F.log((1 + (n_docs or 0)) / (1 + F.col(frequency_column)))
            ) ** idf_power

        postings = find_shared_shingles(
            workspace, texts.drop("id"), shingle_words, n_shingles or 0
        )
        tf_weight = 1 + F.log("count")
        weighted = postings.withColumns(
            {"term": tf_weight, "weight": tf_weight * idf("frequency")}
        )
        vectors = _build_vectors(
            workspace, weighted, nodes.withColumn("own_idf", idf("n_copies")), threshold
        )
        members = workspace.materialize(
            _assign_lsh_buckets(vectors, n_bands, rows_per_band)
        )
        payloads = vectors.select("node", F.struct("*").alias("payload"))
        components = link_buckets(
            workspace, members, payloads, _with_residual_feature, threshold
        )
        return build_duplicate_classes(workspace, nodes, components)


def draw_consistent_samples(
    features: RaggedArray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw `n_samples` samples per vector, each a hash of the selected feature and its level."""
    log_weights = np.log(weights).astype(np.float32)
    positions = np.arange(len(weights))
    samples = np.empty((n_samples, len(features.offsets) - 1), np.uint64)
    for sample_idx, salt in enumerate(
        mix64(np.arange(1, n_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    ):
        # Derive each feature's random values from its hash so they are consistent across vectors.
        bits = mix64(features.values ^ salt)
        uniform = (bits.view(np.uint16).astype(np.float32) + 0.5) * 2**-16
        r = -np.log(uniform[0::4] * uniform[1::4])
        c = -np.log(uniform[2::4] * uniform[3::4])
        beta = (bits * GOLDEN_GAMMA >> 48).astype(np.float32) * 2**-16
        level = np.floor(log_weights / r + beta)
        cost = c * np.exp(r * (beta - level - 1))
        # Positive floats sort like their bit patterns, so packing in the position gives the argmin.
        sort_keys = cost.view(np.int32).astype(np.int64) << 32 | positions
        argmin = np.minimum.reduceat(sort_keys, features.offsets[:-1]) & 0xFFFFFFFF
        samples[sample_idx] = mix64(
            bits[argmin] + level[argmin].astype(np.int64).view(np.uint64)
        )
    return samples


def _sum_term_weights(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `id` and `node` with `all_terms`, the sum of 1 + ln tf over its shingles."""

    def sum_tf_weights(batch: pa.Array) -> list[pa.Array]:
        shingles, counts = count_shingles(batch, shingle_words)
        return [pa.array(np.add.reduceat(1 + np.log(counts), shingles.offsets[:-1]))]

    return map_values(
        texts, F.col("text"), sum_tf_weights, "all_terms double", ["id", "node"]
    )


def _build_vectors(
    workspace: Workspace, postings: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Build sorted vectors, with `shared` and `total` weights, for texts that can reach `threshold`."""
    shared_sums = postings.groupBy("node").agg(
        F.sum("weight").alias("shared"), F.sum("term").alias("terms")
    )
    totals = shared_sums.join(nodes, "node").selectExpr(
        "node", "shared", "shared + (all_terms - terms) * own_idf AS total"
    )
    candidates = workspace.materialize(
        totals.filter(F.expr("shared / total") >= threshold - ROUNDING_TOLERANCE)
    )
    entries = postings.select("node", "shingle", "weight").join(
        broadcast_if_small(candidates), "node"
    )
    vectors = entries.repartition("node").groupBy(*candidates.columns)
    vectors = vectors.agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("all")
    )
    return workspace.materialize(
        vectors.selectExpr(
            *candidates.columns, "all.weight AS weights", "all.shingle AS shingles"
        )
    )


def _assign_lsh_buckets(
    vectors: DataFrame, n_bands: int, rows_per_band: int
) -> DataFrame:
    def hash_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _FEATURE_BATCH_SIZE):
            samples = draw_consistent_samples(
                *_with_residual_feature(batch.to_struct_array()),
                n_bands * rows_per_band,
            )
            buckets = (
                samples.reshape(n_bands, rows_per_band, -1).sum(axis=1).view(np.int64)
            )
            members = batch.select(["node", "shared", "total"])
            members = members.take(np.tile(np.arange(len(batch)), n_bands))
            yield members.append_column("bucket", pa.array(buckets.ravel()))

    return vectors.mapInArrow(
        hash_bands, "node long, shared double, total double, bucket long"
    )


def _with_residual_feature(payloads: pa.StructArray) -> tuple[RaggedArray, np.ndarray]:
    """Return features and weights, adding one feature keyed by node id for all unshared shingles."""
    vectors = pa.RecordBatch.from_struct_array(payloads)
    shingles, offsets = to_ragged_array(vectors["shingles"])
    residuals = np.maximum(
        vectors["total"].to_numpy() - vectors["shared"].to_numpy(), ROUNDING_TOLERANCE
    )
    features = np.insert(shingles, offsets[1:], vectors["node"].to_numpy()).view(
        np.uint64
    )
    weights = np.insert(
        to_ragged_array(vectors["weights"]).values, offsets[1:], residuals
    )
    return RaggedArray(features, offsets + np.arange(len(offsets))), weights
