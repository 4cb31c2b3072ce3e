"""MinHash fingerprints and LSH-based near-duplicate detection for documents.

A fingerprint holds the minimum hash of a text's word shingles under each of many universal hash
functions. Two fingerprints match at a position with probability equal to the Jaccard similarity of
the texts. A fingerprint depends only on its text, so it can be compared across corpora.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.execution import broadcast_if_small, column
from tidegate.llm.batches import map_values, slice_batches
from tidegate.llm.bucket_links import link_buckets
from tidegate.llm.duplicates import (
    build_duplicate_classes,
    count_copies_by_node,
    text_node_id,
)
from tidegate.llm.frames import steps, text_or_empty, left_join_lookup
from tidegate.llm.words import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    count_shingles,
    hash_shingles,
)

_SLICE_BYTES = 2**18


class MinHash(NamedTuple):
    """A family of hash functions. The default bands give 99.96% recall at a similarity of 0.8."""

    n_bands: int = 20
    band_rows: int = 5
    shingle_words: int = 5
    seed: int = 0

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Return one signature row per text, using strongly universal multiply-add-shift hashing."""
        n_functions = self.n_bands * self.band_rows
        counter = np.arange(1, 2 * n_functions + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        keys = shingles.values >> 32
        hashed = np.empty_like(shingles.values)
        min_hashes = np.empty((n_functions, len(shingles.offsets) - 1), np.uint64)
        for row, (multiplier, increment) in zip(
            min_hashes, mix64(counter * GOLDEN_GAMMA).reshape(-1, 2)
        ):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            np.minimum.reduceat(hashed, shingles.offsets[:-1], out=row)
        return (min_hashes.T >> 32).astype(np.uint32, order="C")

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to an LSH bucket, returning one row per text."""
        position_salts = np.arange(signatures.shape[1], dtype=np.uint64) << 32
        bands = mix64(signatures + position_salts).reshape(
            -1, self.n_bands, self.band_rows
        )
        return bands.sum(axis=2).view(np.int64)

    def vectors(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return shingle sets with unit weights, so weighted Jaccard reduces to plain Jaccard."""
        shingles = self.shingle_sets(texts)
        return shingles, np.ones(len(shingles.values))

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        return count_shingles(texts, self.shingle_words)[0]


DEFAULT_MINHASH = MinHash()


def fingerprint(text: Column, family: MinHash = DEFAULT_MINHASH) -> Column:
    """Compute a text's deterministic MinHash fingerprint as an array of integers.

    Differences in case and whitespace are ignored. A text shorter than the shingle size forms a
    single shingle, and null is treated as an empty string.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
        shingles = (
            hash_shingles(batch["text"], family.shingle_words) for batch in batches
        )
        return _to_list_array(
            np.concatenate(list(map(family.signatures, shingles))).view(np.int32)
        )

    return F.arrow_udf(compute_signatures, "array<int>")(F.coalesce(text, F.lit("")))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two fingerprints match."""
    matches = F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    return F.size(matches) / F.size(left)


def fingerprint_to_hex(signature: Column) -> Column:
    """Encode a fingerprint as a string with eight lowercase hex digits per value."""
    hex_values = F.transform(
        signature, lambda value: F.hex(value.cast("long") + 2**33).substr(2, 8)
    )
    return F.lower(F.array_join(hex_values, ""))


def fingerprint_classes(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    family: MinHash = DEFAULT_MINHASH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents linked by Jaccard similarity >= `threshold` into classes; see `duplicates`.

    Texts whose fingerprints share a band are candidates, and only candidates are shuffled for
    verification against their full shingle sets. Null and empty texts are duplicates of each other,
    as are identical rows. Empty input produces no classes.
    """
    texts = docs.select(
        column(id_column).alias("id"),
        text_node_id(text_column),
        text_or_empty(text_column).alias("payload"),
    )

    def compute_buckets(batch: pa.Array) -> Sequence[pa.Array]:
        shingles = family.shingle_sets(batch)
        buckets = family.buckets(family.signatures(shingles))
        return pa.array(np.diff(shingles.offsets)), _to_list_array(buckets)

    with steps(docs.sparkSession, "fingerprints") as workspace:
        schema = "total long, buckets array<long>"
        bucketed = workspace.materialize(
            map_values(texts, texts.payload, compute_buckets, schema, ["id", "node"])
        )
        members = bucketed.selectExpr(
            "explode(buckets) AS bucket", "node", "total", "total AS shared"
        )
        collision_flags = members.groupBy("bucket").agg(
            (F.min("node") < F.max("node")).alias("is_mixed")
        )
        members = left_join_lookup(
            members,
            "bucket",
            workspace.materialize(collision_flags.filter("is_mixed")),
            "node",
        )
        members = workspace.materialize(
            members.filter("is_mixed").drop("is_mixed").distinct()
        )

        candidates = broadcast_if_small(
            workspace.materialize(members.select("node").distinct())
        )
        payloads = texts.drop("id").join(candidates, "node", "left_semi").distinct()
        payloads = workspace.materialize(payloads)
        components = link_buckets(
            workspace, members, payloads, family.vectors, threshold
        )
        return build_duplicate_classes(
            workspace, workspace.materialize(count_copies_by_node(bucketed)), components
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
