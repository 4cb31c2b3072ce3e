from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    replace_random_words,
    generate_text,
    shingles,
    reference_components,
)
from tidegate.execution import create_local_df
from tidegate.llm.duplicates import drop_duplicates, mark_duplicates, text_node_id
from tidegate.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint,
    fingerprint_classes,
    estimate_jaccard,
)
from tidegate.llm.shingle_index import find_shared_shingles
from tidegate.llm.weighted_minhash import (
    draw_consistent_samples,
    near_duplicate_classes,
)
from tidegate.llm.words import RaggedArray, hash_shingles

BOILERPLATE = generate_text(1, 60)
POPULAR = generate_text(2, 200)
TEXTS = [
    *(generate_text(10 + n, 200) for n in range(24)),
    *(replace_random_words(generate_text(10 + n, 200), n, n % 8) for n in range(24)),
    *(f"{BOILERPLATE} {generate_text(50 + n, n)}" for n in range(40)),
    *(replace_random_words(POPULAR, 100 + n, n % 6) for n in range(60)),
    *(
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two other",
        "la " * 50,
        "la " * 45,
        "la " * 9,
    ),
]


def frequencies(texts):
    return Counter(shingle for text in texts for shingle in set(shingles(text)))


def tf_idf_vectors(texts):
    idf = {
        s: (1 + math.log((1 + len(texts)) / (1 + n))) ** 0.5
        for s, n in frequencies(texts).items()
    }
    counts = (Counter(shingles(text)) for text in texts)
    return [
        Counter({s: (1 + math.log(n)) * idf[s] for s, n in tf.items()}) for tf in counts
    ]


def set_vectors(texts):
    return [Counter(set(shingles(text))) for text in texts]


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


METHODS = {near_duplicate_classes: tf_idf_vectors, fingerprint_classes: set_vectors}


@pytest.mark.parametrize("find_classes", METHODS)
def test_duplicate_classes_match_brute_force(spark, no_broadcasts, find_classes):
    vectors = METHODS[find_classes](TEXTS)
    ids = range(len(TEXTS))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if jaccard(vectors[a], vectors[b]) >= 0.8
    ]
    roots = reference_components(ids, edges)
    sizes = Counter(roots.values())

    docs = make_documents_df(spark, enumerate(TEXTS))
    marked = collect_and_check_passthrough(mark_duplicates(docs, find_classes(docs)))
    actual = sorted(
        (row.doc_id, row.class_id, row.class_size, row.kept) for row in marked
    )
    assert actual == [(n, roots[n], sizes[roots[n]], n == roots[n]) for n in ids]


@pytest.mark.parametrize("find_classes", METHODS)
def test_deduplicates_long_texts_identical_rows_and_null_ids(spark, find_classes):
    long_text = generate_text(3, 150_000)
    unique_rows = [
        (1, long_text),
        (3, long_text[:500_000] + generate_text(4, 75_000)),
        (4, "twice"),
        (5, "x"),
        (None, "y"),
    ]
    duplicate_rows = [
        (2, replace_random_words(long_text, 1, 100)),
        (4, "twice"),
        (None, "X"),
        (None, "y"),
    ]
    docs = make_documents_df(spark, unique_rows + duplicate_rows).withColumn(
        "kept", F.lit("own")
    )
    deduplicated = collect_and_check_passthrough(
        drop_duplicates(docs, find_classes(docs))
    )
    assert Counter(row[:2] for row in deduplicated) == Counter(unique_rows)
    assert {row.kept for row in deduplicated} == {"own"}


@pytest.mark.parametrize("find_classes", METHODS)
def test_empty_input_returns_no_rows(spark, find_classes):
    docs = make_documents_df(spark, [])
    assert drop_duplicates(docs, find_classes(docs)).collect() == []


def test_shared_shingles_have_exact_frequencies(work):
    texts_df = (
        make_documents_df(work.spark, enumerate(TEXTS))
        .fillna("")
        .select(text_node_id("text"), "text")
    )
    node_by_text = {text: node for node, text in texts_df.collect()}
    doc_freqs = frequencies(TEXTS)
    distinct_text_freqs = frequencies(node_by_text)
    expected = Counter(
        (node, count, doc_freqs[shingle])
        for text, node in node_by_text.items()
        for shingle, count in Counter(shingles(text)).items()
        if distinct_text_freqs[shingle] > 1
    )
    actual = find_shared_shingles(work, texts_df, 5, 0).select(
        "node", "count", "frequency"
    )
    assert Counter(map(tuple, actual.collect())) == expected


def test_sample_collision_rate_approximates_weighted_jaccard():
    left, right = np.random.default_rng(0).gamma(0.7, 3, size=(2, 40)) + 0.01
    features = RaggedArray(
        np.tile(np.arange(40, dtype=np.uint64), 2), np.array([0, 40, 80])
    )
    samples = draw_consistent_samples(features, np.concatenate([left, right]), 4000)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(samples[:, 0] == samples[:, 1]) == pytest.approx(expected, abs=0.025)


def test_fingerprint_similarity_approximates_jaccard(spark):
    pairs = [(POPULAR, replace_random_words(POPULAR, n, n)) for n in range(0, 60, 3)]
    pairs += [(None, ""), ("a b", "A  b"), ("a b", "b a")]
    left = fingerprint(F.col("ours"))
    right = fingerprint(F.col("theirs"))
    df = create_local_df(spark, pairs, "ours string, theirs string")
    for *pair, estimate, hex_digest in df.select(
        "*", estimate_jaccard(left, right), fingerprint_to_hex(left)
    ).collect():
        exact = jaccard(*set_vectors(pair))
        assert abs(estimate - exact) <= 4 * math.sqrt(exact * (1 - exact) / 100)
        assert len(bytes.fromhex(hex_digest)) == 400


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aB\x00é \n", max_size=40), min_size=1, max_size=6))
def test_hashes_are_equal_iff_shingles_are_equal(texts):
    hashes = hash_shingles(pa.array(texts), 2).lists()
    pairs = {
        pair
        for text, text_hashes in zip(texts, hashes, strict=True)
        for pair in zip(shingles(text, 2), text_hashes.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({value for _, value in pairs})
    )
