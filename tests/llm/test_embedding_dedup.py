from __future__ import annotations

import math

import numpy as np

from tests.llm.corpus import (
    collect_and_check_passthrough,
    reference_components,
    with_conflicting_columns,
)
from tidegate.execution import create_local_df
from tidegate.llm.embedding_dedup import (
    mark_near_duplicate_vectors,
    count_required_passes,
)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random vector with exactly the given cosine similarity to a unit vector."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= vector * (orthogonal @ vector)
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_links_and_components_match_brute_force(spark, no_broadcasts):
    rng = np.random.default_rng(5)
    seeds = [vector / np.linalg.norm(vector) for vector in rng.normal(size=(300, 32))]
    vectors = seeds + [make_vector_at_cosine(seed, 0.901, rng) for seed in seeds[:60]]
    vectors += [make_vector_at_cosine(seed, 0.899, rng) for seed in seeds[60:120]]
    # Add a cluster spanning many windows (dense core, sparse boundary and exact duplicates),
    # followed by a long chain.
    vectors += [
        make_vector_at_cosine(seeds[200], 1 - 0.1 * rng.random() ** 3, rng)
        for _ in range(150)
    ]
    vectors += [vectors[-1]] * 5 + [3 * vectors[-2]]
    for _ in range(30):
        vectors.append(
            make_vector_at_cosine(vectors[-1] / np.linalg.norm(vectors[-1]), 0.92, rng)
        )
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = normalized @ normalized.T >= 0.9
    roots = reference_components(
        range(len(normalized)), np.argwhere(is_similar).tolist()
    )

    df = make_embeddings_df(
        spark, [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    )
    marked = mark_near_duplicate_vectors(df, window=16, recall=0.9999, block_vectors=20)
    actual = sorted(
        marked.select("vec_id", "n_links", "component_id", "kept").collect()
    )
    assert actual == [
        (n, is_similar[n].sum() - 1, root, root == n)
        for n, root in sorted(roots.items())
    ]


def test_links_within_loose_cluster_match_brute_force(spark):
    rng = np.random.default_rng(6)
    seeds = [vector / np.linalg.norm(vector) for vector in rng.normal(size=(1300, 128))]
    # A third of the rows share a direction, with cosine similarities near 0.8. They include 100
    # pairs at 0.901 and a group of near-duplicates larger than one block.
    cluster = seeds[:300] + [
        make_vector_at_cosine(seed, 0.505, rng) for seed in seeds[:100]
    ]
    cluster += [make_vector_at_cosine(seeds[0], 0.9999, rng) for _ in range(100)]
    vectors = [np.append(math.sqrt(0.2) * vector, math.sqrt(0.8)) for vector in cluster]
    normalized = np.array(vectors + [np.append(seed, 0) for seed in seeds[300:]])
    is_similar = normalized @ normalized.T >= 0.9
    roots = reference_components(
        range(len(normalized)), np.argwhere(is_similar).tolist()
    )

    df = make_embeddings_df(spark, list(enumerate(normalized.tolist())))
    marked = mark_near_duplicate_vectors(df, window=4, recall=0.9999, block_vectors=20)
    actual = sorted(
        marked.select("vec_id", "n_links", "component_id", "kept").collect()
    )
    assert actual == [
        (n, is_similar[n].sum() - 1, root, root == n)
        for n, root in sorted(roots.items())
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
    ]
    rows += [(None, [1.0, 1.1]), (22, [1.0, 1.0, 0.0]), *[(23, [-1.0, -1.0])] * 2]
    marked = collect_and_check_passthrough(
        mark_near_duplicate_vectors(make_embeddings_df(spark, rows))
    )
    expected = {n: (0, n, True) for n in [*range(12), 22]}
    expected |= {
        20: (2, 20, True),
        21: (2, 20, False),
        None: (2, 20, False),
        23: (1, 23, True),
    }
    assert (
        len(marked) == len(rows)
        and {row.vec_id: row[-3:] for row in marked} == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_required_passes_increase_with_vector_count():
    passes = [count_required_passes(n, 0.9, 256, 0.999) for n in (0, 10**4, 10**7)]
    assert (
        0 < passes[0] < passes[1] < passes[2]
        and count_required_passes(10**7, 1.0, 256, 0.999) == 1
    )
