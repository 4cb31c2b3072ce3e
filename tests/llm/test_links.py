from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpus import reference_components
from tidegate.execution import create_local_df
from tidegate.llm.bucket_links import link_buckets
from tidegate.llm.components import connected_components
from tidegate.llm.frames import with_rank
from tidegate.llm.words import to_ragged_array


def components_without_roots(nodes, edges):
    return {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }


@pytest.mark.parametrize("task_links", [0, 10**6])
def test_connected_components_of_chain_clique_and_star(work, task_links):
    nodes = random.Random(2).sample(range(-99, 99), 60)
    edges = [
        *pairwise(nodes[:20]),
        *combinations(nodes[20:30], 2),
        (nodes[59], nodes[59]),
    ]
    edges += [(nodes[30], leaf) for leaf in nodes[31:59]] * 2
    actual = connected_components(
        work, create_local_df(work.spark, edges, "a long, b long"), task_links
    )
    assert sorted(actual.collect()) == sorted(
        components_without_roots(nodes, edges).items()
    )


def test_finds_links_between_non_hub_nodes_in_large_bucket(work):
    # Each node holds ten consecutive integers from its offset, so only direct neighbours link.
    offsets = [offset for offset in range(200) if offset % 7] + [500] * 40
    members = [(1, node, 10.0, 10.0) for node in range(len(offsets))]
    feature_sets = [[*range(offset, offset + 10)] for offset in offsets]
    actual = link_buckets(
        work,
        create_local_df(
            work.spark, members, "bucket long, node long, shared double, total double"
        ),
        create_local_df(
            work.spark, enumerate(feature_sets), "node long, payload array<long>"
        ),
        lambda payloads: (to_ragged_array(payloads), np.ones(10 * len(payloads))),
        threshold=0.8,
        block_load=5000,
    )
    nodes = range(len(offsets))
    edges = [
        (a, b) for a, b in combinations(nodes, 2) if abs(offsets[a] - offsets[b]) <= 1
    ]
    assert dict(actual.collect()) == components_without_roots(nodes, edges)


def test_ranks_are_contiguous_across_partitions(work):
    spark = work.spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = with_rank(
        work, spark.range(1000).selectExpr("id * 7 % 1000 AS value"), "value"
    )
    assert ranked.filter("value = rank").count() == 1000
