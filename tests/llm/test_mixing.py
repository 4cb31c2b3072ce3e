from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import collect_and_check_passthrough, make_documents_df
from tidegate.llm.mixing import (
    round_robin_weights,
    mix_sources,
    explode_copies,
    word_count,
)
from tidegate.llm.queries import source_mix


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def capped_targets(sizes, weights, max_repeats=3):
    targets, uncapped = {}, dict(weights)
    while uncapped:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            name
            for name in uncapped
            if uncapped[name] * scale > max_repeats * sizes[name]
        ]
        if not over_cap:
            return targets | {name: weight * scale for name, weight in uncapped.items()}
        for name in over_cap:
            targets[name] = max_repeats * sizes[name]
            del uncapped[name]
    return targets


def assert_systematic_sampling(rows, weights):
    groups = group_by_source(rows)
    sizes = {name: sum(row["size"] for row in group) for name, group in groups.items()}
    targets = capped_targets(sizes, weights)
    for name, group in groups.items():
        target = targets.get(name, 0)
        rate = target / max(sizes[name], 1)
        assert {row.source_size for row in group} == {sizes[name]}
        assert all(row.target == pytest.approx(target) for row in group)
        copies = [row.copies for row in group if row["size"]]
        assert set(copies) <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in group) - rate * len(copies)) < 1
        sampled_size = sum(row.copies * row["size"] for row in group)
        assert abs(sampled_size - target) <= max(row["size"] for row in group)


def test_meets_targets_with_skewed_sources_and_edge_case_rows(spark, no_broadcasts):
    rng = random.Random(1)
    rows = [(n, "w " * rng.choice([3, 3, 3, 10, 40]), "en", "hot") for n in range(400)]
    rows += [(1000 + n, "a\tb\nc\xa0d " * n, None, None) for n in range(30)]
    rows += [(2000, "tiny", "en", "capped")] * 2 + [(None, "no id", "en", "capped")]
    rows += [
        (3000, None, "en", "blank"),
        (3001, " ", "en", "blank"),
        (3002, "x y", "en", "unlisted"),
    ]
    weights = {"hot": 1, None: 1, "capped": 5, "blank": 2}
    docs = make_documents_df(spark, rows).withColumn("size", word_count())

    mixed = mix_sources(docs, weights, block_rows=16)
    actual = collect_and_check_passthrough(mixed)
    assert len(actual) == len(rows)
    assert_systematic_sampling(actual, weights)
    assert {row.copies for row in group_by_source(actual)["capped"]} == {3}
    assert explode_copies(mixed).count() == sum(row.copies for row in actual)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_documents_df(
        spark, [(n, "one two") for n in range(60)] + [(60, "long " * 300_000)]
    )
    docs = docs.withColumn("size", word_count())

    def sample_ids(df, seed):
        mixed = mix_sources(df, {"web": 1}, share=0.5, seed=seed)
        return {row.doc_id for row in explode_copies(mixed).select("doc_id").collect()}

    assert (
        sample_ids(docs.repartition(5), 1) == sample_ids(docs, 1) != sample_ids(docs, 2)
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, []).withColumn("size", word_count())
    assert mix_sources(docs, round_robin_weights(docs)).collect() == []


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(
        spark, [(0, "", "en", name) for name in ("b", None, "é", "B", "b", "")]
    )
    assert dict(round_robin_weights(docs).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_sample_corpus_mix_meets_targets(spark, corpus_dir):
    rows = source_mix(spark, corpus_dir).collect()
    assert_systematic_sampling(
        rows, {name: n % 3 + 1 for n, name in enumerate(sorted(group_by_source(rows)))}
    )
    assert all(row.taken == row.copies * row["size"] for row in rows)
