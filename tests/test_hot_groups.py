"""Tests that operators that split large groups across tasks match brute-force results."""

from __future__ import annotations

import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows
from tidegate.execution import create_local_df
from tidegate.operators.offsets import find_missing_offsets
from tidegate.operators.running import (
    compute_lower_median,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tidegate.operators.segments import RollRule, number_segments
from tidegate.operators.spread import salted_join


def generate_boundary_integers(rng: random.Random, n: int) -> list[int]:
    """Return random integers near the boundaries of every block size and near the int64 limits."""
    centres = [0, 2**16, -(2**16), 5 * 2**16, 2**40, -(2**40), 2**63 - 50, 50 - 2**63]
    return [rng.choice(centres) + rng.randint(-40, 40) for _ in range(n)]


def test_running_aggregates_span_block_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, -3, 0, 8, 20]))
        for key in ("a", "b")
        for position in set(generate_boundary_integers(rng, 120))
    ]
    expected = []
    for key, position, value in rows:
        preceding_values = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding_values),
                max(preceding_values, default=None),
            )
        )
    df = create_local_df(spark, rows, "k string, p bigint, v bigint")
    assert_same_rows(
        with_running_aggregates(
            df, ["k"], ["p"], s=running_sum("v"), m=running_max("v")
        ),
        expected,
    )


@pytest.mark.parametrize("max_group_rows", [0, 40, 1000])
def test_lower_median_is_exact(spark, max_group_rows):
    rng = random.Random(2)
    groups = {
        f"n{n}": generate_boundary_integers(rng, n) for n in (1, 2, 3, 10, 101, 400)
    }
    groups["copies"] = [5] * 20 + [6] * 20
    rows = [(key, value) for key, values in groups.items() for value in values]
    assert_same_rows(
        compute_lower_median(
            create_local_df(spark, rows, "k string, v bigint"),
            ["k"],
            "v",
            max_group_rows,
        ),
        [
            (k, len(v), min(v), statistics.median_low(v), max(v))
            for k, v in groups.items()
        ],
    )


@pytest.mark.parametrize("block_rows", [30, 10_000])
@pytest.mark.parametrize(
    "rule",
    [
        RollRule(40),
        RollRule(900),
        RollRule(150, True, 20, 9),
        RollRule(10**9, True, 200),
    ],
)
def test_segments_are_independent_of_block_size(spark, rule, block_rows):
    rng, rows = random.Random(3), []
    for group, n_rows in {"hot": 170, "warm": 31, "cold": 30, "single": 1}.items():
        epoch_seconds = 0
        for position in range(n_rows):
            epoch_seconds += rng.choice([0, 1, 2, 3, 4, -2, 9])
            spike_seconds = rng.choice([0] * 30 + [500, -500])
            size = rng.choice([0, 0, 1, 10, 20, 41])
            rows.append(
                (group, 7 * position, size, (epoch_seconds + spike_seconds) * 1_000_000)
            )

    df = create_local_df(spark, rows, "g string, p bigint, size bigint, micros bigint")
    timestamped_df = df.withColumn("t", F.timestamp_micros("micros"))
    actual_df = number_segments(
        timestamped_df, ["g"], ["p"], rule, size="size", time="t", block_rows=block_rows
    )
    expected = [
        (*row, segment_number)
        for segment_number, segment_rows in brute_force.split_into_segments(rows, rule)
        for row in segment_rows
    ]
    assert_same_rows(actual_df.drop("t"), expected)


@pytest.mark.parametrize("block_rows", [30, 10_000])
def test_segment_totals_are_independent_of_block_size(spark, block_rows):
    sizes = {"hot": [0] * 70 + [15, 41, 0] * 20, "cut": [15] * 7, "whole": [1, 2]}
    rows = [
        (group, position, size, 0)
        for group in sizes
        for position, size in enumerate(sizes[group])
    ]
    df = create_local_df(spark, rows, "g string, p bigint, size bigint, micros bigint")
    rule = RollRule(40)
    totals = {"n": F.count("*"), "held": F.sum("size")}
    actual_df = number_segments(
        df, ["g"], ["p"], rule, size="size", totals=totals, block_rows=block_rows
    )
    expected = [
        (
            *row,
            segment_number,
            len(segment_rows),
            sum(segment_row[2] for segment_row in segment_rows),
        )
        for segment_number, segment_rows in brute_force.split_into_segments(rows, rule)
        for row in segment_rows
    ]
    assert_same_rows(actual_df, expected)


def test_missing_offsets_are_detected_within_and_between_bitmaps(spark):
    offsets = sorted(
        {-70, -65, -64, -1, *range(0, 200), 256, 319, 2**40, 2**62} - {63, 64, 130}
    )
    rows = [
        ("t", partition, offset, offset) for partition in (0, 1) for offset in offsets
    ]
    schema = (
        "topic string, topic_partition bigint, topic_offset bigint, arrived_at bigint"
    )
    gaps = [(a + 1, b - 1, b - a - 1, b) for a, b in pairwise(offsets) if a + 1 < b]
    expected = [("t", partition, *gap) for partition in (0, 1) for gap in gaps]
    assert_same_rows(
        find_missing_offsets(create_local_df(spark, rows, schema)), expected
    )


def test_salted_join_returns_each_left_row_exactly_once(spark):
    rows = [("hot", n) for n in range(100)] + [("unknown", 0)]
    lookup_df = create_local_df(
        spark, [("hot", 1), ("unused", 2)], "g string, fact int"
    )
    joined_df = salted_join(
        create_local_df(spark, rows, "g string, n int"), lookup_df, ["g"], ["n"]
    )
    assert_same_rows(joined_df, [(g, n, 1 if g == "hot" else None) for g, n in rows])
