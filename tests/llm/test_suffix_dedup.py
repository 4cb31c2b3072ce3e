from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tidegate.execution import create_local_df
from tidegate.llm.difference_cover import suffix_array, suffix_ranks
from tidegate.llm.queries import repeated_passages
from tidegate.llm.suffix_dedup import remove_duplicate_substrings
from tidegate.llm.tables import read_corpus_table
from tidegate.llm.winnowing import find_anchor_runs


def sliding_windows(data, window_size):
    return [data[i : i + window_size] for i in range(len(data) - window_size + 1)]


def brute_force_dedup(texts, window_size):
    """Map each text to its duplicate spans and the bytes that remain after removing them."""
    encoded = {text: (text or "").encode() for text in texts}
    counts = Counter(
        window
        for text in texts
        for window in sliding_windows(encoded[text], window_size)
    )
    results = {}
    for text, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(sliding_windows(data, window_size)):
            if counts[window] > 1:
                duplicate_mask[offset : offset + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[text] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes
    return results


def assert_matches_brute_force(spark, rows, **options):
    expected = brute_force_dedup(
        [text for _, text in rows], options.get("min_bytes", 200)
    )
    actual = collect_and_check_passthrough(
        remove_duplicate_substrings(make_documents_df(spark, rows), **options)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.removed, row.kept_bytes) == expected[row.text]
        assert row.kept_text == row.kept_bytes.decode(errors="replace")


def reference_suffix_array(text):
    return sorted(range(len(text)), key=lambda i: text[i:])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([1, 2]), max_size=90)
    | st.lists(st.sampled_from([7, 2**31 - 1]))
)
def test_suffix_array_matches_reference(text):
    assert suffix_array(np.array(text, np.int32)).tolist() == reference_suffix_array(
        text
    )


def test_distributed_suffix_ranks_match_reference_for_all_lengths_mod_3(work):
    # The first text recurses through lengths 40, 27 and 18. The second gets unique ranks on the first pass.
    for text in ([1, 2] * 15 + [1] * 10, random.Random(0).sample(range(1, 99), 20)):
        symbols_df = create_local_df(
            work.spark, enumerate(text), "position long, symbol long"
        )
        ranks_df = suffix_ranks(work, symbols_df, len(text), task_symbols=12)
        assert sorted(ranks_df.select("rank", "position").collect()) == [
            *enumerate(reference_suffix_array(text))
        ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=5), st.integers(1, 24))
def test_each_window_has_one_content_defined_anchor(texts, window_size):
    runs = find_anchor_runs(pa.array(texts), window_size)
    covered_windows, anchor_by_window, anchor_counts = [], {}, Counter()
    for row_index, start, stop, anchor, n in zip(*runs.values(), strict=True):
        covered_windows += sliding_windows(texts[row_index], window_size)[start:stop]
        anchor_counts[anchor] += n
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor
            for window in covered_windows[start - stop :]
        )
    assert covered_windows == [
        window for text in texts for window in sliding_windows(text, window_size)
    ]
    assert all(
        anchor_counts[anchor_by_window[window]] >= n
        for window, n in Counter(covered_windows).items()
    )


def test_edge_case_rows_match_brute_force(spark, no_broadcasts):
    passage = generate_text(1, 70)
    long_text = generate_text(2, 30_000)
    letters = "".join(random.Random(1).choices("abcdefgh", k=1000))
    texts = [
        None,
        "",
        "short",
        "short",
        long_text,
        replace_random_words(long_text, 1, 300)[50_000:],
        "é" * 100,
        "ü" * 101,
    ]
    texts += ["x" * 70_000, "abc " * 60, f"1{letters[:200]}2", f"3{letters[:200]}4"]
    texts += [
        f"5{letters[200:399]}6",
        f"7{letters[200:399]}8",
        letters[400:700],
        letters[400:550],
    ]
    texts += [letters[550:700], f"ä{letters[700:]}é", f"Ĥ{letters[700:]}è"]
    texts += [
        f"{generate_text(100 + n, n)} {passage} {generate_text(300 + n, 90 - n)}"
        for n in range(90)
    ]
    rows = [
        *enumerate(texts),
        *[(999, generate_text(3, 50))] * 2,
        (None, passage),
        (None, generate_text(4, 50)),
    ]
    assert_matches_brute_force(spark, rows)


def test_oversized_shards_match_brute_force(spark):
    texts = [
        f"{generate_text(n, 6)} a hot passage of text {generate_text(100 + n, 6)}"
        for n in range(80)
    ]
    texts += [generate_text(500, 9), generate_text(500, 9), "ab" * 30]
    assert_matches_brute_force(
        spark, [*enumerate(texts)], min_bytes=26, task_bytes=2000
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 100))]])
def test_handles_input_without_duplicates(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_report_matches_brute_force_on_sample_corpus(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = brute_force_dedup(list(texts.values()), 200)
    expected = []
    for doc_id, text in sorted(texts.items()):
        (spans, kept_bytes), n_bytes = results[text], len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert sorted(repeated_passages(spark, data_dir).collect()) == expected
