"""Tests for URL filtering and block rule mining. All hosts and labels are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpus import collect_and_check_passthrough, with_conflicting_columns
from tidegate.execution import create_local_df
from tidegate.llm.queries import URL_RULES, url_verdicts
from tidegate.llm.tables import read_corpus_table
from tidegate.llm.url_filter import ALLOW, BLOCK, classify_urls, mine_block_rules

MINED_RULE_SCHEMA = "tokens array<string>, n_bad long, confidence double"


def listed(url):
    """Return the expected host, path, longest matching rule and verdict under `URL_RULES`."""
    host_and_path = (url or "").partition("://")[2].replace("?", "#").partition("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, ALLOW)),
    )


def brute_force_minimal_rules(baskets):
    """Return `n_bad` and confidence for each minimal rule by enumerating every basket's itemsets."""
    candidates = (
        c for b, _ in baskets for n in range(len(b)) for c in combinations(b, n + 1)
    )
    strong_rules = {}
    for tokens in set(map(frozenset, candidates)):
        labels = [is_bad for basket, is_bad in baskets if tokens <= basket]
        if sum(labels) >= 10 and sum(labels) / len(labels) >= 0.8:
            strong_rules[tokens] = (
                sum(labels),
                pytest.approx(sum(labels) / len(labels)),
            )
    return {
        rule: strong_rules[rule]
        for rule in strong_rules
        if not any(other < rule for other in strong_rules)
    }


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "url string, is_bad boolean")
    )


def test_static_rules_handle_edge_case_urls(spark, no_broadcasts):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "http://x.net",
            "http://net/",
            "http://internet/",
        ),
        *("HTTP://Blog.EXAMPLE.net/en/A?u=http://x.org/fr/", "http://example.net/EN/"),
        *("http://É.org/fr/#/x", "http://a.org?/fr/", "://example.com/de/\nline"),
        "http://x.net:80/",
        *(
            "http://notexample.com/de/",
            "http://" + "a." * 50_000 + "net/" + "b/" * 50_000,
        ),
    ]
    rows = [*enumerate(urls), *[(None, "http://x.net/")] * 2]
    classified_rows = collect_and_check_passthrough(
        classify_urls(
            make_pages_df(spark, rows),
            URL_RULES,
            create_local_df(spark, [], MINED_RULE_SCHEMA),
        )
    )
    assert len(classified_rows) == len(rows)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == listed(row.url)
        for row in classified_rows
    )


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    rng = random.Random(3)
    rows = [(None, True), ("http://casino.com/", None)]
    baskets = []
    for _ in range(900):
        site = rng.choice(["cheap", "news", "shop", "casino", "wiki"])
        topic = rng.choice(["pills", "books", "maps"])
        tld = rng.choice(["com", "org"])
        is_bad = rng.random() < (
            0.95 if site == "casino" or site + topic == "cheappills" else 0.05
        )
        rows.append((f"https://{site}.{tld}/{topic}/{rng.randrange(999)}", is_bad))
        baskets.append(({f"host:{site}", f"host:{tld}", f"path:{topic}"}, is_bad))

    rules_df = mine_block_rules(make_labelled_urls_df(spark, rows))
    assert {
        frozenset(row.tokens): row[1:] for row in rules_df.collect()
    } == brute_force_minimal_rules(baskets)
    expected = {
        "http://CHEAP.io/new/pills": BLOCK,
        "http://cheap.io/books": ALLOW,
        "http://pills.io/cheap": ALLOW,
        "http://my-casino.io/": BLOCK,
        "http://casino.org/fr/": ALLOW,
    }
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(expected)), URL_RULES, rules_df
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected


@pytest.mark.parametrize("max_basket_tokens", [2, 6, 20])
def test_mines_all_rules_from_long_urls(spark, max_basket_tokens):
    rng, rows, baskets = random.Random(5), [], []
    for _ in range(400):
        words = [word for word in "abcdefghi" if rng.random() < 0.6]
        is_bad = rng.random() < (0.9 if {"a", "b", "c"} <= set(words) else 0.3)
        rows.append((f"http://site/{'/'.join(words)}", is_bad))
        baskets.append(({"host:site", *(f"path:{word}" for word in words)}, is_bad))
    expected = brute_force_minimal_rules(baskets)
    assert max(map(len, expected)) > 2

    rules = mine_block_rules(
        make_labelled_urls_df(spark, rows), max_basket_tokens=max_basket_tokens
    ).collect()
    assert len(rules) == len(expected)
    assert {frozenset(row.tokens): row[1:] for row in rules} == expected


def test_frequent_url_with_mixed_labels_produces_no_rules(spark):
    frequent_url = "http://forum.com/" + "/".join(f"word{n}" for n in range(2000))
    assert mine_block_rules(
        make_labelled_urls_df(spark, [(frequent_url, True), (frequent_url, False)] * 20)
    ).isEmpty()


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    frequent_url = "http://spam.com/" + "/".join(f"word{n}" for n in range(60))
    rules_df = mine_block_rules(
        make_labelled_urls_df(
            spark, [(frequent_url, True)] * 50 + [("http://ok.com/", False)] * 50
        )
    )
    assert {len(row.tokens) for row in rules_df.collect()} == {1}


def test_handles_empty_input(spark):
    rules_df = mine_block_rules(make_labelled_urls_df(spark, []))
    assert classify_urls(make_pages_df(spark, []), [], rules_df).collect() == []


def test_verdicts_match_reference_on_sample_pages(spark, corpus_dir):
    urls = dict(
        read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url").collect()
    )
    rows = url_verdicts(spark, corpus_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        *expected_fields, verdict = listed(urls[row.page_id])
        assert row[1:5] == (
            *expected_fields,
            BLOCK if row.mined_rule and not row.rule else verdict,
        )
