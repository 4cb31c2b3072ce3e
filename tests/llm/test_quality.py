from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    generate_text,
)
from tidegate.execution import create_local_df
from tidegate.llm import kneser_ney
from tidegate.llm.quality import classify_quality
from tidegate.llm.tables import read_corpus_table, read_trusted_ids
from tidegate.llm.vocabulary import END, START


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sequences, order, n_outcomes):
        self.order, self.n_outcomes = order, n_outcomes
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for ids in sequences for ngram in self.grams(ids))
        for n in range(order, 0, -1):
            self.discounts[n] = (0, *kneser_ney.discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, ids):
        padded = [START] * (self.order - 1) + ids + [END]
        return [tuple(padded[i : i + self.order]) for i in range(len(ids) + 1)]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.n_outcomes
        )
        next_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count = next_counts.get(ngram[-1], 0)
        total_discount = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + total_discount * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, ids):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(ids)]
        return math.exp(-sum(log_probs) / len(log_probs))


def make_ids_df(spark, ids):
    return create_local_df(spark, [(doc_id,) for doc_id in ids], "doc_id long")


@pytest.mark.parametrize("order", [2, 4])
def test_perplexities_match_reference_regardless_of_broadcast_limit(work, order):
    train_texts = [generate_text(n, 150) for n in range(40)] + ["", "ta"]
    texts = [
        *train_texts[:3],
        generate_text(99, 80),
        "ta",
        "Unseen!! 42 words",
        "ta " * 9,
    ]
    model = kneser_ney.train(
        work,
        make_documents_df(work.spark, enumerate(train_texts)),
        order,
        max_words=200,
    )

    def tokenize(batch):
        return [
            ids.tolist() for ids in model.vocabulary.token_ids(pa.array(batch)).lists()
        ]

    reference = ReferenceKneserNey(
        tokenize(train_texts), order, model.vocabulary.n_outcomes
    )
    context = reference.grams(tokenize(train_texts)[0])[5][:-1]
    outcomes = range(END, END + reference.n_outcomes)
    assert sum(
        reference.probability((*context, token_id)) for token_id in outcomes
    ) == pytest.approx(1)

    expected = dict(enumerate(map(reference.perplexity, tokenize(texts))))
    texts_df = create_local_df(
        work.spark, [*enumerate(texts), (0, texts[0])], "node long, text string"
    )
    low_limit_scores, high_limit_scores = (
        dict(kneser_ney.perplexities(model, texts_df, n).collect())
        for n in (3, 100_003)
    )
    assert low_limit_scores == high_limit_scores == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexities_match_reference_when_frequent_words_span_shards(
    work, monkeypatch, order
):
    monkeypatch.setattr("tidegate.llm.gram_shards.SHARD_TOKENS", 800)
    train_texts = [generate_text(n, 150) for n in range(40)]
    texts = [generate_text(n, 150) for n in range(38, 44)]
    model = kneser_ney.train(
        work, make_documents_df(work.spark, enumerate(train_texts)), order
    )
    _, split_bigrams_df = model.counts
    assert split_bigrams_df.isEmpty() == (order == 1)

    tokens = model.vocabulary.token_ids(pa.array(train_texts + texts))
    sequences = [ids.tolist() for ids in tokens.lists()]
    reference = ReferenceKneserNey(sequences[:40], order, model.vocabulary.n_outcomes)
    expected = dict(enumerate(map(reference.perplexity, sequences[40:])))
    texts_df = create_local_df(work.spark, enumerate(texts), "node long, text string")
    actual = dict(kneser_ney.perplexities(model, texts_df, max_broadcast=0).collect())
    assert actual == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_leave_one_out_perplexities_match_reference(work, monkeypatch, order):
    monkeypatch.setattr("tidegate.llm.gram_shards.SHARD_TOKENS", 400)
    texts = [generate_text(n, 150) for n in range(20)]
    texts += [f"{texts[0]} {texts[0]}", "Own!! ta Own!! ta ta ta", "ta", ""]
    texts_df = work.materialize(
        create_local_df(work.spark, enumerate(texts), "node long, text string")
    )
    model = kneser_ney.train(work, texts_df, order)
    _, split_bigrams_df = model.counts
    assert split_bigrams_df.isEmpty() == (order < 3)

    vocab = model.vocabulary
    sequences = [ids.tolist() for ids in vocab.token_ids(pa.array(texts)).lists()]
    shape_ids = vocab._replace(words=vocab.words[:0]).token_ids(pa.array(texts)).lists()
    full_reference = ReferenceKneserNey(sequences, order, vocab.n_outcomes)
    expected = {}
    for n, text in enumerate(texts[:-1]):
        reference = ReferenceKneserNey(
            sequences[:n] + sequences[n + 1 :], order, vocab.n_outcomes
        )
        reference.discounts = full_reference.discounts
        train_word_counts = Counter(" ".join(texts[:n] + texts[n + 1 :]).split())
        ids = np.where(
            [train_word_counts[word] > 1 for word in text.split()],
            sequences[n],
            shape_ids[n],
        )
        expected[n] = reference.perplexity(ids.tolist())
    actual = dict(
        kneser_ney.left_out_perplexities(model, texts_df.union(texts_df)).collect()
    )
    assert actual.pop(texts.index("")) is None
    assert actual == pytest.approx(expected, rel=1e-5)


def test_all_trusted_documents_are_used_for_training(spark):
    # Each trusted text has a unique word. "wx" is out of vocabulary but has the same word shape.
    ids = range(9000)
    trusted_rows = [(n, f"w{n}x and w{n}x") for n in ids]
    docs_df = make_documents_df(
        spark, [*trusted_rows, *((-2 - n, f"w{n}x") for n in ids), (-1, "wx")]
    )
    classified_df = classify_quality(docs_df, make_ids_df(spark, ids))
    scores = dict(
        classified_df.filter("doc_id < 0").select("text", "perplexity").collect()
    )
    oov_score = scores.pop("wx")
    assert sum(score < oov_score for score in scores.values()) == len(ids)


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx(
        (0.6, 1.1, 1.8)
    )
    assert kneser_ney.discounts({1: 60}) == kneser_ney.discounts(
        {1: 1, 2: 1, 3: 99, 4: 1}
    )


@pytest.mark.parametrize("options", [{}, {"max_training_docs": None}])
def test_accuracy_on_holdout_documents(spark, corpus_dir, options):
    docs_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    trusted_ids_df = read_trusted_ids(spark, corpus_dir).filter("doc_id % 3 > 0")
    classified_df = classify_quality(docs_df, trusted_ids_df, **options)
    holdout_df = classified_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        holdout_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_vocabulary_includes_all_repeated_words_unless_max_words_is_set(spark):
    words = [f"w{n}x" for n in range(40_000)]
    # "rare" appears in every trusted text but is less frequent than any entry in `words`.
    # "none" is out of vocabulary and has the same word shape.
    rows = [(n, " ".join([*words, *words, "rare", str(n)])) for n in range(12)]
    docs_df = make_documents_df(spark, [*rows, (20, "rare"), (21, "none")])

    def compute_scores(**options):
        classified_df = classify_quality(
            docs_df, make_ids_df(spark, range(12)), **options
        )
        return dict(
            classified_df.filter("doc_id >= 20").select("text", "perplexity").collect()
        )

    full_vocab_scores = compute_scores()
    assert full_vocab_scores["rare"] < full_vocab_scores["none"]
    capped_vocab_scores = compute_scores(max_words=len(words))
    assert capped_vocab_scores["rare"] == capped_vocab_scores["none"]


def test_train_rejects_vocabulary_too_large_for_ngram_order(work):
    text = " ".join([f"w{n}x" for n in range(40_000)] * 2)
    with pytest.raises(ValueError, match="max_words"):
        kneser_ney.train(work, make_documents_df(work.spark, [(0, text)]), order=4)


def test_classifies_edge_case_rows(spark, no_broadcasts):
    rows = [(n, generate_text(n, 200)) for n in range(120)]
    good_rows = [
        (None, generate_text(200, 200), None, None),
        *[(201, generate_text(201, 200), "rare")] * 2,
    ]
    good_rows.append((202, generate_text(202, 300_000)))
    # The low-quality samples are synthetic, created by corrupting good text.
    bad_rows = [
        (300, None),
        (301, " \n"),
        (None, generate_text(302, 99).replace(" ", "!! ")),
        (303, "ta " * 99),
    ]
    trusted_ids_df = make_ids_df(spark, [*range(120), 0, 300, 999, None])
    classified_rows = collect_and_check_passthrough(
        classify_quality(
            make_documents_df(spark, rows + good_rows + bad_rows), trusted_ids_df
        )
    )
    assert len(classified_rows) == len(rows + good_rows + bad_rows)
    assert {row[:2] for row in classified_rows if not row.kept} == set(bad_rows)
    assert {row.doc_id for row in classified_rows if row.perplexity is None} == {
        300,
        301,
    }


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_keeps_all_documents_when_trusted_set_is_empty(spark, rows):
    classified_df = classify_quality(
        make_documents_df(spark, rows), make_ids_df(spark, [])
    )
    assert classified_df.select("max_perplexity", "kept").collect() == [
        (None, True)
    ] * len(rows)
