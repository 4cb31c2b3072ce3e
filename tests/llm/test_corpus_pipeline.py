from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tidegate.execution import create_local_df
from tidegate.llm import kneser_ney
from tidegate.llm.tables import get_tokenizer_path
from tidegate.storage.scratch import materialize, temporary_results

RESULT_COLUMNS = (
    "kept",
    "perplexity",
    "class_id",
    "secrets",
    "size",
    "copies",
    "target",
    "ids",
)


@pytest.fixture
def labelled_dir(spark, tmp_path):
    labels = [(n, 1, 0) for n in range(100)] + [(200, None, None)]
    labels_df = create_local_df(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, labelled_dir):
    clean = [
        (n, generate_text(n, 200), "en", ["a", "b", None][n % 3]) for n in range(120)
    ]
    clean += [(None, generate_text(150, 200), None, "a")]
    # The credential and the low-quality documents are synthetic.
    secret_doc = (200, f"{generate_text(200, 200)} password=madeup1234", "en", None)
    duplicates = [
        clean[0],
        (201, replace_random_words(generate_text(1, 200), 1, 1)),
        (202, generate_text(2, 200)),
    ]
    low_quality = [
        (300, None),
        (301, ""),
        (302, generate_text(302, 99).replace(" ", " | ")),
    ]
    docs = make_documents_df(spark, [*clean, secret_doc, *duplicates, *low_quality])
    docs = docs.withColumns(dict.fromkeys(RESULT_COLUMNS, F.lit("own")))

    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, labelled_dir))
        results.append(collect_and_check_passthrough(docs))
        assert docs.dtypes == input_dtypes
        assert all(row[name] == "own" for row in results[-1] for name in RESULT_COLUMNS)
    filtered, deduplicated, redacted, mixed = (
        Counter(row[:2] for row in rows) for rows in results
    )

    assert filtered == Counter(row[:2] for row in [*clean, secret_doc, *duplicates])
    assert deduplicated == Counter(row[:2] for row in [*clean, secret_doc])
    assert list(redacted - deduplicated) == [
        (200, f"{generate_text(200, 200)} [REDACTED]")
    ]
    assert all(row.n_chars == len(row.text) for row in results[2])
    assert set(mixed) < set(redacted) and max(mixed.values()) == 2
    source_counts = Counter(row.source for row in results[3])
    assert source_counts == pytest.approx(
        {"a": 122 / 6, "b": 122 / 3, None: 122 / 2}, abs=1
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenized = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, docs, labelled_dir
    ).collect()
    expected = (
        (doc_id, *tokenizer.encode(text).ids) for doc_id, text in mixed.elements()
    )
    assert Counter((row.doc_id, *row.ids) for row in tokenized) == Counter(expected)


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediates(spark, labelled_dir):
    make_documents_df(spark, []).write.parquet(f"{labelled_dir}/documents.parquet")
    with temporary_results(spark) as workspace:
        assert corpus_pipeline.run(spark, labelled_dir).collect() == []
        assert (
            len(list(Path(workspace.root.removeprefix("file:")).rglob("step_*"))) == 1
        )


def test_quality_filter_trains_on_each_trusted_text_once(spark, tmp_path, monkeypatch):
    texts = [f"good text number {n}" for n in range(9000)]
    training_texts = []
    train = kneser_ney.train
    labels_df = spark.range(len(texts)).selectExpr("id AS doc_id", "1 AS quality")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    def recording_train(workspace, training_df, *args):
        training_texts.extend(row.text for row in training_df.collect())
        return train(workspace, training_df, *args)

    monkeypatch.setattr(kneser_ney, "train", recording_train)
    # The spam text is synthetic.
    docs = make_documents_df(
        spark, [*enumerate(texts), (-1, "good text number 9999"), (-2, "WIN!! $$$")]
    )
    filtered_df = corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    assert {row.doc_id for row in filtered_df.collect()} == set(range(-1, len(texts)))
    assert len(training_texts) == len(texts) and set(training_texts) == set(texts)


def test_quality_filter_aggregates_word_counts_globally(
    spark, labelled_dir, monkeypatch
):
    # Each of 50 words occurs once in each of two texts, so only a global count sees them all twice.
    docs = make_documents_df(spark, [(n, f"w{n // 2}x {n}") for n in range(100)])
    models, train = [], kneser_ney.train

    def recording_train(*args):
        models.append(train(*args))
        return models[-1]

    monkeypatch.setattr(kneser_ney, "train", recording_train)
    assert corpus_pipeline.filter_quality(spark, docs, labelled_dir).count() == 100
    assert [model.vocabulary.counts.tolist() for model in models] == [[2] * 50]
