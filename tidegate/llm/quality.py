"""Classify document quality by perplexity, relative to trusted text in the same language."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegate.execution import column
from tidegate.llm import kneser_ney
from tidegate.llm.duplicates import text_node_id
from tidegate.llm.frames import steps, text_or_empty, left_join_lookup
from tidegate.storage.scratch import Workspace, materialize

# Quantiles are computed from a histogram of log-perplexities with a bin width of 0.001.
_BINS_PER_UNIT = 1000

# A sharded model scores texts in this many parts, so only one part's shuffle is on disk at a time.
_SCORED_PARTS = 3


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    quantile: float = 0.99,
    tolerance: float = 1.25,
    max_training_docs: int | None = None,
    max_words: int | None = None,
    min_language_docs: int = 30,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add each row's `perplexity`, its language's `max_perplexity`, and a `kept` flag.

    `trusted_ids` has a single column of high-quality document ids. One Kneser-Ney model is trained
    on their distinct texts and used to score every text. Training texts are scored leave-one-out
    (excluding their own counts), so their scores are comparable to those of unseen texts. Set
    `max_training_docs` to limit the number of training texts.

    A language's threshold is `tolerance` times the `quantile` of its trusted texts' perplexities,
    so it is independent of how much low-quality text the corpus contains. Languages with fewer than
    `min_language_docs` trusted texts fall back to the threshold pooled across all languages.

    The vocabulary contains every word that occurs at least twice in the training texts; other words
    are mapped to their word shape. The vocabulary is broadcast; set `max_words` to limit it to the
    most frequent words. An n-gram must fit in 63 bits within its shard, which allows at least
    2 million words at `order` 3 and 31,000 at 4, and more for a larger training set. Exceeding
    this limit raises a ValueError.

    Null or blank text has a null perplexity and is rejected. Null is treated as its own language.
    Duplicate texts get the same score and count once. The threshold is inclusive. With fewer than
    two training texts, leave-one-out scoring is skipped and no threshold applies. Empty input
    returns an empty result.
    """
    node = text_node_id(text_column)
    language = F.struct(column(language_column).alias("name"))
    texts = docs.select(
        column(id_column).alias("id"), node, text_or_empty(text_column).alias("text")
    )
    doc_index = docs.select(
        column(id_column).alias("id"), node, language.alias("language")
    )

    with steps(docs.sparkSession, "quality") as workspace:
        trusted = doc_index.join(trusted_ids.toDF("id"), "id", "left_semi")
        trusted = workspace.materialize(trusted.drop("id").distinct())
        training_nodes = trusted.select("node").distinct()
        if max_training_docs is not None:
            training_nodes = training_nodes.orderBy("node").limit(max_training_docs)
        training_nodes = workspace.materialize(
            training_nodes.withColumn("learned", F.lit(True))
        )
        can_leave_one_out = training_nodes.count() > 1
        texts = left_join_lookup(texts, "node", training_nodes, spread_by="id")
        training_texts = workspace.materialize(
            texts.filter("learned").select("node", "text").distinct()
        )
        model, score_parts = (
            kneser_ney.train(workspace, training_texts, order, max_words),
            [],
        )
        workspace.release(training_texts)
        if can_leave_one_out:
            score_parts = _score_in_parts(
                workspace,
                kneser_ney.left_out_perplexities,
                model,
                texts.filter("learned"),
            )
            texts = texts.filter("learned IS NULL")
        score_parts += _score_in_parts(workspace, kneser_ney.perplexities, model, texts)
        workspace.release(*model.counts)
        scores = materialize(reduce(DataFrame.union, score_parts))

        held_out = trusted.filter(F.lit(can_leave_one_out)).join(
            scores.dropna(), "node"
        )
        bins = F.ceil(F.log("perplexity") * _BINS_PER_UNIT).alias("bin")
        histogram = workspace.materialize(held_out.groupBy("language", bins).count())
        thresholds = materialize(
            _compute_perplexity_thresholds(
                histogram, quantile, tolerance, min_language_docs
            )
        )
        pooled = histogram.groupBy(F.lit("all").alias("language"), "bin")
        pooled = _compute_perplexity_thresholds(
            pooled.agg(F.sum("count").alias("count")), quantile, tolerance, 1
        ).first()

    threshold = F.coalesce("max_perplexity", F.lit(pooled and pooled["max_perplexity"]))
    is_kept = F.col("perplexity").isNotNull() & (
        threshold.isNull() | (F.col("perplexity") <= threshold)
    )
    scored = left_join_lookup(docs, node, scores, spread_by=column(id_column))
    with_thresholds = left_join_lookup(
        scored, language, thresholds, spread_by=column(id_column)
    )
    return with_thresholds.withColumns({"max_perplexity": threshold, "kept": is_kept})


def _score_in_parts(
    workspace: Workspace,
    score_fn: Callable[[kneser_ney.KneserNeyModel, DataFrame], DataFrame],
    model: kneser_ney.KneserNeyModel,
    texts: DataFrame,
) -> list[DataFrame]:
    """Score `texts` with `score_fn` and return the perplexities as materialized parts."""
    n_parts = _SCORED_PARTS if model.n_grams > kneser_ney.MAX_BROADCAST_NGRAMS else 1
    parts = (texts.filter(F.pmod("node", F.lit(n_parts)) == i) for i in range(n_parts))
    return [workspace.materialize(score_fn(model, part)) for part in parts]


def _compute_perplexity_thresholds(
    histogram: DataFrame, quantile: float, tolerance: float, min_docs: int
) -> DataFrame:
    """Compute `max_perplexity` for each language with at least `min_docs` documents."""
    language_window = Window.partitionBy("language")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(language_window.orderBy("bin")),
            "n": F.sum("count").over(language_window),
        }
    )
    tail_bins = cumulative.filter(
        (F.col("so_far") >= quantile * F.col("n")) & (F.col("n") >= min_docs)
    )
    threshold = tolerance * F.exp(F.min("bin") / _BINS_PER_UNIT)
    return tail_bins.groupBy("language").agg(threshold.alias("max_perplexity"))
