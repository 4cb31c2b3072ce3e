"""Queries that run each operator on a full corpus table and return a compact, comparable report.

Every public function takes `(spark, data_dir)`. See `tables` for the contents of that directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm import bpe
from tidegate.llm.duplicates import mark_duplicates
from tidegate.llm.embedding_dedup import mark_near_duplicate_vectors
from tidegate.llm.frames import text_or_empty
from tidegate.llm.license_scan import scan_licenses
from tidegate.llm.mixing import round_robin_weights, mix_sources, word_count
from tidegate.llm.quality import classify_quality
from tidegate.llm.secret_scan import EXAMPLE, SECRET_RULES, LIVE, scan_secrets
from tidegate.llm.suffix_dedup import remove_duplicate_substrings
from tidegate.llm.tables import read_corpus_table, get_tokenizer_path, read_trusted_ids
from tidegate.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_block_rules,
)
from tidegate.llm.weighted_minhash import near_duplicate_classes
from tidegate.storage.scratch import materialize

URL_RULES = (
    ListedRule("net", "/", BLOCK),
    ListedRule("example.net", "/en/", ALLOW),
    ListedRule("example.com", "/de/", BLOCK),
    ListedRule("org", "/fr/", ALLOW),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with round-robin source weights of 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return mix_sources(sizes, round_robin_weights(sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials as `kind:start:end`, with counts by kind and status."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_kinds = [rule.name for rule in SECRET_RULES if rule.is_base]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_by(field: str, *values: str) -> list[Column]:
        return [
            F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return scan_secrets(docs).select(
        "doc_id",
        *count_by("kind", *base_kinds),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *count_by("status", LIVE, EXAMPLE),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(docs, get_tokenizer_path(), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count, component and `kept` flag at cosine similarity 0.9."""
    marked = mark_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate class and `kept` flag at weighted Jaccard similarity 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_duplicates(docs, near_duplicate_classes(docs))
    return marked.select("doc_id", "class_id", "class_size", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity and `kept` flag using a model trained on trusted text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classified = classify_quality(docs, read_trusted_ids(spark, data_dir))
    return classified.select("doc_id", "lang", "perplexity", "max_perplexity", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate spans of 200+ bytes, and a digest of the rest."""
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.expr(
            "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. `score` is the fraction of its words in license mentions."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(licenses, it -> it.is_base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "license_share AS score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to rules mined from the labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS is_bad"
    )
    classified = classify_urls(
        pages, URL_RULES, mine_block_rules(pages.join(labels, "page_id"))
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")
