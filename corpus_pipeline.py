"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's full output and
`sf_dir` is the corpus directory. All stages except the last preserve their input columns,
regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm import bpe
from tidegate.llm.duplicates import drop_duplicates
from tidegate.llm.frames import apply_with_passthrough
from tidegate.llm.mixing import (
    round_robin_weights,
    mix_sources,
    explode_copies,
    word_count,
)
from tidegate.llm.quality import classify_quality
from tidegate.llm.secret_scan import redact_secrets, scan_secrets
from tidegate.llm.tables import read_corpus_table, get_tokenizer_path, read_trusted_ids
from tidegate.llm.weighted_minhash import near_duplicate_classes
from tidegate.storage.scratch import Workspace, temporary_results


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank or dissimilar to those labelled as high quality."""
    trusted_ids = read_trusted_ids(spark, sf_dir)
    return apply_with_passthrough(
        docs,
        ["doc_id", "text", "lang"],
        lambda df: classify_quality(df, trusted_ids).filter("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate class."""
    return drop_duplicates(docs, near_duplicate_classes(docs))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials, except published examples, with a placeholder. No rows are dropped."""

    def redact(df: DataFrame) -> DataFrame:
        redacted = redact_secrets(scan_secrets(df))
        n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return redacted.withColumn("n_chars", n_chars)

    return apply_with_passthrough(docs, ["doc_id", "text", "source", "n_chars"], redact)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by word count, assigning weights 1, 2 and 3 round-robin (nulls last).

    A document appears up to three times and keeps its id. Documents with no words are dropped.
    """

    def mix(df: DataFrame) -> DataFrame:
        sized_df = df.withColumn("size", word_count())
        return explode_copies(mix_sources(sized_df, round_robin_weights(df)))

    return apply_with_passthrough(docs, ["doc_id", "text", "source"], mix)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token `ids` per input row. Null or empty text produces no tokens."""
    encoded = bpe.encode(docs, get_tokenizer_path(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


PIPELINE_STAGES = [
    ("quality classifier", filter_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_credentials),
    ("source mixing", mix_to_weights),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, "corpus")
    for _, stage in PIPELINE_STAGES:
        with temporary_results(spark):
            previous, docs = docs, workspace.materialize(stage(spark, docs, sf_dir))
        workspace.release(previous)
    return docs
