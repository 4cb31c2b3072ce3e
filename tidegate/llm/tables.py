"""Read corpus tables from a directory that has one Parquet file or subdirectory per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidegate.sources.datasets import table_path
from tidegate.storage.files import escape_glob

WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns.

    * `documents`: doc_id, text, lang, source, n_chars
    * `labels`: doc_id, quality and toxic (0 or 1), for some documents and pages with matching ids
    * `embeddings`: vec_id, embedding
    * `pages`: page_id, url
    """
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def get_tokenizer_path(
    name: str = WORD_TOKENIZER, tokenizer_dir: str | None = None
) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
