"""Helpers for building small test corpora. All texts, names and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Passthrough columns that collide with operators' internal names, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "node",
    "id",
    "rank",
    "count",
    "start",
    "data",
    "block",
    "component",
    "a.b",
)

_SYLLABLES = ("ta", "ré", "mo", "lin", "ka", "su", "der", "ön", "vi", "pel")
_WORDS = [
    "".join(parts) for n in (1, 2, 3, 4) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_WORDS) + 1)]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, _ZIPF_WEIGHTS, k=n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` random words with tokens unique to the seed and word position."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def shingles(text: str | None, n_words: int = 5) -> list[tuple[bytes, ...]]:
    words = (text or "").lower().encode().split()
    return [
        tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition documents DataFrame from (id, text[, lang[, source]]) rows."""
    records = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return with_conflicting_columns(
        create_local_df(spark, records, DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_and_check_passthrough(result: DataFrame) -> list[Row]:
    """Collect the rows, asserting that the passthrough columns are present and unchanged."""
    assert len(set(result.columns)) == len(result.columns) and set(
        CONFLICTING_COLUMNS
    ) <= set(result.columns)
    rows = result.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
