"""Detect credentials and distinguish leaks from published examples, using only built-in functions.

Candidates are extracted with regular expressions and classified by ownership across the corpus: a
value found in many repositories with many owners was copied from documentation, while a value with
a single owner is probably a real credential. Candidates are compared by SHA-256, so no plaintext
secret is written to a shuffle file or a findings table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegate.execution import column
from tidegate.llm.frames import document_key, steps, text_or_empty, left_join_lookup
from tidegate.storage.scratch import materialize, unique_id

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"


class SecretRule(NamedTuple):
    """A Java regex whose capture `group` is a candidate if it has at least `min_length` characters.

    Matches classified as examples are reported only for base rules (`is_base`).
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    is_base: bool = False


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        is_base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", is_base=True),
    SecretRule("hex", r"[0-9a-f]{32,}", is_base=True),
    SecretRule(
        "vendor", r"(?:gh[opsur]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}"
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url", r"://[^\s:/@]++:([^\s:/@]++)@", group=1, min_length=6),
    SecretRule("bearer", r"Bearer\x20++([\w.+/=-]{20,})", group=1),
    SecretRule("key", r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[\sA-Za-z0-9+/=]{32,}"),
)

# Dummy values contain a placeholder keyword or a run of one repeated character.
_PLACEHOLDER_PATTERN = r"(?i)example|changeme|placeholder|redacted|your[_-]|(.)\1{7}"


def scan_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[SecretRule] = SECRET_RULES,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    owner_column: str = "source",
    repository_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` array of findings, sorted by start offset and then by position in `rules`.

    Each finding has `start` and `end` offsets in code points, `kind`, `secret_sha256`, the value's
    corpus-wide `n_owners` and `n_repositories`, and a `status`. The status is `example` for
    placeholders and values that meet both thresholds, otherwise `live` for one owner or `shared`
    for several. Matches of each rule are leftmost and non-overlapping. Without `repository_column`,
    each distinct text counts as one repository, so exact copies of a document don't cause its
    leaked secret to be classified as an example.

    Null or empty text has no findings. Null owners count as one owner, and null repositories as one
    repository. Duplicate rows get identical findings and count once. Empty input returns an empty
    result.
    """
    key = document_key(id_column, text_column)
    text = text_or_empty(text_column)
    keyed_docs = docs.select(
        key.alias("key"),
        F.xxhash64(column(owner_column)).alias("owner"),
        F.xxhash64(column(repository_column) if repository_column else text).alias(
            "repository"
        ),
        text.alias("text"),
    )
    is_widespread = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    status = F.when(is_widespread | F.col("is_placeholder"), EXAMPLE)
    status = status.when(F.col("n_owners") == 1, LIVE).otherwise(SHARED)

    with steps(docs.sparkSession, "secrets") as workspace:
        candidates = workspace.materialize(_extract_candidates(keyed_docs, rules))
        ownership = workspace.materialize(
            candidates.groupBy("secret_sha256").agg(
                F.count_distinct("owner").alias("n_owners"),
                F.count_distinct("repository").alias("n_repositories"),
            )
        )
        with_ownership = left_join_lookup(
            candidates, "secret_sha256", ownership, spread_by="key"
        )
        findings = materialize(
            _aggregate_findings(with_ownership.withColumn("status", status), rules)
        )
    return left_join_lookup(docs, key, findings).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def redact_secrets(
    scanned: DataFrame, *, marker: str = "[REDACTED]", text_column: str = "text"
) -> DataFrame:
    """Replace the findings from `scan_secrets` with `marker`, except those classified as examples.

    Overlapping findings share one marker. Texts with nothing to redact, or null, are unchanged.
    """
    spans_column = unique_id()
    chars_column = unique_id()
    text = column(text_column)
    has_spans = F.size(spans_column) > 0
    df = scanned.withColumn(
        spans_column, F.filter("secrets", lambda secret: secret.status != EXAMPLE)
    )
    df = df.withColumn(chars_column, F.when(has_spans, F.split(text, "")))
    # With starts and ends sorted independently, text between an end and the next start is kept.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(F.col(spans_column).end), 0).alias("start"),
        F.array_append(F.col(spans_column).start, F.size(chars_column)).alias("end"),
    )
    parts = F.transform(
        F.filter(gaps, lambda gap: gap.start <= gap.end),
        lambda gap: F.array_join(
            F.slice(chars_column, gap.start + 1, gap.end - gap.start), ""
        ),
    )
    redacted = F.when(has_spans, F.array_join(parts, marker)).otherwise(text)
    return df.withColumn(text_column, redacted).drop(spans_column, chars_column)


def _extract_candidates(
    keyed_docs: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row per candidate, with offsets from a running sum of match and gap lengths."""
    matches_by_rule = [
        F.struct(
            F.lit(rule_index).alias("kind"),
            F.lit(rule.pattern).alias("pattern"),
            F.lit(rule.group).alias("group"),
            F.lit(rule.min_length).alias("min_length"),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole"),
        )
        for rule_index, rule in enumerate(rules)
    ]
    matched = keyed_docs.select("*", F.inline(F.array(*matches_by_rule))).filter(
        "size(whole) > 0"
    )
    matches = F.arrays_zip(
        F.split("text", F.col("pattern")).alias("gap"),
        "whole",
        F.regexp_extract_all("text", "pattern", F.col("group")).alias("secret"),
    )
    partition_keys = ["key", "owner", "repository", "kind"]
    with_lengths = matched.select(
        *partition_keys, "min_length", F.posexplode(matches).alias("n", "hit")
    ).select(
        *partition_keys,
        "n",
        F.length("hit.gap").alias("gap"),
        F.length("hit.whole").alias("length"),
        F.sha2("hit.secret", 256).alias("secret_sha256"),
        F.col("hit.secret").rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        (F.length("hit.secret") >= F.col("min_length")).alias("is_candidate"),
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy(*partition_keys).orderBy("n")
    )
    with_offsets = (
        with_lengths.repartition(*partition_keys)
        .distinct()
        .withColumn("end", end.cast("int"))
    )
    return with_offsets.filter("is_candidate").selectExpr(
        *partition_keys,
        "`end` - length AS start",
        "`end`",
        "secret_sha256",
        "is_placeholder",
    )


def _aggregate_findings(
    classified: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    is_base = F.lit([rule.is_base for rule in rules])[F.col("kind")]
    finding = F.struct(
        "start",
        F.col("kind").alias("kind_number"),
        "end",
        F.lit([rule.name for rule in rules])[F.col("kind")].alias("kind"),
        *("status", "secret_sha256", "n_owners", "n_repositories"),
    )
    reported = classified.filter(is_base | (F.col("status") != EXAMPLE))
    return reported.groupBy("key").agg(
        F.sort_array(F.collect_set(finding)).alias("secrets")
    )
