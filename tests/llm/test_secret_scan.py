"""Tests for secret scanning and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import re

from tests.llm.corpus import collect_and_check_passthrough, make_documents_df
from tidegate.llm.queries import secret_report
from tidegate.llm.secret_scan import EXAMPLE, LIVE, SHARED, redact_secrets, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_SECRET_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
VENDOR_TOKEN = "ghp_" + "madeUp0123456789madeUp"


def base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            BASE_SECRET_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_report_matches_regex_reference(spark, tmp_path):
    texts = [
        None,
        "",
        f'😀é API_KEY" : "{HEX}" and 😀 {ACCESS_KEY}{HEX}',
        "token=secret = swallowed1 passwd=short Password=longenough",
        f"{HEX[1:]} {ACCESS_KEY[:15]} toKen=kelvinsign {HEX.upper()}",
        f"{HEX} " * 3000 + "filler " * 200_000 + "secret:attheveryend",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(secret_report(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, map(base_spans, texts), strict=True):
        assert row.spans == ",".join(spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind, *_ in BASE_SECRET_RULES
        )


def test_ownership_separates_examples_from_live_credentials(spark, no_broadcasts):
    example_snippet = f"password=fromthemanual {VENDOR_TOKEN}Doc"
    rows = [
        (n, f"guide {n} {example_snippet}", "en", f"owner{n % 3}") for n in range(5)
    ]
    rows += [(10 + n, f"app {n} {VENDOR_TOKEN}", "en", None) for n in range(6)]
    rows += [(20 + n, f"mirrored {ACCESS_KEY}", "en", f"owner{n}") for n in range(6)]
    rows += [(30, "token=xxxxxxxxxxxx")] * 2 + [(None, f"one {HEX}"), (None, "clean")]

    scanned_rows = collect_and_check_passthrough(
        scan_secrets(make_documents_df(spark, rows))
    )
    actual = {
        (
            row.text.split()[0],
            *((secret.kind, secret.status, *secret[-2:]) for secret in row.secrets),
        )
        for row in scanned_rows
    }
    assert len(scanned_rows) == len(rows)
    assert actual == {
        ("guide", ("assign", EXAMPLE, 3, 5)),
        ("app", ("vendor", LIVE, 1, 6)),
        ("mirrored", ("access", SHARED, 6, 1)),
        ("token=xxxxxxxxxxxx", ("assign", EXAMPLE, 1, 1)),
        ("one", ("hex", LIVE, 1, 1)),
        ("clean",),
    }


def test_redaction_merges_overlapping_spans_and_skips_examples(spark):
    expected = {
        f'😀 token = "{HEX}" then {ACCESS_KEY}': '😀 [REDACTED]" then [REDACTED]',
        f"secret={HEX}.{ACCESS_KEY}.tail é": "[REDACTED] é",
        "see https://admin:madeup99@host/": "see https[REDACTED]host/",
        "password=changeme123": "password=changeme123",
        None: None,
        "": "",
    }
    redacted_df = redact_secrets(
        scan_secrets(make_documents_df(spark, enumerate(expected)))
    )
    assert [
        row.text for row in sorted(collect_and_check_passthrough(redacted_df))
    ] == list(expected.values())


def test_handles_empty_input(spark):
    assert redact_secrets(scan_secrets(make_documents_df(spark, []))).collect() == []
