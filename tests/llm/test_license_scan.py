from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_and_check_passthrough,
    make_documents_df,
)
from tidegate.llm.license_scan import LicenseScanner, scan_licenses
from tidegate.llm.license_templates import TEMPLATES, LicenseTemplate
from tidegate.llm.queries import license_report

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
SCANNER = LicenseScanner(TEMPLATES)


def labels(text, scanner=SCANNER):
    return {label for _, _, label, _ in scanner.scan(text)[1]}


def render_template(markup, with_optional):
    text = re.sub(r'<<var;match="(\w+).*?>>', r"\1", markup)
    text = re.sub(r"<<var.*?>>", "Made-Up Widgets Ltd.", text)
    while "[[" in text:
        text = re.sub(r"\[\[([^\[\]]*)\]\]", r" \1 " if with_optional else " ", text)
    return text


@pytest.mark.parametrize("with_optional", [True, False])
def test_each_template_matches_its_rendered_text(with_optional):
    for template in TEMPLATES:
        assert template.label in labels(
            f"Before. {render_template(template.markup, with_optional)} After"
        )


def test_required_text_must_match_exactly():
    mit = render_template(
        next(template.markup for template in TEMPLATES if template.label == "mit"),
        False,
    )
    assert labels(mit.upper().replace("\n", "\n * ")) == {"mit"}
    assert labels(mit.replace("is hereby granted", "is not hereby granted")) == set()
    assert labels(mit.replace("sell", "")) == set()
    assert labels(mit.replace("Widgets", "very " * 12)) == set()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("abcde"), max_size=14))
def test_automaton_matches_equivalent_regex(words):
    markup = 'a <<beginOptional>>b [[c]]<<endOptional>> <<var;words="0-2">> d <<var;match="a|e">>'
    expected = re.search("a(bc?)?.{0,2}d[ae]", "".join(words))
    assert bool(
        labels(" ".join(words), LicenseScanner([LicenseTemplate("x", markup)]))
    ) == bool(expected)


@pytest.mark.parametrize("markup", ["[[all optional]]", "open [[end", "stray]] end"])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        LicenseScanner([LicenseTemplate("x", markup)])


def test_license_report_matches_naive_phrase_search(spark, tmp_path):
    texts = [
        None,
        "",
        "CC-BY cc_by cc\xa0by acc by cc bye All  Rights\nRESERVED",
        "cc cc by by général public license GENERAL;PUBLIC;LICENSE 😀 İ",
        "filler " * 300_000 + "Released under the MIT License. CC BY-NC 4.0",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(license_report(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            i: label
            for phrase, label in PHRASES.items()
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + len(phrase.split())] == phrase.split()
        }
        span = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *span,
            ",".join(sorted({*matches.values()})),
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(matches)
    assert rows[-1].labels == "cc-by,cc-by-nc-4.0,mit"


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_documents_df(spark, [(None, "All rights reserved.")] * 2)
    actual = collect_and_check_passthrough(
        scan_licenses(docs, keep=["doc_id", *CONFLICTING_COLUMNS])
    )
    expected = [(0, 3, "reserved", True)], 1
    assert [(row.licenses, row.license_share) for row in actual] == [expected] * 2
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
