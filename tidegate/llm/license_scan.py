"""Detect licenses by matching text against marked-up templates, word by word.

Matching ignores ASCII case, punctuation and line breaks. The markup follows SPDX license templates:

* `<<beginOptional>>...<<endOptional>>`, or `[[...]]`: an optional region, which can be nested.
* `<<var;words="1-12">>`: a replaceable region of that many words, by default up to 20.
* `<<var;match="license|licence">>`: one of these words. Any other `match` is treated as free text.

All other text is mandatory. Each template is compiled into a word-level automaton, which runs only
where a single Aho-Corasick pass has found its anchor, the longest mandatory phrase.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegate.llm.batches import map_values
from tidegate.llm.frames import text_or_empty
from tidegate.llm.license_templates import TEMPLATES, LicenseTemplate

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ")
    for byte in range(256)
)
_MARKUP_PATTERN = re.compile(r"(<<.*?>>|\[\[|\]\])", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(r'(\w+)="(.*?)"(?=;|>>)', re.DOTALL)
_CHOICE_PATTERN = re.compile(r"[A-Za-z0-9]+(\|[A-Za-z0-9]+)*")
_DEFAULT_WORD_RANGE = "0-20"

_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "label": pa.string(),
        "is_base": pa.bool_(),
    }
)
_RESULT_SCHEMA = """
    n_words long,
    licenses array<struct<first_word: long, n_words: long, label: string, is_base: boolean>>,
    license_share double
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `keep` columns, `n_words`, `licenses` and `license_share`. No shuffle.

    `licenses` lists all matches ordered by zero-based `first_word`, with `n_words`, `label` and
    `is_base`. Matching is leftmost-longest, and matches of different templates may overlap.
    `license_share` is the fraction of words covered by a match, close to 1 for a license file.

    Null or empty text yields no words, no licenses and a share of 0. Rows are scanned
    independently, so duplicates are preserved and empty input produces empty output.
    """
    scanner = LicenseScanner(templates)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        n_words, matches, shares = zip(
            *map(scanner.scan, texts.to_pylist()), strict=True
        )
        return [
            pa.array(n_words),
            pa.array(matches, pa.list_(_MATCH_TYPE)),
            pa.array(shares),
        ]

    return map_values(
        docs, text_or_empty(text_column), scan_batch, _RESULT_SCHEMA, keep
    )


def tokenize_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """A template compiled to a bit-parallel NFA. State bit i means that i steps have matched."""

    def __init__(self, markup: str):
        self.n_steps = 0
        self._steps_of: dict[bytes, int] = {}
        self._free_steps = 0
        self._skips: list[tuple[int, int]] = []
        self.anchor: list[bytes] = []
        self._steps_before_anchor = 0

        optional_starts: list[int] = []
        for segment in _MARKUP_PATTERN.split(markup):
            if segment == "[[" or segment.startswith("<<beginOptional"):
                optional_starts.append(self.n_steps)
            elif segment in ("]]", "<<endOptional>>"):
                if not optional_starts:
                    raise ValueError(
                        f"an optional region ends before it begins: {markup!r}"
                    )
                self._skips.append((1 << optional_starts.pop(), 1 << self.n_steps))
            elif segment.startswith("<<"):
                self._add_replaceable(dict(_ATTRIBUTE_PATTERN.findall(segment)))
            else:
                self._add_wording(
                    tokenize_words(segment), is_mandatory=not optional_starts
                )
        if optional_starts or not self.anchor:
            raise ValueError(
                f"a template needs closed regions and mandatory wording: {markup!r}"
            )

    def match_around(
        self, words: list[bytes], anchor_start: int
    ) -> tuple[int, int] | None:
        """Return the (start, end) of the leftmost-longest match covering the anchor, or None."""
        for start in range(
            max(anchor_start - self._steps_before_anchor, 0), anchor_start + 1
        ):
            end = self._longest_match(words, start)
            if end >= anchor_start + len(self.anchor):
                return start, end
        return None

    def _longest_match(self, words: list[bytes], start: int) -> int:
        state, end = self._with_skips(1), -1
        for pos in range(start, len(words)):
            transition_mask = self._steps_of.get(words[pos], 0) | self._free_steps
            if not state & transition_mask:
                break
            state = self._with_skips((state & transition_mask) << 1)
            if state >> self.n_steps:
                end = pos + 1
        return end

    def _with_skips(self, state: int) -> int:
        """Return the epsilon closure. Skips are sorted by target, so one pass resolves chains."""
        for source_mask, target_bit in self._skips:
            if state & source_mask:
                state |= target_bit
        return state

    def _add_wording(self, words: list[bytes], is_mandatory: bool) -> None:
        if is_mandatory and sum(map(len, words)) >= sum(map(len, self.anchor)):
            self.anchor, self._steps_before_anchor = words, self.n_steps
        for word in words:
            self._add_step([word])

    def _add_step(self, choices: list[bytes]) -> None:
        for word in choices:
            self._steps_of[word] = self._steps_of.get(word, 0) | 1 << self.n_steps
        self.n_steps += 1

    def _add_replaceable(self, attributes: dict[str, str]) -> None:
        if _CHOICE_PATTERN.fullmatch(attributes.get("match", "")):
            self._add_step(tokenize_words(attributes["match"]))
            return
        min_words, max_words = map(
            int, attributes.get("words", _DEFAULT_WORD_RANGE).split("-")
        )
        start_bit = 1 << self.n_steps
        end_bit = 1 << self.n_steps + max_words
        self._free_steps |= end_bit - start_bit
        self._skips.append((end_bit - (start_bit << min_words), end_bit))
        self.n_steps += max_words


class LicenseScanner:
    """Matches text against all templates, prefiltering with an Aho-Corasick index of anchors."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._by_anchor: dict[str, list[tuple[LicenseTemplate, TemplateAutomaton]]] = (
            defaultdict(list)
        )
        for template in templates:
            automaton = TemplateAutomaton(template.markup)
            self._by_anchor[_join_with_padding(automaton.anchor)].append(
                (template, automaton)
            )
        self._anchors = ahocorasick.Automaton()
        for anchor in self._by_anchor:
            self._anchors.add_word(anchor, anchor)
        self._anchors.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, str, bool]], float]:
        """Return the word count, the matches and the fraction of words that they cover."""
        words = tokenize_words(text)
        matches = sorted(set(self._matches(words))) if self._by_anchor else []
        n_covered = max_end = 0
        for start, length, *_ in matches:
            n_covered += max(start + length - max(start, max_end), 0)
            max_end = max(max_end, start + length)
        return len(words), matches, n_covered / max(len(words), 1)

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, str, bool]]:
        padded_text = _join_with_padding(words)
        prev_end = 0
        n_spaces = 0
        for anchor_end, anchor in self._anchors.iter(padded_text):
            n_spaces = n_spaces + padded_text.count(" ", prev_end, anchor_end)
            prev_end = anchor_end
            for template, automaton in self._by_anchor[anchor]:
                if span := automaton.match_around(
                    words, n_spaces - len(automaton.anchor)
                ):
                    yield span[0], span[1] - span[0], template.label, template.is_base


def _join_with_padding(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "
