"""Detect license statements using ordered signature rules.

Texts are normalised to lower-case alphanumeric tokens, so line breaks, comment markers and
punctuation do not affect matching. One Aho-Corasick automaton searches for the keywords of all
signatures, and only the regular expressions whose keyword is found are evaluated.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.columns import utf8
from tallyhouse.llm.license_signatures import Signature, default_signatures
from tallyhouse.llm.words import ALPHANUMERIC, Words

_OUTPUT_SCHEMA = """n_words long, detections array<struct<
    label: string, kind: string, confidence: double, suppressed: boolean,
    start_word: long, end_word: long, start_char: long, end_char: long>>"""


def with_licenses(
    docs: DataFrame,
    text_column: str = "text",
    signatures: Sequence[Signature] | None = None,
) -> DataFrame:
    """Add columns describing the license statements detected in each document's full text.

    ``detections`` lists every match in text order, with zero-based, end-exclusive word and
    character offsets into the original text. A match nested in a longer one is ``suppressed``,
    e.g. ``CC BY`` in ``CC BY-NC``. Remaining overlaps are resolved by highest confidence, then
    signature order, then earliest position. ``licenses`` holds the sorted unsuppressed labels and
    ``score`` their highest confidence. ``n_words`` is the text's word count.

    If nothing matches, as with null and empty texts, the lists are empty and the score is 0. Each
    row is scanned independently.
    """
    scanner = partial(_Scanner, signatures or default_signatures())
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return with_computed_columns(
        docs, [utf8(text_column)], _OUTPUT_SCHEMA, scanner
    ).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)),
        }
    )


class _Match(NamedTuple):
    """The offsets of the spaces before and after a match, and the index of its signature."""

    start: int
    end: int
    rule: int


class _Scanner:
    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{_utf8_as_latin1(s.pattern)})(?= )") for s in signatures
        ]
        rules_by_keyword = defaultdict(list)
        for rule, signature in enumerate(signatures):
            rules_by_keyword[f" {_utf8_as_latin1(signature.keyword)}"].append(rule)
        self._keywords = ahocorasick.Automaton()
        for keyword, rules in rules_by_keyword.items():
            self._keywords.add_word(keyword, tuple(rules))
        self._keywords.make_automaton()

    def __call__(self, texts: pa.Array) -> dict[str, Sequence]:
        words = Words(texts, ALPHANUMERIC)
        detections = [self._detect(words, text_idx) for text_idx in range(len(texts))]
        return {"n_words": words.counts, "detections": detections}

    def _detect(self, words: Words, text_idx: int) -> list[tuple]:
        normalised = words.normalised(text_idx)
        candidate_rules = {rules for _, rules in self._keywords.iter(normalised)}
        matches = sorted(
            _Match(*regex_match.span(), rule)
            for rules in candidate_rules
            for rule in rules
            for regex_match in self._patterns[rule].finditer(normalised)
        )
        if not matches:
            return []
        selected = self._by_priority(_drop_nested_matches(matches), len(normalised))
        spans = words.located(
            text_idx, words.words_before(text_idx, [m[:2] for m in matches])
        )
        signatures = [self._signatures[match.rule] for match in matches]
        return [
            (
                signature.label,
                signature.kind,
                signature.confidence,
                match not in selected,
                *span,
            )
            for match, signature, span in zip(matches, signatures, spans)
        ]

    def _by_priority(self, matches: list[_Match], text_length: int) -> set[_Match]:
        """Greedily select non-overlapping matches, highest confidence first."""
        covered, selected = bytearray(text_length), set()
        for match in sorted(
            matches, key=lambda m: (-self._signatures[m.rule].confidence, m.rule)
        ):
            if not any(covered[match.start : match.end]):
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.add(match)
        return selected


def _drop_nested_matches(matches: list[_Match]) -> list[_Match]:
    """Return the matches not contained in a longer match, in text order."""
    result = []
    for match in sorted(matches, key=lambda m: (m.start, -m.end)):
        if not result or match.end > result[-1].end or match[:2] == result[-1][:2]:
            result.append(match)
    return result


def _utf8_as_latin1(text: str) -> str:
    return text.encode().decode("latin-1")
