"""License signatures and a parser for the bundled signature table."""

import re
from dataclasses import dataclass
from importlib.resources import files

# Confidence score for each kind of signature, also used as its priority when matches overlap.
CONFIDENCE = {
    "tag": 1.0,
    "wording": 0.95,
    "address": 0.9,
    "versioned": 0.85,
    "name": 0.7,
    "phrase": 0.6,
    "claim": 0.4,
}

_SHORTHANDS = {
    "license": "licen[cs]e",
    " ... ": "(?: [^ ]+){0,12}? ",
    "{v}": " ?(?:version |ver |v ?)?",
    "{later}": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "{fsf}": "(?: as published by the free software foundation)?(?: either)?",
    "{edition}": "(?: [1-4] [05])?",
}


@dataclass(frozen=True)
class Signature:
    """A regular expression over lower-case words separated by single spaces.

    It matches whole words only. Every match must contain ``keyword`` at the start of a word.
    """

    label: str
    kind: str
    confidence: float
    keyword: str
    pattern: str


def default_signatures() -> list[Signature]:
    """Load the signatures from ``license_signatures.txt``, which also documents the format."""
    resource = files(__package__).joinpath("license_signatures.txt")
    return parse_signatures(resource.read_text("utf-8"))


def parse_signatures(table: str) -> list[Signature]:
    """Parse a signature table, preserving its order."""
    signatures, kind = [], None
    for line in table.splitlines():
        if header := re.fullmatch(r"\[(\w+)]", line):
            kind = header[1]
        elif line and not line.startswith("#"):
            match = re.fullmatch(r"(\S+) +(.*)<([^<>]+)>(.*)", line)
            if not match or kind not in CONFIDENCE:
                raise ValueError(
                    f"A signature needs a known kind, a label and a keyword: {line}"
                )
            label, prefix, keyword, suffix = match.groups()
            pattern = _expand_shorthands(prefix) + keyword + _expand_shorthands(suffix)
            signatures.append(
                Signature(label, kind, CONFIDENCE[kind], keyword, pattern)
            )
    return signatures


def _expand_shorthands(pattern: str) -> str:
    for shorthand, expansion in _SHORTHANDS.items():
        pattern = pattern.replace(shorthand, expansion)
    return pattern
