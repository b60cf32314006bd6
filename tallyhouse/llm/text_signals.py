"""Compute per-document text statistics used as signals by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    factorize,
    lengths_to_offsets,
    split_bytes,
    with_computed_columns,
)
from tallyhouse.llm.columns import utf8
from tallyhouse.llm.words import CASE_PRESERVING, Words, is_code_point_start

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a run of eight that occurs more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before",
    "n_letterless_words": "words made only of ASCII digits and marks",
    "n_insults": "words that are common English insults",
    "n_letters": "ASCII letters",
    "n_capitals": "ASCII capitals",
    "n_marks": "ASCII punctuation marks",
    "n_exclamations": "exclamation marks",
}

_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_letters": string.ascii_letters,
    "n_capitals": string.ascii_uppercase,
    "n_marks": string.punctuation,
    "n_exclamations": "!",
}

_INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb idiot imbecile jerk loser moron pathetic "
    "scum stupid trash worthless"
)
_WORD_PATTERNS = {
    "n_letterless_words": r"^[[:digit:][:punct:]]+ $",
    "n_insults": rf"(?i)^[[:punct:]]*({_INSULTS.replace(' ', '|')})s?[[:punct:]]* $",
}


def with_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts in :data:`SIGNALS`, computed over the full text. Null texts get all zeros."""
    output_schema = ", ".join(f"{name} long" for name in SIGNALS)
    return with_computed_columns(
        docs, [utf8(text_column)], output_schema, lambda: _count_signals
    )


def _count_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts, CASE_PRESERVING)
    return _character_signals(words) | _word_signals(words) | _line_signals(words)


def _character_signals(words: Words) -> dict[str, np.ndarray]:
    text_lengths = np.diff(words.text_offsets)
    bin_indices = (
        np.repeat(np.arange(len(text_lengths)) * 256, text_lengths) + words.data
    )
    histograms = np.bincount(bin_indices, minlength=len(text_lengths) * 256).reshape(
        -1, 256
    )
    is_word_char = is_code_point_start(np.arange(256))
    is_word_char[list(string.whitespace.encode())] = False
    char_classes = {
        name: list(members.encode()) for name, members in _CHARACTERS.items()
    }
    char_classes["word_chars"] = is_word_char
    return {
        name: histograms[:, members].sum(axis=1)
        for name, members in char_classes.items()
    }


def _word_signals(words: Words) -> dict[str, np.ndarray]:
    encoded = words.array().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    term_ids = factorize(text_indices * len(word_ids) + word_ids)

    masks = {
        name: pc.match_substring_regex(encoded.dictionary, pattern).to_numpy(False)[
            word_ids
        ]
        for name, pattern in _WORD_PATTERNS.items()
    }
    masks["n_distinct_words"] = _is_first_occurrence(term_ids)
    masks["n_stutters"] = np.diff(term_ids, prepend=-1) == 0
    masks["n_repeat_words"] = _in_repeated_8gram(term_ids)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, text_indices, np.bincount(term_ids)[term_ids])
    counts = {
        name: np.diff(lengths_to_offsets(mask)[words.first])
        for name, mask in masks.items()
    }
    return counts | {"n_words": words.counts, "n_top_word": top_word_counts}


def _line_signals(words: Words) -> dict[str, np.ndarray]:
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    first_lines = np.searchsorted(line_offsets, words.text_offsets)
    text_indices = np.repeat(np.arange(len(first_lines) - 1), np.diff(first_lines))
    line_ids = factorize(
        text_indices * len(text_indices)
        + factorize(split_bytes(words.data, line_offsets))
    )
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    masks = {
        "n_lines": has_word,
        "n_dup_lines": has_word & ~_is_first_occurrence(line_ids),
    }
    return {
        name: np.diff(lengths_to_offsets(mask)[first_lines])
        for name, mask in masks.items()
    }


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask of first occurrences. IDs must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_8gram(term_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated 8-gram.

    N-gram IDs are built by prefix doubling. Texts never share a term ID, so an n-gram that spans
    two texts is always unique.
    """
    ngram_ids = term_ids
    for shift in (1, 2, 4):
        ngram_ids = factorize(ngram_ids[:-shift] * len(term_ids) + ngram_ids[shift:])
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(term_ids), bool)
    for offset in range(8):
        is_covered[starts + offset] = True
    return is_covered
