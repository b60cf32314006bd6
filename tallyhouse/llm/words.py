"""Split batches of UTF-8 texts into words, tracking each word's original offset."""

import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import flatten_bytes, lengths_to_offsets, split_bytes

_SPACE = ord(" ")


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Byte translation tables that map every separator to a space. Lowercasing only affects A-Z.
CASE_PRESERVING = _build_translation_table(string.whitespace, lower=False)
LOWER_CASED = _build_translation_table(string.whitespace, lower=True)
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower=True
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds the newline-terminated texts, with boundaries in ``text_offsets``. ``starts``
    holds each word's byte offset in ``data``. ``spaced`` holds the translated words, each followed
    by one space, with boundaries in ``offsets``. Text ``i`` contains the words from ``first[i]`` up
    to but excluding ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, offsets = flatten_bytes(texts)
        self.data = np.insert(data, offsets[1:], ord("\n"))
        self.text_offsets = offsets + np.arange(len(offsets))

        translated = np.frombuffer(
            self.data.tobytes().translate(translation_table), np.uint8
        )
        keep_mask = translated != _SPACE
        self.starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        keep_mask[ends] = True
        self.spaced = translated[keep_mask]
        self.offsets = lengths_to_offsets(ends - self.starts + 1)
        self.first = np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def array(self) -> pa.Array:
        """Return all words as an Arrow array, each with its trailing space."""
        return split_bytes(self.spaced, self.offsets)

    def normalised(self, text_index: int) -> str:
        """Return a text's words with a space on either side of each, one character per byte."""
        start, end = self.offsets[self.first[text_index : text_index + 2]]
        return " " + str(self.spaced[start:end], "latin-1")

    def words_before(self, text_index: int, space_positions: Sequence) -> np.ndarray:
        """Return the number of words before each given space position in :meth:`normalised`."""
        word_offsets = self.offsets[
            self.first[text_index] : self.first[text_index + 1] + 1
        ]
        return np.searchsorted(
            word_offsets, word_offsets[0] + np.asarray(space_positions, np.int64)
        )

    def located(
        self, text_index: int, word_spans: Iterable[Sequence[int]]
    ) -> list[list[int]]:
        """Extend each word span with its start and end character offsets in the original text."""
        text_start, text_end = self.text_offsets[text_index : text_index + 2]
        char_offsets = lengths_to_offsets(
            is_code_point_start(self.data[text_start:text_end])
        )
        word_spans = np.array(list(word_spans), np.int64).reshape(-1, 2)
        first_words, last_words = (self.first[text_index] + word_spans - [0, 1]).T
        byte_ends = (
            self.starts[last_words]
            + self.offsets[last_words + 1]
            - self.offsets[last_words]
            - 1
        )
        char_spans = char_offsets[
            np.column_stack([self.starts[first_words], byte_ends]) - text_start
        ]
        return np.hstack([word_spans, char_spans]).tolist()


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80
