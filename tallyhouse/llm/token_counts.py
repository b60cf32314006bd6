"""Count tokens under a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi recurrence then needs
no backpointers: each position stores only the score and token count of its best path.
"""

import math
import re
from functools import partial
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.columns import utf8

# SentencePiece's space marker, and the unknown-character penalty applied to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{_SPACE}*+[^{_SPACE}]++|{_SPACE}++")

_CACHED_WORDS, _LONGEST_CACHED_WORD = 500_000, 40


def with_token_counts(
    docs: DataFrame, model_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the best segmentation of each full text.

    ``model_file`` is a SentencePiece model that provides the normalization rules, pieces and
    scores. It is always interpreted as a unigram model, even if it was trained as BPE.

    Behavior matches the Unigram model in the ``tokenizers`` library. Scores are summed in double
    precision, and ties go to the segmentation with the longer last piece. An out-of-vocabulary
    character counts as one token per UTF-8 byte if the model has byte fallback; otherwise a run of
    them counts as one token. Null and empty texts have 0 tokens, no BOS or EOS token is added, and
    each row is counted independently.
    """
    counter_factory = partial(UnigramCounter, Path(model_file).read_bytes())
    return with_computed_columns(
        docs, [utf8(text_column)], "n_tokens long", counter_factory
    )


class UnigramCounter(dict):
    """Counts tokens for one model. The underlying dict caches the counts of short words."""

    def __init__(self, model: bytes):
        super().__init__()
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_token_checks)
        }
        self._has_bytes = any(map(processor.is_byte, range(len(processor))))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        # If no token can span a word boundary, words can be counted independently.
        self._by_word = _SPACE in scores and not any(
            _SPACE in p.lstrip(_SPACE) for p in scores
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> dict[str, list[int]]:
        return {
            "n_tokens": [
                self.count(t.decode(errors="replace")) for t in texts.to_pylist()
            ]
        }

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        text = self._model.normalize(text)
        return sum(
            map(self.__getitem__, _WORD.findall(text) if self._by_word else [text])
        )

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word)
        if len(word) <= _LONGEST_CACHED_WORD:
            if len(self) == _CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, longest first, so a strict comparison breaks ties.
        Entry ``i`` covers the text through character ``i``; entry -1 is the empty prefix.
        """
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown(text)], key=lambda match: match[0]
            )
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score, num_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                best_scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[len(text) - 1]

    def _unknown(self, text: str) -> list[tuple]:
        """Return matches for unknown characters, with a token count of None if runs are fused."""
        return [
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._has_bytes else None,
                ),
            )
            for index, character in enumerate(text)
            if character not in self._alphabet
        ]
