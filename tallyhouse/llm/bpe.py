"""Byte-level BPE encoding and decoding of text columns, using a ``tokenizer.json`` file.

Texts are split into chunks at boundaries that no token can span, and each distinct chunk is encoded
once. Uncached chunks are split into words by the tokenizer's own normaliser and pre-tokenizer, so
their Unicode tables apply. :class:`~tallyhouse.llm.merges.MergeTable` then applies the BPE merges.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    split_bytes,
    with_computed_columns,
)
from tallyhouse.llm.columns import utf8
from tallyhouse.llm.merges import MergeTable

_ENCODED = "ids array<int>, n_tokens long"
_DECODED = "decoded string"

_CACHED_CHUNKS = 500_000
_LONGEST_CACHED_CHUNK = 48

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]
)

# Used to check that chunking does not change the pre-tokenizer's output.
_PROBE_TEXT = "It's a  b, (c) 12 345\n d\t e! É f "


def encode(
    docs_df: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text, adding the token ``ids`` and their count, ``n_tokens``.

    No truncation or padding is applied and no special tokens are inserted, but special tokens in
    the text map to their own ids. Null and empty texts have no ids. Rows are encoded independently.
    """
    codec = Codec(tokenizer_file)
    return with_computed_columns(
        docs_df, [utf8(text_column)], _ENCODED, lambda: codec.encode
    )


def decode(
    df: DataFrame, tokenizer_file: str | Path, ids_column: str = "ids"
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into a ``decoded`` column.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, a null array decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = Codec(tokenizer_file)
    ids = F.coalesce(F.col(ids_column).cast("array<long>"), F.array())
    return with_computed_columns(df, [ids], _DECODED, lambda: codec.decode)


def round_trip(
    docs_df: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to show the text a model will receive."""
    codec = Codec(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> dict[str, Sequence]:
        encoded = codec.encode(texts)
        return encoded | codec.decode(encoded["ids"])

    return with_computed_columns(
        docs_df,
        [utf8(text_column)],
        f"{_ENCODED}, {_DECODED}",
        lambda: encode_and_decode,
    )


class Codec:
    """Encoder and decoder for one tokenizer. Raises ``ValueError`` for unsupported configs."""

    def __init__(self, tokenizer_file: str | Path):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._check(config)

        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]
        )
        self._inner, self._final = np.zeros((2, ord(max(_CHAR_TO_BYTE)) + 1), np.int64)
        for char in _CHAR_TO_BYTE:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        self._joiner = b"" if config["decoder"] else b" "
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._special).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> dict[str, Sequence]:
        """Encode UTF-8 texts, returning ``ids`` and ``n_tokens``."""
        chunks, chunk_offsets = _split_before_spaces(texts)
        chunks = chunks.dictionary_encode()
        packed_ids = pa.array(
            self._packed_ids(chunks.dictionary.to_pylist()), pa.large_binary()
        )
        data, byte_offsets = flatten_bytes(packed_ids.take(chunks.indices))
        token_offsets = byte_offsets[chunk_offsets] // 4
        ids = pa.ListArray.from_arrays(
            pa.array(token_offsets, pa.int32()), data.view(np.int32)
        )
        return {"ids": ids, "n_tokens": np.diff(token_offsets)}

    def decode(self, id_lists: pa.Array) -> dict[str, Sequence]:
        """Decode lists of token ids, returning the texts as ``decoded``."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
        valid_tokens = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(valid_tokens, pa.scalar(self._joiner, pa.large_binary()))
        return {
            "decoded": [text.decode(errors="replace") for text in texts.to_pylist()]
        }

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        """Return each chunk's token ids as packed int32 bytes, caching short chunks."""
        if len(self._cache) > _CACHED_CHUNKS:
            self._cache.clear()
        packed_ids = list(map(self._cache.get, chunks))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            cache_misses, self._encode_chunks([chunks[index] for index in cache_misses])
        ):
            packed_ids[index] = ids
            if len(chunks[index]) <= _LONGEST_CACHED_CHUNK:
                self._cache[chunks[index]] = ids
        return packed_ids

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        words, word_offsets, special_ids = [], [0], {}
        for chunk in chunks:
            for part in self._special_pattern.split(chunk.decode(errors="replace")):
                if part in self._special:
                    # Add a one-character placeholder; the special token's id replaces it below.
                    special_ids[len(words)] = self._special[part]
                    words.append("!")
                else:
                    words += self._words(part)
            word_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._inner[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        tokens, counts = self._merges.merge(symbols, lengths)
        packed_ids = tokens.astype(np.int32).tobytes()
        byte_offsets = 4 * lengths_to_offsets(counts)[word_offsets]
        return (packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist()))

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _check(self, config: dict) -> None:
        model = config["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("The tokenizer is not a byte-level BPE.")
        model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        token_flags = ("single_word", "lstrip", "rstrip", "normalized")
        unsupported = [option for option in model_options if model.get(option)]
        unsupported += [
            flag for flag in token_flags if any(t[flag] for t in config["added_tokens"])
        ]
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            unsupported.append("its decoder")
        chunks = _split_before_spaces(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if [word for c in chunks for word in self._words(c.decode())] != self._words(
            _PROBE_TEXT
        ):
            unsupported.append("words that reach across spaces")
        if unsupported:
            raise ValueError(f"Not supported in a tokenizer: {', '.join(unsupported)}.")


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before spaces that follow non-whitespace; return chunks and per-text chunk offsets."""
    data, text_offsets = flatten_bytes(texts)
    space_indices = np.flatnonzero(data[1:] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = ~_MAY_END_WHITE_SPACE[data[space_indices - 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
