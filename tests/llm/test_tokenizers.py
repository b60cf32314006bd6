"""Compare token IDs and counts with the reference tokenizer libraries."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tallyhouse.llm import bpe
from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.queries import BPE_FILE, PIECES_FILE
from tallyhouse.llm.token_counts import UnigramCounter, with_token_counts
from tallyhouse.llm.vocabularies import vocabulary_file
from tests.llm.corpus import (
    collect_and_check_columns,
    create_documents_df,
    make_edge_case_rows,
    load_sample_texts,
)
from tests.support import create_df

# Appending these bytes to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def rows(sample_dir):
    rng = random.Random(1)
    fragments = [*"aaab   \n\t'sΣİé́  \x1c\x85!.12中😀▁", "'ll", "<|endoftext|>", "<|"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
    ]
    return make_edge_case_rows(
        [*load_sample_texts(sample_dir, 60), *random_texts, "very long text, " * 80_000]
    )


@pytest.mark.parametrize("name", [BPE_FILE, "byte_bpe_50k.json"])
def test_bpe_round_trip_matches_tokenizers_library(spark, rows, name):
    reference = Tokenizer.from_file(str(vocabulary_file(name)))
    docs_df = create_documents_df(spark, rows).withColumn("ids", F.lit("replaced"))
    actual = collect_and_check_columns(bpe.round_trip(docs_df, vocabulary_file(name)))
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert row.n_tokens == len(row.ids)


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(spark):
    path = vocabulary_file("byte_bpe_50k.json")
    ids = Tokenizer.from_file(str(path)).encode("a😀").ids
    cases = [(None, ""), ([], ""), ([None, -1, *ids, 10**12], "a😀"), (ids[:-1], "a�")]
    for row in bpe.decode(
        create_df(spark, "ids array<long>, expected string", cases), path
    ).collect():
        assert row.decoded == row.expected


@pytest.mark.parametrize("in_training_order", [True, False])
def test_batched_merges_match_sequential_bpe(in_training_order):
    rng = random.Random(3)
    for _ in range(30):
        vocab, merges = {"a": 0, "b": 1}, []
        while len(merges) < 12:
            if (pair := tuple(rng.choices(list(vocab)[:6], k=2))) not in merges:
                merges.append(pair)
                vocab.setdefault("".join(pair), len(vocab))
        if not in_training_order:
            rng.shuffle(merges)
        words = ["".join(rng.choices("aab", k=rng.randint(1, 25))) for _ in range(50)]
        merge_table = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )
        symbols = np.array([vocab[letter] for letter in "".join(words)])
        tokens, counts = merge_table.merge(
            symbols, np.array([len(word) for word in words])
        )
        expected = [
            [token.id for token in models.BPE(vocab, merges).tokenize(word)]
            for word in words
        ]
        assert [
            word_tokens.tolist()
            for word_tokens in np.split(tokens, np.cumsum(counts)[:-1])
        ] == expected


def test_codec_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(vocabulary_file("byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across spaces"):
        bpe.Codec(tmp_path / "other.json")


def test_token_counts_match_tokenizers_unigram_model(spark, rows):
    processor = SentencePieceProcessor(model_file=str(vocabulary_file(PIECES_FILE)))
    vocab = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    reference = Tokenizer(models.Unigram(vocab, processor.unk_id(), byte_fallback=True))
    docs_df = create_documents_df(spark, rows).withColumn("n_tokens", F.lit("replaced"))
    actual = collect_and_check_columns(
        with_token_counts(docs_df, vocabulary_file(PIECES_FILE))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.n_tokens == len(
            reference.encode(processor.normalize(row.text or "")).ids
        )


def build_unigram_model(scores):
    """Serialize a synthetic SentencePiece unigram model with an unknown piece and no byte pieces."""
    entries = [("<unk>", 0, 2), *[(piece, score, 1) for piece, score in scores.items()]]
    fields = [
        b"\n%c%s\x15%s\x18%c"
        % (
            len(piece.encode()),
            piece.encode(),
            np.float32(score).tobytes(),
            piece_type,
        )
        for piece, score, piece_type in entries
    ]
    return (
        b"".join(b"\n%c%s" % (len(field), field) for field in fields)
        + UNIGRAM_TRAINER_SPEC
    )


def test_counts_match_sentencepiece_for_ties_and_consecutive_unknowns():
    rng = random.Random(4)
    for trial in range(60):
        alphabet = "ab▁" if trial % 2 else "ab"
        pieces = {
            rng.choice("ab▁x") + "".join(rng.choices(alphabet, k=n % 4))
            for n in range(24)
        }
        # Keep scores nearly proportional to piece length so that ties are common.
        model = build_unigram_model(
            {piece: -len(piece) - (rng.random() < 0.2) for piece in sorted(pieces)}
        )
        counter = UnigramCounter(model)
        reference = SentencePieceProcessor(model_proto=model)
        for _ in range(60):
            text = "".join(rng.choices("aaabbb xé", k=rng.randrange(25)))
            assert counter.count(text) == len(reference.encode(text))


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert with_token_counts(docs_df, vocabulary_file(PIECES_FILE)).collect() == []
    assert bpe.encode(docs_df, vocabulary_file(BPE_FILE)).collect() == []
