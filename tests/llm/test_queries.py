"""Test the digests and totals that queries derive from operator output on a synthetic corpus."""

import random
import zlib
from hashlib import sha256

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_hexdigest

from tallyhouse.llm import queries
from tallyhouse.llm.vocabularies import vocabulary_file
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal

PASSAGE = generate_text(random.Random(1), 60)
TEXTS = [None, "", "Two wörds", PASSAGE, f"-- {PASSAGE}"]
ENCODED_TEXTS = [(text or "").encode() for text in TEXTS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, enumerate(TEXTS)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def test_token_digests(spark, folder):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(queries.BPE_FILE)))
    expected = []
    for doc_id, text in enumerate(TEXTS):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *[sha256(s.encode()).hexdigest() for s in digest_inputs],
            )
        )
    assert_rows_equal(queries.token_digests(spark, folder), expected)


def test_repeated_passages(spark, folder):
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduplicated),
            int(deduplicated != text),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (text, deduplicated) in enumerate(
            zip(ENCODED_TEXTS, [*ENCODED_TEXTS[:3], b"", b"-- "])
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_shard_assignments(spark, folder):
    assignments_df = queries.shard_assignments(spark, folder)
    assert assignments_df.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    assert_rows_equal(
        assignments_df.drop("shard"),
        [
            (n, len(text) + 1, zlib.crc32(text), "rows", 0, None)
            for n, text in enumerate(ENCODED_TEXTS)
        ],
    )


def test_near_duplicates(spark, folder):
    result_df = queries.near_duplicates(spark, folder).filter("doc_id < 3")
    short_text_hash = xxh64_hexdigest("two wörds".encode(), 42)
    assert_rows_equal(
        result_df, [(0, "0" * 16, 0), (1, "0" * 16, 0), (2, short_text_hash, 2)]
    )
