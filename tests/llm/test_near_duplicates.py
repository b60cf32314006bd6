"""Test SimHash clustering against a brute-force all-pairs fingerprint comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import hamming
from tallyhouse.llm.golay import golay_buckets, nearby_codewords, with_fuzzy_keys
from tallyhouse.llm.graph import find_roots
from tallyhouse.llm.line_dedup import pigeonhole_buckets
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyhouse.sources.folders import Scratch
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df


def fingerprint(text):
    words = corpus.split_on_whitespace(corpus.ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    return corpus.bitwise_majority(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def flip_random_bits(rng, bits, count, positions=range(64)):
    return bits ^ sum(1 << bit for bit in rng.sample(positions, count))


def within_four_bits(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 4


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [corpus.generate_text(rng, length) for length in (300, 300, 150, 3, 4, 5)]
    near_duplicates = [
        corpus.replace_random_word(rng, rng.choice(texts[:3])) for _ in range(60)
    ]
    return corpus.make_edge_case_rows(
        [*texts, *near_duplicates, texts[2].upper(), "long text " * 20_000]
    )


def expected_ids(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = corpus.brute_force_components(fingerprints, within_four_bits)
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    group_ids = [
        min((i for i, other in docs_with_ids if other in groups[fp]), default=None)
        for fp in fingerprints
    ]
    return [
        (doc_id, to_signed_int64(fp), group_id)
        for (doc_id, _), fp, group_id in zip(rows, fingerprints, group_ids)
    ]


def test_groups_match_brute_force(spark, rows):
    assert_rows_equal(
        near_duplicate_groups(corpus.create_documents_df(spark, rows)),
        expected_ids(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduplicated = corpus.collect_and_check_columns(
        drop_near_duplicates(corpus.create_documents_df(spark, rows))
    )
    representatives = {
        (doc_id, fp)
        for doc_id, fp, group_id in expected_ids(rows)
        if doc_id == group_id
    }
    assert_rows_equal(
        [(row.doc_id, to_signed_int64(fingerprint(row.text))) for row in deduplicated],
        representatives,
    )
    assert len(deduplicated) < len(rows) - 20


def test_fuzzy_keys_are_codewords_within_hamming_distance_four(spark):
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ 0xC75 << shift])
    words_df = create_df(
        spark, "word long", zip([0, *random.Random(2).sample(range(2**23), 300)])
    )
    for word, keys in words_df.select(
        "word", nearby_codewords(F.col("word"))
    ).collect():
        distances = np.bitwise_count(codewords ^ word)
        assert sorted(keys) == sorted(codewords[distances <= 4] >> 11)
        assert [keys[0]] == list(codewords[distances <= 3] >> 11)


@pytest.mark.parametrize(
    ("scheme", "distance", "count"),
    [
        (golay_buckets, 4, 1),
        (pigeonhole_buckets, 0, 1),
        (pigeonhole_buckets, 3, 1),
        (pigeonhole_buckets, 3, 10**11),
    ],
)
def test_fingerprints_within_distance_share_a_bucket(spark, scheme, distance, count):
    rng = random.Random(3)
    buckets = scheme(distance, count)
    fingerprints = [rng.getrandbits(64) for _ in range(3_000)]
    pairs = [
        (to_signed_int64(fp), to_signed_int64(flip_random_bits(rng, fp, distance)))
        for fp in fingerprints
    ]
    index_df = with_fuzzy_keys(create_df(spark, "fingerprint long, other long", pairs))
    probe_df = with_fuzzy_keys(
        index_df.select(buckets.homes, "other").toDF("homes", "fingerprint")
    )
    assert probe_df.filter(F.arrays_overlap("homes", buckets.visits)).count() == len(
        pairs
    )


def test_clusters_skewed_buckets_exactly_without_enumerating_all_pairs(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(hamming, "_RESIDENTS_PER_LANE", 40)
    rng, comparison_counts = random.Random(4), []
    centre = rng.getrandbits(64)
    variable_bits = [*range(0, 20, 2), 30, 63]
    dense_cluster = {
        flip_random_bits(rng, centre, rng.randrange(5), variable_bits)
        for _ in range(2_000)
    }
    fingerprints = [
        to_signed_int64(bits)
        for bits in dense_cluster
        | {flip_random_bits(rng, centre, 6) for _ in range(300)}
    ]

    def count_and_accept(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df

    nodes_df = with_fuzzy_keys(
        create_df(spark, "node long, fingerprint long", zip(fingerprints, fingerprints))
    )
    with Scratch(spark) as scratch:
        roots_df = hamming.cluster_fingerprints(
            nodes_df, golay_buckets(4, len(fingerprints)), scratch, count_and_accept
        )
        groups = corpus.brute_force_components(fingerprints, within_four_bits)
        assert_rows_equal(
            roots_df,
            [(fp, min(group)) for fp, group in groups.items() if fp != min(group)],
        )
    n_edges = sum(
        within_four_bits(left, right)
        for left in fingerprints
        for right in fingerprints
        if left < right
    )
    assert 0 < sum(comparison_counts) < n_edges / 8


def test_each_long_chain_resolves_to_one_root(spark):
    shuffled = random.Random(5).sample(range(1_000, 1_060), 60)
    edges = [*zip(range(70), range(1, 71)), *zip(shuffled, shuffled[1:]), (500, 500)]
    with Scratch(spark) as scratch:
        roots_df = find_roots(create_df(spark, "a long, b long", edges), scratch)
        assert_rows_equal(
            roots_df,
            [(n, 0) for n in range(1, 71)] + [(n, 1_000) for n in range(1_001, 1_060)],
        )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(corpus.create_documents_df(spark, [])).collect() == []
