"""Test suffix arrays against a naive sort and substring dedup against sliding-window counts."""

import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import substring_dedup
from tallyhouse.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.corpus import (
    collect_and_check_columns,
    create_documents_df,
    replace_random_word,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"aab", b"\0", b"\xff", b"abaab" * 4])
).map(b"".join)


@settings(max_examples=400, deadline=None, database=None)
@given(st.binary() | REPETITIVE_BYTES)
def test_suffix_array_and_lcp_match_naive_sort(data):
    text = np.frombuffer(data, np.uint8)
    suffix_offsets = suffix_array(text)
    suffixes = [data[start:] for start in suffix_offsets]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp(text, suffix_offsets)[suffix_offsets].tolist() == expected_lcp


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    docs_df = create_documents_df(spark, rows).withColumn("spans", F.lit("replaced"))
    actual = collect_and_check_columns(
        substring_dedup.remove_duplicate_substrings(
            docs_df, min_bytes=min_bytes, **options
        )
    )
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    for row in actual:
        text = (row.text or "").encode()
        duplicate_mask = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                duplicate_mask[start : start + min_bytes] = True
        span_boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False)
        ).tolist()
        assert [boundary for span in row.spans for boundary in span] == span_boundaries
        assert row.kept == np.frombuffer(text, np.uint8)[~duplicate_mask[:-1]].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(text), duplicate_mask.sum())


def test_deduplication_at_200_byte_threshold_matches_brute_force(spark):
    rng = random.Random(1)
    text = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    repeated_text = generate_text(rng, 50)
    below_threshold, at_threshold = (
        "".join(rng.choices("0123456789", k=size)) for size in (199, 200)
    )
    texts = [
        generate_text(rng, 80),
        text,
        text,
        replace_random_word(rng, text),
        f"{repeated_text}|{repeated_text}",
        "xy" * 101,
        "z" * 200,
    ]
    texts += [
        f"{delimiter}{substring}{delimiter}"
        for substring in (below_threshold, at_threshold)
        for delimiter in "<>"
    ]
    texts += [
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}" for _ in range(8)
    ]
    assert_matches_brute_force(
        spark,
        make_edge_case_rows([*texts, f"{generate_text(rng, 30_000)} {passage}"]),
        200,
    )


def test_skewed_anchors_and_small_shards_do_not_affect_results(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", 300)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abé", [9, 9, 1], k=rng.randrange(120))) for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows(texts), 14, pieces_per_anchor=2
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 200)
