"""Test benchmark overlap detection on synthetic items against a sliding-window reference."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    BYTES_PER_AUTOMATON,
    drop_contaminated,
    with_overlaps,
)
from tallyhouse.llm.duckdb_sql import BENCHMARK_OVERLAPS
from tests.llm.corpus import (
    split_alphanumeric,
    collect_and_check_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df

ITEMS_SCHEMA = "item_id long, text string"


def expected_overlaps(text, items):
    words = split_alphanumeric(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_alphanumeric(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("bytes_per_automaton", [BYTES_PER_AUTOMATON, 200])
def test_overlaps_match_sliding_window_reference(spark, bytes_per_automaton):
    rng = random.Random(1)
    long_text = generate_text(rng, 25)
    other_text = generate_text(rng, 12)
    items = [
        (9, long_text),
        (10, long_text[20:]),
        (9, long_text),
        (2, "Ä b"),
        (3, "b b"),
        (None, other_text),
        (4, None),
        (5, "?"),
    ]
    texts = [
        long_text.upper(),
        long_text.replace(" ", ",\n"),
        f"{other_text} x {long_text}",
        f"{generate_text(rng, 200_000)} {long_text}",
    ]
    texts += [long_text[rng.randrange(80) :][: rng.randrange(120)] for _ in range(60)]
    texts += [" ".join(rng.choices("ÄäbB", k=6)) for _ in range(40)]
    docs_df = create_documents_df(spark, make_edge_case_rows(texts)).withColumn(
        "items", F.lit(1)
    )
    actual = collect_and_check_columns(
        with_overlaps(
            docs_df,
            create_df(spark, ITEMS_SCHEMA, items),
            bytes_per_automaton=bytes_per_automaton,
        )
    )
    assert_rows_equal(
        [(row.doc_id, row.text) for row in actual], make_edge_case_rows(texts)
    )
    for row in actual:
        assert (row.n_words, row.n_hit, row.items) == expected_overlaps(row.text, items)
        assert row.contaminated == (row.n_hit > 0)


def test_spans_locate_questions_and_answers_in_original_text(spark):
    items_df = create_df(
        spark,
        "item_id string, q string, a string",
        [("x", "what is two plus two", "it is four")],
    )
    docs_df = create_documents_df(
        spark, [(1, "Café 😀: What is TWO\nplus two?! Well... it is four.")]
    )
    row = with_overlaps(docs_df, items_df, item_texts=["q", "a"]).first()
    matched_texts = [row.text[span.start_char : span.end_char] for span in row.spans]
    assert matched_texts == ["What is TWO\nplus two", "it is four"] and row.items == [
        "x"
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlaps(spark, sample_dir), sample_dir, BENCHMARK_OVERLAPS
    )


def test_handles_empty_documents_or_benchmark_items(spark):
    assert drop_contaminated(
        create_documents_df(spark, make_edge_case_rows([])),
        create_df(spark, ITEMS_SCHEMA, []),
    ).count() == len(make_edge_case_rows([]))
    assert (
        with_overlaps(
            create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "x")])
        ).collect()
        == []
    )
