"""Test quality signals against a Python reference and the label model against ground truth."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality, queries
from tallyhouse.llm.label_model import fit_label_model
from tallyhouse.llm.text_signals import with_signals
from tests.llm.corpus import (
    collect_and_check_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, create_df


def expected_text_stats(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_signals_match_python_reference(spark, sample_dir):
    rng = random.Random(1)
    noisy_texts = [
        "".join(rng.choices("a  \n#", k=rng.randrange(90))) for _ in range(200)
    ]
    rows = make_edge_case_rows(
        [
            *load_sample_texts(sample_dir, 150),
            *noisy_texts,
            "x " * 8,
            "x " * 9,
            generate_text(rng, 200_000),
        ]
    )
    docs_df = create_documents_df(spark, rows).withColumn("N_WORDS", F.lit("replaced"))
    actual = collect_and_check_columns(quality.classify_quality(with_signals(docs_df)))
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    for row in actual:
        assert expected_text_stats(row.text).items() <= row.asDict().items()
        assert 0 <= row.quality <= 1 and not (row.kept and row.base_failed)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng, n_samples = np.random.default_rng(0), 20_000
    true_accuracies = {
        "a": (0.95, 0.9),
        "b": (0.9, 0.6),
        "c": (0.7, 0.8),
        "d": (0.98, 0.5),
        "e": (0.8, 0.2),
    }
    true_labels = rng.random(n_samples) < 0.7
    votes = [
        np.where(
            (rng.random(n_samples) < np.where(true_labels, *rates)) == true_labels,
            1,
            -1,
        )
        * (rng.random(n_samples) < 0.8)
        for rates in true_accuracies.values()
    ]
    votes_df = create_df(
        spark, "a int, b int, c int, d int, e int", np.transpose(votes).tolist()
    )
    model = fit_label_model(votes_df, {name: F.col(name) for name in true_accuracies})
    assert model.prior == pytest.approx(0.7, abs=0.02)
    for name, rates in true_accuracies.items():
        assert model.accuracies[name] == pytest.approx(rates, abs=0.03)


def test_predictions_match_held_out_labels(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 good"
    )
    predictions_df = queries.quality_verdicts(spark, sample_dir).filter(
        "NOT base_failed"
    )
    rows = predictions_df.join(labels_df, "doc_id").collect()
    assert sum(row.kept == row.good for row in rows) >= 0.99 * len(rows) > 200
    assert sum(not row.kept for row in rows) > 10
    assert sum(row.kept and row.good and row.objections != "" for row in rows) > 10


def test_filter_preserves_clean_rows_without_low_quality_examples(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows([generate_text(rng, 80) for _ in range(30)])
    docs_df = create_documents_df(spark, rows).withColumn("kept", F.lit("mine"))
    actual = collect_and_check_columns(quality.drop_low_quality(docs_df))
    expected = [
        (*row, "mine") for row in rows if len(split_on_whitespace(row[1])) >= 20
    ]
    assert_rows_equal([(row.doc_id, row.text, row.kept) for row in actual], expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.classify_quality(with_signals(create_documents_df(spark, []))).collect()
        == []
    )
