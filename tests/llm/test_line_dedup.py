"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random

import numpy as np
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import line_dedup, line_search
from tallyhouse.llm.line_dedup import (
    remove_repeated_lines,
    simhash,
    within_edit_distance,
)
from tallyhouse.llm.passes import Passes
from tallyhouse.sources import folders
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df, settings


def normalised(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def fingerprint(words):
    encoded = [word.encode() for word in words]
    return corpus.bitwise_majority(
        [xxh64_intdigest(word, 42) for word in encoded for _ in word]
    )


def edit_distance(one, other):
    other_chars = np.array(list(other), "U1")
    offsets = np.arange(len(other) + 1)
    costs = offsets
    for prefix_length, char in enumerate(one, start=1):
        costs = np.append(
            prefix_length, np.minimum(costs[1:] + 1, costs[:-1] + (other_chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs[-1]


def is_similar(one, other):
    max_distance = max(len(one), len(other)) // 5
    return (
        abs(len(one) - len(other)) <= max_distance
        and edit_distance(one, other) <= max_distance
    )


def expected_remaining_lines(rows):
    lines = {normalised(line) for _, text in rows for line in (text or "").split("\n")}
    groups = corpus.brute_force_components(lines, is_similar)
    seen, remaining = set(), {}
    for row in sorted(set(rows), key=lambda row: -1 if row[0] is None else row[0]):
        remaining[row] = []
        for line in row[1].split("\n") if row[1] else []:
            if not normalised(line) or normalised(line) not in seen:
                remaining[row].append(line)
                seen |= groups[normalised(line)]
    return remaining


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    common_line = corpus.generate_text(rng, 60)
    other_line = corpus.generate_text(rng, 40)
    lines = [corpus.replace_random_word(rng, common_line) for _ in range(150)]
    lines += [corpus.replace_random_word(rng, other_line) for _ in range(10)] + [
        corpus.generate_text(rng, 8) for _ in range(40)
    ]
    # A line with the same words in a different order is not a near-duplicate.
    lines += [
        common_line,
        " ".join(reversed(common_line.split())),
        "Accept cookies!",
        "ACCEPT  cookies",
        "---",
        "",
    ] * 3
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::40]) for start in range(40)]
    rows = corpus.make_edge_case_rows([*texts, texts[3], "again\n" * 30_000])
    expected = expected_remaining_lines(rows)

    docs_df = corpus.create_documents_df(spark, rows).withColumns(
        {"before": F.col("text"), "n_lines": F.lit("x")}
    )
    actual = corpus.collect_and_check_columns(remove_repeated_lines(docs_df))
    assert_rows_equal([(row.doc_id, row.before) for row in actual], rows)
    for row in actual:
        expected_lines = expected[row.doc_id, row.before]
        assert row.text == (row.before and "\n".join(expected_lines))
        assert row.n_lines - row.n_removed == len(expected_lines)
    assert (
        sum(len(expected[row]) for row in rows[:40])
        < len(set(map(normalised, lines))) - 100
    )


def test_removal_depends_only_on_edit_similarity_at_any_length(spark):
    rng, pairs = random.Random(3), []
    for n_words in (1, 2, 3, 5, 10, 25, 60, 120):
        for _ in range(15):
            line = edited_line = corpus.generate_text(rng, n_words) + "ung"
            for _ in range(1 + n_words // 8):
                edited_line = corpus.replace_random_word(rng, edited_line)
            pairs.append((line, edited_line))
            # Inject synthetic typos.
            line = corpus.generate_text(rng, n_words) + "ung"
            typo_positions = rng.sample(range(len(line)), 1 + len(line) // 25)
            mistyped = [
                "0" if i in typo_positions else char for i, char in enumerate(line)
            ]
            pairs.append((line, "".join(mistyped)))
    # Test the longest allowed insertion and one character more, across each length
    # threshold where the matching strategy changes.
    for length in (4, 8, 12, 48, 56, 120, 140):
        for extra_chars in (0, 1):
            line = corpus.generate_text(rng, length).replace(" ", "")
            pairs.append((line[:length], line[: length + length // 4 + extra_chars]))

    docs_df = corpus.create_documents_df(spark, enumerate(map("\n".join, pairs)))
    expected = [(doc_id, int(is_similar(*pair))) for doc_id, pair in enumerate(pairs)]
    assert sum(n_removed for _, n_removed in expected) == 193
    assert_rows_equal(
        remove_repeated_lines(docs_df).select("doc_id", "n_removed"), expected
    )


def test_near_duplicates_need_about_one_comparison_each(spark, monkeypatch):
    rng = random.Random(4)
    comparison_counts = corpus.spy_on_pair_comparisons(monkeypatch)
    originals = [corpus.generate_text(rng, 60) for _ in range(10)]
    texts = [
        corpus.replace_random_word(rng, line) for _ in range(25) for line in originals
    ]
    result_df = remove_repeated_lines(
        corpus.create_documents_df(spark, enumerate(texts))
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_removed"), [(n, int(n >= 10)) for n in range(250)]
    )
    assert sum(comparison_counts) < 300


def test_splitting_skewed_buckets_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(line_search, "_CROWD", 1)
    monkeypatch.setattr(line_search, "_RESIDENTS_PER_LANE", 1)
    monkeypatch.setattr(
        line_search, "_neighbours", lambda *_: create_df(spark, "a long, b long", [])
    )
    rng = random.Random(5)
    passage = corpus.generate_text(rng, 12)
    originals = [f"{corpus.generate_text(rng, 12)} {passage}" for _ in range(15)]
    rows = list(
        enumerate(corpus.replace_random_word(rng, line) for line in originals * 3)
    )
    expected = [
        (row[0], "\n".join(lines))
        for row, lines in expected_remaining_lines(rows).items()
    ]
    result_df = remove_repeated_lines(corpus.create_documents_df(spark, rows))
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_matches_lines_with_shared_passage_without_materializing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(7)
    pair_counts = []
    original_write = folders._write_and_scan

    def write_and_count_pairs(*args):
        df = original_write(*args)
        if {"a", "b"} <= set(df.columns):
            pair_counts.append(df.count())
        return df

    monkeypatch.setattr(folders, "_write_and_scan", write_and_count_pairs)
    monkeypatch.setattr(
        line_search, "_neighbours", lambda *_: create_df(spark, "a long, b long", [])
    )
    passage = corpus.generate_text(rng, 18)
    lines = [f"{passage} {corpus.generate_text(rng, 20)[:70]}" for _ in range(500)]
    # Inject a typo into every n-gram of the suffix, so these near-duplicates can only
    # match through the buckets of the shared passage.
    near_duplicates = [
        passage + regex.sub(r"(...).", r"\g<1>0", line[-71:]) for line in lines[:10]
    ]
    assert all(
        map(is_similar, map(normalised, lines), map(normalised, near_duplicates))
    )
    result_df = remove_repeated_lines(
        corpus.create_documents_df(spark, enumerate([*lines, *near_duplicates]))
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_removed"),
        [(n, int(n >= 500)) for n in range(510)],
    )
    assert max(pair_counts) < 10 * len(lines)


def test_length_filter_prunes_bucket_candidates(spark):
    bucket_lengths = [
        (1, 79),
        (1, 100),
        (2, 80),
        (2, 100),
        (2, 126),
        (2, 500),
        (3, 100),
    ]
    rows = [
        (node, length, bucket) for node, (bucket, length) in enumerate(bucket_lengths)
    ]
    memberships_df = create_df(spark, "node long, length int, bucket long", rows)
    assert_rows_equal(
        line_search._candidate_memberships(memberships_df, 0.8).select("node"),
        [(2,), (3,)],
    )


def test_pair_verification_scans_lines_table_once(spark, monkeypatch):
    texts = ["some line", "some lime", "same line", "another one", "in no pair"]
    pairs_df = create_df(spark, "a long, b long", [(0, 1), (0, 2), (1, 2), (2, 3)])
    input_files = []
    original_write = folders._write_and_scan

    def record_inputs_and_write(spark, df, *args):
        input_files.extend(df.inputFiles())
        return original_write(spark, df, *args)

    monkeypatch.setattr(folders, "_write_and_scan", record_inputs_and_write)
    with folders.Scratch(spark) as scratch:
        lines_df = scratch.keep(
            create_df(spark, "node long, line string", list(enumerate(texts)))
        )
        result_df = line_dedup._similar_pairs(
            lines_df, 48, 0.8, Passes(2**20), scratch, pairs_df
        )
        assert_rows_equal(result_df, [(0, 1), (0, 2)])
        assert input_files.count(lines_df.inputFiles()[0]) == 1


def test_simhash_handles_ties_and_long_lines(spark):
    word_lists = [[str(n) for n in range(size)] for size in (1, 2, 254, 255, 256)]
    word_lists += [["same"] * size for size in (255, 256, 65_535, 65_536)]
    words_df = create_df(
        spark,
        "n int, word string",
        [(n, w) for n, words in enumerate(word_lists) for w in words],
    )
    fingerprints_df = simhash(
        words_df.groupBy("n"), F.xxhash64("word"), F.length("word")
    )
    for index, actual in fingerprints_df.collect():
        assert actual % 2**64 == fingerprint(set(word_lists[index]))


def test_simhash_handles_maximum_line_length(spark):
    weighted_hashes_df = create_df(
        spark, "hash long, weight int", [(-2, 2**30), (2**40 + 1, 2**30 - 1)]
    )
    assert (
        simhash(weighted_hashes_df.groupBy(), F.col("hash"), F.col("weight"))
        .first()
        .fingerprint
        == -2
    )


def test_simhash_codegen_stays_below_jit_method_size_limit(spark, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        grouped = spark.range(9).groupBy(F.col("id") % 2)
        simhash(grouped, F.xxhash64("id"), F.col("id")).explain("codegen")
    method_sizes = regex.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert len(method_sizes) == 2 and max(map(int, method_sizes)) < 8_000


def test_fast_paths_match_full_edit_distance(spark):
    rng = random.Random(2)
    vocabulary = ["a", "ab", "abc", "bé", "abcdefgh"]
    pairs = []
    for _ in range(1_500):
        original = rng.choices(vocabulary, k=rng.randint(2, 10))
        edited = list(original)
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(edited))
            edited[start : start + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        pairs.append((original, edited or ["a"]))
    pairs_df = create_df(spark, "a_words array<string>, b_words array<string>", pairs)
    expected = [pair for pair in pairs if is_similar(*map(" ".join, pair))]
    assert_rows_equal(within_edit_distance(pairs_df, 0.8), expected)


def test_long_lines_with_scattered_typos_skip_full_edit_distance(spark, monkeypatch):
    rng = random.Random(6)
    line = corpus.generate_text(rng, 700)
    # Inject synthetic typos.
    mistyped = "".join("00" if i % 20 == 0 else char for i, char in enumerate(line))
    shifted = f"{corpus.generate_text(rng, 80)} {mistyped}"
    rewritten = line[:3_000] + corpus.generate_text(rng, 240)
    variants = [mistyped, shifted, rewritten]
    assert [is_similar(line, variant) for variant in variants] == [True, True, False]

    pairs = [(n, line.split(), variant.split()) for n, variant in enumerate(variants)]
    pairs_df = create_df(
        spark, "n int, a_words array<string>, b_words array<string>", pairs
    )
    assert_rows_equal(within_edit_distance(pairs_df, 0.8).select("n"), [(0,), (1,)])
    monkeypatch.setattr(F, "call_function", lambda *_: F.lit(-1))
    assert_rows_equal(within_edit_distance(pairs_df, 0.8).select("n"), [(0,)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpus.create_documents_df(spark, [])).collect() == []
