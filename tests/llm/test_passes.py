"""Test that multi-pass processing limits disk usage and preserves all rows."""

import random
import re
from itertools import combinations
from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.llm import passes
from tallyhouse.llm.hamming import (
    BucketingScheme,
    find_cross_group_pairs,
    find_dominant_groups,
)
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.passes import Passes, KeyPartition
from tallyhouse.sources import folders
from tallyhouse.sources.folders import Scratch
from tests.llm.corpus import create_documents_df, replace_random_word, generate_text
from tests.support import assert_rows_equal, create_df, get_physical_plan


def count_stored_rows(directory, column):
    footers = [pq.read_metadata(path) for path in directory.rglob("*.parquet")]
    return sum(
        footer.num_rows
        for footer in footers
        if column in str(footer.schema.to_arrow_schema())
    )


def test_line_sketches_are_never_fully_duplicated_on_disk(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    row_counts = []
    original_write = folders._write_and_scan

    def write_and_count_rows(*args):
        df = original_write(*args)
        row_counts.append(count_stored_rows(tmp_path, "hashes"))
        return df

    monkeypatch.setattr(folders, "_write_and_scan", write_and_count_rows)
    monkeypatch.setattr(folders, "shared_root", lambda _: str(tmp_path))
    # Force three passes per step, regardless of shuffle size.
    monkeypatch.setattr(passes, "math", SimpleNamespace(ceil=lambda _: 3))
    originals = [generate_text(rng, 40) for _ in range(100)]
    docs_df = create_documents_df(
        spark,
        enumerate(
            [*originals, *[replace_random_word(rng, text) for text in originals]]
        ),
    )
    result_df = remove_repeated_lines(docs_df).select("doc_id", "n_removed")
    assert_rows_equal(result_df, [(n, int(n >= 100)) for n in range(200)])
    assert 200 <= max(row_counts) < 300


def test_deletes_each_batch_before_writing_the_next(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "shared_root", lambda _: str(tmp_path))
    input_dfs = (spark.range(start, start + 10) for start in range(0, 50, 10))
    actual_ids = []
    row_counts = []
    with Scratch(spark) as scratch:
        for batch_df in Passes(160).batches(scratch, input_dfs, row_bytes=8):
            actual_ids += [row.id for row in batch_df.collect()]
            row_counts.append(count_stored_rows(tmp_path, "id"))
    assert sorted(actual_ids) == list(range(50)) and row_counts == [20, 20, 10]


def test_skewed_bucket_is_split_across_passes(spark):
    rows = [(node, 0, 7, 6, max(node, 9)) for node in range(30)]
    skewed_df = create_df(
        spark, "node long, fingerprint long, bucket long, lanes long, group long", rows
    )
    dominant_groups_df = find_dominant_groups(skewed_df)
    buckets = BucketingScheme(F.array("bucket"), F.array("bucket"), 0, 0)
    assert dominant_groups_df.first().copies == 2 * 10 + 13 * 20

    partitions = [KeyPartition(index, 3) for index in range(3)]
    pairs_by_pass = [
        find_cross_group_pairs(
            skewed_df.drop("lanes"), dominant_groups_df, buckets, partition
        ).collect()
        for partition in partitions
    ]
    expected = [(a, b) for a, b in combinations(range(30), 2) if b > 9]
    assert_rows_equal(
        [tuple(pair) for pairs in pairs_by_pass for pair in pairs], expected
    )
    assert max(map(len, pairs_by_pass)) < len(expected)


def test_reads_output_of_all_passes_in_one_scan(spark):
    with Scratch(spark) as scratch:
        result_df = Passes(1).keep(
            scratch,
            4,
            lambda partition: spark.range(-9, 9).filter(partition.holds("id")),
        )
        assert_rows_equal(result_df, [(n,) for n in range(-9, 9)])
        assert get_physical_plan(result_df).count("ReadSchema") == 1


def test_codegen_is_identical_across_passes(spark, capsys):
    generated_code = []
    for index in range(2):
        spark.range(9).filter(KeyPartition(index, 2).holds("id")).explain("codegen")
        generated_code.append(
            re.findall(r"^/\* \d+ \*/.*", capsys.readouterr().out, re.MULTILINE)
        )
    assert generated_code[0] and generated_code[0] == generated_code[1]
