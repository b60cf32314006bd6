"""Test that sharding gives exact shard sizes, preserves all rows and is uniformly random."""

from collections import Counter
from math import comb, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.hypergeometric import sample_counts
from tallyhouse.llm.sharding import shuffle_into_shards
from tests.llm.corpus import (
    collect_and_check_columns,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_column, get_physical_plan


@pytest.mark.parametrize("shards", [1, 5, 64])
def test_assigns_unique_slots_in_balanced_shards(spark, shards):
    rows = make_edge_case_rows(["long " * 300_000, *["copy"] * 20])
    docs_df = create_documents_df(spark, rows).withColumn("shard", F.lit("replaced"))
    actual = collect_and_check_columns(shuffle_into_shards(docs_df, shards))
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    assert_rows_equal(
        [(row.slot, row.shard) for row in actual],
        [divmod(n, shards) for n in range(len(rows))],
    )


def test_shuffle_is_random_and_reproducible_by_seed(spark, at_scale):
    skewed_df = spark.range(0, 3_000, numPartitions=1).union(
        spark.range(3_000, 8_000, numPartitions=4)
    )
    sharded_dfs = [shuffle_into_shards(skewed_df, 4, seed) for seed in (1, 1, 2)]
    baseline, same_seed, other_seed = (
        np.array(sorted(df.collect())) for df in sharded_dfs
    )
    assert (baseline == same_seed).all() and (
        baseline[:, 1] == other_seed[:, 1]
    ).mean() < 0.3
    assert np.abs(np.corrcoef(baseline.T) - np.eye(3)).max() < 0.05
    assert (np.diff(baseline[:, 1]) == 0).mean() == pytest.approx(0.25, abs=0.02)
    assert not any(
        keyword in get_physical_plan(sharded_dfs[0])
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def draws(spark, population_counts, sample_size, n_trials):
    counts = sample_counts(
        F.lit(population_counts).cast("array<long>"), F.lit(sample_size), F.col("id")
    )
    return collect_column(
        spark.range(n_trials).select(counts.alias("counts")), "counts"
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    population_counts, n_trials = [3, 0, 5, 2], 20_000
    observed = Counter(map(tuple, draws(spark, population_counts, 6, n_trials)))
    probabilities = {
        counts: prod(map(comb, population_counts, counts)) / comb(10, 6)
        for counts in observed
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert {counts: n / n_trials for counts, n in observed.items()} == pytest.approx(
        probabilities, abs=0.01
    )


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    counts = np.array(draws(spark, [10**12, 3 * 10**12], 10_000, 600))
    assert (counts.sum(axis=1) == 10_000).all()
    assert counts[:, 0].mean() == pytest.approx(2_500, abs=7)
    assert counts[:, 0].std() == pytest.approx((10_000 * 3 / 16) ** 0.5, rel=0.12)


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(create_documents_df(spark, []), 3).collect() == []
