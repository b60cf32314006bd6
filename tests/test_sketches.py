"""Sketch estimates stay within their stated error bounds of the exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

from tallyhouse.housing import queries, sketches
from tallyhouse.housing.duckdb_sql import (
    PARCELS_BY_YEAR,
    PRICES_BY_LAND_USE,
    NORMALIZED_NULLS,
)
from tallyhouse.operators import profiling
from tallyhouse.schemas import STAGING_COLUMNS
from tallyhouse.sources.datasets import read_table
from tests.support import assert_rows_equal, create_df, fetch_sql_rows, collect_tuples


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def value_counts(data_dir):
    records = fetch_sql_rows(data_dir, NORMALIZED_NULLS)
    counts = {
        name: Counter(record[i] for record in records if record[i] is not None)
        for i, name in enumerate(STAGING_COLUMNS)
    }
    return len(records), counts


def test_column_cardinality(spark, data_dir):
    _, counts = value_counts(data_dir)
    actual = collect_tuples(queries.column_cardinality(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in actual], [(name, c.total()) for name, c in counts.items()]
    )
    assert all(
        is_within_tolerance(estimate, len(counts[name])) for name, _, estimate in actual
    )
    assert all(
        estimate == 0 for _, non_null_count, estimate in actual if non_null_count == 0
    )


def test_frequent_values(spark, data_dir):
    row_count, counts = value_counts(data_dir)
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(queries.frequent_values(spark, data_dir))
    }
    for name, values in counts.items():
        assert all(
            (name, value) in actual
            for value, n in values.items()
            if n >= 0.01 * row_count
        )
    for (name, value), estimate in actual.items():
        assert counts[name][value] >= 0.008 * row_count
        assert abs(estimate - counts[name][value]) <= 0.002 * row_count


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values = (
        ["just enough"] * 600
        + ["too rare"] * 479
        + [None] * 921
        + [*map(str, range(58_000))]
    )
    random.Random(1).shuffle(values)
    result_df = profiling.frequent_values(
        create_df(spark, "code string", zip(values)).repartition(3)
    )
    [(_, value, estimate)] = collect_tuples(result_df)
    assert value == "just enough" and abs(estimate - 600) <= 120


def test_parcels_sold(spark, data_dir):
    sales = fetch_sql_rows(data_dir, PARCELS_BY_YEAR)
    actual = collect_tuples(queries.parcels_sold(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in actual], Counter(year for year, _ in sales).items()
    )
    for year, _, yearly, cumulative in actual:
        assert is_within_tolerance(
            yearly, len({parcel for sale_year, parcel in sales if sale_year == year})
        )
        assert is_within_tolerance(
            cumulative,
            len({parcel for sale_year, parcel in sales if sale_year <= year}),
        )


def test_sketches_from_separate_batches_are_mergeable(spark, odd_dir):
    staging_df = read_table(spark, odd_dir, "housing_staging")
    first_df, second_df = map(
        sketches.yearly_parcel_sketches, staging_df.randomSplit([1.0, 1.0], seed=1)
    )
    full_df = sketches.yearly_parcel_sketches(staging_df)
    assert_rows_equal(
        sketches.estimate_parcels_sold(first_df.union(second_df)),
        sketches.estimate_parcels_sold(full_df),
    )


def test_price_quantiles(spark, data_dir):
    prices = dict(fetch_sql_rows(data_dir, PRICES_BY_LAND_USE))
    actual = collect_tuples(queries.price_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(land_use, len(group)) for land_use, group in prices.items()],
    )
    for land_use, row_count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(prices[land_use], estimate) + 1
            max_rank = bisect_right(prices[land_use], estimate)
            tolerance = 0.005 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )
