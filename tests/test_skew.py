"""Hot keys are detected and distributed across partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordered, skew
from tests.support import (
    assert_rows_equal,
    collect_column,
    create_df,
    get_physical_plan,
    settings,
)


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmno")
    records = [
        (rng.choice(keys), i, rng.randrange(12), rng.choice([None, -3, 1, 40]))
        for i in range(120)
    ]
    return create_df(spark, "key string, id long, time long, value long", records)


def largest_partition_fraction(df):
    sizes = collect_column(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, either_scale, rows, how):
    lookup_df = create_df(
        spark, "key string, name string", [("hot", "H"), ("a", "A"), (None, "N")]
    )
    assert_rows_equal(
        skew.lookup_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how),
    )


def test_many_to_many_matches_native_join_with_skew_on_either_side(
    spark, either_scale, rows
):
    right_df = create_df(
        spark, "key string, n long", zip(["hot"] * 3 + ["a"] * 30 + [None], range(34))
    )
    assert_rows_equal(
        skew.join_many_to_many(rows, right_df, ["key"]), rows.join(right_df, "key")
    )


def test_collapse_aggregates_only_hot_keys(spark, at_scale):
    cold_rows = [("a", 1), ("a", 2)]
    hot_rows = [(key, value) for key in ("hot", None) for value in range(9)]
    df = create_df(spark, "key string, value long", cold_rows + hot_rows)
    collapsed_df = skew.find_hot_keys(df, ["key"]).collapse(
        df, lambda hot_df: hot_df.groupBy("key").agg(F.max("value").alias("value"))
    )
    assert_rows_equal(collapsed_df, [*cold_rows, ("hot", 8), (None, 8)])


def test_detects_every_key_that_could_cause_a_straggler_task(spark, at_scale):
    hot_rows = [(key,) for key in range(10) for _ in range(100)]
    df = create_df(spark, "key long", hot_rows + [(key,) for key in range(10, 50)] * 6)
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert (
        set(range(10))
        < set(collect_column(df.filter(hot_keys.holds()), "key"))
        < set(range(50))
    )
    assert_rows_equal(skew.lookup_join(df, df.distinct(), ["key"]), df)


def test_identical_rows_are_distributed_across_partitions(spark, at_scale):
    duplicates_df = spark.range(0, 6_400, numPartitions=32).select(
        (F.col("id") < 0).alias("key")
    )
    lookup_df = create_df(spark, "key boolean, name string", [(False, "copy")])
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = ordered.with_group_windows(
            duplicates_df, ["key"], ["key"], {"n": ordered.row_number()}
        )
        assert (
            largest_partition_fraction(
                skew.lookup_join(duplicates_df, lookup_df, ["key"])
            )
            < 0.4
        )
        assert (
            largest_partition_fraction(
                skew.join_many_to_many(lookup_df, duplicates_df, ["key"])
            )
            < 0.4
        )
        assert largest_partition_fraction(numbered_df.filter("n > 0")) < 0.4
        assert sorted(collect_column(numbered_df, "n")) == list(range(1, 6_401))


def test_lookup_table_is_broadcast_only_within_threshold(spark, rows):
    lookup_df = skew.materialize_if_large(rows.groupBy("key").count())
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.lookup_join(rows, lookup_df, ["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in get_physical_plan(
            skew.lookup_join(rows, lookup_df, ["key"])
        )


def test_group_windows_match_native_window_functions(either_scale, rows):
    value = F.col("value")
    sort_key = F.struct("time", "id")
    window_functions = {
        "n": ordered.row_number(),
        "sum": ordered.running_sum(value),
        "peak": ordered.running_max(value),
        "all": ordered.group_sum(value),
        "next": ordered.next_value(sort_key),
    }
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = rows.select(
        "*",
        F.row_number().over(window),
        F.sum(value).over(window),
        F.max(value).over(window),
        F.sum(value).over(Window.partitionBy("key")),
        F.lead(sort_key).over(window),
    )
    assert_rows_equal(
        ordered.with_group_windows(rows, ["key"], ["time", "id"], window_functions),
        expected_df,
    )


def test_tied_rows_share_a_running_sum(either_scale, rows):
    result_df = ordered.with_total_to_date(rows, ["key"], "time", "value", "total")
    expected_df = rows.select(
        "*", F.sum("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_rows_equal(result_df, expected_df)


def test_global_row_number_avoids_single_partition(either_scale, rows):
    order_by = [F.desc("value"), "id"]
    numbered_df = ordered.with_global_windows(
        rows, order_by, {"n": ordered.row_number()}
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert_rows_equal(
        numbered_df, rows.select("*", F.row_number().over(Window.orderBy(*order_by)))
    )


def test_medians_are_exact(either_scale, rows):
    expected_df = rows.groupBy("key").agg(F.count("*"), F.sum("time"), F.median("time"))
    assert_rows_equal(ordered.medians(rows, ["key"], "time"), expected_df)


def test_group_concat_keeps_non_null_values_in_order(either_scale, rows):
    expected = {}
    for row in sorted(rows.collect(), key=lambda row: row.id):
        expected.setdefault(row.key, []).extend(
            [] if row.value is None else [str(row.value)]
        )
    result_df = ordered.group_concat(
        rows, ["key"], F.col("value").cast("string"), ["id"], "+"
    )
    assert_rows_equal(
        result_df, [(key, "+".join(values) or None) for key, values in expected.items()]
    )


def test_group_concat_can_return_hot_key_in_multiple_parts(at_scale, rows):
    hot_df = rows.filter("key = 'hot'")
    args = (hot_df, ["key"], F.col("id").cast("string"), ["id"], "+")
    parts = collect_column(
        ordered.group_concat(*args, in_parts=True).orderBy("part"), "text"
    )
    assert len(parts) > 1
    assert ["+".join(parts)] == collect_column(ordered.group_concat(*args), "text")
