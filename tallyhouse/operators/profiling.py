"""Exact and approximate profiles of all columns in a table, each computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import isin_ignore_case
from tallyhouse.operators.cleaning import NULL_TOKENS

# 2^14 registers give HyperLogLog a standard error of 0.8%.
SKETCH_BITS = 14

# Each task builds its own sketches. They are first merged into this many salt buckets, so that no
# single task has to merge the sketches from every input split.
_MERGE_SALTS = 64


def merge_salt() -> Column:
    """Return a salt column that distributes the merging of per-task sketches across tasks."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_SALTS))


def column_profile(
    df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Count nulls, null tokens and valid values per column, with statistics on the valid values.

    Values are pre-aggregated before the shuffle, so a dominant value costs one row per task.
    """
    counts = (
        _unpivot_columns(df)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    value, freq = F.col("value"), F.col("copies")
    is_null_token = isin_ignore_case("value", null_tokens)
    valid_value = F.when(~is_null_token, value)
    return (
        _with_every_column(counts, df)
        .groupBy("column_name")
        .agg(
            sum_or_zero(F.when(value.isNull(), freq)).alias("null_count"),
            sum_or_zero(F.when(is_null_token, freq)).alias("token_count"),
            sum_or_zero(F.when(~is_null_token, freq)).alias("value_count"),
            F.count(valid_value).alias("distinct_count"),
            F.max(F.length(valid_value)).alias("max_length"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
        )
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per column, to find keys and categoricals."""
    partial_sketches = (
        _unpivot_columns(df)
        .withColumn("lane", merge_salt())
        .groupBy("column_name", "lane")
        .agg(
            F.count("value").alias("values"),
            F.hll_sketch_agg("value", SKETCH_BITS).alias("hll"),
        )
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("hll"))
    return (
        _with_every_column(partial_sketches, df)
        .groupBy("column_name")
        .agg(
            sum_or_zero("values").alias("value_count"),
            estimate.alias("distinct_estimate"),
        )
    )


def frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return each column's values found in at least ``min_support`` of rows, with estimated counts.

    Useful for detecting hot keys and undeclared placeholders. The sketch error is below 10% of
    ``min_support``, so no qualifying value is missed and none below 80% of it is returned.
    """
    max_tracked = int(40 / min_support)
    top_k = int(2 / min_support)
    accumulate = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(max_tracked)
    )
    combine = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    estimate = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    sketches = (
        _unpivot_columns(df)
        .withColumn("lane", merge_salt())
        .groupBy("column_name", "lane")
        .agg(accumulate.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(combine.alias("sketch"), F.sum("rows").alias("rows"))
    )
    return (
        sketches.select("column_name", "rows", F.inline(estimate))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.9 * min_support * F.col("rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("count_estimate"),
        )
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    return string_df.unpivot([], df.columns, "column_name", "value")


def _with_every_column(partial_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add a null placeholder row per source column, so that an empty table still has a profile."""
    column_names = source_df.sparkSession.tvf.explode(F.lit(source_df.columns)).toDF(
        "column_name"
    )
    return partial_df.unionByName(column_names, allowMissingColumns=True)
