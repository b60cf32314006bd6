"""Skew-tolerant window functions and ordered aggregates: row numbers, running totals, medians.

A standard window processes each group in one task, so it is used only for groups known to be
small. Groups with hot keys are range-partitioned into consecutive slices. Each slice is windowed
separately, and a summary table with one row per slice supplies the other slices' contributions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    materialize_if_large,
)
from tallyhouse.sources.folders import materialize

Order = Sequence[Column | str]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated across range-partitioned slices.

    ``within`` evaluates the function over a window of rows, and ``summary`` aggregates one slice.
    ``carry`` aggregates the summaries over a window of slices, and ``combine`` merges the results
    of ``within`` and ``carry``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each group."""
    return SlicedWindowFunction(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=F.count("*"),
        carry=_sum_preceding_slices,
        combine=_null_safe_add,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum through the current row; null until the first non-null value."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summary=F.sum(value),
        carry=_sum_preceding_slices,
        combine=_null_safe_add,
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the cumulative maximum through the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(window.rowsBetween(_START, 0)),
        summary=F.max(value),
        carry=lambda slice_max, slices: F.max(slice_max).over(
            slices.rowsBetween(_START, -1)
        ),
        combine=F.greatest,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum over the entire group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=F.sum(value),
        carry=lambda slice_sum, slices: F.sum(slice_sum).over(
            slices.rowsBetween(_START, _END)
        ),
        combine=lambda own, carried: carried,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value. Values must be non-null and ascending in window order."""
    return SlicedWindowFunction(
        within=F.lead(value).over,
        summary=F.min(value),
        carry=lambda slice_min, slices: F.lead(slice_min).over(slices),
        combine=F.coalesce,
    )


def with_group_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    funcs: dict[str, SlicedWindowFunction],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column per window function, partitioned by ``keys``. Null keys compare equal.

    If ``df`` is expensive to compute, pass ``hot`` as detected on a cheaper DataFrame using a
    subset of the keys.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return _apply_window(df, keys, order_by, funcs)
    non_hot_df = _apply_window(df.filter(~hot.holds()), keys, order_by, funcs)
    return non_hot_df.unionByName(
        _apply_sliced_window(df.filter(hot.holds()), keys, order_by, funcs)
    )


def with_global_windows(
    df: DataFrame, order_by: Order, funcs: dict[str, SlicedWindowFunction]
) -> DataFrame:
    """Add a column per window function, treating all rows as one group."""
    single_group = df.withColumn("_table", F.lit(True))
    return _apply_sliced_window(single_group, ["_table"], order_by, funcs).drop(
        "_table"
    )


def with_total_to_date(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a cumulative sum per group. Rows with the same timestamp share the same total.

    Hot keys are pre-aggregated to one row per timestamp, since any number of rows may tie.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    cumulative_sum = F.sum(value_col).over(Window.partitionBy(*keys).orderBy(time_col))
    non_hot_df = df.filter(~hot.holds()).withColumn(output_col, cumulative_sum)
    if not hot:
        return non_hot_df

    hot_df = df.filter(hot.holds())
    join_key = F.struct(*keys, time_col).alias("_step")
    sums = hot_df.groupBy(*keys, time_col).agg(F.sum(value_col).alias(value_col))
    totals = _apply_sliced_window(
        sums, keys, [time_col], {output_col: running_sum(F.col(value_col))}
    )
    joined = lookup_join(
        hot_df.select("*", join_key), totals.select(join_key, output_col), ["_step"]
    )
    return non_hot_df.unionByName(joined.drop("_step"))


def salted_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort with a row hash as tiebreaker, so that equal sort keys can span multiple tasks."""
    return df.orderBy(*order_by, F.xxhash64(*df.columns))


def medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median``, ``count`` and ``total`` of a non-null column per group.

    Rows are first aggregated into a histogram, whose cumulative counts locate the median.
    """
    value = F.col(column)
    freq = F.col("_copies")
    cum_freq = F.col("_upto")
    size = F.col("_size")
    histogram = materialize(
        df.groupBy(*keys, column).agg(F.count("*").alias("_copies"))
    )
    ranked = with_group_windows(
        histogram,
        keys,
        [column],
        {"_upto": running_sum(freq), "_size": group_sum(freq)},
    )
    is_middle = (2 * cum_freq >= size) & (2 * (cum_freq - freq) <= size)
    return ranked.groupBy(*keys).agg(
        F.sum(freq).alias("count"),
        F.sum(value * freq).alias("total"),
        F.avg(F.when(is_middle, value)).alias("median"),
    )


def group_concat(
    df: DataFrame,
    keys: Sequence[str],
    text: Column,
    order_by: Order,
    separator: str,
    in_parts: bool = False,
) -> DataFrame:
    """Concatenate each group's non-null strings in ascending order as ``text``; null if none.

    Groups with hot keys are sorted and concatenated across multiple tasks, so the final step only
    combines partial results. If a group may be too large for a single value, set ``in_parts`` to
    skip that step and return the partial results with an ascending ``part`` number.
    """
    concat_expr = _ordered_concat(text, order_by, separator)
    hot = find_hot_keys(df, keys)
    result = (
        df.filter(~hot.holds()).groupBy(*keys).agg(F.lit(0).alias("part"), concat_expr)
    )
    if hot:
        sliced = _assign_slices(df.filter(hot.holds()), keys, order_by)
        parts = sliced.groupBy(*keys, F.col("_slice").alias("part")).agg(concat_expr)
        merge_expr = _ordered_concat(F.col("text"), ["part"], separator)
        result = result.union(
            parts if in_parts else parts.groupBy(*keys).agg(F.lit(0), merge_expr)
        )
    return result if in_parts else result.drop("part")


def _ordered_concat(text: Column, order_by: Order, separator: str) -> Column:
    entry = F.when(text.isNotNull(), F.struct(*order_by, text.alias("_text")))
    concatenated = F.array_join(F.sort_array(F.collect_list(entry))["_text"], separator)
    return F.when(F.count(text) > 0, concatenated).alias("text")


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns({name: fn.within(window) for name, fn in funcs.items()})


def _assign_slices(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition the rows and add ``_slice``, a partition ID that increases in sort order.

    The source partition ID breaks ties, so even exact duplicates are distributed. Range boundaries
    vary between executions, so the result is materialized before reuse.
    """
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    partitioned = with_origin.repartitionByRange(*keys, *order_by, "_origin")
    return materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()).drop("_origin")
    )


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    sliced = _assign_slices(df, keys, order_by).withColumn(
        "_part", F.struct(*keys, "_slice")
    )

    summaries = sliced.groupBy("_part").agg(
        *[fn.summary.alias(name) for name, fn in funcs.items()]
    )
    slices = Window.partitionBy(*[F.col("_part")[key] for key in keys]).orderBy(
        "_part._slice"
    )
    carry_cols = {name: f"_carried_{name}" for name in funcs}
    carry_df = summaries.select(
        "_part",
        *[
            fn.carry(F.col(name), slices).alias(carry_cols[name])
            for name, fn in funcs.items()
        ],
    )

    joined = lookup_join(sliced, materialize_if_large(carry_df), ["_part"])
    combined = {
        name: fn.combine(F.col(name), F.col(carry_cols[name]))
        for name, fn in funcs.items()
    }
    result = _apply_window(joined, ["_part"], order_by, funcs).withColumns(combined)
    return result.select(*df.columns, *funcs)


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(_START, -1))


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)
