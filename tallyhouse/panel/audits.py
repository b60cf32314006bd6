"""Data quality checks for unique keys, monotonic cumulative totals and consistent subtotals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.skew import find_hot_keys, join_key_counts
from tallyhouse.panel.days import (
    CONTINENTS,
    DAY_KEY,
    REPORT_KEY,
    WORLD,
    daily_reports,
    has_many_duplicates,
    drop_null_keys,
    report_counts,
)


def join_audit(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Report duplicate keys, unmatched rows and join cardinality of the panels per location.

    The join size is computed from per-key row counts, without running the join.
    """
    key_counts = join_key_counts(deaths, vaccinations, REPORT_KEY)
    left_count = F.col("left")
    right_count = F.col("right")
    has_date = F.col("date").isNotNull()
    is_matched = (
        has_date & F.col("location").isNotNull() & (left_count > 0) & (right_count > 0)
    )
    return key_counts.groupBy("location").agg(
        F.sum(left_count).alias("deaths_rows"),
        F.sum(right_count).alias("vaccination_rows"),
        F.count_if(has_date & (left_count > 1)).alias("repeated_deaths_dates"),
        F.count_if(has_date & (right_count > 1)).alias("repeated_vaccination_dates"),
        sum_or_zero(F.when(~is_matched, left_count)).alias("unmatched_deaths_rows"),
        sum_or_zero(F.when(~is_matched, right_count)).alias(
            "unmatched_vaccination_rows"
        ),
        sum_or_zero(F.when(is_matched, left_count * right_count)).alias("paired_rows"),
    )


def cumulative_audit(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Find days where a total decreased or its change differs from the summed daily values."""
    case_cols = ("total_cases", "new_cases")
    death_cols = ("total_deaths", "new_deaths")
    dose_cols = ("total_vaccinations", "new_vaccinations")
    metrics = deaths.select(*REPORT_KEY, *case_cols, *death_cols).unionByName(
        vaccinations.select(*REPORT_KEY, *dose_cols), allowMissingColumns=True
    )
    changes = _measure_changes(
        metrics, cases=case_cols, deaths=death_cols, doses=dose_cols
    )
    total_change = F.col("total_change")
    return changes.filter(
        (total_change < 0) | (total_change != F.col("reported_change"))
    )


def subtotal_audit(deaths: DataFrame) -> DataFrame:
    """Reconcile published world and continent new case counts with the sum over their countries."""
    location = F.col("location")
    continent = F.col("continent")
    cases = F.col("new_cases")
    is_subtotal = location.isin(WORLD, *CONTINENTS)
    rollup_locations = (
        F.when(is_subtotal, F.array(location))
        .when(continent.isin(*CONTINENTS), F.array(F.lit(WORLD), continent))
        .when(continent != "", F.array(F.lit(WORLD)))
    )
    return (
        daily_reports(deaths, "continent", "new_cases")
        .withColumn("subtotal", F.explode(rollup_locations))
        .groupBy("subtotal", "day")
        .agg(
            F.bool_or(is_subtotal).alias("is_published"),
            F.max(F.when(is_subtotal, cases)).alias("reported_cases"),
            F.count_if(~is_subtotal).alias("members"),
            sum_or_zero(F.when(~is_subtotal, cases)).alias("member_cases"),
        )
        .filter("is_published")
        .drop("is_published")
        .withColumnRenamed("subtotal", "location")
        .withColumn("difference", F.col("reported_cases") - F.col("member_cases"))
    )


def _measure_changes(panel: DataFrame, **measures: tuple[str, str]) -> DataFrame:
    """Compute changes since the previous non-null total, per measure, location and day.

    Each measure is a (total column, daily column) pair. Changes are null on days without a total.
    Measures are unpivoted only at the end, so they share one shuffle and one sort.
    """
    columns = [name for pair in measures.values() for name in pair]
    counts = report_counts(drop_null_keys(panel).groupBy("location"))
    hot = (
        None
        if has_many_duplicates(counts)
        else find_hot_keys(counts, ["location"], F.col("rows"))
    )
    daily_df = daily_reports(
        panel.dropna(how="all", subset=columns), *columns, hot_locations=hot
    )
    window = Window.partitionBy("location").orderBy("day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def lag_non_null(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(preceding_window)

    def compute_changes(measure: str, total: Column, daily: Column) -> Column:
        has_total = total.isNotNull()
        running_total = F.when(
            has_total, F.sum(F.coalesce(daily, F.lit(0))).over(window)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            *DAY_KEY,
            lag_non_null(F.when(has_total, F.col("day"))).alias("previous_day"),
            (total - lag_non_null(total)).alias("total_change"),
            (running_total - lag_non_null(running_total)).alias("reported_change"),
        )

    structs = [
        compute_changes(measure, *map(F.col, pair))
        for measure, pair in measures.items()
    ]
    return daily_df.select(F.array(*structs).alias("changes")).select(
        F.inline("changes")
    )
