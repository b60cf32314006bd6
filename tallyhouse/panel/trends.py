"""Time series metrics per location: rolling windows, ranks, growth, waves and lag correlation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month, truncate_to_week
from tallyhouse.functions.numbers import to_decimal, percent, rate, sum_or_zero
from tallyhouse.operators.ordered import with_group_windows, row_number
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.panel.days import (
    DAY_KEY,
    REPORT_KEY,
    filter_countries,
    daily_reports,
    keyed_rows_with_day,
    drop_null_keys,
    location_day_window,
)
from tallyhouse.sources.tables import Namespace

INCIDENCE_POPULATION_BASE = 100_000


def latest_status(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return the latest non-null value of each metric per location; ties take the largest value."""

    def latest_non_null(col_name: str) -> Column:
        value = F.col(col_name)
        return F.max(F.when(value.isNotNull(), F.struct("date", value.alias("value"))))

    combined_df = deaths.select(
        *REPORT_KEY, "population", "total_cases", "total_deaths"
    ).unionByName(
        vaccinations.select(*REPORT_KEY, "people_fully_vaccinated"),
        allowMissingColumns=True,
    )
    cases = latest_non_null("total_cases")
    vaccinated = latest_non_null("people_fully_vaccinated")
    return (
        drop_null_keys(combined_df)
        .groupBy("location")
        .agg(
            latest_non_null("population")["value"].alias("population"),
            cases["value"].alias("total_cases"),
            cases["date"].alias("cases_as_of"),
            latest_non_null("total_deaths")["value"].alias("total_deaths"),
            vaccinated["value"].alias("people_fully_vaccinated"),
            vaccinated["date"].alias("vaccinated_as_of"),
        )
    )


def daily_rank(deaths: DataFrame) -> DataFrame:
    """Rank countries by infected percentage for each day and include the previous day's rank."""
    cases = F.col("total_cases")
    population = F.col("population")
    infection_rates_df = (
        daily_reports(filter_countries(deaths), "total_cases", "population")
        .filter(cases.isNotNull() & (population > 0))
        .select(
            "day", "location", percent(cases, population).alias("infected_percentage")
        )
    )
    ranked_df = with_group_windows(
        infection_rates_df,
        ["day"],
        [F.desc("infected_percentage"), "location"],
        {"day_rank": row_number()},
        hot=find_hot_keys(keyed_rows_with_day(filter_countries(deaths)), ["day"]),
    )
    return ranked_df.withColumn("previous_rank", _lag_by_days("day_rank", "day", 1))


def calendar_fill(deaths: DataFrame) -> DataFrame:
    """Fill date gaps between each location's first and last report, forward-filling the totals."""
    total_cols = ["total_cases", "total_deaths"]
    cumulative_window = location_day_window().rowsBetween(Window.unboundedPreceding, 0)
    days_covered = F.coalesce(
        F.datediff(F.lead("day").over(location_day_window()), "day"), F.lit(1)
    )
    intervals_df = daily_reports(deaths, "new_cases", *total_cols).select(
        *DAY_KEY,
        "new_cases",
        *[
            F.last(name, ignorenulls=True).over(cumulative_window).alias(name)
            for name in total_cols
        ],
        days_covered.alias("days_covered"),
    )
    is_reported = F.col("offset") == 0
    offsets = F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
    return intervals_df.withColumn("offset", offsets).select(
        "location",
        F.date_add("day", "offset").alias("day"),
        is_reported.alias("reported"),
        F.when(is_reported, F.col("new_cases")).alias("new_cases"),
        *total_cols,
    )


def rolling_incidence(deaths: DataFrame, days: int = 14) -> DataFrame:
    """Compute rolling cases, deaths and cases per 100,000 people over ``days`` calendar days."""
    rolling_window = location_day_window().rangeBetween(1 - days, 0)
    rolling_df = daily_reports(deaths, "population", "new_cases", "new_deaths").select(
        *DAY_KEY,
        "population",
        F.count("*").over(rolling_window).cast("int").alias("days_reported"),
        F.sum("new_cases").over(rolling_window).alias(f"cases_{days}d"),
        F.sum("new_deaths").over(rolling_window).alias(f"deaths_{days}d"),
    )
    incidence = rate(
        F.col(f"cases_{days}d"), F.col("population"), INCIDENCE_POPULATION_BASE
    )
    return rolling_df.withColumn("incidence", incidence).drop("population")


def weekly_growth(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Compute weekly cases, week-over-week growth and test positivity rate per location."""
    new_cases = F.col("new_cases")
    new_tests = F.col("new_tests")
    tests_df = daily_reports(vaccinations.filter(new_tests > 0), "new_tests")
    has_both_counts = new_cases.isNotNull() & new_tests.isNotNull()
    positivity = percent(
        F.sum(F.when(has_both_counts, new_cases)),
        F.sum(F.when(has_both_counts, new_tests)),
    )
    weekly_df = (
        daily_reports(deaths, "new_cases")
        .join(tests_df, DAY_KEY, "left")
        .groupBy("location", truncate_to_week(F.col("day")).alias("week_start"))
        .agg(
            sum_or_zero(new_cases).alias("cases"),
            positivity.alias("positive_percentage"),
        )
        .withColumn("previous_cases", _lag_by_days("cases", "week_start", 7))
    )
    previous_cases = F.col("previous_cases")
    growth = F.when(
        previous_cases > 0, percent(F.col("cases") - previous_cases, previous_cases)
    )
    return weekly_df.select(
        "location",
        "week_start",
        "cases",
        previous_cases,
        growth.alias("growth_percentage"),
        "positive_percentage",
    )


def monthly_rollup(deaths: DataFrame) -> DataFrame:
    """Roll up monthly totals by country, continent and world from country rows, so they reconcile."""
    by_country_df = (
        daily_reports(filter_countries(deaths), "continent", "new_cases", "new_deaths")
        .groupBy(
            truncate_to_month(F.col("day")).alias("month"), "continent", "location"
        )
        .agg(
            sum_or_zero("new_cases").alias("cases"),
            sum_or_zero("new_deaths").alias("deaths"),
        )
    )
    keys = ["month", "continent", "location"]
    rollup_df = by_country_df.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.count_distinct("location").alias("locations"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    )
    level = (
        F.when(F.col("continent").isNull(), "world")
        .when(F.col("location").isNull(), "continent")
        .otherwise("location")
    )
    death_percentage = percent(F.col("deaths"), F.col("cases"))
    return rollup_df.select(
        level.alias("level"), "*", death_percentage.alias("death_percentage")
    )


def publish_monthly_rollup(
    namespace: Namespace, deaths: DataFrame, table: str = "monthly_rollup"
) -> DataFrame:
    """Save :func:`monthly_rollup` as a table partitioned by month and read it back."""
    rollup_df = monthly_rollup(deaths)
    saved_df = namespace.save(
        table, rollup_df.hint("rebalance", "month"), partition_by="month"
    )
    return saved_df.select(rollup_df.columns)


def waves(
    deaths: DataFrame, min_incidence: int = 50, min_reports: int = 7
) -> DataFrame:
    """Find runs of ``min_reports`` or more reports with weekly cases per 100,000 >= ``min_incidence``.

    Only a report below the threshold ends a wave; days without a report do not.
    """
    weekly_cases = F.col("weekly")
    population = F.col("population")
    rolling_sum = F.sum("new_cases").over(location_day_window().rangeBetween(-6, 0))
    is_high = (population > 0) & (
        to_decimal(weekly_cases) * INCIDENCE_POPULATION_BASE
        >= to_decimal(population) * min_incidence
    )
    return (
        daily_reports(filter_countries(deaths), "population", "new_cases")
        .withColumn("weekly", F.coalesce(rolling_sum, F.lit(0)))
        .withColumn("is_high", F.coalesce(is_high, F.lit(False)))
        .withColumn(
            "lows_before", F.count_if(~F.col("is_high")).over(location_day_window())
        )
        .filter("is_high")
        .groupBy("location", "lows_before")
        .agg(
            F.count("*").alias("reports"),
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            sum_or_zero("new_cases").alias("cases"),
            F.min_by("day", F.struct(-weekly_cases, "day")).alias("peak_day"),
            F.max(weekly_cases).alias("peak_weekly_cases"),
        )
        .filter(F.col("reports") >= min_reports)
        .drop("lows_before", "reports")
    )


def case_death_lag(
    deaths: DataFrame, max_lag: int = 28, min_pairs: int = 10
) -> DataFrame:
    """Correlate daily cases with later daily deaths, per country and lag in days.

    A window collects the next ``max_lag`` days for each row, and the pairs are aggregated in the
    same task to avoid shuffling them.
    """
    new_cases = F.col("new_cases")
    new_deaths = F.col("new_deaths")
    outcome = F.when(
        new_deaths.isNotNull(), F.struct(F.col("day").alias("later_day"), new_deaths)
    )
    has_variance = (F.min(new_cases) != F.max(new_cases)) & (
        F.min(new_deaths) != F.max(new_deaths)
    )
    pearson = F.try_divide(
        F.covar_pop(new_cases, new_deaths),
        F.stddev_pop(new_cases) * F.stddev_pop(new_deaths),
    )
    return (
        daily_reports(filter_countries(deaths), "new_cases", "new_deaths")
        .withColumn(
            "outcomes",
            F.collect_list(outcome).over(
                location_day_window().rangeBetween(0, max_lag)
            ),
        )
        .filter(new_cases.isNotNull())
        .select(*DAY_KEY, new_cases, F.inline("outcomes"))
        .groupBy("location", F.datediff("later_day", "day").alias("lag_days"))
        .agg(
            F.count("*").alias("pairs"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def _lag_by_days(value_col: str, date_col: str, days: int) -> Column:
    """Return the value from the location's previous row if exactly ``days`` earlier, else null."""
    window = Window.partitionBy("location").orderBy(date_col)
    return F.when(
        F.datediff(date_col, F.lag(date_col).over(window)) == days,
        F.lag(value_col).over(window),
    )
