"""Vaccination coverage: doses and fully vaccinated people relative to population.

Population comes from the case panel, so the panels are inner joined on location and date. Unmatched
days are dropped, and duplicate keys cause fan-out. Only :func:`rolling_doses` returns those joined
rows; the other jobs first aggregate the vaccination panel to one row per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.numbers import (
    to_decimal,
    percent,
    rounded_percent,
    sum_or_zero,
    integer_divide,
)
from tallyhouse.functions.text import isin_ignore_case
from tallyhouse.operators.ordered import (
    with_group_windows,
    running_max,
    with_total_to_date,
)
from tallyhouse.operators.skew import (
    find_hot_keys,
    join_many_to_many,
    lookup_join,
    materialize_if_large,
    join_key_counts,
)
from tallyhouse.panel.days import (
    CONTINENTS,
    DAY_KEY,
    REPORT_KEY,
    filter_countries,
    daily_reports,
    keyed_rows_with_day,
    drop_null_keys,
    filter_non_null_continent,
)
from tallyhouse.sources.tables import create_snapshot

# Name that downstream consumers use to query the full coverage snapshot.
COVERAGE_SNAPSHOT = "percentage_vaccinated_population"

MILESTONES = (10, 25, 50, 70)

_DOSES = "new_vaccinations"
_VACCINATED = "people_fully_vaccinated"
_ROLLING = "rolling_count_vaccinated"


def rolling_doses(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join the panels and add a running dose total per location, shared by rows on the same date."""
    reports = drop_null_keys(filter_non_null_continent(deaths)).select(
        "continent", *REPORT_KEY, "population"
    )
    doses = drop_null_keys(vaccinations).select(*REPORT_KEY, _DOSES)
    counts = join_key_counts(reports, doses, REPORT_KEY)
    hot = find_hot_keys(
        counts, ["location"], weight=F.col("left").cast("double") * F.col("right")
    )
    joined = (
        join_many_to_many(reports, doses, REPORT_KEY)
        if hot
        else reports.join(doses, REPORT_KEY)
    )
    with_totals = with_total_to_date(
        joined, ["location"], "date", _DOSES, _ROLLING, hot
    )
    return with_totals.select(*reports.columns, _DOSES, _ROLLING)


def dose_coverage(
    deaths: DataFrame, vaccinations: DataFrame, exclude: Sequence[str] = CONTINENTS
) -> DataFrame:
    """Return each country's peak running dose total and its percentage of the population.

    Negative corrections can make the peak exceed the final total. The two ``vacinated`` columns
    keep their misspelling for compatibility with downstream consumers.
    """
    joined = _join_vaccination_aggregate(
        deaths, vaccinations, exclude, F.sum(_DOSES).alias("doses")
    )
    hot = find_hot_keys(drop_null_keys(filter_non_null_continent(deaths)), ["location"])
    peak = F.max(_ROLLING)
    return (
        with_total_to_date(joined, ["location"], "date", "doses", _ROLLING, hot)
        .groupBy("location", "continent", "population")
        .agg(
            peak.alias("total_vacinated"),
            percent(peak, F.col("population")).alias("percentage_vacinated"),
        )
        .drop("continent")
        .orderBy(F.desc("percentage_vacinated"), "location")
    )


def coverage_outliers(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return countries with more doses than people, showing that doses do not measure coverage."""
    return dose_coverage(deaths, vaccinations).filter(
        F.col("percentage_vacinated") > 100
    )


def full_coverage(
    deaths: DataFrame, vaccinations: DataFrame, exclude: Sequence[str] = CONTINENTS
) -> DataFrame:
    """Return the peak count and percentage of fully vaccinated people per country."""
    max_vaccinated = F.max(_VACCINATED).alias("count_of_fully_vaccinated")
    peaks = peak_coverage(
        _join_vaccination_aggregate(deaths, vaccinations, exclude, max_vaccinated)
    )
    return peaks.orderBy(F.desc("vaccinated_percentage"), "location")


def peak_coverage(counts: DataFrame) -> DataFrame:
    """Aggregate fully vaccinated counts, or previous results, to the peak per country."""
    peak = F.max("count_of_fully_vaccinated")
    return (
        counts.groupBy("continent", "location", "population")
        .agg(
            peak.alias("count_of_fully_vaccinated"),
            rounded_percent(peak, F.col("population"), 2).alias(
                "vaccinated_percentage"
            ),
        )
        .select(schemas.COVERAGE.names)
    )


def coverage_snapshot(
    deaths: DataFrame, vaccinations: DataFrame, name: str = COVERAGE_SNAPSHOT
) -> DataFrame:
    """Create or replace a temporary table with a snapshot of :func:`full_coverage`."""
    return create_snapshot(full_coverage(deaths, vaccinations), name, schemas.COVERAGE)


def coverage_asof(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return each case report with the latest fully vaccinated count as of its date.

    The panels are unioned and forward-filled per location, which avoids a range join.
    """
    observation = F.struct(F.col("date").alias("reported_on"), _VACCINATED)
    non_null_df = drop_null_keys(vaccinations).filter(F.col(_VACCINATED).isNotNull())
    events = deaths.select(
        *REPORT_KEY, "population", F.lit(True).alias("is_report")
    ).unionByName(
        non_null_df.select(
            *REPORT_KEY, observation.alias("figure"), F.lit(False).alias("is_report")
        ),
        allowMissingColumns=True,
    )
    window_funcs = {"latest": running_max(F.col("figure"))}
    vaccinated_pct = rounded_percent(F.col(_VACCINATED), F.col("population"), 2)
    return (
        with_group_windows(events, ["location"], ["date", "is_report"], window_funcs)
        .filter("is_report")
        .select(*REPORT_KEY, "population", "latest.*")
        .withColumn("vaccinated_percentage", vaccinated_pct)
    )


def coverage_milestones(
    deaths: DataFrame, vaccinations: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Return when each country began vaccinating and first reached each milestone; null if never."""
    populations = (
        filter_countries(deaths)
        .groupBy("location")
        .agg(F.max("population").alias("population"))
    )
    valid_populations = materialize_if_large(
        populations.filter(F.col("population") > 0)
    )
    metrics = keyed_rows_with_day(vaccinations).select(
        *DAY_KEY, "total_vaccinations", _VACCINATED
    )
    # Add a placeholder row per country to retain countries with no vaccination data.
    progress = lookup_join(
        metrics, valid_populations, ["location"], "inner"
    ).unionByName(valid_populations, allowMissingColumns=True)

    day = F.col("day")
    vaccinated = to_decimal(F.col(_VACCINATED))
    milestone_dates = [
        F.struct(
            F.lit(milestone).alias("milestone"),
            F.min(
                F.when(
                    vaccinated * 100 >= to_decimal(F.col("population")) * milestone, day
                )
            ).alias("day"),
        )
        for milestone in milestones
    ]
    milestones_df = progress.groupBy("location").agg(
        F.min(F.when(F.col("total_vaccinations") > 0, day)).alias("started_on"),
        F.array(*milestone_dates).alias("first_days"),
    )
    return milestones_df.select(
        "location", "started_on", F.inline("first_days")
    ).select(
        "location",
        "milestone",
        "started_on",
        day.alias("reached_on"),
        F.datediff(day, "started_on").alias("days_taken"),
    )


def fatality_by_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Compute the case fatality rate by continent and 10-point band of same-day full coverage."""
    reports = daily_reports(
        filter_countries(deaths), "continent", "population", "new_cases", "new_deaths"
    )
    vaccinated = F.col(_VACCINATED)
    population = F.col("population")
    band_index = integer_divide(to_decimal(vaccinated) * 10, to_decimal(population))
    case_count = sum_or_zero("new_cases")
    death_count = sum_or_zero("new_deaths")
    return (
        reports.join(daily_reports(vaccinations, _VACCINATED), DAY_KEY)
        .filter((vaccinated >= 0) & (population > 0))
        .groupBy(
            "continent", (F.least(band_index, F.lit(10)).cast("int") * 10).alias("band")
        )
        .agg(
            F.count("*").alias("location_days"),
            case_count.alias("cases"),
            death_count.alias("deaths"),
            percent(death_count, case_count).alias("death_percentage"),
        )
    )


def _join_vaccination_aggregate(
    deaths: DataFrame, vaccinations: DataFrame, exclude: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Inner join country case reports to vaccinations aggregated by location and date."""
    reports = drop_null_keys(filter_non_null_continent(deaths)).filter(
        ~isin_ignore_case("location", exclude)
    )
    aggregated = drop_null_keys(vaccinations).groupBy(REPORT_KEY).agg(agg_expr)
    return lookup_join(
        reports.select("continent", *REPORT_KEY, "population"),
        aggregated,
        REPORT_KEY,
        "inner",
    )
