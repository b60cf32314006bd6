"""Rates, peaks and totals of cases and deaths.

These reports do not deduplicate their input, so duplicate rows are counted. A peak is the maximum
value ever reported, which can exceed the latest value after a correction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent, rounded_percent
from tallyhouse.functions.text import contains, isin_ignore_case
from tallyhouse.operators.ordered import with_global_windows, row_number, salted_sort
from tallyhouse.panel.days import REPORT_KEY, SUBTOTALS, filter_non_null_continent

# The country shown in the dashboard's daily time series.
DEFAULT_LOCATION = "India"


def death_percent(
    deaths: DataFrame, location_substring: str = DEFAULT_LOCATION
) -> DataFrame:
    """Return the case fatality rate by date for locations containing ``location_substring``."""
    fatality_pct = rounded_percent(F.col("total_deaths"), F.col("total_cases"), 2)
    reports = deaths.filter(contains("location", location_substring)).select(
        *REPORT_KEY, "total_cases", "new_cases", "total_deaths", "population"
    )
    return salted_sort(reports, REPORT_KEY).withColumn("death_percent", fatality_pct)


def infected_percent(deaths: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Return a location's cumulative cases as a percentage of its population, by date."""
    infected_pct = rounded_percent(F.col("total_cases"), F.col("population"), 4)
    reports = deaths.filter(isin_ignore_case("location", [location])).select(
        *REPORT_KEY, "population", "total_cases"
    )
    return salted_sort(reports, REPORT_KEY).withColumn(
        "infected_percentage", infected_pct
    )


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Return peak cases and infection rate per location and population, including subtotals."""
    return _infection_peaks(deaths).orderBy(
        F.desc("infected_population_percentage"), "location"
    )


def infection_rank(deaths: DataFrame) -> DataFrame:
    """Rank :func:`peak_infection` rows from 1, breaking ties by location, then population."""
    peaks = _infection_peaks(deaths)
    order_by = [F.desc("infected_population_percentage"), "location", "population"]
    ranked = with_global_windows(peaks, order_by, {"rank": row_number()})
    return ranked.select("rank", *peaks.columns).orderBy("rank")


def peak_deaths(deaths: DataFrame, exclude: Sequence[str] = SUBTOTALS) -> DataFrame:
    """Return the peak death count for each location not in ``exclude``."""
    peaks = _death_peaks(deaths, exclude, ["location"])
    return peaks.orderBy(F.desc("total_death_count"), "location")


def death_share(deaths: DataFrame, exclude: Sequence[str] = SUBTOTALS) -> DataFrame:
    """Return peak deaths per location and population, as a count and a percentage of population."""
    mortality_pct = percent(F.col("total_death_count"), F.col("population"))
    return (
        _death_peaks(deaths, exclude, ["location", "population"])
        .withColumn("population_death_percentage", mortality_pct)
        .orderBy(F.desc("total_death_count"), "location")
    )


def continent_totals(deaths: DataFrame, measure: str = "new_cases") -> DataFrame:
    """Sum a daily measure per continent.

    The dashboard's column is called ``total_death_count`` although by default it sums cases. Pass
    ``measure="new_deaths"`` for deaths.
    """
    return (
        filter_non_null_continent(deaths)
        .groupBy("continent")
        .agg(F.sum(measure).alias("total_death_count"))
        .orderBy(F.desc("total_death_count"), "continent")
    )


def global_totals(deaths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum daily cases and deaths across all continents, optionally grouped by ``by``."""
    total_cases = F.sum("new_cases")
    total_deaths = F.sum("new_deaths")
    return (
        filter_non_null_continent(deaths)
        .groupBy(*by)
        .agg(
            total_cases.alias("total_cases"),
            total_deaths.alias("total_deaths"),
            percent(total_deaths, total_cases).alias("death_percentage"),
        )
    )


def _infection_peaks(deaths: DataFrame) -> DataFrame:
    infected_pct = percent(F.col("total_cases"), F.col("population"))
    return deaths.groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infection_count"),
        F.max(infected_pct).alias("infected_population_percentage"),
    )


def _death_peaks(
    deaths: DataFrame, exclude: Sequence[str], keys: list[str]
) -> DataFrame:
    filtered = deaths.filter(~isin_ignore_case("location", exclude))
    return filtered.groupBy(keys).agg(F.max("total_deaths").alias("total_death_count"))
