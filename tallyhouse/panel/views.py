"""Catalog views for the dashboard.

Persistent views must be defined in SQL, so the reports in :mod:`.reports` and :mod:`.coverage`
are duplicated here with their default arguments. Tests verify that both versions match.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.quoting import sql_text
from tallyhouse.functions.text import isin_ignore_case_sql
from tallyhouse.panel.days import CONTINENTS, SUBTOTALS
from tallyhouse.panel.reports import DEFAULT_LOCATION
from tallyhouse.sources.loading import DEATHS_FEED, VACCINATIONS_FEED
from tallyhouse.sources.tables import Namespace


def _percent(numerator: str, denominator: str) -> str:
    return f"try_divide(100D * {numerator}, {denominator})"


def _rounded_percent(numerator: str, denominator: str, decimal_places: int) -> str:
    scale = 10 ** (decimal_places + 1)
    scaled = f"CAST({numerator} AS DECIMAL(19, 0)) * {100 * scale}"
    quotient = f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    return f"CAST(round({quotient}, -1) AS DOUBLE) / {scale}"


# The hash salts the sort key, so a day with many distinct reports is sorted across multiple tasks.
_BY_DAY = "location, date, xxhash64(population, total_cases)"

# Maps each view name used by the dashboard to its SQL query.
VIEWS = {
    "india_death_percent": f"""
        SELECT location, date, total_cases, new_cases, total_deaths, population,
               {_rounded_percent("total_deaths", "total_cases", 2)} AS death_percent
        FROM reports
        WHERE contains(lower(location), {sql_text(DEFAULT_LOCATION.lower())})
        ORDER BY {_BY_DAY}""",
    "india_infected_percent": f"""
        SELECT location, date, population, total_cases,
               {_rounded_percent("total_cases", "population", 4)} AS infected_percentage
        FROM reports
        WHERE {isin_ignore_case_sql("location", [DEFAULT_LOCATION])}
        ORDER BY {_BY_DAY}""",
    "countries_highest_infected": f"""
        SELECT location, population, max(total_cases) AS highest_infection_count,
               max({_percent("total_cases", "population")}) AS infected_population_percentage
        FROM reports
        GROUP BY ALL
        ORDER BY infected_population_percentage DESC, location""",
    "countries_highest_death_count": f"""
        SELECT location, max(total_deaths) AS total_death_count
        FROM reports
        WHERE NOT {isin_ignore_case_sql("location", SUBTOTALS)}
        GROUP BY ALL
        ORDER BY total_death_count DESC, location""",
    "continents_death_count": """
        SELECT continent, sum(new_cases) AS total_death_count
        FROM with_continent
        GROUP BY ALL
        ORDER BY total_death_count DESC, continent""",
    "global_cases": f"""
        SELECT sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
               {_percent("sum(new_deaths)", "sum(new_cases)")} AS death_percentage
        FROM with_continent""",
    "countries_vaccinated_percentage": f"""
        SELECT continent, location, max(vaccinated) AS count_of_fully_vaccinated, population,
               {_rounded_percent("max(vaccinated)", "population", 2)} AS vaccinated_percentage
        FROM (SELECT DISTINCT continent, location, date, population
              FROM with_continent
              WHERE NOT {isin_ignore_case_sql("location", CONTINENTS)})
        JOIN (SELECT location, date, max(people_fully_vaccinated) AS vaccinated
              FROM figures
              GROUP BY ALL) USING (location, date)
        GROUP BY continent, location, population
        ORDER BY vaccinated_percentage DESC, location""",
}


def publish_views(
    namespace: Namespace,
    deaths_table: str = DEATHS_FEED.table,
    vaccinations_table: str = VACCINATIONS_FEED.table,
) -> None:
    """Create or replace the views over the two panel tables. The views are not materialized."""
    ctes = f"""
        WITH reports AS (TABLE {namespace.qualify(deaths_table)}),
             figures AS (TABLE {namespace.qualify(vaccinations_table)}),
             with_continent AS (SELECT * FROM reports WHERE continent IS NOT NULL)"""
    for name, query in VIEWS.items():
        namespace.create_view(name, ctes + query)


def view_sizes(namespace: Namespace) -> DataFrame:
    """Return the row count of each published view."""
    count_dfs = [
        namespace.read(name).agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count")
        )
        for name in VIEWS
    ]
    return reduce(DataFrame.union, count_dfs)
