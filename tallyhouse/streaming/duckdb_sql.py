"""DuckDB reference queries for testing the final output of the streaming jobs."""

from tallyhouse.housing.duckdb_sql import PRICED_RECORDS
from tallyhouse.panel.duckdb_sql import CASE_AND_DEATH_SUMS, WINNING_REVISIONS

WEEKLY_TOTALS = f"""
    SELECT continent, date_trunc('week', date)::DATE AS week_start, count(*) AS reports,
           {CASE_AND_DEATH_SUMS}
    FROM daily_deaths WHERE continent IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"""

ROLLING_DOSES = """
    SELECT location, date, sum(new_vaccinations)::BIGINT AS doses,
           (sum(doses) OVER (PARTITION BY location ORDER BY date))::BIGINT AS rolling_doses
    FROM daily_vaccinations
    WHERE continent IS NOT NULL AND location IS NOT NULL AND date IS NOT NULL
    GROUP BY location, date"""

LATEST_REVISIONS = f"""
    SELECT location, date, revision_id, issued_at, continent, population, total_cases, new_cases,
           total_deaths, new_deaths
    FROM {WINNING_REVISIONS} WHERE change_kind <> 'delete'"""

# List all IDs of each distinct sale, since the stream may keep any one of them.
UNIQUE_SALES = f"""
    SELECT parcelid, string_split(propertyaddress, ',')[1] AS property_address, saledate,
           saleprice, legalreference, list(uniqueid) AS uniqueids
    FROM {PRICED_RECORDS} GROUP BY ALL"""
