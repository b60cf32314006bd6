"""DuckDB reference queries for the models' training and scoring rows, used by the tests.

Predictions cannot be expressed in SQL. The tests verify that the models use these rows, and
validate predictions by holdout accuracy or against a direct solution.
"""

from tallyhouse.housing.duckdb_sql import PRICED_RECORDS, build_repeat_sales_sql
from tallyhouse.panel.duckdb_sql import COUNTRY_DAYS

SALES_TO_PRICE = f"""
    SELECT uniqueid, saledate, price FROM {PRICED_RECORDS} WHERE year(saledate) >= 2019"""

MEDIAN_TRAINING_PRICE = f"""
    SELECT median(price) FROM {PRICED_RECORDS} WHERE year(saledate) < 2019 AND price >= 1000"""

VACANCY_LABELS = f"""
    SELECT uniqueid, saledate,
           MAP {{'y': true, 'yes': true, 'n': false, 'no': false}}[lower(soldasvacant)] AS vacant,
           coalesce(vacant IS NOT NULL AND year(saledate) < 2019, false) AS in_training
    FROM {PRICED_RECORDS}"""

DAYS_TO_FORECAST = f"""
    SELECT r.location, r.day, greatest(r.new_deaths, 0) AS actual_deaths,
           greatest(b.new_deaths, 0) AS baseline_deaths
    FROM {COUNTRY_DAYS} r JOIN {COUNTRY_DAYS} b ON b.location = r.location AND b.day = r.day - 7
    WHERE r.new_deaths IS NOT NULL AND b.new_deaths IS NOT NULL
      AND r.day > (SELECT max(day) - 21 FROM {COUNTRY_DAYS})"""

MORTALITY_OBSERVATIONS = """
    SELECT * EXCLUDE (location)
    FROM (SELECT location, max(median_age) FILTER (isfinite(median_age)) AS age,
                 max(gdp_per_capita) FILTER (isfinite(gdp_per_capita)) AS wealth,
                 max(hospital_beds_per_thousand) FILTER (isfinite(hospital_beds_per_thousand))
                     AS beds
          FROM daily_vaccinations GROUP BY 1)
    JOIN (SELECT location, 1e6 * max(total_deaths) / max(population) AS mortality
          FROM daily_deaths WHERE continent <> '' GROUP BY 1 HAVING max(population) > 0)
    USING (location)
    WHERE age + wealth + beds + mortality IS NOT NULL"""

RESALES_BETWEEN_QUARTERS = f"""
    SELECT date_trunc('quarter', previous_date)::DATE AS earlier,
           date_trunc('quarter', saledate)::DATE AS later, ln(price / previous_price) AS log_change
    FROM ({build_repeat_sales_sql(1000)}) WHERE earlier <> later"""
