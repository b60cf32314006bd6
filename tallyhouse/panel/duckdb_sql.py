"""Reference DuckDB queries defining the expected output of each panel job.

These queries favor simplicity and use joins and windows that would not scale. The tests validate
the Spark jobs against their results.
"""


def _percent(numerator: str, denominator: str) -> str:
    return f"100.0::DOUBLE * ({numerator}) / nullif({denominator}, 0)"


def _rounded_percent(numerator: str, denominator: str, decimals: int) -> str:
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**decimals
    rounded_abs = f"(200 * {scale} * abs({num}) + abs({denom})) // (2 * abs({denom}))"
    return f"(sign({num}) * sign({denom}) * ({rounded_abs}))::DOUBLE / {scale}"


def _daily(table: str, condition: str = "true") -> str:
    return f"""(
        SELECT location, date::DATE AS day, max(COLUMNS(* EXCLUDE (location, date)))
        FROM {table}
        WHERE location IS NOT NULL AND date IS NOT NULL AND {condition}
        GROUP BY location, day)"""


_CONTINENTS = "'Africa', 'Asia', 'Europe', 'North America', 'Oceania', 'South America'"
_SUBTOTALS = f"{_CONTINENTS}, 'European Union', 'International', 'World'"

_DAYS = _daily("daily_deaths")
_VACCINATION_DAYS = _daily("daily_vaccinations")
COUNTRY_DAYS = _daily("daily_deaths", "continent <> ''")

DEATH_PERCENT = f"""
    SELECT location, date, total_cases, new_cases, total_deaths, population,
           {_rounded_percent("total_deaths", "total_cases", 2)} AS death_percent
    FROM daily_deaths WHERE lower(location) LIKE '%india%'"""

INFECTED_PERCENT = f"""
    SELECT location, date, population, total_cases,
           {_rounded_percent("total_cases", "population", 4)} AS infected_percentage
    FROM daily_deaths WHERE lower(location) = 'india'"""

PEAK_INFECTION = f"""
    SELECT location, population, max(total_cases) AS highest_infection_count,
           max({_percent("total_cases", "population")}) AS infected_population_percentage
    FROM daily_deaths GROUP BY ALL"""

INFECTION_RANK = f"""
    SELECT row_number() OVER (ORDER BY infected_population_percentage DESC NULLS LAST,
                                       location NULLS FIRST, population NULLS FIRST) AS rank, *
    FROM ({PEAK_INFECTION})"""

DEATH_SHARE = f"""
    SELECT location, population, max(total_deaths) AS total_death_count,
           {_percent("max(total_deaths)", "population")} AS population_death_percentage
    FROM daily_deaths WHERE lower(location) NOT IN ({_SUBTOTALS.lower()})
    GROUP BY location, population"""

PEAK_DEATHS = f"""
    SELECT location, max(total_death_count) AS total_death_count
    FROM ({DEATH_SHARE}) GROUP BY ALL"""


def _continent_sums(measure: str) -> str:
    return f"""
        SELECT continent, sum({measure})::BIGINT AS total_death_count
        FROM daily_deaths GROUP BY ALL HAVING continent IS NOT NULL"""


CONTINENT_TOTALS = _continent_sums("new_cases")
CONTINENT_DEATHS = _continent_sums("new_deaths")

CASE_AND_DEATH_SUMS = f"""
    sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
    {_percent("sum(new_deaths)", "sum(new_cases)")} AS death_percentage"""

GLOBAL_TOTALS = (
    f"SELECT {CASE_AND_DEATH_SUMS} FROM daily_deaths WHERE continent IS NOT NULL"
)

DAILY_TOTALS = f"""
    SELECT date, {CASE_AND_DEATH_SUMS}
    FROM daily_deaths WHERE continent IS NOT NULL GROUP BY date"""

_JOINED_REPORTS = """(
    SELECT d.continent, location, date, d.population, v.new_vaccinations, v.people_fully_vaccinated
    FROM daily_deaths d JOIN daily_vaccinations v USING (location, date)
    WHERE d.continent IS NOT NULL)"""

ROLLING_DOSES = f"""
    SELECT * EXCLUDE (people_fully_vaccinated),
           (sum(new_vaccinations) OVER series)::BIGINT AS rolling_count_vaccinated
    FROM {_JOINED_REPORTS} WINDOW series AS (PARTITION BY location ORDER BY date)"""

DOSE_COVERAGE = f"""
    SELECT location, population, peak AS total_vacinated,
           {_percent("peak", "population")} AS percentage_vacinated
    FROM (SELECT continent, location, population, max(rolling_count_vaccinated) AS peak
          FROM ({ROLLING_DOSES}) GROUP BY ALL)
    WHERE lower(location) NOT IN ({_CONTINENTS.lower()})"""

COVERAGE_OUTLIERS = f"SELECT * FROM ({DOSE_COVERAGE}) WHERE percentage_vacinated > 100"

FULL_COVERAGE = f"""
    SELECT continent, location, peak AS count_of_fully_vaccinated, population,
           {_rounded_percent("peak", "population", 2)} AS vaccinated_percentage
    FROM (SELECT continent, location, population, max(people_fully_vaccinated) AS peak
          FROM {_JOINED_REPORTS} GROUP BY ALL)
    WHERE lower(location) NOT IN ({_CONTINENTS.lower()})"""

COVERAGE_ASOF = f"""
    WITH figures AS (
        SELECT location, date, max(people_fully_vaccinated) AS people
        FROM daily_vaccinations WHERE people_fully_vaccinated IS NOT NULL GROUP BY ALL),
    reports AS (
        SELECT location, date, population,
               (SELECT max(f.date) FROM figures f
                WHERE f.location = d.location AND f.date <= d.date) AS reported_on
        FROM daily_deaths d)
    SELECT r.*, people AS people_fully_vaccinated,
           {_rounded_percent("people", "population", 2)} AS vaccinated_percentage
    FROM reports r LEFT JOIN figures f ON f.location = r.location AND f.date = r.reported_on"""

COVERAGE_MILESTONES = """
    WITH goals AS (
        SELECT location, population, unnest([10, 25, 50, 70]) AS milestone
        FROM (SELECT location, max(population) AS population
              FROM daily_deaths WHERE continent <> '' AND location IS NOT NULL GROUP BY ALL)
        WHERE population > 0)
    SELECT location, milestone,
           min(date::DATE) FILTER (total_vaccinations > 0) AS started_on,
           min(date::DATE) FILTER (100::HUGEINT * people_fully_vaccinated
                                   >= milestone::HUGEINT * population) AS reached_on,
           (reached_on - started_on)::INTEGER AS days_taken
    FROM goals LEFT JOIN daily_vaccinations USING (location)
    GROUP BY location, milestone"""

_PERIOD_SUMS = f"""
    sum(coalesce(new_cases, 0))::BIGINT AS cases, sum(coalesce(new_deaths, 0))::BIGINT AS deaths,
    {_percent("deaths", "cases")} AS death_percentage"""

FATALITY_BY_COVERAGE = f"""
    SELECT d.continent,
           least(10::HUGEINT * people_fully_vaccinated // population * 10, 100)::INTEGER AS band,
           count(*) AS location_days, {_PERIOD_SUMS}
    FROM {COUNTRY_DAYS} d JOIN {_VACCINATION_DAYS} USING (location, day)
    WHERE people_fully_vaccinated >= 0 AND population > 0
    GROUP BY 1, 2"""


def _latest(table: str, column: str) -> str:
    return f"""(
        SELECT location, date, {column} FROM {table}
        WHERE date IS NOT NULL AND {column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC, {column} DESC) = 1)"""


LATEST_STATUS = f"""
    SELECT location, population, total_cases, c.date AS cases_as_of, total_deaths,
           people_fully_vaccinated, v.date AS vaccinated_as_of
    FROM (SELECT location FROM {_DAYS} UNION SELECT location FROM {_VACCINATION_DAYS})
    LEFT JOIN {_latest("daily_deaths", "population")} USING (location)
    LEFT JOIN {_latest("daily_deaths", "total_cases")} c USING (location)
    LEFT JOIN {_latest("daily_deaths", "total_deaths")} USING (location)
    LEFT JOIN {_latest("daily_vaccinations", "people_fully_vaccinated")} v USING (location)"""

DAILY_RANK = f"""
    WITH ranked AS (
        SELECT day, location, {_percent("total_cases", "population")} AS infected_percentage,
               row_number() OVER (PARTITION BY day ORDER BY infected_percentage DESC, location)
                   AS day_rank
        FROM {COUNTRY_DAYS} WHERE total_cases IS NOT NULL AND population > 0)
    SELECT r.*, p.day_rank AS previous_rank
    FROM ranked r LEFT JOIN ranked p ON p.location = r.location AND p.day = r.day - 1"""

CALENDAR_FILL = f"""
    WITH reports AS (SELECT *, true AS found FROM {_DAYS}),
    calendar AS (
        SELECT location, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM reports GROUP BY location)
    SELECT location, day, found IS NOT NULL AS reported, new_cases,
           last_value(total_cases IGNORE NULLS) OVER series AS total_cases,
           last_value(total_deaths IGNORE NULLS) OVER series AS total_deaths
    FROM calendar LEFT JOIN reports USING (location, day)
    WINDOW series AS (PARTITION BY location ORDER BY day)"""

ROLLING_INCIDENCE = f"""
    SELECT r.location, r.day, count(*)::INTEGER AS days_reported,
           sum(p.new_cases)::BIGINT AS cases_14d, sum(p.new_deaths)::BIGINT AS deaths_14d,
           100000.0::DOUBLE * cases_14d / nullif(r.population, 0) AS incidence
    FROM {_DAYS} r JOIN {_DAYS} p ON p.location = r.location AND r.day - p.day BETWEEN 0 AND 13
    GROUP BY r.location, r.day, r.population"""

WEEKLY_GROWTH = f"""
    WITH weeks AS (
        SELECT location, date_trunc('week', day)::DATE AS week_start,
               sum(coalesce(new_cases, 0))::BIGINT AS cases,
               sum(new_cases) FILTER (new_tests > 0) AS positives,
               sum(new_tests) FILTER (new_tests > 0 AND new_cases IS NOT NULL) AS tests
        FROM {_DAYS} LEFT JOIN {_VACCINATION_DAYS} USING (location, day) GROUP BY 1, 2)
    SELECT w.location, w.week_start, w.cases, p.cases AS previous_cases,
           if(p.cases > 0, {_percent("w.cases - p.cases", "p.cases")}, NULL) AS growth_percentage,
           {_percent("w.positives", "w.tests")} AS positive_percentage
    FROM weeks w LEFT JOIN weeks p ON p.location = w.location AND p.week_start = w.week_start - 7"""

MONTHLY_ROLLUP = f"""
    SELECT CASE grouping(continent, location)
               WHEN 0 THEN 'location' WHEN 1 THEN 'continent' ELSE 'world' END AS level,
           date_trunc('month', day)::DATE AS month, continent, location,
           count(DISTINCT location) AS locations, {_PERIOD_SUMS}
    FROM {COUNTRY_DAYS} GROUP BY month, ROLLUP (continent, location)"""

WAVES = f"""
    WITH weeks AS (
        SELECT location, day, population, coalesce(new_cases, 0) AS daily,
               row_number() OVER (PARTITION BY location ORDER BY day) AS position,
               sum(daily) OVER (PARTITION BY location ORDER BY day
                                RANGE INTERVAL 6 DAYS PRECEDING) AS weekly
        FROM {COUNTRY_DAYS}),
    high AS (
        SELECT *, position - row_number() OVER (PARTITION BY location ORDER BY day) AS run
        FROM weeks WHERE population > 0 AND weekly * 2000 >= population)
    SELECT location, min(day) AS start_day, max(day) AS end_day, sum(daily)::BIGINT AS cases,
           first(day ORDER BY weekly DESC, day) AS peak_day,
           max(weekly)::BIGINT AS peak_weekly_cases
    FROM high GROUP BY location, run HAVING count(*) >= 7"""

CASE_DEATH_LAG = f"""
    SELECT c.location, (d.day - c.day)::INTEGER AS lag_days, count(*) AS pairs,
           if(count(DISTINCT c.new_cases) > 1 AND count(DISTINCT d.new_deaths) > 1,
              corr(c.new_cases, d.new_deaths), NULL) AS correlation
    FROM {COUNTRY_DAYS} c JOIN {COUNTRY_DAYS} d
      ON d.location = c.location AND d.day - c.day BETWEEN 0 AND 28
    WHERE c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 10"""


def _side_audit(table: str, other_table: str) -> str:
    def count_key_matches(table_name: str) -> str:
        return f"(SELECT count(*) FROM {table_name} o WHERE o.location = t.location AND o.date = t.date)"

    return f"""(
        SELECT location, count(*) AS size, count(DISTINCT date) FILTER (copies > 1) AS repeated,
               count(*) FILTER (partners = 0) AS unmatched, sum(partners)::BIGINT AS paired
        FROM (SELECT location, date, count(*) OVER (PARTITION BY location, date) AS copies,
                     {count_key_matches(other_table)} AS partners
              FROM {table} t)
        GROUP BY ALL)"""


JOIN_AUDIT = f"""
    SELECT coalesce(d.location, v.location) AS location,
           coalesce(d.size, 0) AS deaths_rows, coalesce(v.size, 0) AS vaccination_rows,
           coalesce(d.repeated, 0) AS repeated_deaths_dates,
           coalesce(v.repeated, 0) AS repeated_vaccination_dates,
           coalesce(d.unmatched, 0) AS unmatched_deaths_rows,
           coalesce(v.unmatched, 0) AS unmatched_vaccination_rows,
           coalesce(d.paired, 0) AS paired_rows
    FROM {_side_audit("daily_deaths", "daily_vaccinations")} d
    FULL JOIN {_side_audit("daily_vaccinations", "daily_deaths")} v
      ON d.location IS NOT DISTINCT FROM v.location"""


def _total_changes(
    measure: str, daily_query: str, total_col: str, daily_col: str
) -> str:
    return f"""
        SELECT '{measure}' AS measure, s.*, sum(coalesce(r.{daily_col}, 0))::BIGINT AS reported_change
        FROM (SELECT location, day, lag(day) OVER series AS previous_day,
                     {total_col} - lag({total_col}) OVER series AS total_change
              FROM {daily_query} WHERE {total_col} IS NOT NULL
              WINDOW series AS (PARTITION BY location ORDER BY day)) s
        JOIN {daily_query} r ON r.location = s.location AND r.day > s.previous_day AND r.day <= s.day
        GROUP BY ALL"""


CUMULATIVE_AUDIT = f"""
    SELECT * FROM (
        {_total_changes("cases", _DAYS, "total_cases", "new_cases")} UNION ALL
        {_total_changes("deaths", _DAYS, "total_deaths", "new_deaths")} UNION ALL
        {_total_changes("doses", _VACCINATION_DAYS, "total_vaccinations", "new_vaccinations")})
    WHERE total_change < 0 OR total_change <> reported_change"""

SUBTOTAL_AUDIT = f"""
    WITH members AS (
        SELECT * FROM {_DAYS} WHERE continent <> '' AND location NOT IN ('World', {_CONTINENTS}))
    SELECT s.location, s.day, s.new_cases AS reported_cases, count(m.location) AS members,
           coalesce(sum(m.new_cases), 0)::BIGINT AS member_cases,
           s.new_cases - member_cases AS difference
    FROM {_DAYS} s LEFT JOIN members m ON m.day = s.day AND s.location IN ('World', m.continent)
    WHERE s.location IN ('World', {_CONTINENTS})
    GROUP BY 1, 2, 3"""

WINNING_REVISIONS = """(
    SELECT * FROM daily_revisions WHERE location IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location, date
                               ORDER BY issued_at DESC, revision_id DESC) = 1)"""

_REPORT = "continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths"

MERGE_REVISIONS = f"""
    SELECT {_REPORT}, NULL::BIGINT AS revision_id
    FROM daily_deaths ANTI JOIN {WINNING_REVISIONS} USING (location, date)
    UNION ALL
    SELECT {_REPORT}, revision_id FROM {WINNING_REVISIONS} WHERE change_kind <> 'delete'"""

REFRESH_TOTALS = f"""
    SELECT continent, date_trunc('month', date)::DATE AS month,
           coalesce(sum(new_cases) FILTER (NOT revised), 0)::BIGINT AS cases_before,
           coalesce(sum(new_cases) FILTER (revised), 0)::BIGINT AS cases_after,
           coalesce(sum(new_deaths) FILTER (NOT revised), 0)::BIGINT AS deaths_before,
           coalesce(sum(new_deaths) FILTER (revised), 0)::BIGINT AS deaths_after
    FROM (SELECT {_REPORT}, false AS revised FROM daily_deaths
          UNION ALL SELECT {_REPORT}, true FROM ({MERGE_REVISIONS}))
    WHERE continent IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"""

REVISION_HISTORY = """
    SELECT * EXCLUDE (change_kind) FROM (
        SELECT revision_id, location, date, row_number() OVER versions AS version_no, new_cases,
               new_deaths, issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to,
               change_kind
        FROM (SELECT DISTINCT * FROM daily_revisions)
        WHERE location IS NOT NULL AND date IS NOT NULL
        WINDOW versions AS (PARTITION BY location, date ORDER BY issued_at, revision_id))
    WHERE change_kind <> 'delete'"""

VIEW_CONTENTS = {
    "india_death_percent": DEATH_PERCENT,
    "india_infected_percent": INFECTED_PERCENT,
    "countries_highest_infected": PEAK_INFECTION,
    "countries_highest_death_count": PEAK_DEATHS,
    "continents_death_count": CONTINENT_TOTALS,
    "global_cases": GLOBAL_TOTALS,
    "countries_vaccinated_percentage": FULL_COVERAGE,
}

VIEW_SIZES = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS row_count FROM ({query})"
    for view, query in VIEW_CONTENTS.items()
)


def _mode_per_key(table: str, key: str, value: str) -> str:
    return f"""(SELECT {key} AS key, {value} AS value FROM {table} WHERE {value} IS NOT NULL
                GROUP BY 1, 2
                QUALIFY 1 = row_number() OVER (
                    PARTITION BY {key} ORDER BY count(*) DESC, {value}))"""


CLEANED_PANEL = f"""
    WITH pooled AS (SELECT *, true AS is_deaths FROM daily_deaths
                    UNION ALL BY NAME SELECT *, false AS is_deaths FROM daily_vaccinations),
    tidy AS (SELECT * REPLACE (
        if(lower(trim(iso_code, ' ')) IN ('', 'null'), NULL, trim(iso_code, ' ')) AS iso_code,
        if(lower(trim(continent, ' ')) IN ('', 'null'), NULL, trim(continent, ' ')) AS continent,
        if(lower(trim(location, ' ')) IN ('', 'null'), NULL, trim(location, ' ')) AS location)
        FROM pooled),
    spelled AS (SELECT tidy.* REPLACE (value AS location) FROM tidy
        LEFT JOIN {_mode_per_key("tidy", "lower(location)", "location")} ON key = lower(location)),
    located AS (SELECT spelled.* REPLACE (coalesce(location, value) AS location) FROM spelled
        LEFT JOIN {_mode_per_key("spelled", "iso_code", "location")} ON key = iso_code)
    SELECT location, date::DATE AS day, code.value AS iso_code, region.value AS continent,
           max(population) AS population, max(total_cases) AS total_cases,
           max(new_cases) AS new_cases, max(total_deaths) AS total_deaths,
           max(new_deaths) AS new_deaths, max(new_vaccinations) AS new_vaccinations,
           max(people_fully_vaccinated) AS people_fully_vaccinated,
           count(*) FILTER (is_deaths) AS deaths_rows,
           count(*) FILTER (NOT is_deaths) AS vaccination_rows
    FROM located
    LEFT JOIN {_mode_per_key("located", "location", "iso_code")} code ON code.key = location
    LEFT JOIN {_mode_per_key("located", "location", "continent")} region ON region.key = location
    WHERE location IS NOT NULL AND date IS NOT NULL
    GROUP BY 1, 2, 3, 4"""
